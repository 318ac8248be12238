"""Bounded samples of labelled documents for training small models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators.topk import top_k_per_group


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id's decimal text, modulo `buckets`; null for a null id."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(buckets))


def labelled_sample(docs: DataFrame, label: str, per_label: int, max_chars: int) -> list[tuple[str, object]]:
    """Up to `per_label` (text, label) pairs of each label, the same ones on every run.

    Rows are drawn by a hash of their id. Texts without a character, or with more than
    `max_chars`, are not drawn, so what reaches the driver has a fixed bound per
    label. The draw itself moves ids only.
    """
    usable = docs.where(F.col(label).isNotNull() & F.length("text").between(1, max_chars))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    drawn = top_k_per_group(usable.select("doc_id", label), [label], order, per_label, shard_by=["doc_id"])
    chosen = F.broadcast(drawn.select("doc_id").distinct())
    rows = usable.join(chosen, "doc_id", "left_semi").select("doc_id", "text", label)
    # Rows that share an id are drawn together, so the bound is applied to them once more.
    rows = top_k_per_group(rows, [label], [*order, F.col("text")], per_label, shard_by=["doc_id", "text"]).collect()
    return [(r["text"], r[label]) for r in sorted(rows, key=lambda r: (r["doc_id"], r["text"], str(r[label])))]
