"""Small lookup tables: word lists, term models and vocabularies.

Rows carry their words as arrays. Each word is looked up inside its row, so no
word leaves it and nothing is shuffled. That needs the whole table in every
task: it is sent there only after its row count has been checked against a
bound. A larger table is joined instead, with the same result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from revlens import settings
from revlens.session import checkpoint_root


def fits_in_map(df: DataFrame, max_entries: int = settings.MAX_LOOKUP_ENTRIES) -> bool:
    """True when `df` has at most `max_entries` rows (counts at most one row past the bound)."""
    return df.limit(max_entries + 1).count() <= max_entries


def small_side(df: DataFrame, max_entries: int = settings.MAX_LOOKUP_ENTRIES) -> DataFrame:
    """`df` marked for broadcast when its size is within the bound, else unchanged."""
    return F.broadcast(df) if fits_in_map(df, max_entries) else df


def with_lookup(df: DataFrame, words: str, lookup: DataFrame, out: str,
                max_entries: int = settings.MAX_LOOKUP_ENTRIES) -> DataFrame:
    """Add `out`: for each entry of the array column `words`, its value in `lookup`, or null.

    `lookup` has two columns, a unique string key and a value. A null array gives null.
    """
    key, value = lookup.columns
    kind = ArrayType(lookup.schema[value].dataType)
    table = lookup.limit(max_entries + 1).toArrow()
    if table.num_rows <= max_entries:
        keys, values = (table.column(i).combine_chunks() for i in (0, 1))

        def find(arrays: pa.Array) -> pa.Array:
            sizes = pc.fill_null(pc.list_value_length(arrays), 0).to_numpy(zero_copy_only=False)
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            found = values.take(pc.index_in(pc.list_flatten(arrays), value_set=keys))
            return pa.ListArray.from_arrays(offsets, found, mask=arrays.is_null())

        return df.withColumn(out, F.arrow_udf(find, kind)(F.col(words)))

    # Saved row numbers stay the same when a task is repeated.
    checkpoint_root(df.sparkSession)
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    entries = rows.select("_row", F.posexplode(words).alias("_at", key)).join(lookup, key, "left")
    found = entries.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_at", F.col(value).alias("_value")))).alias("_found"))
    empty = F.when(F.col(words).isNotNull(), F.array().cast(kind))
    return rows.join(found, "_row", "left").withColumn(
        out, F.coalesce(F.transform("_found", lambda e: e["_value"]), empty)).drop("_row", "_found")


def with_summed_weights(df: DataFrame, terms: str, model: DataFrame, out: str,
                        max_entries: int = settings.MAX_LOOKUP_ENTRIES) -> DataFrame:
    """Replace the array `terms` by `out`, the sum of its entries' weights in `model`; 0.0 without any."""
    found = with_lookup(df, terms, model.select("term", "weight"), "_weights", max_entries)
    total = F.aggregate("_weights", F.lit(0.0), lambda sum_, weight: sum_ + F.coalesce(weight, F.lit(0.0)))
    return found.withColumn(out, F.coalesce(total, F.lit(0.0))).drop("_weights", terms)
