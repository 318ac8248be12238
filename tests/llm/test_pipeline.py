"""The pipeline's stages on the small tables."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_each_stage_reads_and_narrows_the_last(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
        assert 0.5 * count < docs.count() <= count, name
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == [*columns, "copies"] and mixed.where("copies not between 1 and 3").count() == 0


def test_rows_with_null_or_repeated_ids_are_dropped_one_by_one(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("text is not null").orderBy("item_id").first().text
    other = "a text about rivers and stones that stands in no benchmark at all"
    rows = [(7, other), (7, other), (None, other), (None, item), (8, item), (8, "quite another text under the same id"), (None, "one more of its own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    texts = lambda stage: sorted((r.doc_id or 0, r.text) for r in stage(spark, docs, sf001).collect())
    single = [(0, "one more of its own"), (7, other), (8, "quite another text under the same id")]
    assert texts(corpus_pipeline.drop_near_duplicates) == sorted([*single, (8, item)])
    assert texts(corpus_pipeline.drop_contaminated) == sorted([*single, (7, other), (0, other)])


def test_stages_keep_columns_with_clashing_names(spark, sf001):
    names = ("id", "classes", "row_key", "row", "key", "component_id", "size", "score")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    docs = docs.select("*", *[F.concat(F.lit(f"{n} of "), F.col("doc_id").cast("string")).alias(n) for n in names])
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, sf001)
        assert found.columns == docs.columns + ["copies"] * (name == "mixing sources"), name
        rows = found.collect()
        assert rows and all(r[n] == f"{n} of {r.doc_id}" for r in rows for n in names), name


def test_mixing_takes_the_target_when_ids_are_null_or_repeated(spark, sf001):
    rows = [(None if i % 2 else 5, "one two three four five six seven eight nine ten", "web", 1) for i in range(100)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string, copies int"), sf001)
    assert mixed.columns == ["doc_id", "text", "source", "copies"] and mixed.agg(F.sum("copies")).first()[0] == 100


def test_only_rows_without_an_id_of_their_own_are_copied(spark, sf001, monkeypatch):
    plain, tables = corpus_pipeline.stored, []
    monkeypatch.setattr(corpus_pipeline, "stored", lambda df, name: tables.append(plain(df, name)) or tables[-1])
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    twice = docs.orderBy("doc_id").limit(1)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated, corpus_pipeline.mix_sources):
        for rows, copied in ((docs, 0), (docs.union(twice), 2)):
            tables.clear()
            assert stage(spark, rows, sf001).count() > 0
            assert sum(t.count() for t in tables if "row" in t.columns) == copied, stage.__name__
