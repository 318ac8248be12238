"""Saved outputs stay readable across runs, and streaming jobs agree with their batch versions after a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.plans import approx, aspects, contrast, ingest, scoring, sentiment
from revlens.streaming import jobs
from revlens.streaming.tables import merge_latest, publish, read_current, replaced_folders
from tests.conftest import rows_of


def test_earlier_result_survives_another_run(spark, sf001):
    first = contrast.contrast_terms(spark, sf001)
    before = rows_of(first)
    contrast.union_vocabulary(spark, sf001)
    contrast.contrast_terms(spark, sf001)
    assert rows_of(first) == before


def test_half_written_version_is_ignored(spark, sf001, tmp_path):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    path = str(tmp_path / "reviews")
    merge_latest(spark, path, reviews.where("useful > 0"))
    reviews.limit(5).write.parquet(f"{path}/versions/unfinished")
    merged = merge_latest(spark, path, reviews)
    assert merged.count() == reviews.select("review_id").distinct().count() == read_current(spark, path).count()


@pytest.mark.parametrize("stream, batch, table", [
    (jobs.streaming_aspect_scores, aspects.aspect_scores, "tagged_reviews"),
    (jobs.streaming_review_scoring, scoring.score_reviews_with_saved_model, "reviews"),
    (jobs.streaming_latest_reviews, ingest.upsert_reviews, "reviews"),
    (jobs.streaming_validation_metrics, scoring.evaluate_saved_model, "reviews"),
    (jobs.streaming_prepare_corpus, ingest.prepare_corpus, "review_lines"),
])
def test_stream_over_two_files_equals_batch(spark, sf001, tmp_path, stream, batch, table):
    rows, source = spark.read.parquet(f"{sf001}/{table}.parquet"), tmp_path / f"{table}.parquet"
    half = f"pmod(xxhash64({rows.columns[0]}), 2)"
    rows.where(f"{half} = 0").coalesce(1).write.mode("append").parquet(str(source))
    stream(spark, sf001, str(tmp_path))
    rows.where(f"{half} = 1").coalesce(1).write.mode("append").parquet(str(source))
    found, expected = stream(spark, sf001, str(tmp_path)), batch(spark, sf001)
    rounded = lambda df: sorted(str(tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in r)) for r in df.select(*found.columns).collect())
    assert rounded(found) == rounded(expected)


def test_training_continues_after_a_stop(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    assert sentiment.train_tagged(spark, sf001, state_path=state, stop_after=3).steps == 3
    resumed = sentiment.train_tagged(spark, sf001, state_path=state, stop_after=6)
    whole = sentiment.train_tagged(spark, sf001, state_path=str(tmp_path / "other"), stop_after=6)
    assert resumed.steps == 6 and resumed.weights == pytest.approx(whole.weights)


def test_empty_selection_reloads(spark, sf001):
    assert ingest.prepare_corpus(spark, sf001, category="No such category").count() == 0


def test_approximate_counts_keep_their_bounds(spark, sf001):
    exact = {(r.label, r.term): r.n for r in jobs.streaming_term_counts(spark, sf001).collect()}
    totals = {k: sum(n for (label, _), n in exact.items() if label == k) for k in (0, 1)}
    found = approx.approx_top_terms(spark, sf001).collect()
    assert found and all(0 <= exact[r.label, r.term] - r.n <= 0.01 * totals[r.label] for r in found)


def test_merge_rewrites_only_the_parts_it_touches(spark, sf001, tmp_path):
    reviews, path = spark.read.parquet(f"{sf001}/reviews.parquet"), str(tmp_path / "reviews")
    assert merge_latest(spark, path, reviews.limit(0)).count() == 0
    merged = merge_latest(spark, path, reviews, parts=7)
    before = {f.rsplit("/", 1)[0] for f in merged.inputFiles()}
    assert replaced_folders(spark, path) == []
    # A made-up edit of one review.
    edit = merged.orderBy("review_id").limit(1).withColumns({"text": F.lit("made-up edit"), "posted_at": F.expr("posted_at + interval 1 day")})
    expected = {tuple(r) for r in merged.join(edit, "review_id", "left_anti").select(*merged.columns).union(edit).collect()}
    after = merge_latest(spark, path, edit)
    assert {tuple(r) for r in after.collect()} == expected
    assert len(before - {f.rsplit("/", 1)[0] for f in after.inputFiles()}) == len(replaced_folders(spark, path)) == 1


def test_a_published_table_can_be_merged_into_and_replaced(spark, sf001, tmp_path):
    reviews, path = spark.read.parquet(f"{sf001}/reviews.parquet"), str(tmp_path / "reviews")
    publish(reviews.where("useful > 0"), path)
    assert rows_of(merge_latest(spark, path, reviews), ["review_id"]) == rows_of(reviews.select("review_id").distinct())
    publish(reviews.limit(3), path)
    assert read_current(spark, path).count() == 3
