"""Tagging with the word list reads and tags the text of reviews once."""

from __future__ import annotations

from revlens.plans import tagging


def test_keywords_start_from_saved_scores(spark, tmp_path):
    tables = {
        "reviews": ([("b1", "good food. bad bad soup")] * 9, "business_id string, text string"),
        "businesses": ([("b1", ["Restaurants"])], "business_id string, categories array<string>"),
        "tag_lexicon": ([("good", "JJ"), ("bad", "JJ")], "word string, tag string"),
        "term_weights": ([("good", 1.0), ("bad", -1.0)], "term string, weight double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = tagging.lexicon_aspect_keywords(spark, str(tmp_path))
    assert not [f for f in found.inputFiles() if "reviews" in f]
    assert {(r["side"], r["noun"], r["score"]) for r in found.collect()} == {
        (side, noun, score) for side in ("lowest", "highest") for noun, score in (("food", 9.0), ("soup", -18.0))}
