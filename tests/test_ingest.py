"""Raw JSON lines, splits, merges and category membership on hand-built rows."""

from pyspark.sql import functions as F

from revlens.operators import corpus
from revlens.sources import json_lines, stores

# Made-up export lines for the test, including broken and mistyped ones.
BUSINESS_LINES = [
    (1, '{"business_id": "b1", "categories": ["Pizza", "Restaurants"], "city": "ignored"}'),
    (2, '{"business_id": "b2", "categories": ["restaurants"]}'),
    (3, '{"business_id": "b3", "categories": []}'),
    (4, '{"business_id": "b4", "categories": null}'),
    (5, '{"business_id": "b5", "categories": "Food, Restaurants"}'),
    (6, '{"business_id": "b6"'),
    (7, '   '),
    (8, '{"name": "no id"}'),
    (9, '{"business_id": null, "categories": []}'),
    (10, '{"business_id": "b7", "extra": {"a": 1}}'),
    (11, '{"business_id": "b1", "categories": ["Pizza", "Restaurants"], "city": "ignored"}'),
    (12, '{"business_id": "b8", "categories": ["a", null]}'),
    (13, '{"business_id": "b8", "categories": [null]}'),
    (14, '{"business_id": "b8"} trailing'),
    (15, '{"business_id": "b8"}{"business_id": "b9"}'),
    (16, '{"business_id": "b8"}, {"business_id": "b9"}'),
]

REVIEW_LINES = [
    (1, '{"review_id": "r1", "business_id": "b1", "stars": 4, "text": "Nice caf\\u00e9.\\nThe \\"best\\" crust"}'),
    (2, '{"review_id": "r2", "business_id": "b1", "stars": 3.0, "text": ""}'),
    (3, '{"review_id": "r3", "business_id": "b2", "stars": 5, "text": "Category has the wrong case"}'),
    (4, '{"review_id": "r4", "business_id": "b9", "stars": 1, "text": "No such business"}'),
    (5, '{"review_id": "r5", "business_id": "b1", "stars": "4", "text": "quoted stars"}'),
    (6, '{"review_id": "r6", "business_id": "b1", "stars": null, "text": "null stars"}'),
    (7, '{"review_id": "r7", "business_id": "b1", "text": "no stars"}'),
    (8, '{"review_id": "r8", "business_id": "b1", "stars": 4, "te'),
    (9, ''),
    (10, '[1, 2]'),
    (11, '{"review_id": "r1", "business_id": "b1", "stars": 4, "text": "Nice caf\\u00e9.\\nThe \\"best\\" crust"}'),
]


def test_business_lines(spark):
    lines = spark.createDataFrame(BUSINESS_LINES, "line_id bigint, line string")
    classified = json_lines.classify_business_lines(lines)
    reasons = {r["line_id"]: r["reason"] for r in classified.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: "bad_value", 6: "bad_json", 7: "blank",
                       8: "missing_key", 9: "bad_value", 10: None, 11: None,
                       12: "bad_value", 13: "bad_value", 14: "bad_json", 15: "bad_json", 16: "bad_json"}
    valid = {r["line_id"]: r["categories"] for r in json_lines.valid_rows(classified, json_lines.BUSINESS_SCHEMA).collect()}
    assert valid[1] == ["Pizza", "Restaurants"] and valid[3] == [] and valid[4] is None and valid[10] is None


def test_review_lines(spark):
    lines = spark.createDataFrame(REVIEW_LINES, "line_id bigint, line string")
    classified = json_lines.classify_review_lines(lines)
    reasons = {r["line_id"]: r["reason"] for r in classified.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: "bad_value", 6: "bad_value", 7: "missing_key",
                       8: "bad_json", 9: "blank", 10: "bad_json", 11: None}
    valid = {r["line_id"]: r for r in json_lines.valid_rows(classified, json_lines.REVIEW_SCHEMA).collect()}
    assert valid[1]["text"] == 'Nice café.\nThe "best" crust' and valid[1]["stars"] == 4.0
    assert valid[2]["stars"] == 3.0 and valid[2]["text"] == ""


def test_restaurant_join_split_and_round_trip(spark, tmp_path):
    b = json_lines.valid_rows(json_lines.classify_business_lines(
        spark.createDataFrame(BUSINESS_LINES, "line_id bigint, line string")), json_lines.BUSINESS_SCHEMA)
    r = json_lines.valid_rows(json_lines.classify_review_lines(
        spark.createDataFrame(REVIEW_LINES, "line_id bigint, line string")), json_lines.REVIEW_SCHEMA).drop("line_id")
    kept = corpus.with_split(corpus.category_reviews(r, b))
    rows = sorted((x["review_id"], x["stars"] > 3) for x in kept.collect())
    assert rows == [("r1", True), ("r1", True), ("r2", False)]
    path = str(tmp_path / "splits")
    stores.write_splits(kept, path)
    stores.write_splits(kept, path)
    back = stores.read_splits(spark, path, ("train", "validate", "test"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, kept.select(*stores.SPLIT_COLUMNS).collect()))


def test_split_bucket_is_stable(spark):
    ids = spark.range(2000).select(F.concat(F.lit("id"), F.col("id").cast("string")).alias("review_id"))
    a = corpus.with_split(ids).collect()
    b = corpus.with_split(ids.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    import hashlib
    for row in a[:50]:
        expected = int(hashlib.md5(f"42:{row['review_id']}".encode()).hexdigest()[:8], 16) % 10
        assert row["bucket"] == expected
    shares = {s: sum(1 for x in a if x["split"] == s) / len(a) for s in ("train", "validate", "test")}
    assert 0.75 < shares["train"] < 0.85


def test_latest_versions_order_independent(spark, tmp_path):
    from revlens.streaming.tables import merge_latest
    rows = [("r1", "u", "b", 4.0, "old", "2020-01-01 00:00:00", 1),
            ("r1", "u", "b", 2.0, "new", "2021-01-01 00:00:00", 1),
            ("r1", "u", "b", 5.0, "new", "2021-01-01 00:00:00", None),
            ("r2", "u", "b", None, None, "2020-01-01 00:00:00", 3),
            ("r2", "u", "b", None, "x", "2020-01-01 00:00:00", 3)]
    schema = "review_id string, user_id string, business_id string, stars double, text string, posted_at string, useful int"
    df = spark.createDataFrame(rows, schema).withColumn("posted_at", F.to_timestamp("posted_at"))
    once = {r["review_id"]: (r["stars"], r["text"]) for r in corpus.latest_versions(df).collect()}
    assert once == {"r1": (5.0, "new"), "r2": (None, "x")}
    path = str(tmp_path / "current")
    merge_latest(spark, path, df.where(F.col("text") == "new"))
    merge_latest(spark, path, df.where(F.col("text") != "new"))
    merged = merge_latest(spark, path, df)
    assert {r["review_id"]: (r["stars"], r["text"]) for r in merged.collect()} == once
