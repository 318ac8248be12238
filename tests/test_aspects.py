"""Clause scores, aspect sums and keyword sides on hand-worked cases."""

from pyspark.sql import functions as F

from revlens.operators import aspects

TOK_SCHEMA = "review_id string, business_id string, tokens array<struct<token:string,tag:string>>"


def _tokens(text):
    return [{"token": p.rsplit("/", 1)[0], "tag": p.rsplit("/", 1)[1]} for p in text.split()]


def _model(spark):
    return spark.createDataFrame([("great", 2.0), ("good", 1.0), ("really good", 0.5)], "term string, weight double")


def _scores(spark, keep_case):
    text = "Great/JJ pizza/NN and/CC really/RB good/JJ good/JJ pizza/NN toppings/NNS"
    df = spark.createDataFrame([("r1", "b1", _tokens(text))], TOK_SCHEMA)
    clauses = aspects.with_clause_terms(aspects.token_clauses(df), keep_case)
    scored = aspects.score_clauses(clauses, _model(spark))
    return scored, aspects.aspect_scores(aspects.noun_mentions(scored))


def test_clause_score_and_aspects_default(spark):
    scored, sums = _scores(spark, keep_case=False)
    assert scored.first()["score"] == 4.5
    got = {r["noun"]: r["score"] for r in sums.collect()}
    assert got == {"pizza": 9.0, "toppings": 4.5}
    assert [r["noun"] for r in aspects.strong_aspects(sums).collect()] == ["pizza"]


def test_clause_score_and_aspects_compat(spark):
    scored, sums = _scores(spark, keep_case=True)
    assert scored.first()["score"] == 2.5
    got = {r["noun"]: r["score"] for r in sums.collect()}
    assert got == {"pizza": 5.0, "toppings": 2.5}
    assert aspects.strong_aspects(sums).count() == 0


def _sides(spark, scores, per_side, compat=False):
    df = spark.createDataFrame([("b1", n, s) for n, s in scores], "business_id string, noun string, score double")
    rows = aspects.keyword_sides(df, per_side, compat).collect()
    out = {}
    for r in sorted(rows, key=lambda r: (r["side"], r["pos"])):
        out.setdefault(r["side"], []).append(r["noun"])
    return out


def test_keyword_sides_trim_and_compat(spark):
    five = [("a", -9.0), ("b", -7.0), ("c", 6.0), ("d", 8.0), ("e", 10.0)]
    assert _sides(spark, five, 2) == {"lowest": ["a", "b"], "highest": ["d", "e"]}
    assert _sides(spark, five, 2, compat=True) == {"lowest": ["a", "b"], "highest": ["d"]}
    four = five[:4]
    for compat in (False, True):
        assert _sides(spark, four, 2, compat) == {"lowest": ["a", "b", "c", "d"], "highest": ["a", "b", "c", "d"]}


def test_keyword_sides_many_nouns_with_ties(spark):
    scores = [(f"n{i:03d}", float(i % 40) - 20.5) for i in range(200)]
    got = _sides(spark, scores, 15)
    ordered = [n for n, _ in sorted(scores, key=lambda x: (x[1], x[0]))]
    assert got["lowest"] == ordered[:15]
    assert got["highest"] == ordered[-15:]
    compat = _sides(spark, scores, 15, compat=True)
    assert compat["highest"] == ordered[-15:-1]


def test_keyword_records_and_reports(spark):
    df = spark.createDataFrame([("b1", "a", -9.0), ("b1", "é", 6.0)], "business_id string, noun string, score double")
    records = aspects.keyword_records(aspects.keyword_sides(df, 15))
    row = records.first()
    assert [e["noun"] for e in row["lowest"]] == ["a", "é"] and row["lowest"] == row["highest"]
    import json
    report = json.loads(aspects.report_json(records).first()["report"])
    assert report["business_id"] == "b1"
    assert report["highest"] == [{"noun": "a", "score": -9.0}, {"noun": "é", "score": 6.0}]
    cloud = {r["noun"]: (r["polarity"], r["weight"]) for r in aspects.cloud_weights(
        aspects.keyword_sides(df, 15)).collect()}
    assert cloud == {"a": (-1, 1.0), "é": (1, 6.0 / 9.0)}


def test_lexicon_tagging_keeps_each_rows_own_columns(spark):
    from revlens.operators import tagger

    lexicon = spark.createDataFrame([("food", "NN"), ("good", "JJ"), ("was", "VBD")], "word string, tag string")
    # Repeated text under different businesses, a null text and a text without tokens.
    rows = spark.createDataFrame(
        [("b1", 1, "Food was good."), ("b2", 0, "Food was good."), ("b3", 1, None), ("b4", 0, "   "),
         ("b5", 1, "good")],
        "business_id string, label int, text string")
    got = tagger.with_tagged_tokens(rows.where(F.col("text").isNotNull()), lexicon)
    result = sorted((r["business_id"], r["label"], [(t["token"], t["tag"]) for t in r["tokens"]])
                    for r in got.collect())
    sentence = [("Food", "NN"), ("was", "VBD"), ("good", "JJ"), (".", ".")]
    assert result == [("b1", 1, sentence), ("b2", 0, sentence), ("b4", 0, []), ("b5", 1, [("good", "JJ")])]
