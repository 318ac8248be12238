"""Text operators on hand-built rows, including odd input."""

from pyspark.sql import functions as F

from revlens.functions.tags import rule_tag
from revlens.functions.text import alpha_words, clean_text, word_tokens, words_and_pairs
from revlens.operators import aspects, terms


def test_alpha_words_and_pairs(spark):
    df = spark.createDataFrame([("Wasn't GOOD—café 5*",), ("",), (None,), ("1234 !!",)], "text string")
    rows = df.select(alpha_words(F.col("text")).alias("w")).withColumn("t", words_and_pairs(F.col("w"))).collect()
    assert rows[0]["w"] == ["wasn", "t", "good", "caf"]
    assert rows[0]["t"] == ["wasn", "t", "good", "caf", "wasn t", "t good", "good caf"]
    assert rows[1]["w"] == [] and rows[1]["t"] == []
    assert rows[2]["w"] is None
    assert rows[3]["w"] == []


def test_clean_text_keeps_length(spark):
    df = spark.createDataFrame([("Café 10/10 ÀB😀x",)], "text string")
    clean = df.select(clean_text(F.col("text")).alias("c")).first()["c"]
    assert clean == "caf" + " " * 9 + "b x"
    assert len(clean) == len("Café 10/10 ÀB😀x")
    assert set(clean) <= set("abcdefghijklmnopqrstuvwxyz ")


def test_tokens_split_negation(spark):
    df = spark.createDataFrame([("Wasn't can't DON'T n't don'tx $9.50\tok",)], "text string")
    toks = df.select(word_tokens(F.col("text")).alias("t")).first()["t"]
    assert toks == ["Was", "n't", "ca", "n't", "DO", "N'T", "n't", "don", "'", "tx", "$", "9", ".", "50", "ok"]
    assert "".join(toks) == "Wasn'tcan'tDON'Tn'tdon'tx$9.50ok"


def test_rule_tags(spark):
    words = ["12", ".", "!", ",", ";", "$", "#", "quickly", "capable", "famous", "playing", "waited", "fries", "soup"]
    lex = {"soup": "NN"}
    df = spark.createDataFrame([(w, lex.get(w)) for w in words], "w string, lex string")
    got = [r["tag"] for r in df.select(rule_tag(F.col("w"), F.col("lex")).alias("tag")).collect()]
    assert got == ["CD", ".", ".", ",", ":", "$", "SYM", "RB", "JJ", "JJ", "VBG", "VBD", "NNS", "NN"]


def _tokens(text):
    return [{"token": p.rsplit("/", 1)[0], "tag": p.rsplit("/", 1)[1]} for p in text.split()]


TOK_SCHEMA = "review_id string, tokens array<struct<token:string,tag:string>>"


def test_tagged_terms_and_phrases(spark):
    text = ("The/DT soup/NN was/VBD not/RB good/JJ ./. Never/RB ,/, ever/RB order/VB fries/NNS here/RB ./. "
            "Great/JJ view/NN")
    df = spark.createDataFrame([("r1", _tokens(text)), ("r2", [])], TOK_SCHEMA)
    got = {r["review_id"]: r["terms"] for r in terms.with_tagged_terms(df).collect()}
    assert got["r1"] == ["the", "soup", "was", "not", "good", "not good", "never", "ever", "order", "ever order",
                         "here", "great", "here great", "view"]
    assert got["r2"] == []


def test_token_clauses(spark):
    text = "Great/JJ pizza/NN ,/, ,/, 10/CD ./. bad/JJ service/NN ..."
    toks = _tokens(text.replace(" ...", "")) + [{"token": "...", "tag": ":"}]
    df = spark.createDataFrame([("r1", toks), ("r2", [])], TOK_SCHEMA)
    clauses = aspects.token_clauses(df).collect()
    got = [(r["clause_pos"], [t["token"] for t in r["clause_tokens"]]) for r in clauses]
    assert got == [(0, ["Great", "pizza"]), (3, ["bad", "service"])]


def test_clause_terms_have_2k_minus_1(spark):
    toks = _tokens("Great/JJ pizza/NN and/CC really/RB good/JJ good/JJ pizza/NN toppings/NNS")
    df = spark.createDataFrame([("r1", toks)], TOK_SCHEMA)
    row = aspects.with_clause_terms(aspects.token_clauses(df)).first()
    assert row["terms"] == ["great", "pizza", "and", "really", "good", "good", "pizza",
                            "great pizza", "pizza and", "and really", "really good", "good good", "good pizza"]
    assert row["nouns"] == ["pizza", "pizza", "toppings"]
