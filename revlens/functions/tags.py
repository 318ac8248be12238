"""Part-of-speech rules for tagging with a word list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens import settings


def rule_tag(lower_token: Column, lexicon_tag: Column) -> Column:
    """The first rule that applies to a lower-cased token.

    The word list's tag wins; then digits, punctuation and symbols; then
    suffixes; anything else is a singular noun.
    """
    t = lower_token
    return F.coalesce(
        lexicon_tag,
        F.when(t.rlike("^[0-9]+$"), F.lit("CD"))
        .when(t.isin(".", "!", "?"), F.lit("."))
        .when(t == ",", F.lit(","))
        .when(t.isin(":", ";"), F.lit(":"))
        .when(t == "$", F.lit("$"))
        .when(~t.rlike(r"[\p{L}\p{N}]"), F.lit("SYM"))
        .when(t.endswith("ly"), F.lit("RB"))
        .when(t.rlike("(ble|ous|ful|less|ic)$"), F.lit("JJ"))
        .when(t.endswith("ing"), F.lit("VBG"))
        .when(t.endswith("ed"), F.lit("VBD"))
        .when(t.endswith("s"), F.lit("NNS"))
        .otherwise(F.lit("NN")),
    )


def tag_in(tag: Column, tags: Sequence[str]) -> Column:
    return tag.isin(*tags)


def is_kept(token: Column, tags: Sequence[str] = settings.KEPT_TAGS) -> Column:
    return token["tag"].isin(*tags)
