"""Whole jobs against their reference SQL (DuckDB) on the small and the odd tables."""

import math

import pytest

from revlens.plans import aspects, contrast, ingest, scoring, tagging
from tests.conftest import duck

CASES = [
    ("plain_contrast_terms", contrast.plain_contrast_terms, contrast.PLAIN_CONTRAST_TERMS_SQL),
    ("top_terms", contrast.top_plain_terms, contrast.TOP_PLAIN_TERMS_SQL),
    ("term_counts", contrast.tagged_term_counts, contrast.TAGGED_TERM_COUNTS_SQL),
    ("write_top_terms", contrast.write_top_terms, contrast.TOP_TAGGED_TERMS_SQL),
    ("exclusive_terms", contrast.exclusive_tagged_terms, contrast.EXCLUSIVE_TAGGED_TERMS_SQL),
    ("contrast_terms", contrast.contrast_terms, contrast.CONTRAST_TERMS_SQL),
    ("union_vocabulary", contrast.union_vocabulary, contrast.UNION_VOCABULARY_SQL),
    ("category_filter", ingest.category_filter, ingest.CATEGORY_FILTER_SQL),
    ("category_reviews", ingest.category_reviews, ingest.CATEGORY_REVIEWS_SQL),
    ("assign_splits", ingest.assign_splits, ingest.ASSIGN_SPLITS_SQL),
    ("write_splits", ingest.write_splits, ingest.WRITE_SPLITS_SQL),
    ("sentiment_label", ingest.sentiment_label, ingest.SENTIMENT_LABEL_SQL),
    ("normalize_text", ingest.normalize_text, ingest.NORMALIZE_TEXT_SQL),
    ("dedupe_businesses", ingest.dedupe_businesses, ingest.DEDUPE_BUSINESSES_SQL),
    ("read_model", scoring.read_model, scoring.READ_MODEL_SQL),
    ("score_reviews_with_saved_model", scoring.score_reviews_with_saved_model, scoring.SCORE_REVIEWS_SQL),
    ("evaluate_saved_model", scoring.evaluate_saved_model, scoring.EVALUATE_SAVED_MODEL_SQL),
    ("aspect_scores", aspects.aspect_scores, aspects.ASPECT_SCORES_SQL),
    ("strong_aspects", aspects.strong_aspects, aspects.STRONG_ASPECTS_SQL),
    ("aspect_keywords", aspects.aspect_keywords, aspects.ASPECT_KEYWORDS_SQL),
    ("aspect_trends", aspects.aspect_trends, aspects.ASPECT_TRENDS_SQL),
    ("local_aspect_comparison", aspects.local_aspect_comparison, aspects.LOCAL_ASPECT_COMPARISON_SQL),
    ("reviewer_bias", ingest.reviewer_bias, ingest.REVIEWER_BIAS_SQL),
    ("clause_scores", aspects.clause_scores, aspects.CLAUSE_SCORES_SQL),
    ("pos_filter", tagging.pos_filter, tagging.POS_FILTER_SQL),
    ("pos_unigrams", tagging.pos_unigrams, tagging.POS_UNIGRAMS_SQL),
    ("pos_bigrams", tagging.pos_bigrams, tagging.POS_BIGRAMS_SQL),
]


def _plain(v):
    """Rows, structs and lists as tuples; NaN as None."""
    if isinstance(v, dict):
        return _plain(list(v.values()))
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "tolist"):
        return _plain(v.tolist())
    return None if isinstance(v, float) and math.isnan(v) else v


def _without_floats(v):
    return tuple(map(_without_floats, v)) if isinstance(v, tuple) else None if isinstance(v, float) else v


def _rows(rows):
    return sorted((_plain(tuple(r)) for r in rows), key=lambda r: (repr(_without_floats(r)), repr(r)))


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, name, job, sql):
    tables_dir = request.getfixturevalue(tables)
    got = _rows(job(spark, tables_dir).collect())
    expected = _rows(duck(tables_dir).execute(sql).fetchall())
    assert len(got) == len(expected)
    assert [(a, b) for a, b in zip(got, expected) if not _close(a, b)] == []
