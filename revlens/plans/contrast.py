"""Which terms set positive reviews apart from negative ones.

Terms are counted per label over the training reviews (train + test splits),
each label's most frequent terms are ranked, terms frequent in both labels
are dropped, and the first survivors of each label are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings
from revlens.operators import terms
from revlens.plans.common import labelled_reviews, labelled_tagged
from revlens.session import work_path
from revlens.sources import stores
from revlens.sources.tables import table

# Reference SQL (DuckDB, over views named after the tables) for the plain-word
# contrast: top 2,000 a-z words per label, minus the other label's 2,000,
# first 100 survivors per label.
PLAIN_CONTRAST_TERMS_SQL = """
WITH r AS (
  SELECT CAST(stars > 3 AS INTEGER) AS label, text FROM reviews
  WHERE stars IS NOT NULL AND text IS NOT NULL
    AND business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
    AND CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 <> 8
), w AS (SELECT label, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS term FROM r),
c AS (SELECT label, term, count(*) AS n FROM w GROUP BY label, term),
top AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rk FROM c QUALIFY rk <= 2000),
ex AS (SELECT * FROM top t WHERE NOT EXISTS (SELECT 1 FROM top o WHERE o.term = t.term AND o.label <> t.label))
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY rk) AS INTEGER) AS rank, term, n
FROM ex QUALIFY rank <= 100
"""

# Reference SQL for the 2,000 most frequent plain words per label.
TOP_PLAIN_TERMS_SQL = """
WITH r AS (
  SELECT CAST(stars > 3 AS INTEGER) AS label, text FROM reviews
  WHERE stars IS NOT NULL AND text IS NOT NULL
    AND business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
    AND CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 <> 8
), w AS (SELECT label, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS term FROM r),
c AS (SELECT label, term, count(*) AS n FROM w GROUP BY label, term)
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM c QUALIFY rank <= 2000
"""

# Tagged terms of restaurant training reviews (kept tags, RB+VB / RB+JJ phrases).
_TAGGED_TERMS_CTE = """
WITH r AS (
  SELECT review_id, CAST(stars > 3 AS INTEGER) AS label, tokens FROM tagged_reviews
  WHERE stars IS NOT NULL
    AND business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
    AND CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 <> 8
), k AS (
  SELECT review_id, label,
         list_filter(tokens, lambda t: t.tag IN ('CC','CD','DT','JJ','JJR','JJS','MD','NN','RB','RBR','RBS','VB','VBD','VBG','VBN','VBP','VBZ')) AS kept
  FROM r
), u AS (SELECT review_id, label, unnest(kept) AS t, generate_subscripts(kept, 1) AS i, kept FROM k),
w AS (
  SELECT label, lower(t.token) AS term FROM u
  UNION ALL
  SELECT label, lower(kept[i - 1].token) || ' ' || lower(t.token) FROM u
  WHERE i > 1 AND kept[i - 1].tag = 'RB' AND t.tag IN ('VB', 'JJ')
), c AS (SELECT label, term, count(*) AS n FROM w GROUP BY label, term)
"""

TAGGED_TERM_COUNTS_SQL = _TAGGED_TERMS_CTE + "SELECT label, term, n FROM c"

TOP_TAGGED_TERMS_SQL = _TAGGED_TERMS_CTE + """
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS INTEGER) AS rank, term, n
FROM c QUALIFY rank <= 2000
"""

EXCLUSIVE_TAGGED_TERMS_SQL = _TAGGED_TERMS_CTE + """
, top AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rk FROM c QUALIFY rk <= 2000)
SELECT label, CAST(rk AS INTEGER) AS rank, term, n FROM top t
WHERE NOT EXISTS (SELECT 1 FROM top o WHERE o.term = t.term AND o.label <> t.label)
"""

CONTRAST_TERMS_SQL = _TAGGED_TERMS_CTE + """
, top AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rk FROM c QUALIFY rk <= 2000),
ex AS (SELECT * FROM top t WHERE NOT EXISTS (SELECT 1 FROM top o WHERE o.term = t.term AND o.label <> t.label))
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY rk) AS INTEGER) AS rank, term, n
FROM ex QUALIFY rank <= 100
"""

UNION_VOCABULARY_SQL = _TAGGED_TERMS_CTE + """
, top AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rk FROM c QUALIFY rk <= 2000)
SELECT CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, term, CAST(sum(n) AS BIGINT) AS occurrences
FROM top GROUP BY term
"""


def plain_bags(spark: SparkSession, tables_dir: str, **corpus) -> DataFrame:
    """(review_id, label, terms) of training reviews, plain a-z words; `corpus` as in labelled_reviews."""
    return terms.plain_bags(labelled_reviews(spark, tables_dir, **corpus))


def tagged_bags(spark: SparkSession, tables_dir: str, **corpus) -> DataFrame:
    """(review_id, label, terms) of tagged training reviews; `corpus` as in labelled_tagged."""
    return terms.tagged_bags(labelled_tagged(spark, tables_dir, **corpus))


def top_plain_terms(spark: SparkSession, tables_dir: str, k: int = settings.TOP_TERMS, **corpus) -> DataFrame:
    """The k most frequent plain words per label in restaurant training reviews."""
    return terms.top_terms(terms.term_counts(plain_bags(spark, tables_dir, **corpus)), k)


def plain_contrast_terms(spark: SparkSession, tables_dir: str, k: int = settings.TOP_TERMS,
                         count: int = settings.DISTINCTIVE_TERMS, **corpus) -> DataFrame:
    """Plain words frequent in one label and not the other: (label, rank, term, n)."""
    return terms.distinctive_terms(top_plain_terms(spark, tables_dir, k, **corpus), count)


def tagged_term_counts(spark: SparkSession, tables_dir: str, **corpus) -> DataFrame:
    """Occurrences of every tagged term per label in restaurant training reviews."""
    return terms.term_counts(tagged_bags(spark, tables_dir, **corpus))


def write_top_terms(spark: SparkSession, tables_dir: str, k: int = settings.TOP_TERMS, **corpus) -> DataFrame:
    """Save each label's k most frequent tagged terms partitioned by label; return them as read back."""
    path = work_path(spark, "top_terms", tables_dir)
    stores.write_top_terms(terms.top_terms(tagged_term_counts(spark, tables_dir, **corpus), k), path)
    return stores.read_top_terms(spark, path)


def exclusive_tagged_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each label's saved top terms that are absent from the other label's list; ranks kept."""
    return terms.exclusive_terms(write_top_terms(spark, tables_dir))


def contrast_terms(spark: SparkSession, tables_dir: str, count: int = settings.DISTINCTIVE_TERMS, **corpus) -> DataFrame:
    """Tagged terms that set positive reviews apart: (label, rank, term, n).

    Restaurant reviews by default; `category`, `splits` and `source` choose others.
    """
    return terms.distinctive_terms(write_top_terms(spark, tables_dir, **corpus), count)


def union_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of both labels' saved top tagged terms, idx by term, occurrences summed."""
    return terms.union_vocabulary(write_top_terms(spark, tables_dir))


def category_contrast_terms(spark: SparkSession, tables_dir: str, k: int = settings.TOP_TERMS,
                            count: int = settings.DISTINCTIVE_TERMS) -> DataFrame:
    """Plain contrast terms for every business category at once.

    Each review counts once toward each distinct category of its business.
    Counting happens per (business, label, term) first, so the category
    fan-out multiplies aggregated rows rather than raw words.
    """
    from revlens.operators import corpus

    reviews = corpus.with_label(corpus.choose_splits(corpus.with_split(corpus.rated_reviews(
        table(spark, tables_dir, "reviews").select("review_id", "business_id", "stars", "text")))))
    per_business = terms.term_counts(
        reviews.select("business_id", "label", F.regexp_extract_all(F.lower("text"), F.lit("[a-z]+"), 0).alias("terms")),
        keys=("business_id", "label"),
    )
    categories = (
        table(spark, tables_dir, "businesses")
        .select("business_id", F.explode(F.array_distinct("categories")).alias("category"))
        .distinct()
    )
    counts = (
        per_business.join(categories, "business_id")
        .groupBy("category", "label", "term").agg(F.sum("n").alias("n"))
    )
    top = terms.top_terms(counts, k, keys=("category", "label"))
    return terms.distinctive_terms(top, count, keys=("category",)).select("category", "label", "rank", "term", "n")
