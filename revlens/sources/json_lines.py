"""Raw JSON-line exports: validate against a declared schema, keep good rows, quarantine the rest.

Each line is parsed once into a VARIANT. Key presence, JSON null and the
JSON type of every required field are read from the variant, so a quoted
number, a null and a missing key are told apart exactly, and values are
then cast to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

REVIEW_SCHEMA = StructType([
    StructField("review_id", StringType()),
    StructField("business_id", StringType()),
    StructField("stars", DoubleType()),
    StructField("text", StringType()),
])

BUSINESS_SCHEMA = StructType([
    StructField("business_id", StringType()),
    StructField("categories", ArrayType(StringType())),
])

REASONS = ("blank", "bad_json", "missing_key", "bad_value")
_NUMBER = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _field(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "variant")


def _json_type(v: Column, key: str) -> Column:
    return F.schema_of_variant(_field(v, key))


def _string_ok(v: Column, key: str) -> Column:
    return _json_type(v, key) == "STRING"


def _number_ok(v: Column, key: str) -> Column:
    return _json_type(v, key).rlike(_NUMBER)


def _string_list_or_null(v: Column, key: str) -> Column:
    t = _json_type(v, key)
    nulls = F.exists(F.try_variant_get(v, f"$.{key}", "array<string>"), lambda x: x.isNull())
    is_list = t.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.coalesce(nulls, F.lit(False))
    return _field(v, key).isNull() | F.is_variant_null(_field(v, key)) | is_list


def _classify(lines: DataFrame, required: tuple[str, ...], value_ok: Column) -> DataFrame:
    v = F.col("_v")
    blank = F.col("line").rlike("^[ \t\r\n]*$")
    not_object = v.isNull() | ~F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    for key in required:
        missing = missing | _field(v, key).isNull()
    reason = (F.when(blank, F.lit("blank"))
              .when(not_object, F.lit("bad_json"))
              .when(missing, F.lit("missing_key"))
              .when(~F.coalesce(value_ok, F.lit(False)), F.lit("bad_value")))
    # The parser stops after the first value. Wrapped in a list with a mark behind it, a line
    # with anything after its object either fails or has the mark in another place.
    mark = F.md5("line")
    wrapped = F.try_parse_json(F.concat(F.lit("["), "line", F.lit(',"'), mark, F.lit('"]')))
    whole = F.try_variant_get(wrapped, "$[1]", "string") == mark
    parsed = F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))
    return lines.withColumn("_v", parsed).withColumn("reason", reason)


def classify_review_lines(lines: DataFrame) -> DataFrame:
    """(line_id, line, reason, review_id, business_id, stars, text); reason null for valid lines."""
    v = F.col("_v")
    ok = _string_ok(v, "review_id") & _string_ok(v, "business_id") & _string_ok(v, "text") & _number_ok(v, "stars")
    staged = _classify(lines, ("review_id", "business_id", "stars", "text"), ok)
    values = [F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in REVIEW_SCHEMA]
    return staged.select("line_id", "line", "reason", *values)


def classify_business_lines(lines: DataFrame) -> DataFrame:
    """(line_id, line, reason, business_id, categories, name); reason null for valid lines.

    The name is optional: it is null where the line has no string for it.
    """
    v = F.col("_v")
    ok = _string_ok(v, "business_id") & _string_list_or_null(v, "categories")
    staged = _classify(lines, ("business_id",), ok)
    values = [F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in BUSINESS_SCHEMA]
    name = F.when(_string_ok(v, "name"), F.try_variant_get(v, "$.name", "string"))
    return staged.select("line_id", "line", "reason", *values, name.alias("name"))


def valid_rows(classified: DataFrame, schema: StructType) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select("line_id", *[f.name for f in schema])


def rejected_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")


def reason_counts(classified: DataFrame) -> DataFrame:
    """Line counts per outcome: 'valid' or a reject reason."""
    return classified.groupBy(F.coalesce("reason", F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("lines"))
