"""Typing of extract lines by the two loaders' rules.

The document loader and the relational loader type the same 18 text fields
differently (a missing price stays NULL in documents and becomes 0 in the
star, ``host_id`` is kept only by the star, ...). Both are one ``select`` of
JVM-side expressions, preceded by a validation filter.

Validation: a strict cast failure must abort the whole job and name the
column. The check is a filter placed directly on the scanned rows, so every
strict column stays referenced even when a later projection prunes it, and
it is evaluated before any later predicate on the cleaned values. One pass
over the data both validates and cleans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions import parse as P

# Strict integer columns shared by both loaders; a missing value fails.
STRICT_COUNTS = (
    "minimum_nights",
    "number_of_reviews",
    "calculated_host_listings_count",
    "availability_365",
)
# Coordinates: missing is allowed, junk fails.
COORDINATES = ("latitude", "longitude")


def _document_rules() -> list[tuple[str, str]]:
    """(column, SQL failure condition) pairs of the document loader."""
    rules = [("id", P.long_fails_sql("id"))]
    rules += [(c, P.long_fails_sql(c)) for c in STRICT_COUNTS]
    # number_of_reviews_ltm: missing becomes 0 before the strict cast.
    rules.append(("number_of_reviews_ltm", P.long_fails_sql("number_of_reviews_ltm", required=False)))
    rules += [(c, P.double_fails_sql(c)) for c in COORDINATES]
    return rules


def _star_rules() -> list[tuple[str, str]]:
    """(column, SQL failure condition) pairs of the relational loader."""
    rules = [(c, P.long_fails_sql(c)) for c in STRICT_COUNTS]
    rules.append(("number_of_reviews_ltm", P.long_fails_sql("number_of_reviews_ltm")))
    rules.append(("host_id", P.int_fails_sql("host_id")))
    rules += [(c, P.double_fails_sql(c)) for c in COORDINATES]
    return rules


def document_failures() -> list[tuple[str, str]]:
    """Columns the document loader casts strictly, with their failure tests."""
    return _document_rules()


def star_failures() -> list[tuple[str, str]]:
    """Columns the relational loader casts strictly, with their failure tests."""
    return _star_rules()


def row_is_valid(rules: list[tuple[str, str]]) -> Column:
    """True when no strict cast of the row fails."""
    return F.expr("NOT (" + " OR ".join(test for _, test in rules) + ")")


def first_failure(rules: list[tuple[str, str]]) -> Column:
    """Name of the first column whose strict cast fails, NULL if none."""
    branches = " ".join(f"WHEN {test} THEN '{name}'" for name, test in rules)
    return F.expr(f"CASE {branches} END")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _fail_fast(df: DataFrame, rules: list[tuple[str, str]], job: str) -> DataFrame:
    """Keep every row, but raise naming the column on the first strict failure."""
    branches = []
    for name, test in rules:
        message = (
            f"concat({_quote(f'{job}: strict cast failed in column {name} (value ')}, "
            f"coalesce(concat('\\'', `{name}`, '\\''), 'missing'), ', line_no ', "
            f"coalesce(cast(line_no AS STRING), '?'), ')')"
        )
        branches.append(f"WHEN {test} THEN raise_error({message})")
    return df.where(F.expr(f"CASE {' '.join(branches)} ELSE true END"))


def _with_id_column(rows: DataFrame) -> DataFrame:
    """Accept extracts whose listing id header is ``accommodation_id``."""
    if "id" not in rows.columns and "accommodation_id" in rows.columns:
        return rows.withColumnRenamed("accommodation_id", "id")
    return rows


def document_values() -> list[Column]:
    """The 16 typed document-loader columns (without ``line_no``)."""
    return [
        P.exact_long("id").alias("id"),
        P.text_value("name").alias("name"),
        P.text_value("host_name").alias("host_name"),
        P.text_value("neighbourhood").alias("neighbourhood"),
        P.strict_double("latitude").alias("latitude"),
        P.strict_double("longitude").alias("longitude"),
        P.text_value("room_type").alias("room_type"),
        P.lenient_double("price").alias("price"),
        P.exact_long("minimum_nights").alias("minimum_nights"),
        P.exact_long("number_of_reviews").alias("number_of_reviews"),
        F.coalesce(P.text_value("last_review"), F.lit("")).alias("last_review"),
        F.when(P.is_missing("reviews_per_month"), 0.0).otherwise(P.lenient_double("reviews_per_month")).alias("reviews_per_month"),
        P.exact_long("calculated_host_listings_count").alias("calculated_host_listings_count"),
        P.exact_long("availability_365").alias("availability_365"),
        F.coalesce(P.exact_long("number_of_reviews_ltm"), F.lit(0).cast("long")).alias(
            "number_of_reviews_ltm"
        ),
        P.text_value("city").alias("city"),
    ]


def clean_for_documents(
    rows: DataFrame, job: str = "clean_for_documents", extra: list[Column] | None = None
) -> DataFrame:
    """Type extract lines by the document loader's rules.

    Missing prices stay NULL (never NaN); junk prices such as ``$95`` become
    NULL. Strict integer columns fail the job on a missing or unparseable
    value; ``number_of_reviews_ltm`` and ``reviews_per_month`` default to 0
    when missing (a junk rate is NULL);
    a missing ``last_review`` becomes empty text. Text is kept as delivered.
    ``extra`` columns, computed from the raw fields, are kept after line_no.
    """
    rows = _fail_fast(_with_id_column(rows), _document_rules(), job)
    return rows.select(F.col("line_no"), *(extra or []), *document_values())


def star_values() -> list[Column]:
    """The typed relational-loader columns (without ``line_no``)."""
    return [
        F.col("id").alias("accommodation_id"),
        P.text_value("name").alias("name"),
        P.exact_int("host_id").alias("host_id"),
        P.text_value("host_name").alias("host_name"),
        P.text_value("neighbourhood").alias("neighbourhood"),
        P.strict_double("latitude").alias("latitude"),
        P.strict_double("longitude").alias("longitude"),
        P.text_value("room_type").alias("room_type"),
        F.coalesce(P.lenient_double("price"), F.lit(0.0)).alias("price"),
        P.exact_long("minimum_nights").alias("minimum_nights"),
        P.exact_long("number_of_reviews").alias("number_of_reviews"),
        F.when(P.is_missing("reviews_per_month"), 0.0).otherwise(P.lenient_double("reviews_per_month")).alias("reviews_per_month"),
        P.exact_long("calculated_host_listings_count").alias("calculated_host_listings_count"),
        P.exact_long("availability_365").alias("availability_365"),
        P.exact_long("number_of_reviews_ltm").alias("number_of_reviews_ltm"),
        P.text_value("city").alias("city"),
    ]


def clean_for_star(rows: DataFrame, job: str = "clean_for_star") -> DataFrame:
    """Type extract lines by the relational loader's rules.

    The listing id stays text (``accommodation_id``); a missing or junk
    price becomes 0.0; ``host_id`` must fit a signed 32-bit integer; every
    count column is strict, ``number_of_reviews_ltm`` included.
    ``last_review`` is not carried.
    """
    rows = _fail_fast(_with_id_column(rows), _star_rules(), job)
    return rows.select(F.col("line_no"), *star_values())


# ------------------------------------------------------- reference SQL
# DuckDB statements that state the same typing rules, used by the tests.

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in P.MISSING_TOKENS)
_NUMBER_SQL = "'" + P.DECIMAL_PATTERN.strip("^$") + "'"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"


def _text_sql(c: str) -> str:
    return f"CASE WHEN NOT {_missing_sql(c)} THEN {c} END"


def _long_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, {_NUMBER_SQL}) "
        f"THEN CAST(trunc(TRY_CAST({c} AS DECIMAL(38,18))) AS BIGINT) END"
    )


def _double_sql(c: str) -> str:
    return f"CASE WHEN NOT {_missing_sql(c)} AND regexp_full_match({c}, {_NUMBER_SQL}) THEN CAST({c} AS DOUBLE) END"


CLEAN_FOR_DOCUMENTS_SQL = f"""
SELECT line_no,
  {_long_sql('id')} AS id,
  {_text_sql('name')} AS name,
  {_text_sql('host_name')} AS host_name,
  {_text_sql('neighbourhood')} AS neighbourhood,
  {_double_sql('latitude')} AS latitude,
  {_double_sql('longitude')} AS longitude,
  {_text_sql('room_type')} AS room_type,
  {_double_sql('price')} AS price,
  {_long_sql('minimum_nights')} AS minimum_nights,
  {_long_sql('number_of_reviews')} AS number_of_reviews,
  coalesce({_text_sql('last_review')}, '') AS last_review,
  CASE WHEN {_missing_sql('reviews_per_month')} THEN 0.0 ELSE {_double_sql('reviews_per_month')} END AS reviews_per_month,
  {_long_sql('calculated_host_listings_count')} AS calculated_host_listings_count,
  {_long_sql('availability_365')} AS availability_365,
  coalesce({_long_sql('number_of_reviews_ltm')}, 0) AS number_of_reviews_ltm,
  {_text_sql('city')} AS city
FROM listing_rows
"""

CLEAN_FOR_STAR_SQL = f"""
SELECT line_no,
  id AS accommodation_id,
  {_text_sql('name')} AS name,
  CAST({_long_sql('host_id')} AS INTEGER) AS host_id,
  {_text_sql('host_name')} AS host_name,
  {_text_sql('neighbourhood')} AS neighbourhood,
  {_double_sql('latitude')} AS latitude,
  {_double_sql('longitude')} AS longitude,
  {_text_sql('room_type')} AS room_type,
  coalesce({_double_sql('price')}, 0.0) AS price,
  {_long_sql('minimum_nights')} AS minimum_nights,
  {_long_sql('number_of_reviews')} AS number_of_reviews,
  CASE WHEN {_missing_sql('reviews_per_month')} THEN 0.0 ELSE {_double_sql('reviews_per_month')} END AS reviews_per_month,
  {_long_sql('calculated_host_listings_count')} AS calculated_host_listings_count,
  {_long_sql('availability_365')} AS availability_365,
  {_long_sql('number_of_reviews_ltm')} AS number_of_reviews_ltm,
  {_text_sql('city')} AS city
FROM listing_rows
"""
