"""Analytics over the snapshot extract (``listing_rows``).

Per-city, per-host and per-neighbourhood profiles. Every grouping is a
hash aggregate with partial aggregation, so a host or city holding a large
share of the lines is reduced inside each task before the shuffle. Windows
run only over already-aggregated rows (one row per group and value), never
over raw lines of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.functions import parse as P
from roomtally.functions.text import folded_name
from roomtally.operators.clean import CLEAN_FOR_DOCUMENTS_SQL, clean_for_documents
from roomtally.operators.stats import lower_median
from roomtally.sources import tables


def _city() -> Column:
    return P.text_value("city").alias("city")


def top_neighbourhoods(rows: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` neighbourhoods with most lines in each city."""
    counts = rows.groupBy(_city(), P.text_value("neighbourhood").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings")
    )
    w = Window.partitionBy("city").orderBy(F.desc("listings"), F.col("neighbourhood").asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def price_outliers(clean: DataFrame, factor: float = 10.0) -> DataFrame:
    """Priced lines above ``factor`` times their city's lower median price."""
    priced = clean.where(F.col("price").isNotNull()).select("line_no", "id", "city", "price")
    medians = lower_median(priced, ["city"], "price", "city_median").withColumnRenamed("city", "_city")
    return (
        priced.join(medians, F.col("city").eqNullSafe(F.col("_city")), "inner")
        .where(F.col("price") > F.lit(factor) * F.col("city_median"))
        .select("line_no", "id", "city", "price", "city_median")
    )


def long_stay_share(clean: DataFrame, long_nights: int = 30) -> DataFrame:
    """Per city, lines requiring ``long_nights`` or more, and the median stay."""
    stats = clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("minimum_nights") >= long_nights, 1)).alias("long_stay"),
    )
    medians = lower_median(clean, ["city"], "minimum_nights", "median_nights").withColumnRenamed("city", "_city")
    return stats.join(medians, F.col("city").eqNullSafe(F.col("_city")), "left").select(
        "city",
        "listings",
        "long_stay",
        (F.col("listings") - F.col("long_stay")).alias("short_stay"),
        (F.col("long_stay") / F.col("listings")).alias("long_share"),
        "median_nights",
    )


def _shares(counts: DataFrame, group: str, n: str) -> DataFrame:
    return counts.withColumn("share", F.col(n) / F.sum(n).over(Window.partitionBy(group)))


def room_type_mix(rows: DataFrame) -> DataFrame:
    """Share of each room type within each city."""
    counts = rows.groupBy(_city(), F.col("room_type")).agg(F.count(F.lit(1)).alias("listings"))
    return _shares(counts, "city", "listings")


def price_band() -> Column:
    """Fixed price bands; 300 and 500 both fall in '300-500'."""
    p = F.col("price")
    return (
        F.when(p.isNull(), "missing")
        .when(p < 50, "0-50")
        .when(p < 100, "50-100")
        .when(p < 200, "100-200")
        .when(p < 300, "200-300")
        .when(p <= 500, "300-500")
        .when(p < 1000, "500-1000")
        .otherwise("1000+")
    )


def price_bands(clean_rows: DataFrame) -> DataFrame:
    """How prices spread over fixed bands, per room type text."""
    counts = clean_rows.groupBy("room_type", price_band().alias("band")).agg(F.count(F.lit(1)).alias("listings"))
    return _shares(counts, "room_type", "listings")


def host_concentration(rows: DataFrame) -> DataFrame:
    """Per city: hosts, lines of multi-listing hosts, and the largest host's share."""
    per_host = rows.groupBy(_city(), F.col("host_id")).agg(F.count(F.lit(1)).alias("n"))
    top_order = F.struct((-F.col("n")).alias("neg_n"), P.exact_long("host_id").alias("host_key"), F.col("host_id"))
    return per_host.groupBy("city").agg(
        F.sum("n").cast("long").alias("listings"),
        F.count(F.lit(1)).alias("hosts"),
        F.sum(F.when(F.col("n") >= 2, F.col("n")).otherwise(0)).cast("long").alias("multi_host_listings"),
        F.min_by("host_id", top_order).alias("top_host_id"),
        (F.max("n") / F.sum("n")).alias("top_host_share"),
    )


def name_variants(rows: DataFrame) -> DataFrame:
    """Neighbourhoods written several ways within a city.

    Lines are counted per raw text first; the Unicode folding then runs on
    those distinct texts only.
    """
    raw = (
        rows.where(~P.is_missing("neighbourhood"))
        .groupBy(_city(), F.col("neighbourhood"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("normal_form", folded_name("neighbourhood"))
    )
    top = F.struct((-F.col("n")).alias("neg_n"), F.col("neighbourhood"))
    return (
        raw.groupBy("city", "normal_form")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("n").cast("long").alias("lines"),
            F.min_by("neighbourhood", top).alias("most_common"),
        )
        .where(F.col("variants") >= 2)
    )


def review_activity(clean: DataFrame) -> DataFrame:
    """Review totals, recent totals and unreviewed lines per city and neighbourhood."""
    return clean.groupBy("city", "neighbourhood").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("number_of_reviews").cast("long").alias("reviews"),
        F.sum("number_of_reviews_ltm").cast("long").alias("reviews_ltm"),
        F.count(F.when(F.col("number_of_reviews") == 0, 1)).alias("unreviewed"),
        F.avg("reviews_per_month").alias("avg_reviews_per_month"),
        F.max(F.when(F.col("last_review") != "", F.col("last_review"))).alias("latest_review"),
    )


def portfolio(rows: DataFrame) -> DataFrame:
    """Per host: lines, reach across cities and room types, price and availability."""
    typed = clean_for_documents(rows, job="host_portfolio", extra=[P.exact_long("host_id").alias("host_id")])
    return typed.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("city").alias("cities"),
        F.count_distinct("room_type").alias("room_types"),
        F.count("price").alias("priced"),
        F.avg("price").alias("avg_price"),
        F.count(F.when(F.col("availability_365") > 0, 1)).alias("available"),
        F.sum("number_of_reviews").cast("long").alias("reviews"),
        F.min_by("calculated_host_listings_count", "line_no").alias("stated_count"),
    )


def host_name_conflicts(rows: DataFrame) -> DataFrame:
    """Hosts whose lines disagree on the host name, with the name a first-line merge keeps.

    A missing name (NULL or a token) counts as one value: the distinct count
    runs over (missing flag, name) pairs.
    """
    per_name = rows.groupBy(
        "host_id", P.is_missing("host_name").alias("_missing"), P.text_value("host_name").alias("_name")
    ).agg(F.min("line_no").alias("_line"), F.count(F.lit(1)).alias("_n"))
    return (
        per_name.groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.min_by("_name", F.col("_line")).alias("kept_name"),
            F.sum("_n").cast("long").alias("lines"),
        )
        .where(F.col("names") >= 2)
    )


def hosts_against_dimension(rows: DataFrame, host: DataFrame) -> DataFrame:
    """Each snapshot host as new, renamed or the same as in the host dimension."""
    firsts = rows.groupBy(P.exact_long("host_id").alias("host_id")).agg(
        F.min_by(
            F.struct(
                P.text_value("host_name").alias("name"),
                P.exact_long("calculated_host_listings_count").alias("count"),
            ),
            F.col("line_no"),
        ).alias("_first")
    )
    stored = host.select(
        "host_id",
        F.col("host_name").alias("stored_name"),
        F.col("calculated_host_listings_count").alias("stored_count"),
        F.lit(True).alias("_known"),
    )
    joined = firsts.join(stored, "host_id", "left")
    status = (
        F.when(F.col("_known").isNull(), "new")
        .when(~F.col("stored_name").eqNullSafe(F.col("_first.name")), "renamed")
        .otherwise("same")
    )
    return joined.select(
        "host_id",
        status.alias("status"),
        "stored_name",
        F.col("_first.name").alias("snapshot_name"),
        "stored_count",
        F.col("_first.count").alias("snapshot_count"),
    )


# Strict columns checked by the cast-failure report: (column, value required).
CAST_CHECKS = (
    ("id", True),
    ("minimum_nights", True),
    ("number_of_reviews", True),
    ("calculated_host_listings_count", True),
    ("availability_365", True),
    ("host_id", True),
    ("number_of_reviews_ltm", True),
    ("latitude", False),
    ("longitude", False),
)


def _failure_test(column: str, required: bool) -> Column:
    if column in ("latitude", "longitude"):
        return P.double_fails(column, required=required)
    return P.long_fails(column, required=required)


def cast_failures(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Every field of either extract that a strict cast would reject.

    One pass per table: the failing fields of a row are gathered in an
    array and exploded; no shuffle.
    """

    def report(df: DataFrame, source: str, src_file: Column, landed_at: Column) -> DataFrame:
        found = F.filter(
            F.array(
                *[
                    F.when(_failure_test(c, req), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                    for c, req in CAST_CHECKS
                ]
            ),
            lambda x: x.isNotNull(),
        )
        return df.select(
            F.lit(source).alias("source"),
            src_file.alias("src_file"),
            F.col("line_no"),
            landed_at.alias("landed_at"),
            F.col("id"),
            F.explode(found).alias("_f"),
        ).select("source", "src_file", "line_no", "landed_at", "id", "_f.column_name", "_f.value")

    return report(rows, "listing_rows", F.lit(None).cast("string"), F.lit(None).cast("timestamp")).unionByName(
        report(updates, "listing_updates", F.col("src_file"), F.col("landed_at"))
    )


def approx_distinct_hosts(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per city, with exact line counts.

    The sketch merges across tasks, so a hot city costs one sketch per task.
    """
    return rows.groupBy(_city()).agg(
        F.approx_count_distinct("host_id", rsd).cast("double").alias("hosts_estimate"),
        F.count(F.lit(1)).alias("lines"),
    )


def approx_price_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile price per city (rank error 1/accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    return (
        clean.where(F.col("price").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("priced"), q.alias("_q"))
        .select("city", "priced", F.col("_q")[0].alias("median_price"), F.col("_q")[1].alias("p90_price"))
    )


def stratified_sample(rows: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each line kept independently with probability ``fraction``.

    The draw is a hash of (seed, line_no), so the sample depends only on the
    seed and the data, not on how the input is split into tasks.
    """
    scale = float(1 << 53)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("line_no")), F.lit(1 << 53)).cast("double") / F.lit(scale)
    return rows.where(draw < F.lit(float(fraction))).select("line_no", "id", "city")


# ------------------------------------------------------------------ jobs


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return tables.listing_rows(spark, root)


def top_neighbourhoods_per_city(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The most listed neighbourhoods of each city."""
    return top_neighbourhoods(_rows(spark, root), k)


def price_outliers_by_city(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """Lines priced far above their city's median."""
    return price_outliers(clean_for_documents(tables.listing_rows(spark, root), job="price_outliers_by_city"), factor)


def long_stay_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Long-stay lines and median stay per city."""
    return long_stay_share(clean_for_documents(tables.listing_rows(spark, root), job="long_stay_share_by_city"))


def city_room_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Room-type shares within each city."""
    return room_type_mix(_rows(spark, root))


def price_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Price bands per room type."""
    return price_bands(clean_for_documents(tables.listing_rows(spark, root), job="price_band_distribution"))


def host_concentration_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Supply concentration per city."""
    return host_concentration(_rows(spark, root))


def neighbourhood_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhood names written several ways within a city."""
    return name_variants(_rows(spark, root))


def neighbourhood_review_activity(spark: SparkSession, root: str) -> DataFrame:
    """Review activity per city and neighbourhood."""
    return review_activity(clean_for_documents(tables.listing_rows(spark, root), job="neighbourhood_review_activity"))


def host_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Per-host portfolio of the snapshot."""
    return portfolio(tables.listing_rows(spark, root))


def snapshot_host_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose lines disagree on the name."""
    return host_name_conflicts(_rows(spark, root))


def snapshot_vs_loaded_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot hosts against the host dimension."""
    return hosts_against_dimension(_rows(spark, root), tables.read_table(spark, root, "star_host"))


def extract_cast_failures(spark: SparkSession, root: str) -> DataFrame:
    """Fields of either extract that would fail a strict cast."""
    return cast_failures(
        tables.listing_rows(spark, root), tables.listing_updates(spark, root)
    )


def approx_distinct_hosts_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct hosts per city."""
    return approx_distinct_hosts(_rows(spark, root))


def approx_price_quantiles_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile price per city."""
    return approx_price_quantiles(clean_for_documents(tables.listing_rows(spark, root), job="approx_price_quantiles_by_city"))


def sample_listings_per_city(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of snapshot lines, every city at the same rate."""
    return stratified_sample(_rows(spark, root), fraction, seed)


# ------------------------------------------------------- reference SQL

_CLEAN = f"clean AS ({CLEAN_FOR_DOCUMENTS_SQL})"
_TOKENS = ", ".join("'" + t + "'" for t in P.MISSING_TOKENS)


def _text(c: str) -> str:
    return f"CASE WHEN NOT ({c} IS NULL OR {c} IN ({_TOKENS})) THEN {c} END"


def _lower_median_sql(source: str, value: str, alias: str) -> str:
    return f"""
SELECT city, min({value}) AS {alias} FROM (
  SELECT city, {value}, sum(n) OVER (PARTITION BY city ORDER BY {value}
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(n) OVER (PARTITION BY city) AS total
  FROM (SELECT city, {value}, count(*) AS n FROM {source} WHERE {value} IS NOT NULL GROUP BY ALL))
WHERE cum * 2 >= total GROUP BY city
"""


TOP_NEIGHBOURHOODS_SQL = f"""
SELECT * FROM (
  SELECT city, neighbourhood, listings,
         CAST(row_number() OVER (PARTITION BY city ORDER BY listings DESC, neighbourhood ASC NULLS LAST)
              AS INTEGER) AS rank
  FROM (SELECT {_text('city')} AS city, {_text('neighbourhood')} AS neighbourhood, count(*) AS listings
        FROM listing_rows GROUP BY ALL))
WHERE rank <= 3
"""

PRICE_OUTLIERS_SQL = f"""
WITH {_CLEAN}, priced AS (SELECT line_no, id, city, price FROM clean WHERE price IS NOT NULL),
med AS ({_lower_median_sql('priced', 'price', 'city_median')})
SELECT p.line_no, p.id, p.city, p.price, m.city_median
FROM priced p JOIN med m ON p.city IS NOT DISTINCT FROM m.city
WHERE p.price > 10 * m.city_median
"""

LONG_STAY_SQL = f"""
WITH {_CLEAN}, med AS ({_lower_median_sql('clean', 'minimum_nights', 'median_nights')}),
s AS (SELECT city, count(*) AS listings, count(*) FILTER (WHERE minimum_nights >= 30) AS long_stay
      FROM clean GROUP BY city)
SELECT s.city, listings, long_stay, listings - long_stay AS short_stay,
       long_stay / listings AS long_share, median_nights
FROM s LEFT JOIN med ON s.city IS NOT DISTINCT FROM med.city
"""

ROOM_TYPE_MIX_SQL = f"""
SELECT city, room_type, listings, listings / sum(listings) OVER (PARTITION BY city) AS share
FROM (SELECT {_text('city')} AS city, room_type, count(*) AS listings FROM listing_rows GROUP BY ALL)
"""

PRICE_BANDS_SQL = f"""
WITH {_CLEAN}, b AS (
  SELECT room_type, CASE WHEN price IS NULL THEN 'missing' WHEN price < 50 THEN '0-50'
    WHEN price < 100 THEN '50-100' WHEN price < 200 THEN '100-200' WHEN price < 300 THEN '200-300'
    WHEN price <= 500 THEN '300-500' WHEN price < 1000 THEN '500-1000' ELSE '1000+' END AS band
  FROM clean)
SELECT room_type, band, listings, listings / sum(listings) OVER (PARTITION BY room_type) AS share
FROM (SELECT room_type, band, count(*) AS listings FROM b GROUP BY room_type, band)
"""

HOST_CONCENTRATION_SQL = f"""
WITH h AS (SELECT {_text('city')} AS city, host_id, count(*) AS n FROM listing_rows GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, TRY_CAST(host_id AS BIGINT), host_id) AS rk
      FROM h)
SELECT city, sum(n) AS listings, count(*) AS hosts,
       sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS multi_host_listings,
       max(CASE WHEN rk = 1 THEN host_id END) AS top_host_id,
       max(n) / sum(n) AS top_host_share
FROM r GROUP BY city
"""

NAME_VARIANTS_SQL = f"""
WITH raw AS (
  SELECT {_text('city')} AS city, neighbourhood, count(*) AS n FROM listing_rows
  WHERE NOT (neighbourhood IS NULL OR neighbourhood IN ({_TOKENS})) GROUP BY ALL),
f AS (SELECT *, lower(trim(nfc_normalize(neighbourhood))) AS normal_form FROM raw),
r AS (SELECT *, row_number() OVER (PARTITION BY city, normal_form ORDER BY n DESC, neighbourhood) AS rk FROM f)
SELECT city, normal_form, count(*) AS variants, sum(n) AS lines,
       max(CASE WHEN rk = 1 THEN neighbourhood END) AS most_common
FROM r GROUP BY city, normal_form HAVING count(*) >= 2
"""

REVIEW_ACTIVITY_SQL = f"""
WITH {_CLEAN}
SELECT city, neighbourhood, count(*) AS listings, sum(number_of_reviews) AS reviews,
       sum(number_of_reviews_ltm) AS reviews_ltm,
       count(*) FILTER (WHERE number_of_reviews = 0) AS unreviewed,
       avg(reviews_per_month) AS avg_reviews_per_month,
       max(CASE WHEN last_review <> '' THEN last_review END) AS latest_review
FROM clean GROUP BY ALL
"""

_CLEAN_WITH_HOST = CLEAN_FOR_DOCUMENTS_SQL.replace(
    "SELECT line_no,",
    "SELECT line_no, CASE WHEN regexp_full_match(host_id, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN CAST(trunc(TRY_CAST(host_id AS DECIMAL(38,18))) AS BIGINT) END AS host_key,",
    1,
)

HOST_PORTFOLIO_SQL = f"""
WITH clean AS ({_CLEAN_WITH_HOST}),
r AS (SELECT *, row_number() OVER (PARTITION BY host_key ORDER BY line_no) AS rk FROM clean)
SELECT host_key AS host_id, count(*) AS listings, count(DISTINCT city) AS cities,
       count(DISTINCT room_type) AS room_types, count(price) AS priced, avg(price) AS avg_price,
       count(*) FILTER (WHERE availability_365 > 0) AS available, sum(number_of_reviews) AS reviews,
       max(CASE WHEN rk = 1 THEN calculated_host_listings_count END) AS stated_count
FROM r GROUP BY host_key
"""

HOST_NAME_CONFLICTS_SQL = f"""
WITH r AS (SELECT host_id, line_no, {_text('host_name')} AS name,
                  row_number() OVER (PARTITION BY host_id ORDER BY line_no) AS rk FROM listing_rows)
SELECT host_id, count(DISTINCT coalesce('v' || name, 'missing')) AS names,
       max(CASE WHEN rk = 1 THEN name END) AS kept_name, count(*) AS lines
FROM r GROUP BY host_id HAVING count(DISTINCT coalesce('v' || name, 'missing')) >= 2
"""

SNAPSHOT_VS_LOADED_HOSTS_SQL = f"""
WITH f AS (SELECT host_key, name, cnt FROM (
        SELECT host_key, {_text('host_name')} AS name,
               CASE WHEN regexp_full_match(calculated_host_listings_count,
                      '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN CAST(trunc(TRY_CAST(calculated_host_listings_count AS DECIMAL(38,18))) AS BIGINT) END AS cnt,
               row_number() OVER (PARTITION BY host_key ORDER BY line_no) AS rk
        FROM (SELECT *, CAST(trunc(TRY_CAST(host_id AS DECIMAL(38,18))) AS BIGINT) AS host_key FROM listing_rows))
      WHERE rk = 1)
SELECT f.host_key AS host_id,
       CASE WHEN h.host_id IS NULL THEN 'new'
            WHEN h.host_name IS DISTINCT FROM f.name THEN 'renamed' ELSE 'same' END AS status,
       h.host_name AS stored_name, f.name AS snapshot_name,
       h.calculated_host_listings_count AS stored_count, f.cnt AS snapshot_count
FROM f LEFT JOIN star_host h ON h.host_id = f.host_key
"""

_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _cast_fail_sql(c: str, required: bool, is_double: bool) -> str:
    missing = f"({c} IS NULL OR {c} IN ({_TOKENS}))"
    if is_double:
        bad = f"(NOT {missing} AND NOT regexp_full_match({c}, {_NUM}))"
    else:
        bad = (
            f"(NOT {missing} AND (NOT regexp_full_match({c}, {_NUM}) OR "
            f"TRY_CAST(trunc(TRY_CAST({c} AS DECIMAL(38,18))) AS BIGINT) IS NULL))"
        )
    return f"({bad} OR {missing})" if required else bad


def _cast_report_sql(table: str, src_file: str, landed_at: str) -> str:
    parts = []
    for c, req in CAST_CHECKS:
        test = _cast_fail_sql(c, req, c in ("latitude", "longitude"))
        parts.append(
            f"SELECT '{table}' AS source, {src_file} AS src_file, line_no, {landed_at} AS landed_at, id, "
            f"'{c}' AS column_name, {c} AS value FROM {table} WHERE {test}"
        )
    return "\nUNION ALL\n".join(parts)


CAST_FAILURES_SQL = (
    _cast_report_sql("listing_rows", "CAST(NULL AS VARCHAR)", "CAST(NULL AS TIMESTAMPTZ)")
    + "\nUNION ALL\n"
    + _cast_report_sql("listing_updates", "src_file", "landed_at")
)
