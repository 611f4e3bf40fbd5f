"""The update feed: later extracts landing over time (``listing_updates``).

Rows are re-observations, new listings and redeliveries, stored in landing
order. A row is *valid* when its 18 text fields clean by the document
loader's rules without a strict-cast failure; invalid rows are kept out of
every state question but counted by the feed-coverage questions.

For one listing, observations are ordered by ``scraped_at`` (event time),
then ``landed_at``, ``src_file``, ``line_no``; the last one wins. Exact
duplicate rows and re-landed lines therefore cannot change a winner, and
two rows scraped at the same instant are decided by landing time, not by
arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.functions import parse as P
from roomtally.operators.clean import (
    CLEAN_FOR_DOCUMENTS_SQL,
    clean_for_documents,
    document_failures,
    document_values,
    first_failure,
    row_is_valid,
)
from roomtally.operators.keys import last_per_key
from roomtally.operators.stats import price_levels
from roomtally.schemas import LISTING_FIELDS
from roomtally.sources import tables

DELIVERY = ["src_file", "line_no", "scraped_at", "landed_at"]
DAY_MICROS = 86_400_000_000


def observation_order() -> list[Column]:
    return [F.col("scraped_at"), F.col("landed_at"), F.col("src_file"), F.col("line_no")]


def with_validity(updates: DataFrame) -> DataFrame:
    """Update rows with ``_failed_column`` (NULL when the row is valid)."""
    return updates.withColumn("_failed_column", first_failure(document_failures()))


def valid_clean(updates: DataFrame) -> DataFrame:
    """Valid update rows, typed by the document loader's rules, with delivery columns."""
    return updates.where(row_is_valid(document_failures())).select(*DELIVERY, *document_values())


def latest_state(updates: DataFrame) -> DataFrame:
    """The last valid observation of every listing."""
    picked = last_per_key(valid_clean(updates), ["id"], observation_order())
    return picked.select(
        "id",
        "scraped_at",
        "landed_at",
        "name",
        "host_name",
        "neighbourhood",
        "latitude",
        "longitude",
        "room_type",
        "price",
        "minimum_nights",
        "number_of_reviews",
        "last_review",
        "reviews_per_month",
        "calculated_host_listings_count",
        "availability_365",
        "number_of_reviews_ltm",
        "city",
    )


def kept_observations(updates: DataFrame) -> DataFrame:
    """One valid observation per (listing, scrape instant): the last landed."""
    return last_per_key(
        valid_clean(updates), ["id", "scraped_at"], [F.col("landed_at"), F.col("src_file"), F.col("line_no")]
    )


def _bucketed(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept observations with their scrape-day bucket, and one row per (listing, bucket).

    Windows over a listing's observations run per (listing, day), so a
    listing observed very often is spread over as many tasks as it has
    days. The per-bucket table (first and last observation of each day)
    is small and carries what crosses day boundaries.
    """
    rows = kept.withColumn("_day", P.utc_day("scraped_at"))
    buckets = rows.groupBy("id", "_day").agg(
        F.min("scraped_at").alias("_first_at"),
        F.max_by("price", "scraped_at").alias("_last_price"),
    )
    across = Window.partitionBy("id").orderBy("_day")
    buckets = buckets.select(
        "id",
        "_day",
        F.lead("_first_at").over(across).alias("_next_first_at"),
        F.lag("_last_price").over(across).alias("_prev_last_price"),
        (F.row_number().over(across) > 1).alias("_has_prev_bucket"),
    )
    return rows, buckets


def history(updates: DataFrame) -> DataFrame:
    """Validity intervals per listing: each observation holds until the next."""
    rows, buckets = _bucketed(kept_observations(updates))
    within = Window.partitionBy("id", "_day").orderBy("scraped_at")
    nxt = F.coalesce(F.lead("scraped_at").over(within), F.col("_next_first_at"))
    return (
        rows.join(buckets, ["id", "_day"])
        .withColumn("_next", nxt)
        .select(
            "id",
            F.col("scraped_at").alias("valid_from"),
            F.col("_next").alias("valid_to"),
            F.col("_next").isNull().alias("is_current"),
            "price",
            "availability_365",
            "minimum_nights",
            "number_of_reviews",
        )
    )


def price_changes(updates: DataFrame) -> DataFrame:
    """Every change of a listing's price between successive observations."""
    rows, buckets = _bucketed(kept_observations(updates))
    within = Window.partitionBy("id", "_day").orderBy("scraped_at")
    first_in_day = F.row_number().over(within) == 1
    old = F.when(first_in_day, F.col("_prev_last_price")).otherwise(F.lag("price").over(within))
    has_prev = ~first_in_day | F.col("_has_prev_bucket")
    return (
        rows.join(buckets, ["id", "_day"])
        .select("id", "scraped_at", "price", old.alias("old_price"), has_prev.alias("_has_prev"))
        .where(F.col("_has_prev") & ~F.col("price").eqNullSafe(F.col("old_price")))
        .select("id", F.col("scraped_at").alias("changed_at"), "old_price", F.col("price").alias("new_price"))
    )


def delay_micros() -> Column:
    return F.unix_micros("landed_at") - F.unix_micros("scraped_at")


def late_rows(updates: DataFrame, max_delay_seconds: int = 86_400) -> DataFrame:
    """Rows landing more than ``max_delay_seconds`` after they were scraped."""
    d = delay_micros()
    return updates.where(d > F.lit(max_delay_seconds * 1_000_000)).select(
        "src_file",
        "line_no",
        "landed_at",
        "scraped_at",
        "id",
        F.floor(d / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def redelivered(updates: DataFrame) -> DataFrame:
    """Extract lines delivered more than once, and whether the copies agree."""
    content = F.struct(*[F.col(c) for c in LISTING_FIELDS], F.col("scraped_at"))
    return (
        updates.groupBy("src_file", "line_no")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("landed_at").alias("landings"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "src_file",
            "line_no",
            "deliveries",
            "landings",
            "first_landed",
            "last_landed",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content"),
        )
    )


def daily_observations(updates: DataFrame) -> DataFrame:
    """Per city text and UTC scrape day: rows, distinct listings, late rows."""
    late = F.when(delay_micros() > F.lit(DAY_MICROS), 1)
    return updates.groupBy("city", P.utc_day("scraped_at").alias("day")).agg(
        F.count(F.lit(1)).alias("update_rows"),
        F.count_distinct("id").alias("listings"),
        F.count(late).alias("late_rows"),
    )


def approx_daily_listings(updates: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC scrape day: HyperLogLog++ estimate of distinct listings, exact rows."""
    return updates.groupBy(P.utc_day("scraped_at").alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("listings_estimate"),
        F.count(F.lit(1)).alias("update_rows"),
    )


def daily_prices(updates: DataFrame) -> DataFrame:
    """Per city and UTC scrape day: asked prices of each listing's last valid observation that day.

    All columns come from counts per (city, day, price), so a busy day costs
    its distinct prices, not its rows.
    """
    kept = last_per_key(
        valid_clean(updates).withColumn("day", P.utc_day("scraped_at")), ["id", "day"], observation_order()
    )
    counts = kept.groupBy("city", "day", "price").agg(F.count("*").alias("listings"))
    return price_levels(counts, ["city", "day"])


def snapshot_state(rows: DataFrame, job: str) -> DataFrame:
    """The snapshot typed by the document rules; a repeated id keeps its last line."""
    return last_per_key(clean_for_documents(rows, job=job), ["id"], [F.col("line_no")])


def diff(snapshot: DataFrame, current: DataFrame) -> DataFrame:
    """Change data between the snapshot and the latest update state."""
    compared = ["price", "availability_365", "minimum_nights", "number_of_reviews", "room_type"]
    old = snapshot.select("id", *[F.col(c).alias(f"old_{c}") for c in compared], F.lit(True).alias("_old"))
    new = current.select("id", *[F.col(c).alias(f"new_{c}") for c in compared], F.lit(True).alias("_new"))
    joined = old.join(new, "id", "full_outer")
    same = None
    for c in compared:
        term = F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        same = term if same is None else same & term
    status = (
        F.when(F.col("_old").isNull(), "new")
        .when(F.col("_new").isNull(), "not_observed")
        .when(same, "unchanged")
        .otherwise("changed")
    )
    return joined.select("id", status.alias("status"), "old_price", "new_price")


# ------------------------------------------------------------------ jobs


def missing_lines(updates: DataFrame) -> DataFrame:
    """Runs of lines that never arrived between the first and last delivered line of each extract file.

    Lines are made distinct first, so repeated deliveries cost nothing later.
    """
    order = Window.partitionBy("src_file").orderBy("line_no")
    lines = updates.select("src_file", "line_no").distinct().withColumn("_next", F.lead("line_no").over(order))
    return lines.where(F.col("_next") > F.col("line_no") + 1).select(
        "src_file",
        (F.col("line_no") + 1).alias("first_missing"),
        (F.col("_next") - 1).alias("last_missing"),
        (F.col("_next") - F.col("line_no") - 1).alias("missing_lines"),
    )


def _updates(spark: SparkSession, root: str) -> DataFrame:
    return tables.listing_updates(spark, root)


def missing_extract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each extract file that never arrived, to be requested again."""
    return missing_lines(_updates(spark, root))


def latest_listing_state(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid observation per listing."""
    return latest_state(_updates(spark, root))


def listing_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity intervals per listing."""
    return history(_updates(spark, root))


def listing_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Price changes across successive observations."""
    return price_changes(_updates(spark, root))


def late_arrivals(spark: SparkSession, root: str, max_delay_seconds: int = 86_400) -> DataFrame:
    """Update rows that landed more than a day after scraping."""
    return late_rows(_updates(spark, root), max_delay_seconds)


def redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Extract lines delivered more than once."""
    return redelivered(_updates(spark, root))


def daily_city_observations(spark: SparkSession, root: str) -> DataFrame:
    """Feed coverage per city and scrape day."""
    return daily_observations(_updates(spark, root))


def approx_daily_active_listings(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listings per scrape day."""
    return approx_daily_listings(_updates(spark, root))


def city_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Asked prices per city and scrape day in the update feed."""
    return daily_prices(_updates(spark, root))


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """New, changed, unchanged and not re-observed listings."""
    snap = snapshot_state(tables.listing_rows(spark, root), job="snapshot_diff")
    return diff(snap, latest_state(_updates(spark, root)))


# ------------------------------------------------------- reference SQL

_DOC_COLUMNS_SQL = CLEAN_FOR_DOCUMENTS_SQL.split("SELECT line_no,", 1)[1].rsplit("FROM listing_rows", 1)[0]
_NUM = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_TOKENS = ", ".join("'" + t + "'" for t in P.MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN ({_TOKENS}))"


def _long_bad(c: str, required: bool) -> str:
    bad = (
        f"(NOT {_missing(c)} AND (NOT regexp_full_match({c}, {_NUM}) OR "
        f"TRY_CAST(trunc(TRY_CAST({c} AS DECIMAL(38,18))) AS BIGINT) IS NULL))"
    )
    return f"({bad} OR {_missing(c)})" if required else bad


def _double_bad(c: str) -> str:
    return f"(NOT {_missing(c)} AND NOT regexp_full_match({c}, {_NUM}))"


VALID_UPDATE_CONDITION_SQL = "NOT (" + " OR ".join(
    [
        _long_bad("id", True),
        _long_bad("minimum_nights", True),
        _long_bad("number_of_reviews", True),
        _long_bad("calculated_host_listings_count", True),
        _long_bad("availability_365", True),
        _long_bad("number_of_reviews_ltm", False),
        _double_bad("latitude"),
        _double_bad("longitude"),
    ]
) + ")"

VALID_UPDATES_SQL = f"""
SELECT src_file, line_no, scraped_at, landed_at, {_DOC_COLUMNS_SQL}
FROM listing_updates WHERE {VALID_UPDATE_CONDITION_SQL}
"""

LATEST_STATE_SQL = f"""
SELECT id, scraped_at, landed_at, name, host_name, neighbourhood, latitude, longitude, room_type, price,
       minimum_nights, number_of_reviews, last_review, reviews_per_month, calculated_host_listings_count,
       availability_365, number_of_reviews_ltm, city
FROM (SELECT *, row_number() OVER (PARTITION BY id
        ORDER BY scraped_at DESC, landed_at DESC, src_file DESC, line_no DESC) AS rk
      FROM ({VALID_UPDATES_SQL}))
WHERE rk = 1
"""

_KEPT_SQL = f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, scraped_at
                 ORDER BY landed_at DESC, src_file DESC, line_no DESC) AS rk
               FROM ({VALID_UPDATES_SQL}))
WHERE rk = 1
"""

HISTORY_SQL = f"""
SELECT id, scraped_at AS valid_from, lead(scraped_at) OVER (PARTITION BY id ORDER BY scraped_at) AS valid_to,
       lead(scraped_at) OVER (PARTITION BY id ORDER BY scraped_at) IS NULL AS is_current,
       price, availability_365, minimum_nights, number_of_reviews
FROM ({_KEPT_SQL})
"""

PRICE_CHANGES_SQL = f"""
SELECT id, scraped_at AS changed_at, old_price, price AS new_price FROM (
  SELECT id, scraped_at, price, lag(price) OVER w AS old_price, row_number() OVER w AS seq
  FROM ({_KEPT_SQL}) WINDOW w AS (PARTITION BY id ORDER BY scraped_at))
WHERE seq > 1 AND price IS DISTINCT FROM old_price
"""

LATE_ARRIVALS_SQL = """
SELECT src_file, line_no, landed_at, scraped_at, id,
       (epoch_us(landed_at) - epoch_us(scraped_at)) // 1000000 AS delay_seconds
FROM listing_updates WHERE epoch_us(landed_at) - epoch_us(scraped_at) > 86400000000
"""

_CONTENT = ", ".join(
    f"{c}" for c in ("id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "latitude",
                     "longitude", "room_type", "price", "minimum_nights", "number_of_reviews", "last_review",
                     "reviews_per_month", "calculated_host_listings_count", "availability_365",
                     "number_of_reviews_ltm", "city", "scraped_at")
)

REDELIVERED_SQL = f"""
SELECT src_file, line_no, count(*) AS deliveries, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT ({_CONTENT})) = 1 AS same_content
FROM listing_updates GROUP BY src_file, line_no HAVING count(*) >= 2
"""

DAILY_OBSERVATIONS_SQL = """
SELECT city, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS update_rows,
       count(DISTINCT id) AS listings,
       count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(scraped_at) > 86400000000) AS late_rows
FROM listing_updates GROUP BY ALL
"""

SNAPSHOT_DIFF_SQL = f"""
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS rk
                 FROM ({CLEAN_FOR_DOCUMENTS_SQL})) WHERE rk = 1),
cur AS ({LATEST_STATE_SQL})
SELECT coalesce(s.id, c.id) AS id,
       CASE WHEN s.id IS NULL THEN 'new' WHEN c.id IS NULL THEN 'not_observed'
            WHEN s.price IS NOT DISTINCT FROM c.price AND s.availability_365 IS NOT DISTINCT FROM c.availability_365
             AND s.minimum_nights IS NOT DISTINCT FROM c.minimum_nights
             AND s.number_of_reviews IS NOT DISTINCT FROM c.number_of_reviews
             AND s.room_type IS NOT DISTINCT FROM c.room_type THEN 'unchanged'
            ELSE 'changed' END AS status,
       s.price AS old_price, c.price AS new_price
FROM snap s FULL OUTER JOIN cur c ON s.id = c.id
"""

CITY_DAILY_PRICES_SQL = f"""
WITH v AS (SELECT *, CAST(scraped_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({VALID_UPDATES_SQL})),
k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, day
        ORDER BY scraped_at DESC, landed_at DESC, src_file DESC, line_no DESC) AS rk FROM v) WHERE rk = 1),
c AS (SELECT city, day, price, count(*) AS n FROM k WHERE price IS NOT NULL GROUP BY ALL),
m AS (SELECT city, day, min(price) AS median_price FROM (
        SELECT *, sum(n) OVER (PARTITION BY city, day ORDER BY price
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               sum(n) OVER (PARTITION BY city, day) AS total FROM c)
      WHERE cum * 2 >= total GROUP BY ALL),
s AS (SELECT city, day, count(*) AS listings, count(price) AS priced, avg(price) AS avg_price,
             min(price) AS min_price, max(price) AS max_price FROM k GROUP BY ALL)
SELECT s.*, m.median_price FROM s LEFT JOIN m ON s.city IS NOT DISTINCT FROM m.city AND s.day = m.day
"""

MISSING_LINES_SQL = """
SELECT src_file, line_no + 1 AS first_missing, following - 1 AS last_missing, following - line_no - 1 AS missing_lines
FROM (SELECT src_file, line_no, lead(line_no) OVER (PARTITION BY src_file ORDER BY line_no) AS following
      FROM (SELECT DISTINCT src_file, line_no FROM listing_updates))
WHERE following > line_no + 1
"""
