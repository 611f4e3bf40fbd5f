"""The market over time, from the snapshot and the update feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.functions import parse as P
from roomtally.operators.clean import CLEAN_FOR_DOCUMENTS_SQL
from roomtally.operators.keys import last_per_key
from roomtally.operators.stats import price_levels
from roomtally.plans.updates import VALID_UPDATES_SQL, observation_order, snapshot_state, valid_clean
from roomtally.sources import tables


def monthly_market(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Per month and city, the listings known at the month's end, with each one's last state.

    ``snapshot`` holds a typed state per listing that precedes all ``updates``. A
    state counts from its month until the listing's next one. Those comings and
    goings are summed per city and price, so carrying states forward over quiet
    months costs the distinct prices, not the listings.
    """
    state = ["city", "price", (F.col("availability_365") > 0).cast("long").alias("available")]
    monthly = valid_clean(updates).withColumn("month", F.trunc(P.utc_day("scraped_at"), "month"))
    months = monthly.select(F.collect_set("month")).scalar()
    monthly = last_per_key(monthly, ["id", "month"], observation_order()).select("id", "month", *state)
    states = snapshot.select("id", F.lit("0001-01-01").cast("date").alias("month"), *state).unionByName(monthly)
    until = F.lead("month").over(Window.partitionBy("id").orderBy("month"))
    changes = F.array(F.struct("month", F.lit(1).alias("by")), F.struct(until.alias("month"), F.lit(-1).alias("by")))
    moves = states.select("city", "price", "available", changes.alias("changes"))
    moves = moves.select("city", "price", "available", F.inline("changes")).where("month IS NOT NULL")
    moves = moves.groupBy("city", "price", "month").agg(
        F.sum("by").alias("listings"), F.sum(F.col("by") * F.col("available")).alias("available")
    )
    over = Window.partitionBy("city", "price").orderBy("month")
    levels = moves.select(
        "city",
        "price",
        F.sum("listings").over(over).alias("listings"),
        F.sum("available").over(over).alias("available"),
        F.col("month").alias("_from"),
        F.lead("month").over(over).alias("_until"),
    ).where("listings > 0")
    levels = levels.withColumn("month", F.explode(months)).where("month >= _from AND (_until IS NULL OR month < _until)")
    return price_levels(levels, ["month", "city"], F.sum("available").alias("available")).select(
        "month", "city", "listings", "available", "priced", "avg_price", "median_price"
    )


def monthly_city_market(spark: SparkSession, root: str) -> DataFrame:
    """Supply, availability and asked prices per city at the end of each month of the update feed."""
    snapshot = snapshot_state(tables.listing_rows(spark, root), job="monthly_city_market")
    return monthly_market(snapshot, tables.listing_updates(spark, root))


MONTHLY_MARKET_SQL = f"""
WITH u AS (SELECT *, CAST(date_trunc('month', scraped_at AT TIME ZONE 'UTC') AS DATE) AS seen FROM ({VALID_UPDATES_SQL})),
s AS (SELECT id, city, price, availability_365, seen, scraped_at, landed_at, src_file, line_no FROM u
      UNION ALL
      SELECT id, city, price, availability_365, NULL, NULL, NULL, NULL, line_no FROM ({CLEAN_FOR_DOCUMENTS_SQL})),
m AS (SELECT DISTINCT seen AS month FROM u),
k AS (SELECT *, row_number() OVER (PARTITION BY month, id ORDER BY scraped_at DESC NULLS LAST, landed_at DESC,
                                   src_file DESC, line_no DESC) AS rk
      FROM m JOIN s ON s.seen IS NULL OR s.seen <= m.month)
SELECT month, city, count(*) AS listings, count(*) FILTER (WHERE availability_365 > 0) AS available,
       count(price) AS priced, avg(price) AS avg_price,
       list_sort(list(price) FILTER (WHERE price IS NOT NULL))[(count(price) + 1) // 2] AS median_price
FROM k WHERE rk = 1 GROUP BY month, city
"""
