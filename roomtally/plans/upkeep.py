"""Upkeep of a stored star schema: merging duplicate dimension rows, refreshing hosts.

Each job stages its tables first and publishes them with one commit, so readers
keep the old copies until all new ones are complete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.operators.clean import clean_for_star, row_is_valid, star_failures, star_values
from roomtally.plans.loads import STAR_SCHEMAS, star_store
from roomtally.plans.updates import DELIVERY
from roomtally.schemas import LOCATION_KEY, REVIEW_KEY
from roomtally.session import job_folder
from roomtally.sources import tables
from roomtally.sources.store import Store


def moved_keys(dimension: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Keys of rows that repeat an earlier row's values, each with the smallest key, ``kept``, of that tuple."""
    repeated = dimension.groupBy(*[F.col(c).alias(f"_{c}") for c in columns]).agg(
        F.min(key).alias("kept"), F.count("*").alias("_copies")
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    rows = dimension.join(repeated.where("_copies > 1"), same).where(F.col(key) != F.col("kept"))
    return rows.groupBy(key).agg(F.min("kept").alias("kept"))


def merge_duplicates(store: Store, run_id: str) -> DataFrame:
    """Keep one row per distinct location and review-statistics tuple and repoint the facts; returns the facts.

    NULL equals NULL and NaN equals NaN. References without a dimension row stay as they are.
    """
    if store.committed(run_id) is None:
        fact, merged = store.read("accommodation", STAR_SCHEMAS["accommodation"]), {}
        for table, key, columns in (("location", "location_id", LOCATION_KEY), ("reviews", "review_id", REVIEW_KEY)):
            rows = store.read(table, STAR_SCHEMAS[table])
            merged[table] = rows.groupBy(*columns).agg(F.min(key).alias(key)).select(key, *columns)
            fact = fact.join(moved_keys(rows, key, columns), key, "left")
            fact = fact.withColumn(key, F.coalesce("kept", key)).drop("kept")
        merged["accommodation"] = fact.select(*STAR_SCHEMAS["accommodation"].names)
        paths = store.stage_many(store.new_attempt(), merged)
        store.commit(run_id, replaces={table: [path] for table, path in paths.items()})
    return store.read("accommodation", STAR_SCHEMAS["accommodation"])


def refreshed_hosts(host: DataFrame, fact: DataFrame, lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Every host with its latest name, its number of listings and whether these differ from ``host``.

    ``lines`` and ``updates`` are typed by the relational loader's rules. Stored
    facts are the oldest observations of a listing, then come snapshot lines, then
    updates. A listing counts for the host of its last observation only.
    """
    order = ["source", "scraped_at", "landed_at", "src_file", "line_no"]
    shared = ["accommodation_id", "host_id"]
    seen = (
        fact.select(*shared, F.lit(0).alias("source"))
        .unionByName(lines.select(*shared, "host_name", "line_no", F.lit(1).alias("source")), allowMissingColumns=True)
        .unionByName(updates.select(*shared, "host_name", *DELIVERY, F.lit(2).alias("source")), allowMissingColumns=True)
    )
    # One row per listing and host serves both questions below, so the extracts are read once.
    pairs = seen.where("host_id IS NOT NULL").groupBy(*shared).agg(
        F.max(F.struct(*order)).alias("last"),
        F.max(F.when(F.col("host_name").isNotNull(), F.struct(*order, "host_name"))).alias("named"),
    )
    pairs = pairs.checkpoint()
    owners = pairs.groupBy("accommodation_id").agg(F.max_by("host_id", "last").alias("host_id"))
    counts = owners.groupBy("host_id").agg(F.count("*").alias("listings"))
    names = pairs.groupBy("host_id").agg(F.max("named")["host_name"].alias("latest"))
    stored = host.select("host_id", F.struct("host_name", "calculated_host_listings_count").alias("stored"))
    name, count = F.coalesce("latest", "stored.host_name"), F.coalesce("listings", F.lit(0))
    same = name.eqNullSafe(F.col("stored.host_name")) & count.eqNullSafe(F.col("stored.calculated_host_listings_count"))
    return stored.join(names, "host_id", "full").join(counts, "host_id", "left").select(
        "host_id",
        name.alias("host_name"),
        count.alias("calculated_host_listings_count"),
        F.when(F.col("stored").isNull(), "new").when(same, "unchanged").otherwise("changed").alias("status"),
    )


# ------------------------------------------------------------------ jobs


def merge_star_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after merging duplicate location and review-statistics rows of the stored star."""
    store = star_store(spark, root, job_folder(spark, "merge_star_duplicates"))
    return merge_duplicates(store, run_id="merge duplicates")


def refresh_hosts(spark: SparkSession, root: str) -> DataFrame:
    """The host dimension brought up to date from the stored facts and all extracts, and published."""
    store = star_store(spark, root, job_folder(spark, "refresh_hosts"))
    lines = clean_for_star(tables.listing_rows(spark, root), job="refresh_hosts")
    updates = tables.listing_updates(spark, root).where(row_is_valid(star_failures())).select(*DELIVERY, *star_values())
    current = [store.read(table, STAR_SCHEMAS[table]) for table in ("host", "accommodation")]
    path = store.stage(store.new_attempt(), "host", refreshed_hosts(*current, lines, updates))
    store.commit("refresh hosts", replaces={"host": [path]})
    return spark.read.parquet(path)


# ------------------------------------------------------- reference SQL

MERGED_FACTS_SQL = """
WITH l AS (SELECT location_id, min(kept) AS kept FROM (
       SELECT location_id, min(location_id) OVER (PARTITION BY neighbourhood, latitude, longitude, city) AS kept
       FROM star_location) GROUP BY 1),
r AS (SELECT review_id, min(kept) AS kept FROM (
       SELECT review_id, min(review_id) OVER (
         PARTITION BY number_of_reviews, number_of_reviews_ltm, reviews_per_month) AS kept
       FROM star_reviews) GROUP BY 1)
SELECT a.* REPLACE (coalesce(l.kept, a.location_id) AS location_id, coalesce(r.kept, a.review_id) AS review_id)
FROM star_accommodation a LEFT JOIN l ON a.location_id = l.location_id LEFT JOIN r ON a.review_id = r.review_id
"""
