"""Checks of the two stored models against each other.

The document collection and the star schema are loaded from the same
extract but follow different rules (documents keep double loads and
listings without coordinates; the star rejects those). These jobs line the
two up key by key with full outer joins on pre-aggregated sides, so only
one row per key and side is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.plans import documents, star
from roomtally.sources import tables


def listings(docs: DataFrame, fact: DataFrame) -> DataFrame:
    """Per listing id: document copies, fact presence and where it is found."""
    doc_ids = docs.groupBy("id").agg(F.count(F.lit(1)).alias("doc_copies"))
    fact_ids = (
        fact.select(F.col("accommodation_id").try_cast("decimal(38,0)").try_cast("long").alias("id"))
        .groupBy("id")
        .agg(F.lit(True).alias("in_fact"))
    )
    joined = doc_ids.join(fact_ids, "id", "full_outer")
    in_fact = F.coalesce("in_fact", F.lit(False))
    copies = F.coalesce("doc_copies", F.lit(0)).cast("long")
    status = F.when((copies > 0) & in_fact, "both").when(copies > 0, "documents_only").otherwise("fact_only")
    return joined.select("id", copies.alias("doc_copies"), in_fact.alias("in_fact"), status.alias("status"))


def room_types(docs: DataFrame, fact: DataFrame) -> DataFrame:
    """Listings per room type on both sides, and their difference."""
    d = docs.groupBy(F.col("room_type").alias("_d_room")).agg(F.count(F.lit(1)).alias("doc_listings"))
    s = fact.groupBy(F.col("room_type").alias("_s_room")).agg(F.count(F.lit(1)).alias("star_listings"))
    joined = d.join(s, F.col("_d_room").eqNullSafe(F.col("_s_room")), "full_outer")
    dl = F.coalesce("doc_listings", F.lit(0)).cast("long")
    sl = F.coalesce("star_listings", F.lit(0)).cast("long")
    return joined.select(
        F.coalesce("_d_room", "_s_room").alias("room_type"),
        dl.alias("doc_listings"),
        sl.alias("star_listings"),
        (dl - sl).alias("difference"),
    )


def popular_neighbourhoods(
    docs: DataFrame, fact: DataFrame, location: DataFrame, min_price: float = 300.0
) -> DataFrame:
    """The popular-neighbourhoods answer of both models, group by group."""
    d = documents.popular_neighbourhoods(docs, min_price).select(
        F.col("neighbourhood").alias("_d_n"),
        F.col("minimum_nights").alias("_d_m"),
        F.col("total_listings").alias("doc_listings"),
        F.col("avg_price").alias("doc_avg_price"),
    )
    s = star.popular_neighbourhoods(fact, location, min_price).select(
        F.col("neighbourhood").alias("_s_n"),
        F.col("minimum_nights").alias("_s_m"),
        F.col("total_listings").alias("star_listings"),
        F.col("avg_price").alias("star_avg_price"),
    )
    on = F.col("_d_n").eqNullSafe(F.col("_s_n")) & F.col("_d_m").eqNullSafe(F.col("_s_m"))
    joined = d.join(s, on, "full_outer")
    dl = F.coalesce("doc_listings", F.lit(0)).cast("long")
    sl = F.coalesce("star_listings", F.lit(0)).cast("long")
    a, b = F.col("doc_avg_price"), F.col("star_avg_price")
    close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    agrees = (dl == sl) & F.coalesce(close | (a.isNull() & b.isNull()), F.lit(False))
    return joined.select(
        F.coalesce("_d_n", "_s_n").alias("neighbourhood"),
        F.coalesce("_d_m", "_s_m").alias("minimum_nights"),
        dl.alias("doc_listings"),
        sl.alias("star_listings"),
        "doc_avg_price",
        "star_avg_price",
        agrees.alias("agrees"),
    )


def available(docs: DataFrame, fact: DataFrame) -> DataFrame:
    """The available-listings answer of both models, listing by listing.

    A listing missing its price is NULL or NaN in the documents and 0 in the
    fact table; ``price_agrees`` counts that pair as agreeing, so only real
    price differences show as false.
    """
    d = (
        docs.where(F.col("availability_365") > 0)
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("doc_copies"), F.min_by("price", "_id").alias("doc_price"))
    )
    s = fact.where(F.col("availability_365") > 0).select(
        F.col("accommodation_id").try_cast("decimal(38,0)").try_cast("long").alias("id"),
        F.col("price").alias("star_price"),
        F.lit(True).alias("_in_star"),
    )
    joined = d.join(s, "id", "full_outer")
    copies = F.coalesce("doc_copies", F.lit(0)).cast("long")
    in_star = F.coalesce("_in_star", F.lit(False))
    doc_missing = F.col("doc_price").isNull() | F.isnan("doc_price")
    agrees = F.when(
        (copies > 0) & in_star,
        (doc_missing & (F.col("star_price") == 0)) | (~doc_missing & (F.col("doc_price") == F.col("star_price"))),
    )
    status = F.when((copies > 0) & in_star, "both").when(copies > 0, "documents_only").otherwise("star_only")
    return joined.select(
        "id",
        copies.alias("doc_copies"),
        in_star.alias("in_star"),
        "doc_price",
        "star_price",
        agrees.alias("price_agrees"),
        status.alias("status"),
    )


# ------------------------------------------------------------------ jobs


def reconcile_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings found in the documents, the fact table, or both."""
    return listings(tables.listing_docs(spark, root), tables.read_table(spark, root, "star_accommodation"))


def reconcile_room_types(spark: SparkSession, root: str) -> DataFrame:
    """Room-type counts of documents against fact rows."""
    return room_types(tables.listing_docs(spark, root), tables.read_table(spark, root, "star_accommodation"))


def reconcile_available(spark: SparkSession, root: str) -> DataFrame:
    """Available listings of the two models side by side, with their prices."""
    return available(tables.listing_docs(spark, root), tables.read_table(spark, root, "star_accommodation"))


def reconcile_popular_neighbourhoods(spark: SparkSession, root: str, min_price: float = 300.0) -> DataFrame:
    """Popular neighbourhoods of the two models side by side."""
    return popular_neighbourhoods(
        tables.listing_docs(spark, root),
        tables.read_table(spark, root, "star_accommodation"),
        tables.read_table(spark, root, "star_location"),
        min_price,
    )


# ------------------------------------------------------- reference SQL

RECONCILE_LISTINGS_SQL = """
WITH d AS (SELECT id, count(*) AS n FROM listing_docs GROUP BY id),
f AS (SELECT DISTINCT TRY_CAST(accommodation_id AS BIGINT) AS id FROM star_accommodation)
SELECT coalesce(d.id, f.id) AS id, coalesce(d.n, 0) AS doc_copies, f.id IS NOT NULL AS in_fact,
       CASE WHEN d.id IS NOT NULL AND f.id IS NOT NULL THEN 'both'
            WHEN d.id IS NOT NULL THEN 'documents_only' ELSE 'fact_only' END AS status
FROM d FULL OUTER JOIN f ON d.id = f.id
"""

RECONCILE_ROOM_TYPES_SQL = """
WITH d AS (SELECT room_type, count(*) AS n FROM listing_docs GROUP BY 1),
s AS (SELECT room_type, count(*) AS n FROM star_accommodation GROUP BY 1)
SELECT coalesce(d.room_type, s.room_type) AS room_type, coalesce(d.n, 0) AS doc_listings,
       coalesce(s.n, 0) AS star_listings, coalesce(d.n, 0) - coalesce(s.n, 0) AS difference
FROM d FULL OUTER JOIN s ON d.room_type IS NOT DISTINCT FROM s.room_type
"""

RECONCILE_POPULAR_NEIGHBOURHOODS_SQL = f"""
WITH d AS ({documents.POPULAR_NEIGHBOURHOODS_SQL}), s AS ({star.POPULAR_NEIGHBOURHOODS_SQL})
SELECT coalesce(d.neighbourhood, s.neighbourhood) AS neighbourhood,
       coalesce(d.minimum_nights, s.minimum_nights) AS minimum_nights,
       coalesce(d.total_listings, 0) AS doc_listings, coalesce(s.total_listings, 0) AS star_listings,
       d.avg_price AS doc_avg_price, s.avg_price AS star_avg_price,
       coalesce(d.total_listings, 0) = coalesce(s.total_listings, 0)
         AND coalesce(abs(d.avg_price - s.avg_price) <= 1e-9 * greatest(abs(d.avg_price), abs(s.avg_price)),
                      d.avg_price IS NULL AND s.avg_price IS NULL) AS agrees
FROM d FULL OUTER JOIN s ON d.neighbourhood IS NOT DISTINCT FROM s.neighbourhood
                        AND d.minimum_nights = s.minimum_nights
"""

RECONCILE_AVAILABLE_SQL = """
WITH d AS (SELECT id, doc_copies, price AS doc_price FROM (
             SELECT id, price, count(*) OVER (PARTITION BY id) AS doc_copies,
                    row_number() OVER (PARTITION BY id ORDER BY _id) AS rk
             FROM listing_docs WHERE availability_365 > 0) WHERE rk = 1),
s AS (SELECT TRY_CAST(accommodation_id AS BIGINT) AS id, price AS star_price
      FROM star_accommodation WHERE availability_365 > 0)
SELECT coalesce(d.id, s.id) AS id, coalesce(d.doc_copies, 0) AS doc_copies, s.id IS NOT NULL AS in_star,
       d.doc_price, s.star_price,
       CASE WHEN d.id IS NOT NULL AND s.id IS NOT NULL THEN
         CASE WHEN d.doc_price IS NULL OR isnan(d.doc_price) THEN s.star_price = 0
              ELSE d.doc_price = s.star_price END END AS price_agrees,
       CASE WHEN d.id IS NOT NULL AND s.id IS NOT NULL THEN 'both'
            WHEN d.id IS NOT NULL THEN 'documents_only' ELSE 'star_only' END AS status
FROM d FULL OUTER JOIN s ON d.id = s.id
"""
