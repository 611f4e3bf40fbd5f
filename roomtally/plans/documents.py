"""Questions answered on the nested document collection.

Each question has a DataFrame transform over the stored documents and a job
``name(spark, root)`` that reads the collection under ``root``. Text is
compared exactly (binary collation): case, trailing spaces and Unicode form
all split groups; ``'nan'`` left by older loads is an ordinary value. NaN
prices never pass a price filter (Spark orders NaN above every number, so
``price > x`` alone would keep them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.operators.clean import CLEAN_FOR_DOCUMENTS_SQL, clean_for_documents
from roomtally.operators.nest import nest
from roomtally.schemas import DOCUMENT_COLUMNS, STORED_DOCUMENT_COLUMNS
from roomtally.sources import tables


def priced_above(price: Column, min_price: float) -> Column:
    """Price present, not NaN, strictly above ``min_price``."""
    return price.isNotNull() & ~F.isnan(price) & (price > F.lit(float(min_price)))


def popular_neighbourhoods(docs: DataFrame, min_price: float = 300.0) -> DataFrame:
    """Documents above a price, counted per neighbourhood and minimum stay.

    The neighbourhood is read from the ``location`` struct, so the Parquet
    scan reads one nested field. The mean is always a double.
    """
    return (
        docs.where(priced_above(F.col("price"), min_price))
        .groupBy(F.col("location.neighbourhood").alias("neighbourhood"), F.col("minimum_nights"))
        .agg(F.count(F.lit(1)).alias("total_listings"), F.avg("price").alias("avg_price"))
        .orderBy(F.desc("total_listings"), F.asc("neighbourhood"), F.asc("minimum_nights"))
    )


def room_type_counts(df: DataFrame) -> DataFrame:
    """Listings per room type, most common first ("bookings" are listings)."""
    return (
        df.groupBy("room_type")
        .agg(F.count(F.lit(1)).alias("total_bookings"))
        .orderBy(F.desc("total_bookings"), F.asc("room_type"))
    )


def _reviews_extreme(docs: DataFrame, most: bool) -> DataFrame:
    reviews = F.col("review.number_of_reviews")
    first = reviews.desc_nulls_last() if most else reviews.asc_nulls_last()
    # Top-1 with tie-breakers; planned as TakeOrderedAndProject (no full sort).
    return docs.orderBy(first, F.col("id").asc_nulls_last(), F.col("_id").asc_nulls_last()).limit(1).select(
        *DOCUMENT_COLUMNS
    )


def most_reviewed(docs: DataFrame) -> DataFrame:
    """The one document with the most reviews; ties to the smallest id, then _id."""
    return _reviews_extreme(docs, most=True)


def least_reviewed(docs: DataFrame) -> DataFrame:
    """The one document with the fewest reviews; ties to the smallest id, then _id."""
    return _reviews_extreme(docs, most=False)


def available(docs: DataFrame) -> DataFrame:
    """Documents with availability, most available first: name, price, availability."""
    return (
        docs.where(F.col("availability_365") > 0)
        .orderBy(F.desc("availability_365"), F.asc("id"))
        .select("name", "price", "availability_365")
    )


def active_hosts_by_name(docs: DataFrame) -> DataFrame:
    """Documents counted per host name; hosts sharing a name merge."""
    return (
        docs.groupBy(F.col("host.host_name").alias("host_name"))
        .agg(F.count(F.lit(1)).alias("calculated_host_listings_count"))
        .orderBy(F.desc("calculated_host_listings_count"), F.asc("host_name"))
    )


def dedupe(docs: DataFrame) -> DataFrame:
    """One document per id: the one with the smallest object id.

    ``row_number() == 1`` lets Spark insert a per-partition group limit
    before the shuffle, so double loads are cut map-side.
    """
    w = Window.partitionBy("id").orderBy(F.col("_id").asc_nulls_last())
    return docs.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(*STORED_DOCUMENT_COLUMNS)


def duplicates(docs: DataFrame) -> DataFrame:
    """Ids held by several documents, with their object-id range.

    ``identical`` compares the smallest and largest content struct per id;
    struct ordering treats NaN as equal to NaN and NULL as equal to NULL.
    """
    content = F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS if c != "id"])
    return (
        docs.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("_id").alias("first_oid"),
            F.max("_id").alias("last_oid"),
            F.min(content).alias("_lo"),
            F.max(content).alias("_hi"),
        )
        .where(F.col("copies") >= 2)
        .select("id", "copies", "first_oid", "last_oid", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )


def city_price_profile(docs: DataFrame) -> DataFrame:
    """Price and stay profile per city and neighbourhood, after deduplication."""
    one = dedupe(docs)
    price = F.when(F.col("price").isNotNull() & ~F.isnan("price"), F.col("price"))
    return one.groupBy(
        F.col("location.city").alias("city"), F.col("location.neighbourhood").alias("neighbourhood")
    ).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(price).alias("priced"),
        F.avg(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.avg(F.col("minimum_nights").cast("double")).alias("avg_minimum_nights"),
        F.count(F.when(F.col("availability_365") > 0, 1)).alias("available"),
    )


# Fields audited for placeholder values, with the test that flags a document.
def _audit_checks() -> list[tuple[str, Column]]:
    def nan_or_null(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(c)

    return [
        ("name", F.col("name") == "nan"),
        ("price", nan_or_null("price")),
        ("host.host_name", F.col("host.host_name") == "nan"),
        ("location.neighbourhood", F.col("location.neighbourhood") == "nan"),
        ("location.city", F.col("location.city") == "nan"),
        ("location.latitude", nan_or_null("location.latitude")),
        ("location.longitude", nan_or_null("location.longitude")),
        ("review.last_review", F.col("review.last_review") == ""),
    ]


def quality_audit(docs: DataFrame) -> DataFrame:
    """Per audited field, documents holding a placeholder and their share.

    One global aggregate (partial per task, then one row) and an unpivot.
    """
    checks = _audit_checks()
    counts = docs.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count(F.when(test, 1)).alias(f"_c{i}") for i, (_, test) in enumerate(checks)],
    )
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("field"), F.col(f"_c{i}").alias("documents"))
                for i, (name, _) in enumerate(checks)
            ]
        )
    )
    return counts.select("_total", stacked).select(
        "field",
        "documents",
        F.when(F.col("_total") > 0, F.col("documents") / F.col("_total")).alias("share"),
    )


# ---------------------------------------------------------------- jobs


def doc_popular_neighbourhoods(spark: SparkSession, root: str, min_price: float = 300.0) -> DataFrame:
    """Popular neighbourhoods above ``min_price`` over the stored collection."""
    return popular_neighbourhoods(tables.listing_docs(spark, root), min_price)


def doc_room_types(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents per room type."""
    return room_type_counts(tables.listing_docs(spark, root))


def doc_most_reviewed(spark: SparkSession, root: str) -> DataFrame:
    """The stored document with the most reviews."""
    return most_reviewed(tables.listing_docs(spark, root))


def doc_least_reviewed(spark: SparkSession, root: str) -> DataFrame:
    """The stored document with the fewest reviews."""
    return least_reviewed(tables.listing_docs(spark, root))


def doc_available(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents with availability, most available first."""
    return available(tables.listing_docs(spark, root))


def doc_active_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Host names ranked by the documents carrying them."""
    return active_hosts_by_name(tables.listing_docs(spark, root))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Listings stored more than once."""
    return duplicates(tables.listing_docs(spark, root))


def doc_city_price_profile(spark: SparkSession, root: str) -> DataFrame:
    """Price and stay profile per city and neighbourhood."""
    return city_price_profile(tables.listing_docs(spark, root))


def document_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder and NaN values in the stored collection."""
    return quality_audit(tables.listing_docs(spark, root))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot line typed by the document loader's rules."""
    return clean_for_documents(tables.listing_rows(spark, root))


def flagship_popular_neighbourhoods(spark: SparkSession, root: str, min_price: float = 300.0) -> DataFrame:
    """Snapshot to documents to the popular-neighbourhoods answer, end to end.

    Clean (failing on strict casts), nest, filter, group: one scan, one
    partial aggregate, one shuffle on the group keys, one sort.
    """
    docs = nest(
        clean_for_documents(tables.listing_rows(spark, root), job="flagship_popular_neighbourhoods")
    )
    return popular_neighbourhoods(docs, min_price)


# ------------------------------------------------------- reference SQL

POPULAR_NEIGHBOURHOODS_SQL = """
SELECT location.neighbourhood AS neighbourhood, minimum_nights,
       count(*) AS total_listings, avg(price) AS avg_price
FROM listing_docs
WHERE isfinite(price) AND price > 300
GROUP BY 1, 2
"""

ROOM_TYPES_SQL = """
SELECT room_type, count(*) AS total_bookings FROM listing_docs GROUP BY 1
"""

_DOC_SCALARS = "id, name, price, minimum_nights, room_type, availability_365, host, location, review"

MOST_REVIEWED_SQL = f"""
SELECT {_DOC_SCALARS} FROM listing_docs
ORDER BY review.number_of_reviews DESC NULLS LAST, id, _id LIMIT 1
"""

LEAST_REVIEWED_SQL = f"""
SELECT {_DOC_SCALARS} FROM listing_docs
ORDER BY review.number_of_reviews ASC NULLS LAST, id, _id LIMIT 1
"""

AVAILABLE_SQL = """
SELECT name, price, availability_365 FROM listing_docs WHERE availability_365 > 0
"""

ACTIVE_HOSTS_SQL = """
SELECT host.host_name AS host_name, count(*) AS calculated_host_listings_count
FROM listing_docs GROUP BY 1
"""

DUPLICATES_SQL = """
WITH d AS (
  SELECT id, _id, name, price, minimum_nights, room_type, availability_365,
         host.host_name AS hn, host.calculated_host_listings_count AS hc,
         location.neighbourhood AS nb, location.latitude AS la, location.longitude AS lo,
         location.city AS ci, review.number_of_reviews AS nr, review.last_review AS lr,
         review.reviews_per_month AS rpm, review.number_of_reviews_ltm AS ltm
  FROM listing_docs)
SELECT id, count(*) AS copies, min(_id) AS first_oid, max(_id) AS last_oid,
       count(DISTINCT (name, price, minimum_nights, room_type, availability_365, hn, hc,
                       nb, la, lo, ci, nr, lr, rpm, ltm)) = 1 AS identical
FROM d GROUP BY id HAVING count(*) >= 2
"""

DEDUPED_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _id) AS rn FROM listing_docs
) WHERE rn = 1
"""

CITY_PRICE_PROFILE_SQL = f"""
WITH one AS ({DEDUPED_SQL}),
p AS (SELECT *, CASE WHEN isfinite(price) THEN price END AS pp FROM one)
SELECT location.city AS city, location.neighbourhood AS neighbourhood,
       count(*) AS listings, count(pp) AS priced, avg(pp) AS avg_price,
       min(pp) AS min_price, max(pp) AS max_price,
       avg(CAST(minimum_nights AS DOUBLE)) AS avg_minimum_nights,
       count(*) FILTER (WHERE availability_365 > 0) AS available
FROM p GROUP BY 1, 2
"""

QUALITY_AUDIT_SQL = """
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE name = 'nan') AS c0,
    count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS c1,
    count(*) FILTER (WHERE host.host_name = 'nan') AS c2,
    count(*) FILTER (WHERE location.neighbourhood = 'nan') AS c3,
    count(*) FILTER (WHERE location.city = 'nan') AS c4,
    count(*) FILTER (WHERE location.latitude IS NULL OR isnan(location.latitude)) AS c5,
    count(*) FILTER (WHERE location.longitude IS NULL OR isnan(location.longitude)) AS c6,
    count(*) FILTER (WHERE review.last_review = '') AS c7
  FROM listing_docs)
SELECT field, documents, documents / total AS share FROM (
  SELECT 'name' AS field, c0 AS documents, total FROM c UNION ALL
  SELECT 'price', c1, total FROM c UNION ALL
  SELECT 'host.host_name', c2, total FROM c UNION ALL
  SELECT 'location.neighbourhood', c3, total FROM c UNION ALL
  SELECT 'location.city', c4, total FROM c UNION ALL
  SELECT 'location.latitude', c5, total FROM c UNION ALL
  SELECT 'location.longitude', c6, total FROM c UNION ALL
  SELECT 'review.last_review', c7, total FROM c)
"""

FLAGSHIP_SQL = f"""
WITH clean AS ({CLEAN_FOR_DOCUMENTS_SQL})
SELECT neighbourhood, minimum_nights, count(*) AS total_listings, avg(price) AS avg_price
FROM clean WHERE price IS NOT NULL AND price > 300
GROUP BY 1, 2
"""
