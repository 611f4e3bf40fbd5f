"""Questions and load steps on the star schema.

The star has one fact table (``accommodation``) and three dimensions:
``host`` (natural key ``host_id``), ``location`` and ``reviews`` (generated
keys over distinct tuples). ``location`` carries coordinates in its key, so
at scale it is nearly as large as the fact: joins to it are left to AQE
(shuffle join, or broadcast only when its measured size allows), never
forced.

Generated keys are ``base + 1 + (first line of the tuple - first line of the
extract)``, where ``base`` is the largest existing key. They are unique,
above every existing key, increase with the first line holding the tuple and
need no single-partition window. ``base`` and the first line are scalar
subqueries, so no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.operators.clean import CLEAN_FOR_STAR_SQL, clean_for_star
from roomtally.schemas import FACT_COLUMNS, LOCATION_KEY, REVIEW_KEY
from roomtally.sources import tables


def _null_safe_on(left: DataFrame, right: DataFrame, cols: tuple[str, ...] | list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


# ------------------------------------------------------------ questions


def popular_neighbourhoods(fact: DataFrame, location: DataFrame, min_price: float = 300.0) -> DataFrame:
    """Fact rows above a price, through the location join, per neighbourhood and stay.

    The price filter runs before the join and reaches the Parquet scan; only
    ``location_id`` and ``neighbourhood`` of the dimension are read.
    """
    price = F.col("price")
    priced = fact.where(price.isNotNull() & ~F.isnan(price) & (price > F.lit(float(min_price)))).select(
        "location_id", "minimum_nights", "price"
    )
    return (
        priced.join(location.select("location_id", "neighbourhood"), "location_id", "inner")
        .groupBy("neighbourhood", "minimum_nights")
        .agg(F.count(F.lit(1)).alias("total_listings"), F.avg("price").alias("avg_price"))
        .orderBy(F.desc("total_listings"), F.asc("neighbourhood"), F.asc("minimum_nights"))
    )


def room_type_counts(fact: DataFrame) -> DataFrame:
    """Fact rows per room type, most common first."""
    return (
        fact.groupBy("room_type")
        .agg(F.count(F.lit(1)).alias("total_bookings"))
        .orderBy(F.desc("total_bookings"), F.asc("room_type"))
    )


def reviews_extreme(reviews: DataFrame, most: bool) -> DataFrame:
    """The one review-statistics row with the highest (lowest) count."""
    n = F.col("number_of_reviews")
    first = n.desc_nulls_last() if most else n.asc_nulls_last()
    return reviews.orderBy(first, F.col("review_id").asc_nulls_last()).limit(1)


def available(fact: DataFrame) -> DataFrame:
    """Fact rows with availability, most available first."""
    return (
        fact.where(F.col("availability_365") > 0)
        .select("accommodation_id", "name", "availability_365", "price")
        .orderBy(F.desc("availability_365"), F.asc("accommodation_id"))
    )


def active_hosts(host: DataFrame) -> DataFrame:
    """Stored host rows ranked by their stored listing count; nothing is counted."""
    return host.orderBy(F.desc("calculated_host_listings_count"), F.asc("host_id")).select(
        "host_name", "calculated_host_listings_count"
    )


def integrity_report(fact: DataFrame, host: DataFrame, location: DataFrame, reviews: DataFrame) -> DataFrame:
    """Duplicate keys and dangling fact references, one row per violation.

    Fact references are first reduced to distinct values with their row
    counts (partial aggregation before the shuffle), then anti-joined to the
    dimension keys.
    """

    def dupes(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(
                F.lit("duplicate_key").alias("kind"),
                F.lit(table).alias("table_name"),
                F.lit(key).alias("column_name"),
                F.col(key).cast("string").alias("key_value"),
                "rows",
            )
        )

    def orphans(dim: DataFrame, key: str) -> DataFrame:
        refs = fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        return refs.join(dim.select(key), key, "left_anti").select(
            F.lit("orphan").alias("kind"),
            F.lit("star_accommodation").alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("key_value"),
            "rows",
        )

    return (
        dupes(fact, "star_accommodation", "accommodation_id")
        .unionByName(dupes(host, "star_host", "host_id"))
        .unionByName(dupes(location, "star_location", "location_id"))
        .unionByName(dupes(reviews, "star_reviews", "review_id"))
        .unionByName(orphans(host, "host_id"))
        .unionByName(orphans(location, "location_id"))
        .unionByName(orphans(reviews, "review_id"))
    )


def duplicate_location_tuples(location: DataFrame, fact: DataFrame) -> DataFrame:
    """Location tuples stored under several ids, with the fact rows using them."""
    uses = fact.groupBy("location_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        location.join(uses, "location_id", "left")
        .groupBy(*LOCATION_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("location_id").alias("min_location_id"),
            F.max("location_id").alias("max_location_id"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("fact_rows"),
        )
        .where(F.col("copies") >= 2)
    )


def host_count_drift(host: DataFrame, fact: DataFrame) -> DataFrame:
    """Hosts whose stored listing count differs from their fact rows."""
    counted = fact.groupBy("host_id").agg(F.count(F.lit(1)).alias("counted_listings"))
    return (
        host.join(counted, "host_id", "left")
        .select(
            "host_id",
            "host_name",
            F.col("calculated_host_listings_count").alias("stored_count"),
            F.coalesce("counted_listings", F.lit(0)).cast("long").alias("counted_listings"),
        )
        .where(~F.col("stored_count").eqNullSafe(F.col("counted_listings")))
        .withColumn("drift", F.col("stored_count") - F.col("counted_listings"))
    )


def shared_host_names(host: DataFrame) -> DataFrame:
    """Host names held by several host rows (a count by name merges them)."""
    return (
        host.where(F.col("host_name").isNotNull())
        .groupBy("host_name")
        .agg(
            F.count(F.lit(1)).alias("hosts"),
            F.sum("calculated_host_listings_count").cast("long").alias("stored_listings"),
        )
        .where(F.col("hosts") >= 2)
    )


def _attach_dimensions(fact: DataFrame, host: DataFrame, location: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fact rows left-joined to the three dimensions, with match markers."""
    return (
        fact.join(host.withColumn("_host", F.lit(True)), "host_id", "left")
        .join(location.withColumn("_location", F.lit(True)), "location_id", "left")
        .join(reviews.withColumn("_review", F.lit(True)), "review_id", "left")
    )


def listing_details(fact: DataFrame, host: DataFrame, location: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per fact row; an unmatched reference gives NULL columns."""
    wide = _attach_dimensions(fact, host, location, reviews)
    return wide.select(
        *FACT_COLUMNS,
        "host_name",
        "calculated_host_listings_count",
        *LOCATION_KEY,
        *REVIEW_KEY,
    )


def to_documents(fact: DataFrame, host: DataFrame, location: DataFrame, reviews: DataFrame) -> DataFrame:
    """Nested documents rebuilt from the star; ``last_review`` is not kept there."""
    wide = _attach_dimensions(fact, host, location, reviews)

    def maybe(flag: str, value: Column) -> Column:
        return F.when(F.col(flag).isNotNull(), value)

    return wide.select(
        F.col("accommodation_id").try_cast("decimal(38,0)").try_cast("long").alias("id"),
        "name",
        "price",
        "minimum_nights",
        "room_type",
        "availability_365",
        maybe("_host", F.struct("host_name", "calculated_host_listings_count")).alias("host"),
        maybe("_location", F.struct(*LOCATION_KEY)).alias("location"),
        maybe(
            "_review",
            F.struct(
                "number_of_reviews",
                F.lit(None).cast("string").alias("last_review"),
                "reviews_per_month",
                "number_of_reviews_ltm",
            ),
        ).alias("review"),
    )


# ----------------------------------------------------------- load steps


def first_line_hosts(clean: DataFrame) -> DataFrame:
    """Per host id, name and stated count from the host's first line.

    Lines are first reduced to distinct (host, name, count) tuples with their
    first line, a hash aggregate that a host holding a large share of the
    lines passes as a few rows per task; the first tuple per host is then
    picked from those.
    """
    tuples = clean.groupBy("host_id", "host_name", "calculated_host_listings_count").agg(
        F.min("line_no").alias("_line")
    )
    return tuples.groupBy("host_id").agg(
        F.min_by(F.struct("host_name", "calculated_host_listings_count"), F.col("_line")).alias("_first")
    ).select("host_id", "_first.host_name", "_first.calculated_host_listings_count")


def new_hosts(clean: DataFrame, host: DataFrame) -> DataFrame:
    """Hosts of the extract absent from the host dimension, first line winning.

    Existing hosts are never updated, even when their name or count differ.
    """
    firsts = first_line_hosts(clean)
    return firsts.join(host.select("host_id"), firsts["host_id"].cast("long") == host["host_id"], "left_anti")


def _first_line(clean: DataFrame) -> Column:
    return clean.select(F.min("line_no")).scalar()


def _next_key_base(existing: DataFrame, key: str) -> Column:
    return existing.select(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()


def new_dimension_rows(
    clean: DataFrame, existing: DataFrame, key: str, tuple_cols: tuple[str, ...], where: Column | None = None
) -> DataFrame:
    """One new dimension row per distinct tuple, with a generated key.

    Tuples are compared exactly, NULL equal to NULL. Existing equal tuples
    are not reused: each load adds its own rows.
    """
    source = clean if where is None else clean.where(where)
    first_line = _first_line(clean)
    base = _next_key_base(existing, key)
    return source.groupBy(*tuple_cols).agg(F.min("line_no").alias("_first_line")).select(
        (base + F.lit(1) + (F.col("_first_line") - first_line)).alias(key), *tuple_cols
    )


def has_coordinates() -> Column:
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def new_location_rows(clean: DataFrame, location: DataFrame) -> DataFrame:
    """New location rows: distinct (neighbourhood, latitude, longitude, city) with coordinates."""
    return new_dimension_rows(clean, location, "location_id", LOCATION_KEY, has_coordinates())


def new_review_rows(clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """New review-statistics rows: distinct (total, last-twelve-months, per-month) triples."""
    return new_dimension_rows(clean, reviews, "review_id", REVIEW_KEY)


def rejects(clean: DataFrame) -> DataFrame:
    """Lines whose location cannot be resolved: a coordinate is missing."""
    return clean.where(~has_coordinates()).select(
        "line_no", "accommodation_id", F.lit("missing coordinates").alias("reason")
    )


def resolve_fact(clean: DataFrame, locations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Fact rows of accepted lines, pointing at this load's new dimension rows.

    Both lookups are null-safe equi-joins on the natural key; neither side
    is broadcast blindly, since the location rows grow with the data.
    """
    accepted = clean.where(has_coordinates())
    with_loc = accepted.join(locations, _null_safe_on(accepted, locations, LOCATION_KEY), "inner").select(
        *[accepted[c] for c in accepted.columns], locations["location_id"]
    )
    with_rev = with_loc.join(reviews, _null_safe_on(with_loc, reviews, REVIEW_KEY), "inner").select(
        *[with_loc[c] for c in with_loc.columns], reviews["review_id"]
    )
    return with_rev.select("line_no", *FACT_COLUMNS)


# ------------------------------------------------------------------ jobs


def _star(spark: SparkSession, root: str) -> tables.StarTables:
    return tables.StarTables(spark, root)


def star_popular_neighbourhoods(spark: SparkSession, root: str, min_price: float = 300.0) -> DataFrame:
    """Popular neighbourhoods answered through the location join."""
    s = _star(spark, root)
    return popular_neighbourhoods(s["accommodation"], s["location"], min_price)


def star_room_types(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows per room type."""
    return room_type_counts(_star(spark, root)["accommodation"])


def star_most_reviewed(spark: SparkSession, root: str) -> DataFrame:
    """The review-statistics row with the highest count."""
    return reviews_extreme(_star(spark, root)["reviews"], most=True)


def star_least_reviewed(spark: SparkSession, root: str) -> DataFrame:
    """The review-statistics row with the lowest count."""
    return reviews_extreme(_star(spark, root)["reviews"], most=False)


def star_available(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with availability, most available first."""
    return available(_star(spark, root)["accommodation"])


def star_active_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Host rows by stored listing count."""
    return active_hosts(_star(spark, root)["host"])


def star_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys and orphan references of the stored star."""
    s = _star(spark, root)
    return integrity_report(s["accommodation"], s["host"], s["location"], s["reviews"])


def star_duplicate_location_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Location tuples stored more than once."""
    s = _star(spark, root)
    return duplicate_location_tuples(s["location"], s["accommodation"])


def star_host_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Hosts whose stored count differs from their fact rows."""
    s = _star(spark, root)
    return host_count_drift(s["host"], s["accommodation"])


def star_shared_host_names(spark: SparkSession, root: str) -> DataFrame:
    """Host names shared by several hosts."""
    return shared_host_names(_star(spark, root)["host"])


def star_listing_details(spark: SparkSession, root: str) -> DataFrame:
    """The star denormalised, one row per fact row."""
    s = _star(spark, root)
    return listing_details(s["accommodation"], s["host"], s["location"], s["reviews"])


def star_to_documents(spark: SparkSession, root: str) -> DataFrame:
    """Nested documents rebuilt from the star."""
    s = _star(spark, root)
    return to_documents(s["accommodation"], s["host"], s["location"], s["reviews"])


def clean_star(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot line typed by the relational loader's rules."""
    return clean_for_star(tables.listing_rows(spark, root))


def merge_new_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Host rows a star load of the snapshot would insert."""
    clean = clean_for_star(tables.listing_rows(spark, root), job="merge_new_hosts")
    return new_hosts(clean, _star(spark, root)["host"])


def build_location_rows(spark: SparkSession, root: str) -> DataFrame:
    """Location rows a star load of the snapshot would add."""
    clean = clean_for_star(tables.listing_rows(spark, root), job="build_location_rows")
    return new_location_rows(clean, _star(spark, root)["location"])


def build_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Review-statistics rows a star load of the snapshot would add."""
    clean = clean_for_star(tables.listing_rows(spark, root), job="build_review_rows")
    return new_review_rows(clean, _star(spark, root)["reviews"])


def star_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot lines a star load skips for missing coordinates."""
    return rejects(clean_for_star(tables.listing_rows(spark, root), job="star_rejects"))


# ------------------------------------------------------- reference SQL

POPULAR_NEIGHBOURHOODS_SQL = """
SELECT l.neighbourhood, a.minimum_nights, count(*) AS total_listings, avg(a.price) AS avg_price
FROM star_accommodation a JOIN star_location l ON a.location_id = l.location_id
WHERE isfinite(a.price) AND a.price > 300
GROUP BY 1, 2
"""

ROOM_TYPES_SQL = "SELECT room_type, count(*) AS total_bookings FROM star_accommodation GROUP BY 1"

MOST_REVIEWED_SQL = "SELECT * FROM star_reviews ORDER BY number_of_reviews DESC NULLS LAST, review_id LIMIT 1"

LEAST_REVIEWED_SQL = "SELECT * FROM star_reviews ORDER BY number_of_reviews ASC NULLS LAST, review_id LIMIT 1"

AVAILABLE_SQL = """
SELECT accommodation_id, name, availability_365, price FROM star_accommodation WHERE availability_365 > 0
"""

ACTIVE_HOSTS_SQL = "SELECT host_name, calculated_host_listings_count FROM star_host"

INTEGRITY_REPORT_SQL = """
SELECT 'duplicate_key' AS kind, 'star_accommodation' AS table_name, 'accommodation_id' AS column_name,
       CAST(accommodation_id AS VARCHAR) AS key_value, count(*) AS rows
FROM star_accommodation GROUP BY accommodation_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', 'star_host', 'host_id', CAST(host_id AS VARCHAR), count(*)
FROM star_host GROUP BY host_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', 'star_location', 'location_id', CAST(location_id AS VARCHAR), count(*)
FROM star_location GROUP BY location_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', 'star_reviews', 'review_id', CAST(review_id AS VARCHAR), count(*)
FROM star_reviews GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'orphan', 'star_accommodation', 'host_id', CAST(host_id AS VARCHAR), count(*)
FROM star_accommodation a WHERE NOT EXISTS (SELECT 1 FROM star_host h WHERE h.host_id = a.host_id)
GROUP BY host_id
UNION ALL
SELECT 'orphan', 'star_accommodation', 'location_id', CAST(location_id AS VARCHAR), count(*)
FROM star_accommodation a WHERE NOT EXISTS (SELECT 1 FROM star_location l WHERE l.location_id = a.location_id)
GROUP BY location_id
UNION ALL
SELECT 'orphan', 'star_accommodation', 'review_id', CAST(review_id AS VARCHAR), count(*)
FROM star_accommodation a WHERE NOT EXISTS (SELECT 1 FROM star_reviews r WHERE r.review_id = a.review_id)
GROUP BY review_id
"""

DUPLICATE_LOCATION_TUPLES_SQL = """
WITH t AS (
  SELECT neighbourhood, latitude, longitude, city, count(*) AS copies,
         min(location_id) AS min_location_id, max(location_id) AS max_location_id
  FROM star_location GROUP BY ALL HAVING count(*) >= 2),
u AS (
  SELECT l.neighbourhood, l.latitude, l.longitude, l.city, count(a.location_id) AS fact_rows
  FROM star_location l LEFT JOIN star_accommodation a ON a.location_id = l.location_id
  GROUP BY ALL)
SELECT t.*, coalesce(u.fact_rows, 0) AS fact_rows FROM t LEFT JOIN u
  ON t.neighbourhood IS NOT DISTINCT FROM u.neighbourhood AND t.latitude IS NOT DISTINCT FROM u.latitude
 AND t.longitude IS NOT DISTINCT FROM u.longitude AND t.city IS NOT DISTINCT FROM u.city
"""

HOST_COUNT_DRIFT_SQL = """
SELECT h.host_id, h.host_name, h.calculated_host_listings_count AS stored_count,
       coalesce(c.n, 0) AS counted_listings, h.calculated_host_listings_count - coalesce(c.n, 0) AS drift
FROM star_host h LEFT JOIN (SELECT host_id, count(*) AS n FROM star_accommodation GROUP BY 1) c
  ON h.host_id = c.host_id
WHERE h.calculated_host_listings_count IS DISTINCT FROM coalesce(c.n, 0)
"""

SHARED_HOST_NAMES_SQL = """
SELECT host_name, count(*) AS hosts, sum(calculated_host_listings_count) AS stored_listings
FROM star_host WHERE host_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

LISTING_DETAILS_SQL = """
SELECT a.*, h.host_name, h.calculated_host_listings_count,
       l.neighbourhood, l.latitude, l.longitude, l.city,
       r.number_of_reviews, r.number_of_reviews_ltm, r.reviews_per_month
FROM star_accommodation a
LEFT JOIN star_host h ON a.host_id = h.host_id
LEFT JOIN star_location l ON a.location_id = l.location_id
LEFT JOIN star_reviews r ON a.review_id = r.review_id
"""

STAR_TO_DOCUMENTS_SQL = """
SELECT TRY_CAST(a.accommodation_id AS BIGINT) AS id, a.name, a.price, a.minimum_nights, a.room_type,
       a.availability_365,
       CASE WHEN h.host_id IS NOT NULL THEN
         {'host_name': h.host_name, 'calculated_host_listings_count': h.calculated_host_listings_count} END AS host,
       CASE WHEN l.location_id IS NOT NULL THEN
         {'neighbourhood': l.neighbourhood, 'latitude': l.latitude, 'longitude': l.longitude, 'city': l.city}
       END AS location,
       CASE WHEN r.review_id IS NOT NULL THEN
         {'number_of_reviews': r.number_of_reviews, 'last_review': CAST(NULL AS VARCHAR),
          'reviews_per_month': r.reviews_per_month, 'number_of_reviews_ltm': r.number_of_reviews_ltm} END AS review
FROM star_accommodation a
LEFT JOIN star_host h ON a.host_id = h.host_id
LEFT JOIN star_location l ON a.location_id = l.location_id
LEFT JOIN star_reviews r ON a.review_id = r.review_id
"""

_CLEAN_STAR = f"clean AS ({CLEAN_FOR_STAR_SQL})"

MERGE_NEW_HOSTS_SQL = f"""
WITH {_CLEAN_STAR},
firsts AS (
  SELECT host_id, host_name, calculated_host_listings_count,
         row_number() OVER (PARTITION BY host_id ORDER BY line_no) AS rn FROM clean)
SELECT host_id, host_name, calculated_host_listings_count FROM firsts
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM star_host h WHERE h.host_id = firsts.host_id)
"""

BUILD_LOCATION_ROWS_SQL = f"""
WITH {_CLEAN_STAR},
t AS (SELECT neighbourhood, latitude, longitude, city, min(line_no) AS first_line
      FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL)
SELECT (SELECT coalesce(max(location_id), 0) FROM star_location) + 1
       + first_line - (SELECT min(line_no) FROM listing_rows) AS location_id,
       neighbourhood, latitude, longitude, city
FROM t
"""

BUILD_REVIEW_ROWS_SQL = f"""
WITH {_CLEAN_STAR},
t AS (SELECT number_of_reviews, number_of_reviews_ltm, reviews_per_month, min(line_no) AS first_line
      FROM clean GROUP BY ALL)
SELECT (SELECT coalesce(max(review_id), 0) FROM star_reviews) + 1
       + first_line - (SELECT min(line_no) FROM listing_rows) AS review_id,
       number_of_reviews, number_of_reviews_ltm, reviews_per_month
FROM t
"""

REJECTS_SQL = f"""
WITH {_CLEAN_STAR}
SELECT line_no, accommodation_id, 'missing coordinates' AS reason
FROM clean WHERE latitude IS NULL OR longitude IS NULL
"""
