"""Loading extracts into the two listing models.

Both loads clean the extract, stage their output in a fresh attempt folder,
check it, and publish with one commit of the store (see
:mod:`roomtally.sources.store`). A strict-cast failure aborts the job before
anything is published; a restarted run with the same run id publishes
nothing twice.

Document load: scan, clean, nest, write; no shuffle. Star load: the
cleaned extract is staged once (cutting lineage, so the dimension builds and
the fact resolution read it instead of re-cleaning), then three aggregations
build the new dimension rows and two null-safe joins resolve the fact.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally import schemas
from roomtally.operators.clean import CLEAN_FOR_DOCUMENTS_SQL, clean_for_documents, clean_for_star
from roomtally.operators.nest import document_columns, nest
from roomtally.plans import star as star_plan
from roomtally.plans import updates as upd
from roomtally.session import job_folder
from roomtally.sources import tables
from roomtally.sources.store import Store

DOCUMENTS = "documents"
QUARANTINE = "quarantine"
STAR_TABLES = ("host", "location", "reviews", "accommodation")
REJECTS = "rejects"

STAR_SCHEMAS = {
    "host": schemas.STAR_HOST,
    "location": schemas.STAR_LOCATION,
    "reviews": schemas.STAR_REVIEWS,
    "accommodation": schemas.STAR_ACCOMMODATION,
}


def object_ids(prefix_seconds: int) -> F.Column:
    """24-hex object ids: 8 hex of a per-run time prefix, 16 hex of a row id.

    Unique within a run (row ids are unique per task) and increasing from
    run to run, because each run takes a prefix above the last one.
    """
    prefix = F.lpad(F.hex(F.lit(prefix_seconds)), 8, "0")
    return F.lower(F.concat(prefix, F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0")))


def _next_prefix(store: Store) -> int:
    last = max((c.info.get("oid_prefix", 0) for c in store.commits()), default=0)
    return max(int(time.time()), last + 1)


# -------------------------------------------------------------- documents


def load_documents_into(rows: DataFrame, store: Store, run_id: str) -> DataFrame:
    """Append one document per extract line to the collection in ``store``.

    Returns the documents this run appended (without object ids).
    """
    done = store.committed(run_id)
    if done is None:
        prefix = _next_prefix(store)
        docs = nest(clean_for_documents(rows, job="load_documents")).select(
            object_ids(prefix).alias("_id"), *schemas.DOCUMENT_COLUMNS
        )
        attempt = store.new_attempt()
        path = store.stage(attempt, DOCUMENTS, docs)
        done = store.commit(run_id, appends={DOCUMENTS: [path]}, info={"oid_prefix": prefix})
    paths = done.tables[DOCUMENTS]["paths"]
    return store.spark.read.schema(schemas.STORED_DOCUMENT).parquet(*paths).select(*schemas.DOCUMENT_COLUMNS)


def document_store(spark: SparkSession, root: str, folder: str) -> Store:
    """A collection store in ``folder`` holding the stored documents under ``root``."""
    store = Store(spark, folder)
    if not store.commits():
        store.register(DOCUMENTS, [tables.table_path(root, "listing_docs")], run_id="existing documents")
    return store


def load_documents(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot into a collection holding the stored documents."""
    store = document_store(spark, root, job_folder(spark, "load_documents"))
    return load_documents_into(tables.listing_rows(spark, root), store, run_id=f"snapshot {root}")


# ------------------------------------------------------------------- star


class StarIntegrityError(RuntimeError):
    """A star load would publish duplicate keys or dangling references."""


def _check_star(new: dict[str, DataFrame], current: dict[str, DataFrame]) -> None:
    """Fail when the staged load would break a key or a reference.

    All checks run as one job: duplicate new keys, keys already in the fact
    table, and fact references missing from their dimensions.
    """
    fact = new["accommodation"]

    def labelled(df: DataFrame, kind: str, value: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(value).cast("string").alias("value"))

    repeated = fact.groupBy("accommodation_id").count().where("count > 1")
    present = fact.select("accommodation_id").join(
        current["accommodation"].select("accommodation_id"), "accommodation_id", "left_semi"
    )
    hosts = current["host"].select("host_id").unionByName(new["host"].select("host_id"))
    violations = (
        labelled(repeated, "repeated accommodation_id", "accommodation_id")
        .unionByName(labelled(present, "accommodation_id already loaded", "accommodation_id"))
        .unionByName(labelled(fact.select("host_id").distinct().join(hosts, "host_id", "left_anti"), "missing host_id", "host_id"))
        .unionByName(
            labelled(
                fact.select("location_id").distinct().join(new["location"].select("location_id"), "location_id", "left_anti"),
                "missing location_id",
                "location_id",
            )
        )
        .unionByName(
            labelled(
                fact.select("review_id").distinct().join(new["reviews"].select("review_id"), "review_id", "left_anti"),
                "missing review_id",
                "review_id",
            )
        )
    )
    found = violations.limit(5).collect()
    if found:
        detail = "; ".join(f"{r.kind} {r.value}" for r in found)
        raise StarIntegrityError(f"load_star: nothing published: {detail}")


def load_star_into(rows: DataFrame, store: Store, run_id: str) -> DataFrame:
    """Load an extract into the star in ``store``; returns the fact rows appended."""
    spark = store.spark
    done = store.committed(run_id)
    if done is None:
        current = {t: store.read(t, STAR_SCHEMAS[t]) for t in STAR_TABLES}
        attempt = store.new_attempt()
        staged_path = store.stage(attempt, "_clean", clean_for_star(rows, job="load_star"))
        clean = spark.read.parquet(staged_path)
        hosts = star_plan.new_hosts(clean, current["host"]).select(
            F.col("host_id").cast("long").alias("host_id"), "host_name", "calculated_host_listings_count"
        )
        locations = star_plan.new_location_rows(clean, current["location"])
        reviews = star_plan.new_review_rows(clean, current["reviews"])
        paths = store.stage_many(
            attempt,
            {"host": hosts, "location": locations, "reviews": reviews, REJECTS: star_plan.rejects(clean)},
        )
        staged = {t: spark.read.schema(STAR_SCHEMAS[t]).parquet(paths[t]) for t in ("host", "location", "reviews")}
        fact = star_plan.resolve_fact(clean, staged["location"], staged["reviews"]).select(
            *[F.col(c).cast("long").alias(c) if c == "host_id" else F.col(c) for c in schemas.FACT_COLUMNS]
        )
        paths["accommodation"] = store.stage(attempt, "accommodation", fact)
        staged["accommodation"] = spark.read.schema(STAR_SCHEMAS["accommodation"]).parquet(paths["accommodation"])
        _check_star(staged, current)
        done = store.commit(run_id, appends={t: [p] for t, p in paths.items()})
    fact_paths = done.tables["accommodation"]["paths"]
    return (
        spark.read.schema(schemas.STAR_ACCOMMODATION)
        .parquet(*fact_paths)
        .withColumn("host_id", F.col("host_id").cast("int"))
    )


def load_report(store: Store, run_id: str) -> DataFrame:
    """Rows each table received in the committed run ``run_id``.

    Counts are read from the files the run published, in one job.
    """
    done = store.committed(run_id)
    if done is None:
        raise ValueError(f"run {run_id!r} has not been published to {store.root}")
    spark = store.spark
    counts = None
    for table in (*STAR_TABLES, REJECTS):
        if table not in done.tables:
            continue
        one = (
            spark.read.parquet(*done.tables[table]["paths"])
            .agg(F.count(F.lit(1)).alias("rows_added"))
            .select(F.lit(table).alias("table_name"), "rows_added")
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def star_store(spark: SparkSession, root: str, folder: str) -> Store:
    """A star store in ``folder`` holding the star tables stored under ``root``."""
    store = Store(spark, folder)
    if not store.commits():
        store.commit(
            "existing star",
            replaces={t: [tables.table_path(root, f"star_{t}")] for t in STAR_TABLES},
        )
    return store


def load_star(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot into a star holding the stored star tables."""
    store = star_store(spark, root, job_folder(spark, "load_star"))
    return load_star_into(tables.listing_rows(spark, root), store, run_id=f"snapshot {root}")


def load_star_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the snapshot into the stored star and report the rows each table received."""
    store = star_store(spark, root, job_folder(spark, "load_star_report"))
    run_id = f"snapshot {root}"
    load_star_into(tables.listing_rows(spark, root), store, run_id=run_id)
    return load_report(store, run_id)


# ---------------------------------------------------------------- updates


def quarantine_rows(updates: DataFrame) -> DataFrame:
    """Update rows failing validation, with the first failing column."""
    return upd.with_validity(updates).where(F.col("_failed_column").isNotNull()).select(
        "src_file", "line_no", "landed_at", "id", F.col("_failed_column").alias("failed_column")
    )


def merged_documents(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """One document per listing: its last valid update, else its snapshot line.

    Both sides are reduced to one row per id first, then combined with one
    anti join and a union: a single shuffle on id per side.
    """
    base = nest(upd.snapshot_state(rows, job="apply_updates_to_documents"))
    latest = upd.latest_state(updates).select(*document_columns())
    untouched = base.join(latest.select("id"), "id", "left_anti")
    return latest.unionByName(untouched)


def apply_updates_into(rows: DataFrame, updates: DataFrame, store: Store, run_id: str) -> DataFrame:
    """Replace the collection in ``store`` by the merged one; quarantine invalid rows."""
    done = store.committed(run_id)
    if done is None:
        attempt, prefix = store.new_attempt(), _next_prefix(store)
        docs = merged_documents(rows, updates).select(object_ids(prefix).alias("_id"), *schemas.DOCUMENT_COLUMNS)
        paths = store.stage_many(attempt, {DOCUMENTS: docs, QUARANTINE: quarantine_rows(updates)})
        done = store.commit(
            run_id,
            replaces={DOCUMENTS: [paths[DOCUMENTS]]},
            appends={QUARANTINE: [paths[QUARANTINE]]},
            info={"oid_prefix": prefix},
        )
    stored = store.spark.read.schema(schemas.STORED_DOCUMENT).parquet(*done.tables[DOCUMENTS]["paths"])
    return stored.select(*schemas.DOCUMENT_COLUMNS)


def apply_updates_to_documents(spark: SparkSession, root: str) -> DataFrame:
    """The collection after applying every update extract to the snapshot."""
    store = Store(spark, job_folder(spark, "apply_updates_to_documents"))
    return apply_updates_into(
        tables.listing_rows(spark, root),
        tables.listing_updates(spark, root),
        store,
        run_id=f"updates {root}",
    )



# ------------------------------------------------------- reference SQL

_NEST_SQL = """
  id, name, price, minimum_nights, room_type, availability_365,
  {'host_name': host_name, 'calculated_host_listings_count': calculated_host_listings_count} AS host,
  {'neighbourhood': neighbourhood, 'latitude': latitude, 'longitude': longitude, 'city': city} AS location,
  {'number_of_reviews': number_of_reviews, 'last_review': last_review, 'reviews_per_month': reviews_per_month,
   'number_of_reviews_ltm': number_of_reviews_ltm} AS review
"""

LOAD_DOCUMENTS_SQL = f"SELECT {_NEST_SQL} FROM ({CLEAN_FOR_DOCUMENTS_SQL})"

LOAD_STAR_SQL = f"""
WITH clean AS ({star_plan.CLEAN_FOR_STAR_SQL}),
loc AS ({star_plan.BUILD_LOCATION_ROWS_SQL}),
rev AS ({star_plan.BUILD_REVIEW_ROWS_SQL})
SELECT c.accommodation_id, c.host_id, c.name, c.room_type, c.price, c.minimum_nights, c.availability_365,
       loc.location_id, rev.review_id
FROM clean c
JOIN loc ON c.neighbourhood IS NOT DISTINCT FROM loc.neighbourhood AND c.latitude = loc.latitude
        AND c.longitude = loc.longitude AND c.city IS NOT DISTINCT FROM loc.city
JOIN rev ON c.number_of_reviews = rev.number_of_reviews AND c.number_of_reviews_ltm = rev.number_of_reviews_ltm
        AND c.reviews_per_month = rev.reviews_per_month
"""

APPLY_UPDATES_SQL = f"""
WITH snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY line_no DESC) AS rk
                 FROM ({CLEAN_FOR_DOCUMENTS_SQL})) WHERE rk = 1),
cur AS ({upd.LATEST_STATE_SQL})
SELECT {_NEST_SQL} FROM cur
UNION ALL
SELECT {_NEST_SQL} FROM snap WHERE id NOT IN (SELECT id FROM cur)
"""

LOAD_STAR_REPORT_SQL = f"""
WITH clean AS ({star_plan.CLEAN_FOR_STAR_SQL})
SELECT 'host' AS table_name, (SELECT count(*) FROM ({star_plan.MERGE_NEW_HOSTS_SQL})) AS rows_added
UNION ALL SELECT 'location', (SELECT count(*) FROM ({star_plan.BUILD_LOCATION_ROWS_SQL}))
UNION ALL SELECT 'reviews', (SELECT count(*) FROM ({star_plan.BUILD_REVIEW_ROWS_SQL}))
UNION ALL SELECT 'accommodation', (SELECT count(*) FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
UNION ALL SELECT 'rejects', (SELECT count(*) FROM clean WHERE latitude IS NULL OR longitude IS NULL)
"""
