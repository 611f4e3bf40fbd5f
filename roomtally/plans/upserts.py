"""Applying landed update extracts to the star schema.

Update rows are typed by the relational loader's rules; a row failing a
strict cast goes to quarantine with its first failing column. Of the valid
rows, each listing keeps its latest observation (scraped_at, then
landed_at, src_file, line_no). Listings whose latest observation lacks a
coordinate are rejected. The rest:

* hosts absent from the host dimension are inserted from their first
  observation; existing hosts never change;
* each distinct location and review-statistics tuple gets a new dimension
  row, keyed above every existing key in order of its first observation;
* fact rows are upserted by ``accommodation_id``: a listing already in the
  fact table is replaced, a new one inserted.

Everything is staged, then published with one commit. New keys come from a
global sort of the new tuples (range-partitioned, so no single task holds
them) and ``monotonically_increasing_id``, which increases with that order
and is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally import schemas
from roomtally.operators.clean import first_failure, star_failures, star_values
from roomtally.operators.keys import last_per_key
from roomtally.plans import star as star_plan
from roomtally.plans import updates as upd
from roomtally.plans.loads import REJECTS, STAR_TABLES, STAR_SCHEMAS, star_store
from roomtally.schemas import FACT_COLUMNS, LOCATION_KEY, REVIEW_KEY
from roomtally.session import job_folder
from roomtally.sources import tables
from roomtally.sources.store import Store

QUARANTINE = "quarantine"


def _position() -> Column:
    return F.struct(*upd.observation_order())


def typed_updates(updates: DataFrame) -> DataFrame:
    """Update rows typed by the relational rules, with ``_failed_column``."""
    return updates.select(
        "src_file",
        "line_no",
        "scraped_at",
        "landed_at",
        F.col("id").alias("_raw_id"),
        first_failure(star_failures()).alias("_failed_column"),
        *star_values(),
    )


def _keyed_rows(source: DataFrame, existing: DataFrame, key: str, cols: tuple[str, ...]) -> DataFrame:
    firsts = source.groupBy(*cols).agg(F.min(_position()).alias("_first"))
    base = existing.select(F.coalesce(F.max(key), F.lit(0)).cast("long")).scalar()
    ordered = firsts.orderBy("_first")
    return ordered.select((base + F.lit(1) + F.monotonically_increasing_id()).alias(key), *cols)


def upsert_into(updates: DataFrame, store: Store, run_id: str) -> DataFrame:
    """Apply update rows to the star in ``store``; returns the upserted fact rows."""
    spark = store.spark
    done = store.committed(run_id)
    if done is None:
        current = {t: store.read(t, STAR_SCHEMAS[t]) for t in STAR_TABLES}
        attempt = store.new_attempt()
        typed_path = store.stage(attempt, "_typed", typed_updates(updates))
        typed = spark.read.parquet(typed_path)
        valid = typed.where(F.col("_failed_column").isNull())
        latest = last_per_key(valid, ["accommodation_id"], upd.observation_order())
        accepted = latest.where(star_plan.has_coordinates())
        # A host's first observation may be of a listing's earlier state.
        firsts = valid.groupBy("host_id").agg(
            F.min_by(F.struct("host_name", "calculated_host_listings_count"), _position()).alias("_h")
        )
        known = current["host"].select(F.col("host_id").alias("_known"))
        hosts = firsts.join(known, firsts["host_id"].cast("long") == known["_known"], "left_anti").select(
            F.col("host_id").cast("long").alias("host_id"), "_h.host_name", "_h.calculated_host_listings_count"
        )
        rejects = latest.where(~star_plan.has_coordinates()).select(
            "line_no", "accommodation_id", F.lit("missing coordinates").alias("reason")
        )
        bad = typed.where(F.col("_failed_column").isNotNull()).select(
            "src_file",
            "line_no",
            "landed_at",
            F.col("_raw_id").alias("id"),
            F.col("_failed_column").alias("failed_column"),
        )
        paths = store.stage_many(
            attempt,
            {
                "host": hosts,
                "location": _keyed_rows(accepted, current["location"], "location_id", LOCATION_KEY),
                "reviews": _keyed_rows(accepted, current["reviews"], "review_id", REVIEW_KEY),
                REJECTS: rejects,
                QUARANTINE: bad,
            },
        )
        locations = spark.read.schema(STAR_SCHEMAS["location"]).parquet(paths["location"])
        reviews = spark.read.schema(STAR_SCHEMAS["reviews"]).parquet(paths["reviews"])
        fact = star_plan.resolve_fact(accepted, locations, reviews).select(
            *[F.col(c).cast("long").alias(c) if c == "host_id" else F.col(c) for c in FACT_COLUMNS]
        )
        upserted_path = store.stage(attempt, "_upserted", fact)
        upserted = spark.read.schema(STAR_SCHEMAS["accommodation"]).parquet(upserted_path)
        kept = current["accommodation"].join(upserted.select("accommodation_id"), "accommodation_id", "left_anti")
        paths_fact = store.stage(attempt, "accommodation", kept.unionByName(upserted))
        done = store.commit(
            run_id,
            appends={t: [p] for t, p in paths.items()},
            replaces={"accommodation": [paths_fact]},
            info={"upserted": upserted_path},
        )
    return spark.read.schema(schemas.STAR_ACCOMMODATION).parquet(done.info["upserted"])


def upsert_star_from_updates(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows inserted or replaced by applying the update extracts to the stored star."""
    store = star_store(spark, root, job_folder(spark, "upsert_star_from_updates"))
    return upsert_into(tables.listing_updates(spark, root), store, run_id=f"updates {root}")
