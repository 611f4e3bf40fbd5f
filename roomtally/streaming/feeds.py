"""Structured Streaming jobs over landed update extracts.

Update extracts land as Parquet files in a folder; :func:`update_stream`
reads them as a stream with the fixed text schema, oldest file first. Every
job writes to a sink that survives restarts:

* file sinks (append of plain rows) keep Spark's own exactly-once log;
* ``foreachBatch`` sinks commit each micro-batch to a
  :class:`~roomtally.sources.store.Store` under the run id
  ``batch <id>``. A batch replayed after a crash finds its commit and writes
  nothing; a batch that died before committing left only files nobody reads.

The checkpoint folder of each query holds Spark's offsets and state; give a
restarted query the same checkpoint and sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roomtally import schemas
from roomtally.functions import parse as P
from roomtally.operators.clean import document_failures, document_values, first_failure
from roomtally.operators.keys import last_per_key
from roomtally.operators.nest import document_columns
from roomtally.plans import documents
from roomtally.plans import updates as upd
from roomtally.plans.loads import object_ids
from roomtally.sources.store import Store

DAY_MICROS = 86_400_000_000
BATCH_BYTES = 1 << 30  # landed files that one batch takes, about


def update_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Landed update files as a stream, in landing (file modification) order.

    A batch takes the waiting files up to ``bytes_per_trigger``, at least one, so an
    extract that lands in many files isn't cut into as many batches, each with its
    own fixed cost and its own look at the stored state. ``files_per_trigger``
    limits batches by their number of files instead.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schemas.LISTING_UPDATES).option(*limit).option("latestFirst", "false").parquet(landing)


def _start(writer, checkpoint: str) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _drain(writer, checkpoint: str) -> None:
    """Run a query until every landed file is processed, then stop."""
    _finish(_start(writer, checkpoint))


def _per_batch(store: Store, work: Callable[[DataFrame, int, str], dict[str, list[str]]]):
    """A foreachBatch function committing each batch once to ``store``."""

    def run(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch {batch_id}"
        if store.committed(run_id) is not None:
            return
        attempt = store.new_attempt()
        appends = work(batch, batch_id, attempt)
        store.commit(run_id, appends=appends)

    return run


# ------------------------------------------------------------ late rows


def late_arrivals(stream: DataFrame, sink: str, checkpoint: str, max_delay_seconds: int = 86_400) -> None:
    """Report every row landing more than ``max_delay_seconds`` after scraping.

    Stateless: a filter and a projection into a file sink. Late rows are
    reported, never dropped.
    """
    rows = upd.late_rows(stream, max_delay_seconds)
    _drain(rows.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)


# ---------------------------------------------------------- exact copies


def drop_exact_duplicates(stream: DataFrame, store: Store, checkpoint: str) -> None:
    """Pass each distinct update row once; exact redeliveries are dropped.

    Each micro-batch is first made distinct with a batch aggregate, so copies
    collapse inside each task before any shuffle, however many there are.
    The remaining rows are anti-joined (NULL equal to NULL) with the rows
    already published whose ``landed_at`` lies in the batch's range: copies
    share ``landed_at``, so older files are skipped by their Parquet
    statistics. The batch commits under its id, so a replay adds nothing.
    No lateness bound is needed.
    """
    cols = [f.name for f in schemas.LISTING_UPDATES.fields]

    def work(batch: DataFrame, batch_id: int, attempt: str) -> dict[str, list[str]]:
        distinct = batch.dropDuplicates().cache()
        lo, hi = distinct.select(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).first()
        if lo is None:
            distinct.unpersist()
            return {}
        in_range = F.col("landed_at").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)))
        seen = store.read("rows", schemas.LISTING_UPDATES).where(in_range)
        on = None
        for c in cols:
            term = distinct[c].eqNullSafe(seen[c])
            on = term if on is None else on & term
        fresh = distinct.join(seen, on, "left_anti")
        paths = {"rows": [store.stage(attempt, "rows", fresh)]}
        distinct.unpersist()
        return paths

    _drain(stream.writeStream.foreachBatch(_per_batch(store, work)), checkpoint)


def distinct_rows(store: Store) -> DataFrame:
    """The rows passed so far, each distinct update row once."""
    return store.read("rows", schemas.LISTING_UPDATES)


# -------------------------------------------------- coverage, no lateness


_KEY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("id", T.StringType()),
    ]
)
_DELTA_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("update_rows", T.LongType()),
        T.StructField("listings", T.LongType()),
        T.StructField("late_rows", T.LongType()),
    ]
)


def daily_city_observations(stream: DataFrame, store: Store, checkpoint: str) -> None:
    """Per city and UTC scrape day: rows, distinct listings, late rows; late rows update their day.

    Each batch commits its count increments and the (city, day, id) keys it
    saw first. A key counts as a new listing only when no earlier batch
    committed it, so counts are exact without any lateness bound, and a
    replayed batch adds nothing twice. Only keys of the batch's own days are read.
    """

    def work(batch: DataFrame, batch_id: int, attempt: str) -> dict[str, list[str]]:
        late = F.when(upd.delay_micros() > F.lit(DAY_MICROS), 1).otherwise(0)
        per_key = batch.groupBy("city", P.utc_day("scraped_at").alias("day"), "id").agg(
            F.count(F.lit(1)).alias("n"), F.sum(late).alias("late")
        )
        first, last = batch.select(F.min(P.utc_day("scraped_at")), F.max(P.utc_day("scraped_at"))).first()
        seen = store.read("keys", _KEY_SCHEMA).where(F.col("day").between(F.lit(first), F.lit(last))).withColumn("_seen", F.lit(True))
        keyed = per_key.join(
            seen,
            per_key["city"].eqNullSafe(seen["city"]) & (per_key["day"] == seen["day"]) & per_key["id"].eqNullSafe(seen["id"]),
            "left",
        ).select(per_key["city"], per_key["day"], per_key["id"], "n", "late", "_seen")
        keyed = keyed.cache()
        delta = keyed.groupBy("city", "day").agg(
            F.sum("n").cast("long").alias("update_rows"),
            F.count(F.when(F.col("_seen").isNull(), 1)).alias("listings"),
            F.sum("late").cast("long").alias("late_rows"),
        )
        new_keys = keyed.where(F.col("_seen").isNull()).select("city", "day", "id")
        paths = {
            "deltas": [store.stage(attempt, "deltas", delta)],
            "keys": [store.stage(attempt, "keys", new_keys)],
        }
        keyed.unpersist()
        return paths

    _drain(stream.writeStream.foreachBatch(_per_batch(store, work)), checkpoint)


def _sum_increments(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("city", "day").agg(
        F.sum("update_rows").cast("long").alias("update_rows"),
        F.sum("listings").cast("long").alias("listings"),
        F.sum("late_rows").cast("long").alias("late_rows"),
    )


def daily_city_totals(store: Store) -> DataFrame:
    """The coverage table: committed increments summed per city and day."""
    return _sum_increments(store.read("deltas", _DELTA_SCHEMA))


def compact_daily_city(store: Store) -> None:
    """Fold the committed increments into one row per (city, day) and merge the key files.

    Run between stream runs (not while the query is active); the answer of
    :func:`daily_city_totals` does not change.
    """
    store.compact("deltas", _DELTA_SCHEMA, fold=_sum_increments)
    store.compact("keys", _KEY_SCHEMA)


# ------------------------------------------------------- latest state


def _bucket_table(b: int) -> str:
    return f"state_{b:05d}"


def latest_state(stream: DataFrame, store: Store, checkpoint: str, buckets: int = 16) -> None:
    """Keep each listing's latest valid observation as update rows land.

    The state table is split into ``buckets`` by a hash of the listing id.
    A batch reduces its valid rows to one per id and merges them into the
    buckets it touches: by the observation order, only rows later than their
    listing's state are added. What they supersede stays in the files until
    :func:`compact_latest_state`, so a batch writes what changed, not the whole
    state; :func:`state_table` reads the latest of each. Invalid rows go to
    quarantine. A late or duplicate row never replaces a later one.
    """
    names = _state_schema().fieldNames()
    order = ["scraped_at", "landed_at", "src_file", "line_no"]

    def work(batch: DataFrame, batch_id: int, attempt: str) -> dict[str, list[str]]:
        fresh = last_per_key(upd.valid_clean(batch), ["id"], upd.observation_order()).select(*names)
        fresh = fresh.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
        bad = upd.with_validity(batch).where(F.col("_failed_column").isNotNull()).select(
            "src_file", "line_no", "landed_at", "id", F.col("_failed_column").alias("failed_column")
        )
        staged = store.stage_many(attempt, {"_fresh": fresh, "quarantine": bad})
        fresh = store.spark.read.parquet(staged["_fresh"])
        touched = sorted(r._bucket for r in fresh.select("_bucket").distinct().collect())
        old_paths = [p for b in touched for p in store.paths(_bucket_table(b))]
        if old_paths:
            old = store.spark.read.schema(_state_schema()).parquet(*old_paths)
            known = old.select(F.col("id").alias("_id"), F.struct(*order).alias("_known"))
            fresh = fresh.join(known, F.col("id").eqNullSafe(F.col("_id")) & (F.col("_known") >= F.struct(*order)), "left_anti")
        state = store.stage(attempt, "state", fresh, partition_by=["_bucket"])
        written = store.spark.read.schema(_state_schema().add("_bucket", "integer")).parquet(state)
        changed = sorted(r._bucket for r in written.select("_bucket").distinct().collect())
        return {"quarantine": [staged["quarantine"]]} | {_bucket_table(b): [f"{state}/_bucket={b}"] for b in changed}

    _drain(stream.writeStream.foreachBatch(_per_batch(store, work)), checkpoint)


def _state_schema() -> T.StructType:
    fields = [
        T.StructField("id", T.LongType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("host_name", T.StringType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("minimum_nights", T.LongType()),
        T.StructField("number_of_reviews", T.LongType()),
        T.StructField("last_review", T.StringType()),
        T.StructField("reviews_per_month", T.DoubleType()),
        T.StructField("calculated_host_listings_count", T.LongType()),
        T.StructField("availability_365", T.LongType()),
        T.StructField("number_of_reviews_ltm", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
    return T.StructType(fields)


STATE_COLUMNS = [f for f in _state_schema().fieldNames() if f not in ("src_file", "line_no")]


def _newest(seen: DataFrame) -> DataFrame:
    """The last state of each listing; a snapshot line has no times and comes before every update."""
    return last_per_key(seen, ["id"], upd.observation_order())


def _state_tables(store: Store) -> list[str]:
    return sorted({t for c in store.commits() for t in c.tables if t.startswith("state_")})


def state_table(store: Store) -> DataFrame:
    """The current latest-state table, all buckets."""
    current = [p for t in _state_tables(store) for p in store.paths(t)]
    if not current:
        return store.spark.createDataFrame([], _state_schema()).select(*STATE_COLUMNS)
    return _newest(store.spark.read.schema(_state_schema()).parquet(*current)).select(*STATE_COLUMNS)


def compact_latest_state(store: Store) -> None:
    """Drop superseded states from the files; run it while the stream is stopped."""
    for table in _state_tables(store):
        store.compact(table, _state_schema(), fold=_newest)


# --------------------------------------------- popular neighbourhoods


_SEEN_SCHEMA = T.StructType(
    [_state_schema()[c] for c in ("id", "scraped_at", "landed_at", "src_file", "line_no", "neighbourhood", "minimum_nights", "price")]
)
_COUNTED = ["neighbourhood", "minimum_nights", "price"]
_PRICE_COUNTS_SCHEMA = T.StructType([*[_SEEN_SCHEMA[c] for c in _COUNTED], T.StructField("listings", T.LongType())])


def _sum_price_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_COUNTED).agg(F.sum("listings").cast("long").alias("listings")).where("listings <> 0")


def popular_neighbourhoods(stream: DataFrame, rows: DataFrame, store: Store, checkpoint: str) -> None:
    """Keep the popular-neighbourhoods answer up to date; read it with :func:`popular_neighbourhoods_now`.

    The collection starts as the snapshot ``rows``, read once for each store. A batch
    adds the new state of its listings and signed counts: minus one where a listing
    was counted, plus one where it counts now. Counts are kept per price, so nothing
    is lost to rounding when listings leave. A row older than its listing's
    state changes nothing, and neither does an exact copy.
    """
    names = _SEEN_SCHEMA.fieldNames()

    def publish(run_id: str, attempt: str, states: DataFrame) -> None:
        path = store.stage(attempt, "seen", states)
        written = store.spark.read.parquet(path)
        now = written.select(*_COUNTED, F.lit(1).alias("listings"))
        before = written.where("old IS NOT NULL").select(*[F.col(f"old.{c}") for c in _COUNTED], F.lit(-1).alias("listings"))
        counts = _sum_price_counts(now.unionByName(before).where("price IS NOT NULL"))
        store.commit(run_id, appends={"seen": [path], "price_counts": [store.stage(attempt, "price_counts", counts)]})

    def run(batch: DataFrame, batch_id: int) -> None:
        if store.committed(f"batch {batch_id}") is not None:
            return
        attempt = store.new_attempt()
        fresh = store.spark.read.parquet(store.stage(attempt, "fresh", _newest(upd.valid_clean(batch)).select(*names)))
        known = _newest(store.read("seen", _SEEN_SCHEMA).join(fresh.select("id"), "id", "left_semi"))
        known = known.select("id", F.struct(*names[1:]).alias("old"))
        order = ["scraped_at", "landed_at", "src_file", "line_no"]
        newer = F.col("old").isNull() | (F.struct(*order) > F.struct(*[F.col(f"old.{c}") for c in order]))
        publish(f"batch {batch_id}", attempt, fresh.join(known, "id", "left").where(newer))

    if store.committed("snapshot") is None:
        lines = upd.snapshot_state(rows, job="popular_neighbourhoods")
        times = [F.lit(None).cast(_SEEN_SCHEMA[c].dataType).alias(c) for c in names[1:5]]
        old = F.lit(None).cast(T.StructType(_SEEN_SCHEMA.fields[1:])).alias("old")
        publish("snapshot", store.new_attempt(), lines.select("id", *times, *_COUNTED, old))
    _drain(stream.writeStream.foreachBatch(run), checkpoint)


def popular_neighbourhoods_now(store: Store, min_price: float = 300.0) -> DataFrame:
    """Listings above a price per neighbourhood and minimum stay, after the last batch."""
    counts = _sum_price_counts(store.read("price_counts", _PRICE_COUNTS_SCHEMA))
    total = F.sum("listings")
    return (
        counts.where(documents.priced_above(F.col("price"), min_price))
        .groupBy("neighbourhood", "minimum_nights")
        .agg(total.alias("total_listings"), (F.sum(F.col("price") * F.col("listings")) / total).alias("avg_price"))
    )


def compact_popular_neighbourhoods(store: Store) -> None:
    """Keep one state per listing and one count per price; run it while the stream is stopped."""
    store.compact("seen", _SEEN_SCHEMA, fold=_newest)
    store.compact("price_counts", _PRICE_COUNTS_SCHEMA, fold=_sum_price_counts)


# ------------------------------------------------------------ documents


def documents_from_updates(stream: DataFrame, store: Store, checkpoint: str) -> None:
    """Append one document per valid update row; quarantine the others.

    Nothing is deduplicated: a row delivered twice gives two documents. Object
    ids take their prefix from the batch number, so they are unique across
    batches and restarts, and lie above those of loads, which start with the time.
    """

    def work(batch: DataFrame, batch_id: int, attempt: str) -> dict[str, list[str]]:
        flagged = batch.withColumn("_failed_column", first_failure(document_failures())).cache()
        docs = flagged.where(F.col("_failed_column").isNull()).select(*document_values())
        docs = docs.select(object_ids((1 << 31) + batch_id).alias("_id"), *document_columns())
        bad = flagged.where(F.col("_failed_column").isNotNull()).select(
            "src_file", "line_no", "landed_at", "id", F.col("_failed_column").alias("failed_column")
        )
        paths = {
            "documents": [store.stage(attempt, "documents", docs)],
            "quarantine": [store.stage(attempt, "quarantine", bad)],
        }
        flagged.unpersist()
        return paths

    _drain(stream.writeStream.foreachBatch(_per_batch(store, work)), checkpoint)


# ------------------------------------------------- watermarked city counts


_WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("update_rows", T.LongType()),
        T.StructField("listings_estimate", T.DoubleType()),
        T.StructField("_batch", T.LongType()),
    ]
)


def city_counts_watermarked(
    stream: DataFrame, store: Store, checkpoint: str, lateness: str = "2 days", rsd: float = 0.02, state_partitions: int = 8
) -> None:
    """Rows and approximate distinct listings per city and scrape day, with a lateness bound.

    A watermark on ``scraped_at`` lets Spark close a day once rows are
    ``lateness`` behind the newest scrape; rows for a closed day are
    dropped. Updated counts of each batch are committed with the batch id;
    the table keeps the newest value per (city, day). The distinct count is
    a HyperLogLog++ sketch, the only distinct count a streaming aggregate
    can keep mergeable in state; ``rsd`` sets its relative error and its
    size (the sketch of every open day is rewritten to the state store each
    batch, so a finer sketch costs state I/O).

    The state has one row per city and open day, however many updates land, while
    each of its partitions costs most of a second per batch. So it is kept in
    ``state_partitions`` parts, whatever the session's number of shuffle partitions; a
    restarted query keeps the number it began with.
    """
    counts = (
        stream.withWatermark("scraped_at", lateness)
        .groupBy("city", F.window("scraped_at", "1 day").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("update_rows"),
            F.approx_count_distinct("id", rsd).cast("double").alias("listings_estimate"),
        )
        .select("city", P.utc_day(F.col("w.start")).alias("day"), "update_rows", "listings_estimate")
    )

    def work(batch: DataFrame, batch_id: int, attempt: str) -> dict[str, list[str]]:
        return {"counts": [store.stage(attempt, "counts", batch.withColumn("_batch", F.lit(batch_id).cast("long")))]}

    conf, partitions = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(partitions)
    try:
        # A query keeps the settings that hold when it starts.
        conf.set(partitions, str(state_partitions))
        query = _start(counts.writeStream.outputMode("update").foreachBatch(_per_batch(store, work)), checkpoint)
    finally:
        conf.set(partitions, before)
    _finish(query)


def city_counts_table(store: Store) -> DataFrame:
    """The newest committed count per city and day."""
    return last_per_key(store.read("counts", _WINDOW_SCHEMA), ["city", "day"], [F.col("_batch")]).drop("_batch")
