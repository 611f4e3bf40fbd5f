"""Alerts for listings that vanish from the update feed.

The clock of the stream is the latest landing time read so far, so alerts depend on
the feed alone, not on when a job runs, how it cuts batches or whether it restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomtally.operators.landing import with_beyond
from roomtally.sources.store import Store
from roomtally.streaming.feeds import _drain, _per_batch

ALERTS = T.StructType().add("id", "string").add("last_seen", "timestamp").add("due_at", "timestamp")
_LATEST = T.StructType().add("id", "string").add("at", "timestamp").add("landed", "timestamp")
_CLOCK = T.StructType().add("landed", "timestamp")
SILENCE = 60 * 86_400  # seconds


def vanished_listings(stream: DataFrame, store: Store, checkpoint: str, max_silence: int = SILENCE) -> None:
    """Raise one alert each time a listing has no new observation for ``max_silence`` seconds.

    An alert is due that long after the observation's ``scraped_at``, or at its
    landing if that is later. It is raised by the batch in which the clock passes the
    due time, unless a later observation has landed by then. A listing that returns
    and vanishes again gives another alert. Rows without either time are ignored.

    The store keeps the latest observation of each listing. A batch appends only the
    listings it moves on, and :func:`compact` folds them between runs.
    """

    def work(batch: DataFrame, batch_id: int, attempt: str) -> dict[str, list[str]]:
        rows = batch.select("id", F.col("scraped_at").alias("at"), F.col("landed_at").alias("landed")).dropna(subset=["at", "landed"])
        rows = rows.groupBy("id", "at").agg(F.min("landed").alias("landed"), F.max("landed").alias("last")).checkpoint()
        clock = store.read("clock", _CLOCK).select("landed").union(rows.select("last")).agg(F.max("landed").alias("landed")).checkpoint()
        before = store.read("clock", _CLOCK).agg(F.max(F.unix_micros("landed"))).first()[0]
        now = clock.select(F.unix_micros("landed")).first()[0]
        if now is None:
            return {}
        fresh = rows.select("id", "at", "landed", F.lit(False).alias("known"))
        seen = fresh.union(_latest(store).select("*", F.lit(True))).groupBy("id", "at").agg(F.min("landed").alias("landed"), F.max("known").alias("known"))
        due = F.greatest(F.col("landed"), F.timestamp_micros(F.unix_micros("at") + max_silence * 1_000_000))
        seen = with_beyond(seen, later=True).withColumn("due_at", due).checkpoint()
        passed = F.unix_micros("due_at") < now
        if before is not None:
            passed &= ~F.col("known") | (F.unix_micros("due_at") >= before)
        silent = F.col("earliest").isNull() | (F.col("earliest") > F.col("due_at"))
        frames = {
            "alerts": seen.where(passed & silent).select("id", F.col("at").alias("last_seen"), "due_at"),
            "latest": seen.where("beside IS NULL AND NOT known").select("id", "at", "landed"),
            "clock": clock,
        }
        return {name: [path] for name, path in store.stage_many(attempt, frames).items()}

    _drain(stream.writeStream.foreachBatch(_per_batch(store, work)), checkpoint)


def _latest(store: Store) -> DataFrame:
    """The latest observation of each listing."""
    latest = store.read("latest", _LATEST).groupBy("id").agg(F.max(F.struct("at", "landed")).alias("seen"))
    return latest.select("id", "seen.at", "seen.landed")


def compact(store: Store, run_id: str) -> None:
    """Fold the stored observations to one per listing. Run it between runs of the stream, each time with a new ``run_id``."""
    if store.committed(run_id) is None:
        store.commit(run_id, replaces={"latest": [store.stage(store.new_attempt(), "latest", _latest(store))]})


def alerts(store: Store) -> DataFrame:
    """All alerts raised so far."""
    return store.read("alerts", ALERTS)
