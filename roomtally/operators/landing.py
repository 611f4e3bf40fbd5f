"""Neighbouring observations of a key when rows land late.

Observations have an event time ``at`` and the time ``landed`` from which they are
known. Their neighbours in event time depend on what had landed by then.

Windows run per key and day, and one row per day carries what crosses days, so a
key with very many observations spreads over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions import parse as P


def with_beyond(seen: DataFrame, later: bool) -> DataFrame:
    """Adds ``beside``, the adjacent observation in event time, and ``earliest``, the first landing of all beyond.

    ``seen`` has ``id``, ``at`` and ``landed``, one row per id and event time. ``later``
    looks at later event times, else at earlier ones. Without any, both are NULL.
    """
    rows = seen.withColumn("_day", P.utc_day("at"))
    # Read from the far end, so that everything beyond a row comes before it.
    far = (lambda c: F.col(c).desc()) if later else F.col
    edge = F.min("at") if later else F.max("at")
    days = rows.groupBy("id", "_day").agg(edge.alias("_edge"), F.min("landed").alias("_least"))
    across = Window.partitionBy("id").orderBy(far("_day"))
    within = Window.partitionBy("id", "_day").orderBy(far("at"))
    before = (Window.unboundedPreceding, -1)
    days = days.select(
        "id",
        "_day",
        F.lag("_edge").over(across).alias("_day_beside"),
        F.min("_least").over(across.rowsBetween(*before)).alias("_day_earliest"),
    )
    beside = F.coalesce(F.lag("at").over(within), F.col("_day_beside"))
    earliest = F.least(F.min("landed").over(within.rowsBetween(*before)), F.col("_day_earliest"))
    joined = rows.join(days, ["id", "_day"])
    return joined.select(*seen.columns, beside.alias("beside"), earliest.alias("earliest"))


def nearest_known(seen: DataFrame, later: bool) -> DataFrame:
    """``id, at, landed, near``: the nearest other observation that was known when each one landed.

    Observations that landed at the same instant know each other. Each row first points
    to its adjacent observation. While that landed after the row itself, the row takes
    over its pointer, because everything the pointer skips landed later still. So the
    distance at least doubles in each pass, and feeds that land in order need one pass.
    """
    known = F.when(F.col("earliest") <= F.col("landed"), F.col("beside"))
    links = with_beyond(seen, later).select("id", "at", "landed", known.alias("near"), F.lit(True).alias("moved")).checkpoint()
    while links.where("moved AND near IS NOT NULL").head(1):
        there = links.select("id", F.col("at").alias("near"), F.col("landed").alias("there"), F.col("near").alias("further"))
        unknown = F.col("there") > F.col("landed")
        near = F.when(unknown, F.col("further")).otherwise(F.col("near"))
        followed = links.where("near IS NOT NULL").join(there, ["id", "near"])
        followed = followed.select("id", "at", "landed", near.alias("near"), unknown.alias("moved"))
        links = followed.unionByName(links.where("near IS NULL")).checkpoint()
    return links.drop("moved")
