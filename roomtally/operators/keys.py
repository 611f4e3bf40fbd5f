"""Picking one row per key by an ordering.

``row_number() == 1`` over a window partitioned by the key: Spark plans a
per-partition group limit before the shuffle (map-side top-1), then one
hash shuffle on the key and a sort within partitions. A key with many rows
is cut to one row per task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The row of each key that comes last by ``order`` (ascending columns)."""
    w = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in order])
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")

