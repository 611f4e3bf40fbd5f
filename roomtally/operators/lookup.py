"""Left join with a table of one row per key when single keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY = 1_000  # most keys that are sent to every task


def lookup(rows: DataFrame, table: DataFrame, key: str, weight: str) -> DataFrame:
    """``rows`` with the other columns of ``table``'s row for the same ``key``, NULL without one.

    ``table`` has one row per key; its column ``weight`` says how many rows have
    the key, and is not returned. The ``HEAVY`` keys with the most rows are
    broadcast, so any other key holds less than a thousandth of the rows. Those
    are joined by a shuffle in which rows already served are spread evenly.
    """
    values = [c for c in table.columns if c not in (key, weight)]
    heavy = table.where(F.col(key).isNotNull()).orderBy(F.desc(weight), key).limit(HEAVY)
    served = heavy.select(F.col(key).alias("_heavy"), F.struct(*values).alias("_served"))
    rows = rows.join(F.broadcast(served), F.col(key) == F.col("_heavy"), "left")
    # A key of its own for each row that needs no partner: NULL first, then spread by a row number.
    rest = table.select(F.col(key).alias("_key"), F.lit(0).cast("long").alias("_spread"), F.struct(*values).alias("_found"))
    alone = F.col("_heavy").isNotNull() | F.col(key).isNull()
    rows = rows.withColumn("_spread", F.when(alone, F.monotonically_increasing_id() + 1).otherwise(F.lit(0).cast("long")))
    same = (F.col(key) == F.col("_key")) & (rows["_spread"] == rest["_spread"])
    found = F.coalesce("_served", "_found")
    kept = [c for c in rows.columns if not c.startswith("_")]
    return rows.join(rest, same, "left").select(*kept, *[found[c].alias(c) for c in values])
