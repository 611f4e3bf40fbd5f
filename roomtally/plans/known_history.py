"""Listing history on two time axes: what held when, and since when that was known.

A report made on some past day can be repeated with what was known on that day. A
row that lands late changes only what is known from its landing on.

Each new observation changes at most two intervals: its own, and the one of the
observation before it, which now ends earlier. So the result grows with the number of
observations, not with its square, however late they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.operators.keys import last_per_key
from roomtally.operators.landing import nearest_known
from roomtally.plans import updates as upd
from roomtally.sources import tables

STATE = ["price", "availability_365", "minimum_nights", "number_of_reviews"]
_INTERVAL = ["id", "valid_from", "known_from"]


def history_as_known(updates: DataFrame) -> DataFrame:
    """Every state of every validity interval, with the landing times between which it was known.

    ``known_to`` is NULL for what is still known; those rows are the listing history.
    Only valid rows count. Rows that land at one instant take effect together.
    """
    landings = last_per_key(upd.valid_clean(updates), ["id", "scraped_at", "landed_at"], [F.col("src_file"), F.col("line_no")])
    landings = landings.select(
        "id", F.col("scraped_at").alias("valid_from"), F.col("landed_at").alias("known_from"), F.struct(*STATE).alias("state")
    ).checkpoint()
    seen = landings.groupBy("id", F.col("valid_from").alias("at")).agg(F.min("known_from").alias("landed"))
    own = nearest_known(seen, later=True)
    own = own.select("id", F.col("at").alias("valid_from"), F.col("landed").alias("known_from"), F.struct(F.col("near").alias("at")).alias("end"))
    cut = nearest_known(seen, later=False).where("near IS NOT NULL")
    cut = cut.select("id", F.col("near").alias("valid_from"), F.col("landed").alias("known_from"), F.struct("at").alias("end"))

    changes = landings.unionByName(own.unionByName(cut), allowMissingColumns=True)
    changes = changes.groupBy(*_INTERVAL).agg(F.max("state").alias("state"), F.max("end").alias("end"))
    order = Window.partitionBy("id", "valid_from").orderBy("known_from")
    filled = changes.select(*_INTERVAL, *[F.last(c, ignorenulls=True).over(order).alias(c) for c in ("state", "end")])
    now = F.struct("state", "end")
    changed = filled.withColumn("_changed", ~now.eqNullSafe(F.lag(now).over(order))).where("_changed")
    return changed.select(
        "id",
        "valid_from",
        F.col("end.at").alias("valid_to"),
        "known_from",
        F.lead("known_from").over(order).alias("known_to"),
        *[F.col(f"state.{c}") for c in STATE],
    )


def listing_history_as_known(spark: SparkSession, root: str) -> DataFrame:
    """What was known of every listing's history at any moment, from the update feed."""
    return history_as_known(tables.listing_updates(spark, root))


# ------------------------------------------------------- reference SQL
# The whole history, computed anew for every moment at which a row of the listing landed.

HISTORY_AS_KNOWN_SQL = f"""
WITH valid AS ({upd.VALID_UPDATES_SQL}),
moments AS (SELECT DISTINCT id, landed_at AS moment FROM valid),
kept AS (
  SELECT v.*, moment FROM valid v JOIN moments m ON v.id = m.id AND v.landed_at <= moment
  QUALIFY row_number() OVER (PARTITION BY v.id, moment, scraped_at ORDER BY landed_at DESC, src_file DESC, line_no DESC) = 1
),
known AS (
  SELECT id, moment, scraped_at AS valid_from, lead(scraped_at) OVER (PARTITION BY id, moment ORDER BY scraped_at) AS valid_to,
         {', '.join(STATE)}
  FROM kept
),
changed AS (
  SELECT *, {{'a': valid_to, 'b': price, 'c': availability_365, 'd': minimum_nights, 'e': number_of_reviews}} AS state FROM known
  WINDOW w AS (PARTITION BY id, valid_from ORDER BY moment)
  QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
)
SELECT id, valid_from, valid_to, moment AS known_from,
       lead(moment) OVER (PARTITION BY id, valid_from ORDER BY moment) AS known_to, {', '.join(STATE)}
FROM changed
"""
