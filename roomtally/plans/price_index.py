"""Price trend per city for like-for-like listings.

Mean prices move when other listings are on offer, even if nobody changes a price. Here the
logarithm of a price is a constant for its listing plus one for its month, fitted by
least squares, so only price changes within listings count.

The constants of the listings drop out of the normal equations. What remains is one small
system per city, with a row for each month, whose entries are sums over listings: Spark
adds them up, and a task solves a system as large as the number of months.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions import parse as P
from roomtally.operators.keys import last_per_key
from roomtally.plans import updates as upd
from roomtally.sources import tables

BASE = 0  # the snapshot's month number; calendar months have 12 * year + month - 1


def observed_prices(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """``city, id, month, price``: the snapshot's prices, and each listing's last one of every UTC month."""
    base = upd.snapshot_state(rows, job="city_price_index").where("price > 0").withColumn("month", F.lit(BASE))
    day = P.utc_day("scraped_at")
    later = upd.valid_clean(updates).where("price > 0").withColumn("month", 12 * F.year(day) + F.month(day) - 1)
    later = last_per_key(later, ["id", "month"], upd.observation_order())
    return base.select("city", "id", "month", "price").unionByName(later.select("city", "id", "month", "price"))


def _solve(sums: pd.DataFrame) -> pd.DataFrame:
    """Price level of each month of one city; none where no chain of listings leads to the snapshot."""
    months = np.unique(np.append(sums["month"], BASE))
    pairs = sums[sums["month"] != sums["other"]]
    links = np.zeros((len(months), len(months)))
    links[np.searchsorted(months, pairs["month"]), np.searchsorted(months, pairs["other"])] = pairs["weight"]
    own = sums[sums["month"] == sums["other"]].set_index("month").reindex(months, fill_value=0)
    reached = months == BASE
    while (more := reached | (links[reached] > 0).any(axis=0)).sum() > reached.sum():
        reached = more
    free = np.flatnonzero(reached & (months != BASE))
    system = np.diag(links.sum(axis=1)) - links
    level = np.full(len(months), np.nan)
    level[free] = np.exp(np.linalg.solve(system[np.ix_(free, free)], own["above"].to_numpy()[free]))
    found = pd.DataFrame({"number": months, "listings": own["listings"].to_numpy(), "level": level})
    found.insert(0, "city", sums["city"].iloc[0])
    return found[found["number"] != BASE]


def price_index(prices: DataFrame) -> DataFrame:
    """Per city and month: listings with a price, and their price level against the snapshot's.

    ``prices`` has at most one row for each ``city``, ``id`` and ``month``. The index is
    NULL if no chain of listings priced in two periods links the month to the snapshot.
    """
    seen = prices.groupBy("city", "id").agg(
        F.collect_list(F.struct("month", F.ln("price").alias("log"))).alias("seen"), F.avg(F.ln("price")).alias("mean")
    )
    each = seen.select("city", "seen", "mean", F.explode("seen").alias("one"))
    each = each.withColumn("other", F.explode("seen.month")).withColumn("month", F.col("one.month"))
    sums = each.groupBy("city", "month", "other").agg(
        F.sum(1 / F.size("seen")).alias("weight"),
        F.sum(F.col("one.log") - F.col("mean")).alias("above"),
        F.count("*").alias("listings"),
    )
    solved = sums.groupBy("city").applyInPandas(_solve, "city string, number int, listings bigint, level double")
    month = F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1))
    return solved.select("city", month.alias("month"), "listings", F.nanvl("level", F.lit(None).cast("double")).alias("price_index"))


# ------------------------------------------------------------------ jobs


def city_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Like-for-like price level of every city and month in the update feed."""
    return price_index(observed_prices(tables.listing_rows(spark, root), tables.listing_updates(spark, root)))
