"""Price guidance: what the nearest comparable listings ask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.operators.clean import CLEAN_FOR_DOCUMENTS_SQL, clean_for_documents
from roomtally.operators.nearest import nearest_prices
from roomtally.sources import tables

_SPOT = ["kind", "latitude", "longitude"]
_RESULT = ["comparables", "median_price", "farthest_metres"]
_FEW = 100_000  # crowded spots that are sent to every task


def with_comparables(clean: DataFrame, k: int = 20, max_distance: int = 2_000) -> DataFrame:
    """Each located listing's price beside the lower median price of its comparables.

    Comparables are the ``k`` nearest other priced listings of the same room type, at
    most ``max_distance`` metres away, equally near ones by line. ``median_price`` and
    ``farthest_metres`` are NULL without any.

    A crowded spot has more than ``k + 1`` listings. Only its first ``k + 1`` prices can
    be among anyone's comparables, and all its further listings have the same ones, so
    it is searched from ``k + 2`` times, however many listings it has.
    """
    located = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    kind = F.coalesce(F.concat(F.lit("="), "room_type"), F.lit("")).alias("kind")  # NULL equals NULL
    lines = located.select("line_no", "id", "price", kind, "latitude", "longitude")
    crowded = lines.groupBy(*_SPOT).count().where(F.col("count") > k + 1).select(*_SPOT, F.lit(True).alias("crowded")).checkpoint()
    spots = crowded.count()
    if not spots:
        return nearest_prices(lines.withColumn("nth", F.lit(0)), k, max_distance).select("line_no", "id", "price", *_RESULT)

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if spots <= _FEW else table

    rank = F.struct(F.col("price").isNull().alias("unpriced"), "line_no")
    marked = lines.join(sent(crowded), _SPOT, "left")
    crowd = marked.where("crowded").drop("crowded")
    first = crowd.withColumn("nth", F.row_number().over(Window.partitionBy(*_SPOT).orderBy(F.col("price").isNull(), "line_no"))).where(F.col("nth") <= k + 2)
    alone = marked.where(F.col("crowded").isNull()).drop("crowded").withColumn("nth", F.lit(0))
    found = nearest_prices(alone.unionByName(first), k, max_distance).checkpoint()
    further = found.where(F.col("nth") == k + 2).select(*_SPOT, rank.alias("since"), *_RESULT)
    rest = crowd.join(sent(further), _SPOT).where(rank >= F.col("since"))
    columns = ["line_no", "id", "price", *_RESULT]
    return found.where(F.col("nth") <= k + 1).select(*columns).unionByName(rest.select(*columns))


# ------------------------------------------------------------------ jobs


def comparable_prices(spark: SparkSession, root: str, k: int = 20, max_distance: int = 2_000) -> DataFrame:
    """Asking price of every located listing in the snapshot, next to its comparables' median."""
    return with_comparables(clean_for_documents(tables.listing_rows(spark, root), job="comparable_prices"), k, max_distance)


# ------------------------------------------------------- reference SQL
# Every listing against all others of its latitude band.

METRES_SQL = """CAST(floor(2 * 6371000 * asin(least(1, sqrt(
    sin((radians(b.latitude) - radians(a.latitude)) / 2) ** 2
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin((radians(b.longitude) - radians(a.longitude)) / 2) ** 2
))) + 0.5) AS BIGINT)"""

COMPARABLE_PRICES_SQL = f"""
WITH listings AS ({CLEAN_FOR_DOCUMENTS_SQL}),
placed AS (SELECT * FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.line_no, b.price, b.line_no AS other, {METRES_SQL} AS metres
  FROM placed a JOIN placed b
    ON a.room_type IS NOT DISTINCT FROM b.room_type AND a.line_no <> b.line_no
    AND b.price IS NOT NULL AND b.latitude BETWEEN a.latitude - 0.02 AND a.latitude + 0.02
),
near AS (
  SELECT * FROM pairs WHERE metres <= 2000
  QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY metres, other) <= 20
),
found AS (
  SELECT line_no, count(*) AS comparables, quantile_disc(price, 0.5) AS median_price, max(metres) AS farthest_metres
  FROM near GROUP BY line_no
)
SELECT line_no, id, price, coalesce(comparables, 0) AS comparables, median_price, farthest_metres
FROM placed LEFT JOIN found USING (line_no)
"""
