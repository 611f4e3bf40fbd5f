"""Exact order statistics over grouped data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lower_median(df: DataFrame, group: list[str], value: str, alias: str) -> DataFrame:
    """Per group, the smallest value v with at least half the rows <= v.

    Exact. Rows are first counted per (group, value), so the window runs
    over distinct values only and a hot group costs its distinct values,
    not its rows.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    return (
        counts.withColumn("_cum", F.sum("_n").over(ordered))
        .withColumn("_total", F.sum("_n").over(whole))
        .where(F.col("_cum") * 2 >= F.col("_total"))
        .groupBy(*group)
        .agg(F.min(value).alias(alias))
    )


def price_levels(counts: DataFrame, group: list[str], *more: Column) -> DataFrame:
    """Per group, ``listings``, how many are ``priced``, and their mean, least, greatest and median price.

    ``counts`` holds numbers of ``listings`` per group and price; a NULL price
    counts the unpriced ones. The median is the exact lower one. ``more``
    aggregates are added. One shuffle on the group serves all columns.
    """
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("price").isNotNull(), F.col("listings")).otherwise(0)
    ranked = counts.withColumn("_known", known).withColumns(
        {"_upto": F.sum("_known").over(upto), "_all": F.sum("_known").over(whole)}
    )
    return ranked.groupBy(*group).agg(
        F.sum("listings").alias("listings"),
        F.sum("_known").alias("priced"),
        F.try_divide(F.sum(F.col("price") * F.col("_known")), F.sum("_known")).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col("price"))).alias("median_price"),
        *more,
    )
