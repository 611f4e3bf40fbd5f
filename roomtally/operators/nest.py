"""Flat listing rows to nested documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_columns(prefix: str = "") -> list[Column]:
    """The document shape of cleaned flat columns: six scalars, three structs.

    No host id is kept; that is the document model's choice.
    """

    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    return [
        c("id").alias("id"),
        c("name").alias("name"),
        c("price").alias("price"),
        c("minimum_nights").alias("minimum_nights"),
        c("room_type").alias("room_type"),
        c("availability_365").alias("availability_365"),
        F.struct(
            c("host_name").alias("host_name"),
            c("calculated_host_listings_count").alias("calculated_host_listings_count"),
        ).alias("host"),
        F.struct(
            c("neighbourhood").alias("neighbourhood"),
            c("latitude").alias("latitude"),
            c("longitude").alias("longitude"),
            c("city").alias("city"),
        ).alias("location"),
        F.struct(
            c("number_of_reviews").alias("number_of_reviews"),
            c("last_review").alias("last_review"),
            c("reviews_per_month").alias("reviews_per_month"),
            c("number_of_reviews_ltm").alias("number_of_reviews_ltm"),
        ).alias("review"),
    ]


def nest(clean: DataFrame) -> DataFrame:
    """Turn cleaned flat listing rows into nested documents."""
    return clean.select(*document_columns())

