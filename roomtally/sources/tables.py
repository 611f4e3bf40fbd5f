"""Readers for the listing tables.

Every table lives under one root folder as ``<root>/<name>.parquet`` (a file
or a folder of part files). Readers pass a fixed schema, so no inference pass
runs and a drifted file fails loudly instead of changing column types.
Column pruning and filter pushdown reach the Parquet scan because nothing
here is eager.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtally import schemas

_SCHEMAS = {
    "listing_rows": schemas.LISTING_ROWS,
    "listing_updates": schemas.LISTING_UPDATES,
    "listing_docs": schemas.STORED_DOCUMENT,
    "star_accommodation": schemas.STAR_ACCOMMODATION,
    "star_host": schemas.STAR_HOST,
    "star_location": schemas.STAR_LOCATION,
    "star_reviews": schemas.STAR_REVIEWS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its fixed schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot extract, every listing field as text."""
    return read_table(spark, root, "listing_rows")


def listing_updates(spark: SparkSession, root: str) -> DataFrame:
    """The later extracts, with their delivery columns."""
    return read_table(spark, root, "listing_updates")


def listing_docs(spark: SparkSession, root: str) -> DataFrame:
    """The stored document collection."""
    return read_table(spark, root, "listing_docs")


class StarTables(dict[str, DataFrame]):
    """The star tables under a root by their short names, each opened when it is first used."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self._source = spark, root

    def __missing__(self, short: str) -> DataFrame:
        self[short] = read_table(*self._source, f"star_{short}")
        return self[short]
