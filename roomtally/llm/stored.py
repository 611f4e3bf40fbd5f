"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomtally.session import job_folder


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write rows under the shared checkpoint folder and read them back.

    Spark then plans joins by the table's true size, and a lost executor costs
    no more than a read.
    """
    path = job_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)
