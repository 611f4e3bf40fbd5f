"""Headed listing CSV files: reading them as text, writing them back.

Extracts arrive as CSV with a header line. Fields may hold commas, doubled
quotes and line breaks inside quotes, so the reader parses whole records
(``multiLine``), escapes quotes by doubling, and fails on a malformed
record instead of guessing. Columns are bound by header name, so the
column order of a file does not matter; a listing field missing from the
header (such as an unused ``neighbourhood_group``) reads as NULL, and an
``accommodation_id`` header stands for ``id``.

Every field stays text: typing is the cleaners' job, under each loader's
own rules. ``line_no`` numbers the records of each file from 2, the line
after the header, in file order; it is the order a first-row-wins rule
uses. A multi-line file cannot be split, so each file is read by one task;
give large extracts as many files.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomtally.schemas import LISTING_FIELDS

_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A quoted empty field is empty text; an empty unquoted field is absent.
    "emptyValue": "",
    "nullValue": "\u0000",
}


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, grouped by their header lines."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0")
    lines = lines.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    headers = lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    return [[unquote(file) for file in row.files] for row in groups.collect()]


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Listing records of the CSV files at ``path`` as text, with ``line_no`` and ``source_file``.

    Files whose headers differ are read apart, each bound by its own header.
    """
    parts = []
    for files in _files_by_header(spark, path) or [[path]]:
        raw = spark.read.options(**_OPTIONS).csv(files)
        if "id" not in raw.columns and "accommodation_id" in raw.columns:
            raw = raw.withColumnRenamed("accommodation_id", "id")
        fields = [
            F.col(f).cast("string").alias(f) if f in raw.columns else F.lit(None).cast(T.StringType()).alias(f)
            for f in LISTING_FIELDS
        ]
        parts.append(
            raw.select(F.input_file_name().alias("source_file"), F.monotonically_increasing_id().alias("_pos"), *fields)
        )
    ordered = reduce(DataFrame.unionByName, parts)
    # A file is read by one task in record order; number records per file.
    w = Window.partitionBy("source_file").orderBy("_pos")
    return ordered.select(
        (F.row_number().over(w) + F.lit(1)).cast("long").alias("line_no"), *LISTING_FIELDS, "source_file"
    )


def write_listing_csv(rows: DataFrame, path: str) -> None:
    """Write listing rows as headed CSV in ``line_no`` order, at most a million to a file.

    One task reads a whole file, as its fields may hold line breaks.
    Empty text is written as ``""`` and NULL as an empty field, so reading
    the files back keeps the two apart.
    """
    (
        rows.sortWithinPartitions("line_no")
        .select(*LISTING_FIELDS)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", 1_000_000)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", '""')
        .option("encoding", "UTF-8")
        .csv(path)
    )
