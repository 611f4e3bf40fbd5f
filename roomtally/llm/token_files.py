"""Token ids of a corpus in ORC files, in ascending document order.

ORC stores the ids with integer run-length encoding, in stripes that tasks read
independently. Row indexes and a Bloom filter on ``doc_id`` let a reader that
wants a few documents skip the other stripes and row groups.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomtally.llm.pieces import encode_texts, load_tokenizer

_ROWS = 1_000  # documents encoded together
FILE_SCHEMA = "doc_id bigint, part int, first bigint, n_tokens bigint, ids array<int>"
_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int) -> None:
    """Encode every document and write its ids, with ``end_id`` after them, under ``path``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``definition``
    is the text of a tokenizers file. Documents are range-partitioned by id before
    they are encoded, so files follow each other in id order and the shuffle
    carries texts, not ids. ``part`` numbers the files' tasks and ``first`` counts
    the ids before a document within its part.

    A null or empty text is the end id alone. Null ids come first; rows that
    repeat an id are kept, ordered by a hash of their text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, first = load_tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                ids, counts = encode_texts(tokenizer, rows.column(1))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype(np.int32)
                ends = np.cumsum(counts + 1)
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(np.full(len(ends), part, np.int32)),
                        pa.array(first + offsets[:-1].astype(np.int64)),
                        pa.array(counts + 1),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                    ],
                    ["doc_id", "part", "first", "n_tokens", "ids"],
                )
                first += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row per writing task, so the running total and the broadcast stay small.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), F.size("ids").cast("long").alias("n_tokens"), "ids"
    )


def with_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values, offsets = lists.values.to_numpy().astype("<u4", copy=False), lists.offsets.to_pylist()
            sums = [zlib.crc32(values[low:high]) for low, high in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return rows.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        check, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
