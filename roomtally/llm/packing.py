"""Packing of tokenised documents into fixed windows by minimum bin slack.

Each document becomes token ids with an end id. Whole windows are cut off a long
document; its last piece is shorter than a window. Those pieces fill shared
windows: the longest piece left opens a window, and subset-sum dynamic
programming over a bitset of reachable lengths picks the multiset of remaining
lengths that comes closest to the room left. The picked combination is used as
often as the stock of lengths allows.

Every task packs the documents it reads, in blocks, so nothing is shuffled and
memory stays bounded; each block leaves at most a few windows part-filled.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from roomtally.llm.pieces import encode_texts, load_tokenizer

_BLOCK = 100_000  # pieces packed together
_ROWS = 2_000  # documents encoded together
SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)


def closest_fill(stock: list[int], room: int) -> Counter[int]:
    """The lengths, with their counts, whose sum comes closest to ``room`` from below.

    ``stock[n]`` is the number of pieces of length n. Bit s of ``reach`` is set
    when some pieces seen so far add up to s; the steps kept on the way lead
    back from the best sum to the pieces in it.
    """
    goal, reach, steps = 1 << room, 1, []
    for length in range(min(room, len(stock) - 1), 0, -1):
        for _ in range(min(stock[length], room // length)):
            grown = (reach | reach << length) & ((goal << 1) - 1)
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach & goal:
            break
    total, used = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        if not before >> total & 1:
            used[length] += 1
            total -= length
    return used


def fill_windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset in it for pieces of the given lengths (1 to ``window``)."""
    order = np.argsort(lengths, kind="stable")
    stock = np.bincount(lengths, minlength=window + 1)
    taken = np.concatenate([[0], np.cumsum(stock)])[:-1].tolist()  # next unused piece of each length in ``order``
    stock = stock.tolist()
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number, longest = 0, window
    while longest:
        if not stock[longest]:
            longest -= 1
            continue
        stock[longest] -= 1
        fill = closest_fill(stock, window - longest)
        stock[longest] += 1
        fill[longest] += 1
        times = min(stock[length] // count for length, count in fill.items())
        at = 0
        for length, count in fill.items():
            for _ in range(count):
                rows = order[taken[length] : taken[length] + times]
                windows[rows], offsets[rows] = number + np.arange(times), at
                taken[length] += times
                stock[length] -= times
                at += length
        number += times
    return windows, offsets


def pack_documents(docs: DataFrame, definition: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``definition``
    is the text of a tokenizers file. One row per piece: its document, the number
    of the document's ids before it, its length, the CRC-32 of its ids as
    little-endian 32-bit integers, the document's number of ids with the end id,
    its sequence and its offset there. Sequences are gapless from 0; what they
    lack to a full window is padding.

    A null or empty text is the end id alone. Repeated rows are packed each on
    their own; a null ``doc_id`` stays null. An empty table gives no rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(definition)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []

        def placed(rows: list[tuple]) -> pa.RecordBatch:
            nonlocal sequence
            lengths = np.array([row[2] for row in rows], np.int64)
            windows, offsets = fill_windows(lengths, window)
            columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
            columns += [pa.array(sequence + windows), pa.array(offsets)]
            sequence += int(windows.max()) + 1
            return pa.RecordBatch.from_arrays(columns, names)

        names = [field.split()[0] for field in SCHEMA.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                ids, counts = encode_texts(tokenizer, part.column(1))
                ends = np.cumsum(counts)
                for doc_id, low, high in zip(part.column(0).to_pylist(), (ends - counts).tolist(), ends.tolist()):
                    own = np.append(ids[low:high], np.uint32(end_id))
                    for start in range(0, len(own), window):
                        piece = own[start : start + window]
                        held.append((doc_id, start, len(piece), zlib.crc32(piece), len(own)))
                if len(held) >= _BLOCK:
                    yield placed(held)
                    held = []
        if held:
            yield placed(held)

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)
