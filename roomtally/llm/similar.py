"""Near-duplicate documents by SimHash fingerprints and a Gray-order index.

Fingerprints sorted by their rank in the reflected Gray code lie next to ones
that differ in few bits. Runs of neighbours share many bits; those shared bits
form the nodes of a tree, each node holding only what its parent does not. A
search adds up the differing bits on the way down and leaves out a whole subtree
once they exceed the distance.

The fingerprints are cut into parts by Gray rank, and Spark builds a tree for each
part. Two fingerprints two bits apart have one in the middle, a bit away from
both. So each is also sent to the parts where the fingerprints one bit from it would
lie, and pairs that no part holds together meet there. Most bits leave the
rank close enough to stay at home, and however large a group of near-duplicates is,
a fingerprint is sent at most 64 times. A part returns links that connect what
it found, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.operators.graph import components
from roomtally.operators.lookup import lookup

_SEED = 42
_FAN = 8  # children of a tree node
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle: int) -> int:
    """64-bit SimHash of UTF-8 text: the majority bits of its word shingles' hashes.

    Words are what white space separates, A-Z in lower case. Fewer words than a
    shingle count as one shingle; without words the fingerprint is 0.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20).tolist()
    starts, ends = [0, *(i + 1 for i in spaces)], [*spaces, len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], _SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1)
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``code``, the SimHash of its text as a signed 64-bit integer; a null text is empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [simhash(text.as_py() or b"", shingle) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "code"]
            )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, code bigint")


def gray_rank(code: Column) -> Column:
    """Position of a code in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


class GrayTree:
    """Tree of shared bit patterns over codes in Gray order."""

    def __init__(self, codes: np.ndarray):
        levels = [(codes, np.full(len(codes), _ALL))]
        while len(levels[-1][0]) > _FAN:
            values, masks = levels[-1]
            cuts = np.arange(0, len(values), _FAN)
            every, some = np.bitwise_and.reduceat(values, cuts), np.bitwise_or.reduceat(values, cuts)
            shared = np.bitwise_and.reduceat(masks, cuts) & ~(every ^ some)
            levels.append((every & shared, shared))
        self.levels = levels[::-1]

    def search(self, queries: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of queries and codes that differ in at most ``distance`` bits."""
        values, masks = self.levels[0]
        query = np.repeat(np.arange(len(queries)), len(values))
        node = np.tile(np.arange(len(values)), len(queries))
        apart = np.zeros(len(node), np.uint8)
        above = np.zeros(len(node), np.uint64)
        for depth, (values, masks) in enumerate(self.levels):
            if depth:
                above = np.repeat(self.levels[depth - 1][1][node], _FAN)
                query, apart = np.repeat(query, _FAN), np.repeat(apart, _FAN)
                node = (node[:, None] * _FAN + np.arange(_FAN)).ravel()
                real = node < len(values)
                query, node, apart, above = query[real], node[real], apart[real], above[real]
            apart = apart + np.bitwise_count((queries[query] ^ values[node]) & masks[node] & ~above)
            near = apart <= distance
            query, node, apart = query[near], node[near], apart[near]
        return query, node


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same label, the smallest of their group."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return
        np.minimum.at(labels, high, low)
        while (labels != (up := labels[labels])).any():
            labels[:] = up


def _rank(codes: np.ndarray) -> np.ndarray:
    """As :func:`gray_rank`, signed as Spark orders it."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes.view(np.int64)


def _connect(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links that connect the codes of one part with each other and with its visitors.

    A row has a code ``source`` and the ``code`` it shows here: its own at home, elsewhere one a bit away.
    """
    sources, node = np.unique(rows["source"].to_numpy(), return_inverse=True)
    codes, at_home = rows["code"].to_numpy().view(np.uint64), (rows["source"] == rows["code"]).to_numpy()
    own, guests = np.flatnonzero(at_home), np.flatnonzero(~at_home)
    own, guests = own[np.argsort(_rank(codes[own]))], guests[np.argsort(codes[guests])]
    labels = np.arange(len(sources))
    same = codes[guests[1:]] == codes[guests[:-1]]
    if distance == 2:  # guests that show the same code are a bit away from it each
        _merge(labels, node[guests[1:][same]], node[guests[:-1][same]])
    tree = GrayTree(codes[own])
    for visitors, within in ((own, distance), (guests, distance - 1)):
        for at in range(0, len(visitors) if len(own) else 0, 1_000):
            some = visitors[at : at + 1_000]
            query, found = tree.search(codes[some], within)
            _merge(labels, node[some[query]], node[own[found]])
    linked = np.flatnonzero(labels != np.arange(len(sources)))
    return pd.DataFrame({"src": sources[linked], "dst": sources[labels[linked]]})


def link_codes(codes: DataFrame, distance: int, capacity: int = 50_000, least: int = 16, most: int = 4_096) -> DataFrame:
    """Links ``src, dst`` that connect all distinct codes within ``distance`` bits, at most 2, of each other.

    A part holds about ``capacity`` codes. There are at least ``least`` parts, so that
    few codes are spread over tasks too, and at most ``most``.
    """
    if not 0 <= distance <= 2:
        raise ValueError(f"distance is {distance}, not 0 to 2 bits")
    distinct = codes.select("code").distinct().checkpoint()
    parts = min(most, max(least, -(-distinct.count() // capacity)))
    cuts = F.percentile_approx(gray_rank(F.col("code")), [i / parts for i in range(1, parts)] or [0.5], 10 * most)
    first = np.unique(np.array(distinct.agg(cuts).first()[0] or [], np.int64))
    if not len(first) or not distance:
        return codes.sparkSession.createDataFrame([], "src bigint, dst bigint")
    flips = np.append(np.uint64(0), np.uint64(1) << np.arange(64, dtype=np.uint64))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source = batch.column(0).to_numpy()
            shown = source.view(np.uint64)[:, None] ^ flips
            part = np.searchsorted(first, _rank(shown), "right").astype(np.int32)
            away = part != part[:, :1]
            away[:, 0] = True
            row = np.nonzero(away)[0]
            columns = [pa.array(source[row]), pa.array(shown[away].view(np.int64)), pa.array(part[away])]
            yield pa.RecordBatch.from_arrays(columns, ["source", "code", "part"])

    sent = distinct.mapInArrow(send, "source bigint, code bigint, part int")
    return sent.groupBy("part").applyInPandas(lambda rows: _connect(rows, distance), "src bigint, dst bigint")


def group_similar(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Per document ``doc_id, code, component_id``: the groups of near-duplicates.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents whose
    fingerprints differ in at most ``distance`` bits are linked, and a group is
    everything links reach. Its ``component_id`` is its smallest ``doc_id``. Null and
    empty texts share the fingerprint 0 and are linked like any other; repeated rows
    give a row each; null ids never name a group unless it has no other.
    """
    codes = fingerprints(docs, shingle).checkpoint()
    first = codes.groupBy("code").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    # Components read the links again after every step, so the search is done once and kept.
    linked = components(link_codes(first, distance).checkpoint())
    names = first.join(linked, F.col("code") == F.col("node"))
    smallest = names.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = names.join(smallest, "component").select("code", "smallest")
    groups = first.join(moved, "code", "left").select("code", "copies", F.coalesce("smallest", "first").alias("component_id"))
    return lookup(codes, groups.checkpoint(), "code", "copies").select("doc_id", "code", "component_id")
