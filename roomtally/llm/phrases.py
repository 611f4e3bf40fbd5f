"""Word phrases that occur together more often than their parts explain.

Frequent phrases are found by partitioning. The documents are divided into a few
shards, each mined completely at a support lowered to its share: a phrase with
``support`` occurrences in all must reach ``support / shards`` in at least one of
them. The union of the shards' frequent phrases is then counted exactly over all
documents. A shard is mined by as many tasks as it has partitions, and from short
phrases to long ones: a phrase is only considered if both phrases one word shorter
inside it were frequent.

Frequent phrases are passed on as bitmaps of fixed size. Phrases that share a bit
with one are counted too and dropped by their true count, so more data makes the
bitmaps less selective, never the result wrong.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.llm.stored import stored

_SLICE = 4 << 20  # bytes of text that a task cuts into words at once
_SPREAD = 64  # parts of a language that are ranked on their own first
_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that mixes word hashes

_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_WORD, _BLANK, _END = range(3)
_KIND = np.array([_BLANK if chr(b) in " \t" else _END if chr(b) in ".,;:!?\n\v\f\r" else _WORD for b in range(256)], np.uint8)


class Words(NamedTuple):
    """The words of several texts in order."""

    index: np.ndarray  # place of each word among the distinct ones
    distinct: pa.Array
    piece: np.ndarray  # rises where a phrase can't continue
    lang: np.ndarray  # place of each word's language among ``langs``
    langs: pa.Array


def cut_words(texts: pa.Array, langs: pa.Array) -> Words:
    """Words between blanks, A-Z in lower case; punctuation, line ends and a text's end close a piece."""
    texts = pc.fill_null(texts, "").cast(pa.binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    begins = offsets[:-1] - offsets[0]
    kind = _KIND[held]
    inside = kind == _WORD
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    own = begins[begins < len(held)]
    first[own] = inside[own]
    starts = np.flatnonzero(first)
    cuts = np.append(np.flatnonzero(first[inside]), np.count_nonzero(inside)).astype(np.int32)
    buffers = [None, pa.py_buffer(cuts), pa.py_buffer(_LOWER[held[inside]])]
    words = pa.Array.from_buffers(pa.binary(), len(starts), buffers).dictionary_encode()
    ends = np.sort(np.concatenate([np.flatnonzero(kind == _END), begins]))
    named = pc.fill_null(langs, "und").dictionary_encode()
    lang = named.indices.to_numpy()[np.searchsorted(begins, starts, "right") - 1]
    return Words(words.indices.to_numpy().astype(np.int64), words.dictionary, np.searchsorted(ends, starts, "right"), lang, named.dictionary)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """The words of each batch, a bounded amount of text at a time; a longer text comes alone."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(size):
            before = size[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(size, before + _SLICE, "right")))
            part = batch.slice(at, end - at)
            yield part, cut_words(part.column("text"), part.column("lang"))
            at = end


def _places(words: Words, size: int) -> np.ndarray:
    """Where a phrase of ``size`` words starts."""
    last = words.piece[size - 1 :]
    return np.flatnonzero(words.piece[: len(last)] == last)


def _hashes(words: Words) -> Iterator[np.ndarray]:
    """For 1, 2, ... words, a hash of the language and the words from each place on."""
    each = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)[words.index]
    code = pd.util.hash_array(words.langs.to_numpy(zero_copy_only=False), categorize=False)[words.lang]
    for size in range(len(each)):
        code = (code[: len(each) - size] ^ each[size:]) * _STEP
        code ^= code >> np.uint64(29)
        yield code


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes have their bit set."""
    at = hashes & np.uint64(len(bitmap) * 64 - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _mine(docs: DataFrame, size: int, support: int, shards: int, shorter: np.ndarray | None) -> DataFrame:
    """Hashes of the phrases of ``size`` words that are frequent in some shard and may be in all.

    ``shorter`` marks the frequent phrases of one word less. Where a phrase is not
    frequent it stays below the lowered support, which bounds its count in all shards.
    """
    lowered = -(-support // shards)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, words in _slices(batches):
            codes = list(islice(_hashes(words), size))
            if len(codes) < size:
                continue
            places = _places(words, size)
            if shorter is not None:
                marked = _marked(shorter, codes[-2])
                places = places[marked[places] & marked[places + 1]]
            hashes, counts = np.unique(codes[-1][places], return_counts=True)
            shard = np.full(len(hashes), part.column("shard")[0].as_py(), np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(hashes.view(np.int64)), pa.array(counts)], ["shard", "hash", "count"])

    placed = docs.withColumn("shard", F.spark_partition_id() % shards)
    local = placed.mapInArrow(count, "shard int, hash bigint, count bigint").groupBy("shard", "hash").agg(F.sum("count").alias("count"))
    frequent = local.where(F.col("count") >= lowered).groupBy("hash")
    most = F.sum("count") + (shards - F.count("*")) * (lowered - 1)
    return frequent.agg(most.alias("most")).where(F.col("most") >= support).select("hash")


def _bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of ``bits`` bits, a power of two, with the bit of every hash set."""
    place = F.col("hash").bitwiseAND(F.lit(bits - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    rows = hashes.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(max(1, bits >> 6), np.uint64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def _numbers(words: Words, places: np.ndarray, size: int) -> np.ndarray:
    """A number per place, equal only for the same phrase of ``size`` words in the same language."""
    number, below = words.lang[places].astype(np.int64), len(words.langs)
    for i in range(size):
        if below * len(words.distinct) >= 1 << 63:
            known, number = np.unique(number, return_inverse=True)
            below = len(known)
        number = number * len(words.distinct) + words.index[places + i]
        below *= len(words.distinct)
    return number


def _count(docs: DataFrame, frequent: list[np.ndarray]) -> DataFrame:
    """Occurrences ``lang, size, phrase, a`` of all phrases marked for their size, and of all words as size 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _slices(batches):
            total = np.bincount(words.lang, minlength=len(words.langs))
            yield _counted(words.langs, 0, pa.array([b""] * len(total), pa.binary()), total)
            for size, (bitmap, hashes) in enumerate(zip(frequent, _hashes(words)), 1):
                held = _places(words, size)
                held = held[_marked(bitmap, hashes[held])]
                _, some, counts = np.unique(_numbers(words, held, size), return_index=True, return_counts=True)
                some = held[some]
                parts = [words.distinct.take(pa.array(words.index[some + i])) for i in range(size)]
                phrase = parts[0] if size == 1 else pc.binary_join_element_wise(*parts, b" ")
                yield _counted(words.langs.take(pa.array(words.lang[some])), size, phrase, counts)

    counted = docs.mapInArrow(count, "lang string, size int, phrase binary, a bigint")
    return counted.groupBy("lang", "size", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("a").alias("a"))


def _counted(langs: pa.Array, size: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    sizes = pa.array(np.full(len(counts), size, np.int32))
    return pa.RecordBatch.from_arrays([langs, sizes, phrases, pa.array(counts.astype(np.int64))], ["lang", "size", "phrase", "a"])


def frequent_phrases(docs: DataFrame, longest: int = 3, support: int = 10, shards: int = 4, bits: int = 1 << 26) -> DataFrame:
    """Phrases ``lang, size, phrase, a`` of up to ``longest`` words that occur ``support`` times or more.

    Counts are exact and cover all documents. Size 0, an empty phrase, counts all
    words of a language. ``docs`` has ``text`` and ``lang``, other columns are
    ignored; a null text is empty, a null language ``und``; repeated rows count each.
    """
    docs = docs.select("text", "lang")
    frequent: list[np.ndarray] = []
    for size in range(1, longest + 1):
        frequent.append(_bitmap(_mine(docs, size, support, shards, frequent[-1] if frequent else None), bits))
    return _count(docs, frequent).where((F.col("a") >= support) | (F.col("size") == 0))


def _words(first: int | Column, count: Column) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, longest: int = 3, support: int = 10, within: int = 50, top: int = 2_000, **mining: int) -> DataFrame:
    """Each language's best ``top`` phrases: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of ``a`` occurrences is cut into two parts that occur ``l`` and ``r``
    times; its score is a million times ``a * a / (l * r)``, rounded down, at the cut
    where that is lowest (of equal cuts the first). Phrases are left out when a longer
    frequent one holds them in ``within`` percent of their occurrences or more.
    ``n`` is the language's number of words. ``docs`` and ``mining`` are as in
    :func:`frequent_phrases`. No documents give no rows.
    """
    counts = stored(frequent_phrases(docs, longest, support, **mining), "phrases")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("size") - 1),
            lambda n: F.transform(F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: _words(i, n)),
        )
    )
    holders = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
    holders = holders.groupBy("lang", "phrase").agg(F.max("a").alias("held"))
    kept = phrases.join(holders, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("held") < within * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _words(1, F.col("cut")).alias("left"), _words(F.col("cut") + 1, F.col("size")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r"))
    exact = "decimal(38,0)"
    score = F.expr(f"(CAST(1000000 AS {exact}) * CAST(a AS {exact}) * CAST(a AS {exact})) div (CAST(l AS {exact}) * CAST(r AS {exact}))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    scored = scored.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score")

    # Parts of a language are cut to the top first, so that no task ranks a whole one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_SPREAD))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    total = counts.where("size = 0").select("lang", F.col("a").alias("n"))
    return best.where(F.col("rank") <= top).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
