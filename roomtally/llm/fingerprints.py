"""SimHash document fingerprints with built-in functions, and searches among them.

Every run of three words is a term; its hash votes on 64 signed bits, once for
each time it occurs. A text's fingerprint is the majority. Texts that share most
terms differ in few bits.

A search splits fingerprints into six blocks. Two fingerprints that differ in at
most three bits agree in three whole blocks at least, so one table per choice of
three blocks, keyed by their bits, brings all partners together.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCKS = (11, 11, 11, 11, 10, 10)  # bits
_LANES = 0x0000000100000001


def _shift(value: Column | int, bits: Column | int) -> Column:
    value = F.lit(value).cast("long") if isinstance(value, int) else value
    return F.call_function("shiftleft", value, F.lit(bits).cast("int") if isinstance(bits, int) else bits)


def terms(text: Column, run: int = 3) -> Column:
    """Hashes of every ``run`` words in a row, in lower case; a shorter text is one term."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - run, F.lit(0)))
    # Words enter the inner function as a variable, so the text is split once.
    return F.flatten(
        F.transform(
            F.array(words),
            lambda w: F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(run)])),
        )
    )


def simhash(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``code``, the fingerprint of column ``text``; rows with equal keys count as one text.

    Two bits' votes share a 64-bit sum, so a text may have four billion terms.
    """
    hashed = texts.select(*keys, F.explode(terms(F.col(text))).alias("term"))
    votes = [
        F.sum(F.shiftrightunsigned("term", i).bitwiseAND(F.lit(_LANES))).alias(f"votes{i}") for i in range(32)
    ]
    sums = hashed.groupBy(*keys).agg(F.count("*").alias("terms"), *votes)
    bits = []
    for i in range(32):
        low, high = F.col(f"votes{i}").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(f"votes{i}", 32)
        bits += [F.when(2 * low > F.col("terms"), _shift(1, i)).otherwise(0)]
        bits += [F.when(2 * high > F.col("terms"), _shift(1, i + 32)).otherwise(0)]
    return sums.select(*keys, reduce(Column.bitwiseOR, bits).alias("code"))


def likeness(a: Column, b: Column) -> Column:
    """Cosine similarity of two texts' terms that their fingerprints suggest, 0 to 1."""
    apart = F.bit_count(a.bitwiseXOR(b))
    return F.when(apart == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.cos(apart * (math.pi / 64))))


def _masks(radius: int) -> list[int]:
    """Bits of each choice of blocks that a pair within ``radius`` may agree in, as signed integers."""
    starts = [sum(_BLOCKS[:i]) for i in range(len(_BLOCKS))]
    blocks = [((1 << size) - 1) << start for size, start in zip(_BLOCKS, starts)]
    masks = [sum(choice) for choice in combinations(blocks, len(_BLOCKS) - radius)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def find_near(codes: DataFrame, queries: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``code, near, distance`` of distinct codes within ``radius`` (up to 5) bits.

    ``code`` comes from ``queries`` and ``near`` from ``codes``; both tables have a
    column ``code``, and null codes have no partners. A pair that several tables
    bring together is taken from the first of them only.
    """
    masks = _masks(radius)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col("code").bitwiseAND(F.lit(mask)) for mask in masks])
        distinct = rows.select("code").where(F.col("code").isNotNull()).distinct()
        return distinct.select(F.col("code").alias(name), F.posexplode(keys).alias("table", "key"))

    apart = F.col("code").bitwiseXOR(F.col("near"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(F.lit(mask)) == 0, i) for i, mask in enumerate(masks)])
    asked, held = tables(queries, "code").alias("q"), tables(codes, "near").alias("c")
    same = (F.col("q.table") == F.col("c.table")) & (F.col("q.key") == F.col("c.key"))
    pairs = asked.join(held, same & (F.bit_count(apart) <= radius) & (first == F.col("q.table")))
    return pairs.select("code", "near", F.bit_count(apart).alias("distance"))


def with_next(docs: DataFrame, rows_together: int = 4_000) -> DataFrame:
    """``doc_id``, ``text`` and the next document's ``next_id`` and ``next_text``, by ascending id; the last is followed by the first.

    Ids are cut into ranges of about ``rows_together`` documents, at most 2^17 of
    them, and each range gets a copy of the document that follows it. So no task
    sorts more than a range, and the copied documents' ids are few enough to
    broadcast. Null texts count as empty; null ids have no next document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ends = texts.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("doc_id").alias("rows")).first()
    low, span = ends.low or 0, (ends.high or 0) - (ends.low or 0) + 1
    width = max(-(-span // (1 << 17)), -(-span * rows_together // max(ends.rows, 1)))
    placed = texts.withColumn("range", F.floor((F.col("doc_id") - low) / F.lit(width)))
    firsts = placed.where("range IS NOT NULL").groupBy("range").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(order), F.max("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = firsts.select(F.col("first").alias("doc_id"), before.alias("before"))
    copies = placed.join(F.broadcast(firsts), "doc_id").select("doc_id", "text", F.col("before").alias("range"))
    every = placed.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)))
    order = Window.partitionBy("range").orderBy("copy", "doc_id")
    follow = every.select(
        "doc_id",
        "text",
        "copy",
        F.when(F.col("range").isNotNull(), F.lead("doc_id").over(order)).alias("next_id"),
        F.when(F.col("range").isNotNull(), F.lead("text").over(order)).alias("next_text"),
    )
    return follow.where(~F.col("copy")).drop("copy")
