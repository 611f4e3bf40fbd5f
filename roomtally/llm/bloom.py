"""Blocked Bloom filters built and probed with built-in functions.

A filter is an array of 64-bit blocks. A key's hash picks one block and four
bits in it, so a probe touches a single array element. The filter has a fixed
largest size, whatever the number of keys; more keys only mean more false hits,
which an exact join behind it removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 17  # 1 MB


def blocks_for(keys: int) -> int:
    """Number of blocks for a number of keys: 16 bits a key, a power of two, at most ``MAX_BLOCKS``."""
    return min(MAX_BLOCKS, 1 << max(0, (keys - 1) // 4).bit_length())


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 24), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    one, bits = F.lit(1).cast("long"), F.lit(0).cast("long")
    for i in range(4):
        place = F.shiftright(F.xxhash64(key), 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", one, place))
    return bits


def build_filter(keys: DataFrame, key: str, blocks: int) -> Column:
    """The filter over column ``key`` as a scalar subquery, to use with :func:`might_contain`."""
    held = keys.where(F.col(key).isNotNull())
    held = held.groupBy(_block(F.col(key), blocks).alias("block")).agg(F.bit_or(_bits(F.col(key))).alias("bits"))
    every = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")).join(held, "block", "left")
    row = F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return every.agg(F.transform(F.array_sort(F.collect_list(row)), lambda b: b["bits"])).scalar()


def might_contain(built: Column, key: Column, blocks: int) -> Column:
    """True for every key in the filter, and for few others."""
    bits = _bits(key)
    return F.element_at(built, _block(key, blocks) + 1).bitwiseAND(bits) == bits
