"""What the nearest offers around every line on the sphere ask.

Lines are dealt into parts, rectangles of latitude and longitude that hold about
equally many lines, and a part is searched in one task. Offers just beyond its border
count too: each small block of lines knows within which distance its nearest offers
must lie, and asks the parts around for those in its surroundings. In a crowded area
these are small, so a line is sent about once, however dense the lines are.

Within a task, distances are taken in space, which has no seams at the poles or the
date line.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH = 6_371_000.0  # radius in metres
_CHUNK = 30_000  # lines of a part, about
_TASKS = 4_096  # most tasks of a search
_STEPS = 1_000  # quantiles from which the borders of parts are chosen
_BOX = ["x0", "y0", "z0", "x1", "y1", "z1"]
_LINE = "line_no bigint, id bigint, price double, kind string, latitude double, longitude double, nth int"


class Parts(NamedTuple):
    """Strips of latitude, each cut by longitude; every list of lower borders starts at minus infinity."""

    norths: list[float]
    easts: list[list[float]]
    firsts: list[int]  # number of each strip's first part

    def near(self, at: np.ndarray, reach: float) -> set[int]:
        """Parts that may hold something within ``reach`` metres of the given points in space."""
        lat, lon = np.degrees(np.arcsin(np.clip(at[:, 2] / EARTH, -1, 1))), np.degrees(np.arctan2(at[:, 1], at[:, 0]))
        angle, steepest = 2 * np.arcsin(min(1.0, reach / 2 / EARTH)) + 1e-9, np.radians(np.abs(lat).max())
        around = 360.0 if steepest + angle >= np.pi / 2 else np.degrees(np.arcsin(min(1.0, np.sin(angle) / np.cos(steepest)))) + 1e-7
        south, north = lat.min() - np.degrees(angle), lat.max() + np.degrees(angle)
        found = set()
        for strip in range(bisect_right(self.norths, south) - 1, bisect_right(self.norths, north)):
            for turn in (-360, 0, 360):
                west, east = lon.min() - around + turn, lon.max() + around + turn
                if west <= 180 and east >= -180:
                    cuts = self.easts[strip]
                    found.update(self.firsts[strip] + i for i in range(bisect_right(cuts, west) - 1, bisect_right(cuts, east)))
        return found


def _borders(quantiles: list[float], parts: int) -> list[float]:
    parts = min(_STEPS, parts)
    return [float("-inf"), *sorted({quantiles[i * _STEPS // parts] for i in range(1, parts)})]


def _deal(lines: DataFrame) -> tuple[DataFrame, Parts]:
    """``lines`` with the number of their ``part``, and the parts."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    north = F.degrees(F.asin(F.sin(lat)))
    east = F.degrees(F.atan2(F.sin(lon) * F.cos(lat), F.cos(lon) * F.cos(lat)))
    steps = [i / _STEPS for i in range(_STEPS + 1)]

    def below(cuts: Column, value: Column) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut <= value)) - 1

    total, quantiles = lines.agg(F.count("*"), F.percentile_approx(north, steps)).first()
    norths = _borders(quantiles, int(np.ceil(np.sqrt(total / _CHUNK))))
    strip = below(F.lit(norths), north)
    held = {s: (n, q) for s, n, q in lines.groupBy(strip.alias("strip")).agg(F.count("*"), F.percentile_approx(east, steps)).collect()}
    easts = [_borders(held[s][1], -(-held[s][0] // _CHUNK)) if s in held else [float("-inf")] for s in range(len(norths))]
    firsts = [0, *np.cumsum([len(cuts) for cuts in easts]).tolist()]
    part = F.element_at(F.lit(firsts), strip + 1) + below(F.element_at(F.lit(easts), strip + 1), east)
    return lines.withColumn("part", part.cast("int")), Parts(norths, easts, firsts)


def _in_space(lines: pa.Table) -> np.ndarray:
    lat, lon = (np.radians(lines[name].to_numpy()) for name in ("latitude", "longitude"))
    return EARTH * np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _offers(lines: pa.Table, count: int) -> np.ndarray:
    """Which lines are offers: the first ``count`` priced ones of a spot."""
    return lines["price"].is_valid().to_numpy() & (lines["nth"].to_numpy() <= count)


def _kinds(lines: pa.Table) -> Iterator[tuple[str, np.ndarray]]:
    kinds = lines["kind"].combine_chunks().dictionary_encode()
    codes = kinds.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    for which in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1) if len(order) else []:
        yield kinds.dictionary[codes[which[0]]].as_py(), which


def _blocks(at: np.ndarray, own: np.ndarray, offers: np.ndarray, count: int, reach: float) -> Iterator[tuple]:
    """Small blocks of the lines ``own``, with their reach and the offers within it.

    ``count`` offers inside a block's box are at most its diagonal away from each of its
    lines. Whole metres can hide almost one metre more.
    """
    low, high = at[own].min(axis=0), at[own].max(axis=0)
    there = at[offers]
    if np.count_nonzero(((there >= low) & (there <= high)).all(axis=1)) >= count:
        reach = min(reach, float(np.linalg.norm(high - low)) + 1.01)
    offers = offers[((there >= low - reach) & (there <= high + reach)).all(axis=1)]
    if len(own) <= 2 * count:
        yield own, offers, reach, (*(low - reach), *(high + reach))
        return
    order = np.argpartition(at[own, np.argmax(high - low)], len(own) // 2)
    for half in (order[: len(own) // 2], order[len(own) // 2 :]):
        yield from _blocks(at, own[half], offers, count, reach)


def nearest_prices(lines: DataFrame, k: int, farthest: float) -> DataFrame:
    """``lines`` with the number, lower median price and largest distance of their ``k`` nearest offers.

    ``lines`` has ``line_no, id, price, kind, latitude, longitude`` and ``nth``, the
    line's place among those at its spot, priced ones first, or 0 at a spot of at most
    ``k + 1`` lines. Offers are priced lines of the same kind, at most ``farthest``
    metres away, equally near ones by line; a line is never its own offer.
    """
    count, widest = k + 1, farthest + 1.0
    dealt, parts = _deal(lines)
    dealt = dealt.repartition(min(parts.firsts[-1], _TASKS), "part")

    def ask(own: pa.Table) -> pa.Table:
        """Boxes around this part's blocks that reach into other parts."""
        at, offered, home, asked = _in_space(own), _offers(own, count), own["part"][0].as_py(), []
        for kind, which in _kinds(own):
            for block, _, reach, box in _blocks(at, which, which[offered[which]], count, widest):
                asked += [(other, home, kind, *box) for other in parts.near(at[block], reach) if other != home]
        columns = zip(*asked) if asked else [[]] * 9
        types = [pa.int32(), pa.int32(), pa.string(), *[pa.float64()] * 6]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["asked", "home", "kind", *_BOX])

    def answer(own: pa.Table, asked: pa.Table) -> pa.Table:
        """This part's offers within the boxes, once for each part that asks."""
        at, offered, wanted = _in_space(own), _offers(own, count), {}
        of_kind = {kind: which[offered[which]] for kind, which in _kinds(own)}
        boxes = np.column_stack([asked[name].to_numpy() for name in _BOX])
        for home, kind, box in zip(asked["home"].to_pylist(), asked["kind"].to_pylist(), boxes):
            which = of_kind.get(kind, np.empty(0, np.int64))
            inside = which[((at[which] >= box[:3]) & (at[which] <= box[3:])).all(axis=1)]
            wanted.setdefault(home, np.zeros(len(at), bool))[inside] = True
        sent = [own.drop_columns("part").filter(pa.array(chosen)).append_column("home", pa.array(np.full(chosen.sum(), home, np.int32))) for home, chosen in wanted.items()]
        return pa.concat_tables(sent) if sent else own.slice(0, 0).rename_columns([*own.column_names[:-1], "home"])

    def search(own: pa.Table, beyond: pa.Table) -> pa.Table:
        size, own = len(own), own.drop_columns("part")
        everything = pa.concat_tables([own, beyond.select(own.column_names).cast(own.schema)]) if len(beyond) else own
        at, offered = _in_space(everything), _offers(everything, count)
        numbers, prices = everything["line_no"].to_numpy(), everything["price"].to_numpy()
        found, median, last = np.zeros(size, np.int64), np.zeros(size), np.zeros(size, np.int64)
        for _, which in _kinds(everything):
            offers, seekers = which[offered[which]], which[which < size]
            offers = offers[np.argsort(numbers[offers], kind="stable")]
            for block, near, _, _ in _blocks(at, seekers, offers, count, widest) if len(seekers) else ():
                if len(near):
                    found[block], median[block], last[block] = _summary(at, numbers, prices, block, near, k, farthest)
        none = found == 0
        own = own.select(["line_no", "id", "price", "kind", "latitude", "longitude", "nth"])
        for name, values in (("comparables", pa.array(found)), ("median_price", pa.array(median, mask=none)), ("farthest_metres", pa.array(last, mask=none))):
            own = own.append_column(name, values)
        return own

    asked = dealt.groupBy("part").applyInArrow(ask, "asked int, home int, kind string, " + ", ".join(f"{name} double" for name in _BOX))
    beyond = dealt.groupBy("part").cogroup(asked.groupBy("asked")).applyInArrow(answer, f"{_LINE}, home int")
    return dealt.groupBy("part").cogroup(beyond.groupBy("home")).applyInArrow(search, f"{_LINE}, comparables bigint, median_price double, farthest_metres bigint")


def _summary(at: np.ndarray, numbers: np.ndarray, prices: np.ndarray, block: np.ndarray, near: np.ndarray, k: int, farthest: float) -> tuple:
    """Number, lower median price and largest distance of the nearest offers of each line of a block."""
    apart = sum((at[block, axis, None] - at[near, axis]) ** 2 for axis in range(3))
    metres = np.floor(2 * EARTH * np.arcsin(np.minimum(1, np.sqrt(apart) / (2 * EARTH))) + 0.5).astype(np.int64)
    order = metres * len(near) + np.arange(len(near))
    if len(near) > k + 1:
        order = np.partition(order, k, axis=1)[:, : k + 1]
    order.sort(axis=1)
    far, which = np.divmod(order, len(near))
    which = near[which]
    counts = (far <= farthest) & (numbers[which] != numbers[block, None])
    counts &= np.cumsum(counts, axis=1) <= k
    found = counts.sum(axis=1)
    asked = np.sort(np.where(counts, prices[which], np.nan), axis=1)
    return found, asked[np.arange(len(block)), np.maximum(found - 1, 0) // 2], np.where(counts, far, 0).max(axis=1)
