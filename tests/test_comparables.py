"""Comparable prices: the nearest listings found through cubes equal a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from roomtally.operators import lookup, nearest
from roomtally.plans import comparables as C
from tests.compare import assert_same, duck

COLUMNS = "line_no bigint, id bigint, price double, room_type string, latitude double, longitude double"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_equals_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(C.comparable_prices(spark, root), duck(root), C.COMPARABLE_PRICES_SQL)


def plain(rows, k, farthest):
    for line, id_, price, room, lat, lon in rows:
        near = []
        for other, _, asked, kind, y, x in rows:
            a, b = math.radians(lat), math.radians(y)
            half = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(x - lon) / 2) ** 2
            metres = math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(half))) + 0.5)
            if other != line and kind == room and asked is not None and metres <= farthest:
                near.append((metres, other, asked))
        near = sorted(near)[:k]
        prices = sorted(p for _, _, p in near)
        yield line, id_, price, len(near), prices[(len(near) - 1) // 2] if near else None, near[-1][0] if near else None


@pytest.mark.parametrize("k,farthest,chunk", [(3, 2_000, 20_000), (5, 300, 7), (1, 2, 20_000)])
def test_crowded_spots_poles_and_date_line(spark, monkeypatch, k, farthest, chunk):
    monkeypatch.setattr(nearest, "_CHUNK", chunk)
    monkeypatch.setattr(lookup, "HEAVY", 2)
    make = random.Random(k)
    places = [(51.5, -0.1, 0), (51.5, -0.1, 0.0002), (0.0, 180.0, 0.005), (0.0, -179.999, 0.002), (89.999, 0.0, 0.001), (89.999, 90.0, 0.001), (10.0, 10.0, 0.1)]
    rows = []
    for line in range(400):
        lat, lon, spread = make.choice(places)
        price = make.choice([None, 0.0, 50.0, 80.0, 120.5])
        rows.append((line, line % 7, price, make.choice(["Private room", None]), lat + make.uniform(0, spread), lon - make.uniform(0, spread)))
    found = C.with_comparables(spark.createDataFrame(rows, COLUMNS).repartition(4), k, farthest)
    assert {tuple(row) for row in found.collect()} == set(plain(rows, k, farthest))
    assert C.with_comparables(spark.createDataFrame([], COLUMNS)).count() == 0


def test_crowded_spots_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(C, "_FEW", 0)
    rows = [(line, line, None if line % 5 == 0 else float(line % 11), "Private room", 51.5 + line % 3 / 10_000, -0.1) for line in range(60)]
    found = C.with_comparables(spark.createDataFrame(rows, COLUMNS), 3, 500)
    assert sorted(tuple(row) for row in found.collect()) == sorted(plain(rows, 3, 500))


def test_a_denser_area_does_not_widen_the_search():
    def met(lines):
        at = np.column_stack([np.random.default_rng(1).uniform(0, 4_000, (lines, 2)), np.zeros(lines)])
        every = np.arange(lines)
        return sum(len(own) * len(near) for own, near, *_ in nearest._blocks(at, every, every, 21, 2_001.0)) / lines

    assert met(32_000) < 1.5 * met(2_000)
