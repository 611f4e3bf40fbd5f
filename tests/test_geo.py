"""Host groups against a brute-force union-find; areas against nearest-centre checks."""

from __future__ import annotations

import math

import duckdb
import pytest

from roomtally.functions.parse import MISSING_TOKENS
from roomtally.operators.graph import components


def brute_force_groups(root: str) -> dict[int, tuple[int, int]]:
    rows = duckdb.sql(f"SELECT host_id, latitude, longitude FROM '{root}/listing_rows.parquet'").fetchall()
    parent: dict[int, int] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    at: dict[tuple, int] = {}
    for host, lat, lon in rows:
        if lat is None or lon is None or lat in MISSING_TOKENS or lon in MISSING_TOKENS:
            continue
        h = int(host)
        parent.setdefault(h, h)
        other = at.setdefault((lat, lon), h)
        a, b = find(h), find(other)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups: dict[int, list[int]] = {}
    for h in parent:
        groups.setdefault(find(h), []).append(h)
    return {h: (min(g), len(g)) for g in groups.values() for h in g}


def test_components_of_a_long_chain(spark):
    n = 200
    edges = spark.createDataFrame([(i + 1, i) for i in range(n)] + [(1000, 1001)], "src long, dst long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert all(got[i] == 0 for i in range(n + 1))
    assert got[1000] == got[1001] == 1000


def _unit(lat, lon):
    la, lo = math.radians(lat), math.radians(lon)
    return (math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la))
