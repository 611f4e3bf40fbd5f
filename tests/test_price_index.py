"""The price index equals a fit of all listing and month constants at once."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from roomtally.plans import price_index as I
from roomtally.plans.updates import VALID_UPDATES_SQL
from roomtally.sources import tables
from tests.compare import duck

COLUMNS = "city string, id bigint, month int, price double"


def fitted(prices):
    """Levels of the months by least squares over the full design; only for months linked to the snapshot."""
    for city in {row[0] for row in prices}:
        own = [row for row in prices if row[0] == city]
        ids, months = sorted({r[1] for r in own}), sorted({r[2] for r in own} - {I.BASE})
        linked, grown = {I.BASE}, True
        while grown:
            near = {r[1] for r in own if r[2] in linked}
            grown = bool((more := {r[2] for r in own if r[1] in near} - linked))
            linked |= more
        design = np.zeros((len(own), len(ids) + len(months)))
        for at, (_, listing, month, _) in enumerate(own):
            design[at, ids.index(listing)] = 1
            if month != I.BASE:
                design[at, len(ids) + months.index(month)] = 1
        levels = np.linalg.lstsq(design, np.log([r[3] for r in own]), rcond=None)[0][len(ids) :]
        for month, level in zip(months, levels):
            count = sum(r[2] == month for r in own)
            yield (city, month), (count, math.exp(level) if month in linked else None)


def indexed(df):
    return {(r.city, 12 * r.month.year + r.month.month - 1): (r.listings, r.price_index) for r in df.collect()}


def check(found, want):
    assert found.keys() == want.keys()
    for key, (listings, level) in want.items():
        assert found[key] == (listings, level if level is None else pytest.approx(level, rel=1e-9)), key


def test_equals_full_fit_and_ignores_a_changing_mix(spark):
    make, prices, start = random.Random(5), [], 12 * 2023
    for listing in range(120):
        worth = make.uniform(30, 60)
        for month in range(5):
            # Cheap listings leave over time, dear ones come; everybody adds 2 % a month.
            if make.random() < (0.9 - month / 6 if listing % 2 else 0.2 + month / 6):
                prices.append(("steady", listing, start + month if month else I.BASE, worth * (1 if listing % 2 else 9) * 1.02**month))
                prices.append((None, listing, prices[-1][2], make.uniform(10, 900)))
    prices += [("apart", 1, I.BASE, 50.0), ("apart", 2, start + 1, 60.0), ("apart", 2, start + 2, 90.0), ("late", 3, start, 10.0)]
    found = indexed(I.price_index(spark.createDataFrame(prices, COLUMNS).repartition(4)))
    check(found, dict(fitted(prices)))
    assert found["steady", start + 4][1] == pytest.approx(1.02**4)
    assert found["apart", start + 2] == (1, None) and found["late", start] == (1, None)
    assert I.price_index(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_tables(spark, request, which):
    root = request.getfixturevalue(which)
    last = f"""SELECT city, 12 * year(scraped_at AT TIME ZONE 'UTC') + month(scraped_at AT TIME ZONE 'UTC') - 1 AS month, id, price
        FROM ({VALID_UPDATES_SQL}) WHERE price > 0
        QUALIFY row_number() OVER (PARTITION BY id, month ORDER BY scraped_at DESC, landed_at DESC, src_file DESC, line_no DESC) = 1"""
    counts = duck(root).execute(f"SELECT city, month, count(*) FROM ({last}) GROUP BY ALL").fetchall()
    prices = I.observed_prices(tables.listing_rows(spark, root), tables.listing_updates(spark, root))
    found = indexed(I.city_price_index(spark, root))
    assert {(c, m): n for c, m, n in counts} == {key: n for key, (n, _) in found.items()}
    check(found, dict(fitted([tuple(r) for r in prices.collect()])))
