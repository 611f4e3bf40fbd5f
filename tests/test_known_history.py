"""Listing history on two time axes equals a recount for every moment."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from roomtally import schemas
from roomtally.operators.landing import nearest_known
from roomtally.plans import known_history as K
from roomtally.plans import updates as U
from tests.compare import assert_same, duck, spark_rows

T0 = dt.datetime(2023, 4, 1)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_equals_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(K.listing_history_as_known(spark, root), duck(root), K.HISTORY_AS_KNOWN_SQL)


def test_what_is_still_known_is_the_listing_history(spark, odd):
    now = K.listing_history_as_known(spark, odd).where("known_to IS NULL").select("id", "valid_from", "valid_to", *K.STATE)
    assert spark_rows(now) == spark_rows(U.listing_history(spark, odd).select(*now.columns))


@pytest.mark.parametrize("later", [True, False])
def test_nearest_known_equals_plain_search(spark, later):
    """Made-up observations of three listings, landing in order, in reverse and at random."""
    draw = random.Random(5)
    seen = []
    for listing, landing in enumerate([lambda i: i, lambda i: -i, lambda i: draw.randrange(20)]):
        seen += [(listing, T0 + dt.timedelta(hours=7 * i), T0 + dt.timedelta(hours=landing(i))) for i in range(60)]
    want = set()
    for listing, at, landed in seen:
        known = [a for other, a, l in seen if other == listing and l <= landed and (a > at if later else a < at)]
        want.add((listing, at, (min if later else max)(known, default=None)))
    found = nearest_known(spark.createDataFrame(seen, "id int, at timestamp, landed timestamp"), later)
    assert {(r.id, r.at, r.near) for r in found.collect()} == want


def test_no_updates(spark):
    assert K.history_as_known(spark.createDataFrame([], schemas.LISTING_UPDATES)).count() == 0
