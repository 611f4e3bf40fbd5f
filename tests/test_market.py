"""The market at each month's end against its reference SQL."""

from __future__ import annotations

import pytest

from roomtally.plans import market as M
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(M.monthly_city_market(spark, root), duck(root), M.MONTHLY_MARKET_SQL)
