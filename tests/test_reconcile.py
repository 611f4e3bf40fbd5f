"""Cross-model checks against their reference SQL."""

from __future__ import annotations

import pytest

from roomtally.plans import reconcile as R
from tests.compare import assert_same, duck

CASES = [
    (R.reconcile_listings, R.RECONCILE_LISTINGS_SQL),
    (R.reconcile_room_types, R.RECONCILE_ROOM_TYPES_SQL),
    (R.reconcile_popular_neighbourhoods, R.RECONCILE_POPULAR_NEIGHBOURHOODS_SQL),
    (R.reconcile_available, R.RECONCILE_AVAILABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
