"""Update-feed questions against their reference SQL."""

from __future__ import annotations

import pytest

from roomtally.plans import updates as U
from tests.compare import assert_same, duck

CASES = [
    (U.latest_listing_state, U.LATEST_STATE_SQL),
    (U.listing_history, U.HISTORY_SQL),
    (U.listing_price_changes, U.PRICE_CHANGES_SQL),
    (U.late_arrivals, U.LATE_ARRIVALS_SQL),
    (U.redelivered_lines, U.REDELIVERED_SQL),
    (U.daily_city_observations, U.DAILY_OBSERVATIONS_SQL),
    (U.snapshot_diff, U.SNAPSHOT_DIFF_SQL),
    (U.city_daily_prices, U.CITY_DAILY_PRICES_SQL),
    (U.missing_extract_lines, U.MISSING_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_daily_listing_estimate_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(
        duck(root)
        .execute("SELECT CAST(scraped_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT id) FROM listing_updates GROUP BY 1")
        .fetchall()
    )
    rows = U.approx_daily_active_listings(spark, root).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.listings_estimate - exact[r.day]) <= 0.05 * exact[r.day]


def test_history_intervals_do_not_overlap(spark, odd):
    rows = U.listing_history(spark, odd).orderBy("id", "valid_from").collect()
    by_id: dict[int, list] = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    for obs in by_id.values():
        assert sum(r.is_current for r in obs) == 1
        for a, b in zip(obs, obs[1:]):
            assert a.valid_to == b.valid_from


def test_missing_lines_are_runs_between_delivered_ones(spark):
    lines = [("a", 3), ("a", 4), ("a", 4), ("a", 8), ("a", 10), ("b", 7), ("A", 1)]
    found = U.missing_lines(spark.createDataFrame(lines, "src_file string, line_no bigint")).collect()
    assert sorted(map(tuple, found)) == [("a", 5, 7, 3), ("a", 9, 9, 1)]
