"""Snapshot analytics against reference SQL, sketches against exact counts."""

from __future__ import annotations

import math

import pytest

from roomtally.plans import snapshot as N
from tests.compare import assert_same, duck

CASES = [
    (N.top_neighbourhoods_per_city, N.TOP_NEIGHBOURHOODS_SQL),
    (N.price_outliers_by_city, N.PRICE_OUTLIERS_SQL),
    (N.long_stay_share_by_city, N.LONG_STAY_SQL),
    (N.city_room_type_mix, N.ROOM_TYPE_MIX_SQL),
    (N.price_band_distribution, N.PRICE_BANDS_SQL),
    (N.host_concentration_by_city, N.HOST_CONCENTRATION_SQL),
    (N.neighbourhood_name_variants, N.NAME_VARIANTS_SQL),
    (N.neighbourhood_review_activity, N.REVIEW_ACTIVITY_SQL),
    (N.host_portfolio, N.HOST_PORTFOLIO_SQL),
    (N.snapshot_host_name_conflicts, N.HOST_NAME_CONFLICTS_SQL),
    (N.snapshot_vs_loaded_hosts, N.SNAPSHOT_VS_LOADED_HOSTS_SQL),
    (N.extract_cast_failures, N.CAST_FAILURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_cast_failures_found_in_odd_updates(spark, odd):
    rows = N.extract_cast_failures(spark, odd).collect()
    assert rows and all(r.source in ("listing_rows", "listing_updates") for r in rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_distinct_hosts_estimate_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(
        duck(root)
        .execute(
            f"SELECT {N._text('city')} AS city, count(DISTINCT host_id) FROM listing_rows GROUP BY 1"
        )
        .fetchall()
    )
    for r in N.approx_distinct_hosts_by_city(spark, root).collect():
        assert abs(r.hosts_estimate - exact[r.city]) <= 0.05 * exact[r.city]


def test_price_quantiles_rank_within_one_percent(spark, odd):
    con = duck(odd)
    con.execute(f"CREATE TEMP TABLE clean AS {N.CLEAN_FOR_DOCUMENTS_SQL}")
    for r in N.approx_price_quantiles_by_city(spark, odd).collect():
        prices = [p for (p,) in con.execute("SELECT price FROM clean WHERE city = ? AND price IS NOT NULL ORDER BY price", [r.city]).fetchall()]
        n = len(prices)
        assert r.priced == n
        for q, value in ((0.5, r.median_price), (0.9, r.p90_price)):
            assert value in prices
            lo, hi = prices.index(value), n - 1 - prices[::-1].index(value)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_stratified_and_reproducible(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    fraction = 0.05
    a = N.sample_listings_per_city(spark, root, fraction=fraction, seed=3)
    b = N.sample_listings_per_city(spark, root, fraction=fraction, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    kept = dict(a.groupBy("city").count().collect())
    totals = dict(spark.read.parquet(f"{root}/listing_rows.parquet").groupBy("city").count().collect())
    for city, n in totals.items():
        bound = 4 * math.sqrt(n * fraction * (1 - fraction)) + 1
        assert abs(kept.get(city, 0) - n * fraction) <= bound
