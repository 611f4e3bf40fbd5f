"""Applying updates to the star: upserted rows against a brute-force SQL answer."""

from __future__ import annotations

import tempfile

import pytest

from roomtally import schemas
from roomtally.plans import star as S
from roomtally.plans import upserts as Q
from roomtally.plans.loads import star_store
from roomtally.plans.updates import _double_bad, _long_bad, _missing
from roomtally.sources import tables
from tests.compare import duck

_VALID = " AND ".join(
    f"NOT {cond}"
    for cond in [
        _long_bad("minimum_nights", True),
        _long_bad("number_of_reviews", True),
        _long_bad("calculated_host_listings_count", True),
        _long_bad("availability_365", True),
        _long_bad("number_of_reviews_ltm", True),
        f"({_missing('host_id')} OR TRY_CAST(trunc(TRY_CAST(host_id AS DECIMAL(38,18))) AS INTEGER) IS NULL)",
        _double_bad("latitude"),
        _double_bad("longitude"),
    ]
)

LATEST_ACCEPTED_SQL = f"""
SELECT id, TRY_CAST(minimum_nights AS DOUBLE) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, landed_at DESC, src_file DESC,
                                line_no DESC) AS rk
  FROM listing_updates WHERE {_VALID})
WHERE rk = 1 AND NOT {_missing('latitude')} AND NOT {_missing('longitude')}
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_upsert_matches_latest_valid_rows(spark, request, which):
    root = request.getfixturevalue(which)
    store = star_store(spark, root, tempfile.mkdtemp(dir="/tmp"))
    got = {(r.accommodation_id, float(r.minimum_nights)) for r in Q.upsert_into(
        tables.listing_updates(spark, root), store, run_id="u").collect()}
    want = {(i, int(float(m))) for i, m in duck(root).execute(LATEST_ACCEPTED_SQL).fetchall()}
    assert got == {(i, float(m)) for i, m in want}

    fact = store.read("accommodation", schemas.STAR_ACCOMMODATION)
    old = spark.read.parquet(f"{root}/star_accommodation.parquet")
    new_ids = {i for i, _ in want}
    assert fact.count() == old.where(~old.accommodation_id.isin(list(new_ids))).count() + len(new_ids)

    report = S.integrity_report(
        fact.where(fact.accommodation_id.isin(list(new_ids))),
        store.read("host", schemas.STAR_HOST),
        store.read("location", schemas.STAR_LOCATION),
        store.read("reviews", schemas.STAR_REVIEWS),
    ).where("kind = 'orphan'")
    assert report.count() == 0


def test_upsert_restart_publishes_once(spark, small):
    store = star_store(spark, small, tempfile.mkdtemp(dir="/tmp"))
    rows = tables.listing_updates(spark, small)
    a = Q.upsert_into(rows, store, run_id="same").count()
    versions = len(store.commits())
    b = Q.upsert_into(rows, store, run_id="same").count()
    assert a == b and len(store.commits()) == versions


def test_new_host_keeps_the_name_of_its_first_observation(spark, small):
    """A made-up host is renamed between two observations of its only listing."""
    store = star_store(spark, small, tempfile.mkdtemp(dir="/tmp"))
    row = tables.listing_updates(spark, small).where("id IS NOT NULL").limit(1).selectExpr(
        "* EXCEPT (id, host_id, host_name, scraped_at, price, latitude, longitude, minimum_nights, number_of_reviews,"
        " number_of_reviews_ltm, calculated_host_listings_count, availability_365, reviews_per_month)",
        "'77' AS id", "'2000000001' AS host_id", "'1.5' AS latitude", "'2.5' AS longitude", "'2' AS minimum_nights",
        "'9' AS number_of_reviews", "'4' AS number_of_reviews_ltm", "'1' AS calculated_host_listings_count",
        "'30' AS availability_365", "'0.5' AS reviews_per_month",
        "inline(array(struct('First' AS host_name, timestamp'2023-05-01' AS scraped_at, '80' AS price),"
        " struct('Second' AS host_name, timestamp'2023-06-01' AS scraped_at, '90' AS price)))",
    )
    fact = Q.upsert_into(row, store, run_id="renamed").collect()
    assert [(r.accommodation_id, r.price) for r in fact] == [("77", 90.0)]
    host = store.read("host", schemas.STAR_HOST).where("host_id = 2000000001").collect()
    assert [h.host_name for h in host] == ["First"]
    place = store.read("location", schemas.STAR_LOCATION).where(f"location_id = {fact[0].location_id}").first()
    review = store.read("reviews", schemas.STAR_REVIEWS).where(f"review_id = {fact[0].review_id}").first()
    assert (place.latitude, place.longitude, review.number_of_reviews) == (1.5, 2.5, 9)
