"""Star-schema questions and load steps against their reference SQL."""

from __future__ import annotations

import pytest

from roomtally.operators import clean as C
from roomtally.plans import star as S
from tests.compare import assert_same, duck

CASES = [
    (S.star_popular_neighbourhoods, S.POPULAR_NEIGHBOURHOODS_SQL),
    (S.star_room_types, S.ROOM_TYPES_SQL),
    (S.star_most_reviewed, S.MOST_REVIEWED_SQL),
    (S.star_least_reviewed, S.LEAST_REVIEWED_SQL),
    (S.star_available, S.AVAILABLE_SQL),
    (S.star_active_hosts, S.ACTIVE_HOSTS_SQL),
    (S.star_integrity_report, S.INTEGRITY_REPORT_SQL),
    (S.star_duplicate_location_tuples, S.DUPLICATE_LOCATION_TUPLES_SQL),
    (S.star_host_count_drift, S.HOST_COUNT_DRIFT_SQL),
    (S.star_shared_host_names, S.SHARED_HOST_NAMES_SQL),
    (S.star_listing_details, S.LISTING_DETAILS_SQL),
    (S.star_to_documents, S.STAR_TO_DOCUMENTS_SQL),
    (S.clean_star, C.CLEAN_FOR_STAR_SQL),
    (S.merge_new_hosts, S.MERGE_NEW_HOSTS_SQL),
    (S.build_location_rows, S.BUILD_LOCATION_ROWS_SQL),
    (S.build_review_rows, S.BUILD_REVIEW_ROWS_SQL),
    (S.star_rejects, S.REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_integrity_report_finds_injected_violations(spark):
    fact = spark.createDataFrame(
        [("1", 10, 100, 1000), ("1", 10, 100, 1000), ("2", 99, 100, 1000)],
        "accommodation_id string, host_id long, location_id long, review_id long",
    )
    host = spark.createDataFrame([(10,), (10,)], "host_id long")
    location = spark.createDataFrame([(100,)], "location_id long")
    reviews = spark.createDataFrame([(1000,)], "review_id long")
    got = {tuple(r) for r in S.integrity_report(fact, host, location, reviews).collect()}
    assert got == {
        ("duplicate_key", "star_accommodation", "accommodation_id", "1", 2),
        ("duplicate_key", "star_host", "host_id", "10", 2),
        ("orphan", "star_accommodation", "host_id", "99", 1),
    }


def test_generated_keys_follow_first_line(spark, small):
    rows = S.build_location_rows(spark, small).collect()
    ids = [r.location_id for r in rows]
    assert len(set(ids)) == len(ids)
    existing = spark.read.parquet(f"{small}/star_location.parquet").agg({"location_id": "max"}).first()[0]
    assert min(ids) > existing
