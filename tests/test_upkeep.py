"""Merging duplicate dimension rows and refreshing hosts."""

from __future__ import annotations

import datetime as dt

import pytest

from roomtally import schemas
from roomtally.plans import upkeep as K
from roomtally.plans.loads import STAR_SCHEMAS, star_store
from roomtally.session import job_folder
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_merged_facts_match_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(K.merge_star_duplicates(spark, root), duck(root), K.MERGED_FACTS_SQL)


def test_merged_dimensions_have_no_duplicates_and_stay_so(spark, small):
    store = star_store(spark, small, job_folder(spark, "merge_test"))
    first = sorted(map(str, K.merge_duplicates(store, "once").collect()))
    for table, columns in (("location", schemas.LOCATION_KEY), ("reviews", schemas.REVIEW_KEY)):
        before = duck(small).execute(f"SELECT count(*) FROM (SELECT DISTINCT {', '.join(columns)} FROM star_{table})")
        merged = store.read(table, STAR_SCHEMAS[table])
        assert merged.count() == merged.select(*columns).distinct().count() == before.fetchone()[0]
    assert sorted(map(str, K.merge_duplicates(store, "again").collect())) == first


def test_moved_keys_treat_null_and_nan_as_equal(spark):
    nan = float("nan")
    rows = [(5, None, nan), (3, None, nan), (4, None, None), (9, "a", 1.0), (8, "A", 1.0)]
    moved = K.moved_keys(spark.createDataFrame(rows, "k long, name string, x double"), "k", ("name", "x"))
    assert [tuple(row) for row in moved.collect()] == [(5, 3)]


def test_hosts_take_latest_name_and_real_count(spark):
    host = spark.createDataFrame(
        [(1, "Ann", 1), (2, "Bob", 5), (3, "Cy", 0), (6, None, 1)], schemas.STAR_HOST
    )
    fact = spark.createDataFrame([("a", 1), ("b", 2), ("f", 6)], "accommodation_id string, host_id long")
    lines = spark.createDataFrame(
        [("a", 1, "Ann", 7), ("c", 2, "Bobby", 8), ("c", 2, None, 9)],
        "accommodation_id string, host_id int, host_name string, line_no long",
    )
    day = lambda n: dt.datetime(2024, 1, n)
    # Listing b moves to the new host 4 and stays there: the older row lands later.
    moves = [("b", 4, "Di", "x", 1, day(3), day(3)), ("b", 2, "Old", "x", 2, day(2), day(9))]
    updates = spark.createDataFrame(
        moves + moves[:1],
        "accommodation_id string, host_id int, host_name string, src_file string, line_no long, "
        "scraped_at timestamp, landed_at timestamp",
    )
    found = {tuple(row) for row in K.refreshed_hosts(host, fact, lines, updates).collect()}
    assert found == {
        (1, "Ann", 1, "unchanged"),
        (2, "Old", 1, "changed"),
        (3, "Cy", 0, "unchanged"),
        (4, "Di", 1, "new"),
        (6, None, 1, "unchanged"),
    }
