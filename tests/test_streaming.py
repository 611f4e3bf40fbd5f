"""Streams over made-up landing files end where the batch jobs do.

The update rows are made up for the test: repeated listings, an exact copy, a
line landed twice, a row landing days late, a row with junk in a strict
column, and two rows scraped at the same instant.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from roomtally import schemas
from roomtally.plans import documents, loads
from roomtally.plans import updates as U
from roomtally.sources import tables
from roomtally.sources.store import Store
from roomtally.streaming import feeds
from tests.compare import spark_rows

T0 = dt.datetime(2023, 4, 1, 8, 0, 0)


def row(file, line, scraped_h, landed_h, listing, price, nights="2", city="Arholnor"):
    return (
        file, line, T0 + dt.timedelta(hours=scraped_h), T0 + dt.timedelta(hours=landed_h), listing, f"n{listing}",
        "7", "Host", None, "West End", "38.4", "-118.4", "Private room", price, nights, "3", "2023-01-01", "0.1",
        "1", "100", "1", city,
    )


FIRST = [
    row("a.csv", 1, 0, 1, "10", "100"),
    row("a.csv", 2, 0, 1, "11", "200"),
    row("a.csv", 2, 0, 1, "11", "200"),                   # exact copy
    row("a.csv", 3, 1, 2, "12", "300", nights="abc"),     # junk in a strict column
    row("a.csv", 4, 2, 3, "10", "110"),
]
SECOND = [
    row("b.csv", 1, 30, 31, "10", "120"),
    row("b.csv", 2, -5, 80, "11", "999", city="Embermer"),  # scraped before its state, lands days late
    row("a.csv", 1, 0, 40, "10", "100"),                  # line landed again later
    row("b.csv", 3, 30, 32, "13", "NaN"),
    row("b.csv", 4, 30, 33, "13", "130"),                 # same scrape instant, lands later
]


def _write(spark, folder, rows):
    spark.createDataFrame(rows, schemas.LISTING_UPDATES).coalesce(1).write.parquet(folder)


def _two_sittings(spark, run):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    _write(spark, f"{work}/landing/part-1", FIRST)
    run(feeds.update_stream(spark, f"{work}/landing/*"), work)
    _write(spark, f"{work}/landing/part-2", SECOND)
    run(feeds.update_stream(spark, f"{work}/landing/*"), work)
    return work


def _all(spark):
    return spark.createDataFrame(FIRST + SECOND, schemas.LISTING_UPDATES)


def test_latest_state_stream(spark):
    work = _two_sittings(spark, lambda s, w: feeds.latest_state(s, Store(spark, f"{w}/t"), f"{w}/cp", buckets=4))
    got = spark_rows(feeds.state_table(Store(spark, f"{work}/t")))
    assert got == spark_rows(U.latest_state(_all(spark)))
    assert {r[0]: r[9] for r in got} == {10: 120.0, 11: 200.0, 13: 130.0}


def test_latest_state_writes_only_what_changed(spark, tmp_path):
    store = Store(spark, str(tmp_path / "table"))
    late = row("b.csv", 2, -5, 80, "11", "999")
    for number, landed in enumerate([FIRST, [row("b.csv", 1, 30, 31, "10", "120"), late], [late, FIRST[0]]]):
        _write(spark, str(tmp_path / "landing" / str(number)), landed)
        feeds.latest_state(feeds.update_stream(spark, str(tmp_path / "landing" / "*")), store, str(tmp_path / "checkpoint"), buckets=1)
    paths = store.paths("state_00000")
    assert [spark.read.parquet(path).count() for path in paths] == [2, 1]
    before = spark_rows(feeds.state_table(store))
    assert {r[0]: r[9] for r in before} == {10: 120.0, 11: 200.0}
    feeds.compact_latest_state(store)
    assert spark.read.parquet(*store.paths("state_00000")).count() == 2
    assert spark_rows(feeds.state_table(store)) == before


def test_late_arrivals_stream(spark):
    work = _two_sittings(spark, lambda s, w: feeds.late_arrivals(s, f"{w}/sink", f"{w}/cp"))
    got = spark_rows(spark.read.parquet(f"{work}/sink"))
    assert got == spark_rows(U.late_rows(_all(spark)))
    assert len(got) == 2


def test_drop_exact_duplicates_stream(spark):
    work = _two_sittings(spark, lambda s, w: feeds.drop_exact_duplicates(s, Store(spark, f"{w}/t"), f"{w}/cp"))
    assert spark_rows(feeds.distinct_rows(Store(spark, f"{work}/t"))) == spark_rows(_all(spark).distinct())


def test_copies_split_over_files_pass_once(spark):
    # Made-up copies of one row landing in two separate files.
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = Store(spark, f"{work}/t")
    copy = row("a.csv", 9, 0, 1, "30", "100")
    _write(spark, f"{work}/landing/part-1", [copy] * 50)
    _write(spark, f"{work}/landing/part-2", [copy] * 50 + [row("a.csv", 9, 0, 2, "30", "100")])
    feeds.drop_exact_duplicates(feeds.update_stream(spark, f"{work}/landing/*", files_per_trigger=1), store, f"{work}/cp")
    assert feeds.distinct_rows(store).count() == 2


def test_an_extract_in_many_files_is_one_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path / "table"))
    for i, landed in enumerate(FIRST):
        _write(spark, str(tmp_path / "landing" / str(i)), [landed])
    feeds.documents_from_updates(feeds.update_stream(spark, str(tmp_path / "landing" / "*")), store, str(tmp_path / "checkpoint"))
    assert len(store.commits()) == 1
    assert store.read("documents", schemas.DOCUMENT).count() == len(FIRST) - 1


def test_daily_observations_stream(spark):
    work = _two_sittings(spark, lambda s, w: feeds.daily_city_observations(s, Store(spark, f"{w}/t"), f"{w}/cp"))
    got = spark_rows(feeds.daily_city_totals(Store(spark, f"{work}/t")))
    assert got == spark_rows(U.daily_observations(_all(spark)))
    store = Store(spark, f"{work}/t")
    feeds.compact_daily_city(store)
    assert len(store.paths("deltas")) == 1 and len(store.paths("keys")) == 1
    assert spark_rows(feeds.daily_city_totals(store)) == got


def test_documents_stream_and_quarantine(spark):
    work = _two_sittings(spark, lambda s, w: feeds.documents_from_updates(s, Store(spark, f"{w}/t"), f"{w}/cp"))
    store = Store(spark, f"{work}/t")
    assert store.read("documents", schemas.DOCUMENT).count() == len(FIRST + SECOND) - 1
    bad = store.read("quarantine", "src_file string, line_no long, landed_at timestamp, id string, failed_column string")
    assert [(r.id, r.failed_column) for r in bad.collect()] == [("12", "minimum_nights")]


def test_restart_without_new_files_adds_nothing(spark):
    work = _two_sittings(spark, lambda s, w: feeds.documents_from_updates(s, Store(spark, f"{w}/t"), f"{w}/cp"))
    before = len(Store(spark, f"{work}/t").commits())
    feeds.documents_from_updates(feeds.update_stream(spark, f"{work}/landing/*"), Store(spark, f"{work}/t"), f"{work}/cp")
    assert len(Store(spark, f"{work}/t").commits()) == before


def _city_counts(spark, lateness):
    work = _two_sittings(
        spark,
        lambda s, w: feeds.city_counts_watermarked(s, Store(spark, f"{w}/t"), f"{w}/cp", lateness=lateness),
    )
    return {(r.city, r.day): (r.update_rows, r.listings_estimate) for r in
            feeds.city_counts_table(Store(spark, f"{work}/t")).collect()}


def test_watermarked_counts_with_a_generous_bound_are_exact(spark):
    exact = {
        (r.city, r.day): (r.update_rows, float(r.listings))
        for r in U.daily_observations(_all(spark)).collect()
    }
    assert _city_counts(spark, "365 days") == exact


def test_watermarked_counts_keep_few_state_partitions(spark, tmp_path):
    _write(spark, f"{tmp_path}/landing/part-1", FIRST)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    try:
        stream = feeds.update_stream(spark, f"{tmp_path}/landing/*")
        feeds.city_counts_watermarked(stream, Store(spark, f"{tmp_path}/t"), f"{tmp_path}/cp", state_partitions=3)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in (tmp_path / "cp" / "state" / "0").iterdir() if p.name.isdigit()]) == 3


def test_watermarked_counts_drop_rows_for_closed_days(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    store = Store(spark, f"{work}/t")

    def run():
        feeds.city_counts_watermarked(
            feeds.update_stream(spark, f"{work}/landing/*"), store, f"{work}/cp", lateness="1 hour"
        )

    _write(spark, f"{work}/landing/part-1", FIRST)
    run()
    _write(spark, f"{work}/landing/part-2", SECOND)
    run()
    # After the second file the watermark is past 2 April: a row scraped on
    # 1 April that lands now belongs to a closed day and is dropped.
    _write(spark, f"{work}/landing/part-3", [row("c.csv", 1, 1, 200, "20", "50", city="Latecity")])
    run()
    got = {(r.city, r.day): r.update_rows for r in feeds.city_counts_table(store).collect()}
    assert not any(city == "Latecity" for city, _ in got)
    assert got[("Arholnor", T0.date())] == 6


def test_popular_neighbourhoods_equal_a_recount_after_every_batch(spark, odd, tmp_path):
    rows, updates = tables.listing_rows(spark, odd), tables.listing_updates(spark, odd)
    store, landed = Store(spark, str(tmp_path / "table")), None
    # Every third row lands later than the rest, so states also arrive out of order.
    third = "pmod(xxhash64(src_file, line_no), 3)"
    for number in range(3):
        part = updates.where(f"{third} = {2 - number}")
        part.write.parquet(str(tmp_path / "landing" / str(number)))
        landed = part if landed is None else landed.unionByName(part)
        stream = feeds.update_stream(spark, str(tmp_path / "landing" / "*"), files_per_trigger=100)
        feeds.popular_neighbourhoods(stream, rows, store, str(tmp_path / "checkpoint"))
        want = documents.popular_neighbourhoods(loads.merged_documents(rows, landed), 150)
        found = {tuple(r)[:3]: r.avg_price for r in feeds.popular_neighbourhoods_now(store, 150).collect()}
        assert found == pytest.approx({tuple(r)[:3]: r.avg_price for r in want.collect()}) and found
    feeds.compact_popular_neighbourhoods(store)
    again = {tuple(r)[:3]: r.avg_price for r in feeds.popular_neighbourhoods_now(store, 150).collect()}
    assert again == pytest.approx(found)
