"""Collection rewrites: same rows, and the promised file layout."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from roomtally import schemas
from roomtally.plans import layout as Y
from roomtally.plans.loads import DOCUMENTS, document_store
from roomtally.sources.tables import listing_docs
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rewrites_keep_rows(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    assert_same(Y.cluster_documents_by_price(spark, root), con, Y.COLLECTION_SQL)
    assert_same(Y.partition_documents_by_city(spark, root), con, Y.COLLECTION_SQL)
    assert_same(Y.dedupe_documents(spark, root), con, Y.DEDUPE_SQL)
    assert_same(Y.index_documents(spark, root), con, Y.COLLECTION_SQL)


def test_price_files_do_not_overlap(spark, odd):
    store = document_store(spark, odd, tempfile.mkdtemp(dir="/tmp"))
    Y.cluster_by_price(store, run_id="c", partitions=6)
    (folder,) = store.paths(DOCUMENTS)
    ranges = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*.parquet"))):
        prices = [p for p in pq.read_table(f, columns=["price"]).column("price").to_pylist()]
        finite = [p for p in prices if p is not None and p == p]
        missing = len(prices) - len(finite)
        ranges.append((min(finite) if finite else None, max(finite) if finite else None, missing))
    finite_ranges = sorted((lo, hi) for lo, hi, _ in ranges if lo is not None)
    for (lo1, hi1), (lo2, hi2) in zip(finite_ranges, finite_ranges[1:]):
        assert hi1 <= lo2
    # NULL and NaN prices sit together at one end: only files above every price hold them.
    top = max(hi for _, hi, _ in ranges if hi is not None)
    for lo, hi, missing in ranges:
        if missing:
            assert lo is None or hi == top


def test_city_folders_hold_one_city(spark, small):
    store = document_store(spark, small, tempfile.mkdtemp(dir="/tmp"))
    everything = Y.partition_by_city(store, run_id="p", partitions=4)
    cities = [r.city for r in everything.select("location.city").distinct().collect()]
    for city in cities[:5]:
        got = Y.read_city_partitioned(store, city)
        assert got.count() == everything.where(everything.location.city == city).count()
        assert {r.city for r in got.select("location.city").distinct().collect()} == {city}


def test_index_skips_files_and_keeps_answers(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    store = document_store(spark, root, tempfile.mkdtemp(dir="/tmp"))
    indexed, docs = Y.index(store, run_id="i", partitions=64), listing_docs(spark, root)
    (folder,) = store.paths(DOCUMENTS)
    files = glob.glob(os.path.join(folder, "part-*.parquet"))
    assert len(files) >= 60

    def read_by(**ranges):
        """Files whose statistics leave room for all ranges; a file without statistics is read."""
        held = 0
        for file in files:
            group = pq.ParquetFile(file).metadata.row_group(0)
            columns = {group.column(i).path_in_schema: group.column(i).statistics for i in range(group.num_columns)}
            stats = {name: columns[name] for name in ranges}
            held += all(not s.has_min_max or (s.min <= ranges[n][1] and s.max >= ranges[n][0]) for n, s in stats.items())
        return held

    prices, free = ([r[0] for r in docs.select(c).where(f"NOT isnan({c})").orderBy(c).collect()] for c in ("price", "availability_365"))
    for start in (0.3, 0.5, 0.85):
        price, days = ((v[int(start * len(v))], v[int((start + 0.08) * len(v))]) for v in (prices, free))
        alone = read_by(price=price), read_by(availability_365=days)
        assert max(alone) <= len(files) / 2 and read_by(price=price, availability_365=days) <= min(alone)
        where = f"price BETWEEN {price[0]} AND {price[1]} AND availability_365 BETWEEN {days[0]} AND {days[1]}"
        assert indexed.where(where).count() == docs.where(where).count()
    for where in ("isnan(price)", "price IS NULL", "host.host_name = 'nan'", "host.host_name = 'nobody of this name'"):
        assert indexed.where(where).count() == docs.where(where).count()


def test_clean_removes_only_what_the_run_left_behind(spark, small):
    folder = tempfile.mkdtemp(dir="/tmp")
    other, store = document_store(spark, small, folder), document_store(spark, small, folder)
    foreign = other.stage(other.new_attempt(), DOCUMENTS, spark.range(3))
    failed = store.stage(store.new_attempt(), DOCUMENTS, spark.range(3))
    Y.dedupe_in_place(store, run_id="d")
    (replaced,) = store.paths(DOCUMENTS)
    before = Y.cluster_by_price(store, run_id="c").count()
    assert not any(row.removed for row in store.clean(grace=3_600).collect())
    found = {row.folder: row.removed for row in store.clean(grace=0).collect()}
    assert found == {"/".join(path.split("/")[-2:]): path != foreign for path in (foreign, failed, replaced)}
    assert os.path.exists(foreign) and not os.path.exists(failed) and not os.path.exists(replaced)
    assert store.read(DOCUMENTS, schemas.STORED_DOCUMENT).count() == before
    assert [row.removed for row in store.clean(grace=0).collect()] == [False]
