"""Loads: results against reference SQL, failure, restart and publish-or-nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roomtally import schemas
from roomtally.plans import loads as L
from roomtally.sources import tables
from roomtally.sources.store import Store
from tests.compare import assert_same, duck


def fresh(spark) -> str:
    return tempfile.mkdtemp(prefix="store-", dir="/tmp")


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_documents_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(L.load_documents(spark, root), duck(root), L.LOAD_DOCUMENTS_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_star_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(L.load_star(spark, root), duck(root), L.LOAD_STAR_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_apply_updates_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(L.apply_updates_to_documents(spark, root), duck(root), L.APPLY_UPDATES_SQL)


def test_document_load_appends_once_and_restarts(spark, small):
    store = L.document_store(spark, small, fresh(spark))
    before = store.read(L.DOCUMENTS, schemas.STORED_DOCUMENT).count()
    rows = tables.listing_rows(spark, small)
    first = L.load_documents_into(rows, store, run_id="run-1").count()
    again = L.load_documents_into(rows, store, run_id="run-1").count()
    docs = store.read(L.DOCUMENTS, schemas.STORED_DOCUMENT)
    assert first == again == rows.count()
    assert docs.count() == before + first
    assert docs.select("_id").distinct().count() == docs.count()


def test_document_load_fails_naming_column_and_appends_nothing(spark, small):
    store = L.document_store(spark, small, fresh(spark))
    # A made-up extract line with junk in a strict column.
    rows = tables.listing_rows(spark, small).withColumn(
        "minimum_nights", F.when(F.col("line_no") == 5, F.lit("abc")).otherwise(F.col("minimum_nights"))
    )
    with pytest.raises(PySparkException, match="minimum_nights"):
        L.load_documents_into(rows, store, run_id="bad")
    assert len(store.commits()) == 1


def test_star_load_twice_publishes_nothing_the_second_time(spark, small):
    store = L.star_store(spark, small, fresh(spark))
    rows = tables.listing_rows(spark, small)
    fact = L.load_star_into(rows, store, run_id="first")
    rejects = store.read(L.REJECTS, "line_no long, accommodation_id string, reason string")
    assert fact.count() + rejects.count() == rows.count()
    versions = len(store.commits())
    with pytest.raises(L.StarIntegrityError):
        L.load_star_into(rows, store, run_id="second")
    assert len(store.commits()) == versions


def test_star_load_keeps_existing_hosts(spark, small):
    store = L.star_store(spark, small, fresh(spark))
    L.load_star_into(tables.listing_rows(spark, small), store, run_id="first")
    host = store.read("host", schemas.STAR_HOST)
    assert host.count() == host.select("host_id").distinct().count()
    old = spark.read.parquet(f"{small}/star_host.parquet")
    kept = host.join(old, ["host_id", "host_name", "calculated_host_listings_count"], "left_semi").count()
    assert kept == old.count()


def test_host_id_beyond_32_bits_fails_star_load(spark, small):
    store = L.star_store(spark, small, fresh(spark))
    # A made-up host id that does not fit 32 bits.
    rows = tables.listing_rows(spark, small).withColumn(
        "host_id", F.when(F.col("line_no") == 5, F.lit("3000000000")).otherwise(F.col("host_id"))
    )
    with pytest.raises(PySparkException, match="host_id"):
        L.load_star_into(rows, store, run_id="big-host")


def test_store_replace_keeps_old_copy_until_commit(spark, small):
    store = Store(spark, fresh(spark))
    store.register("t", [tables.table_path(small, "star_host")])
    attempt = store.new_attempt()
    store.stage(attempt, "t", spark.range(3).withColumnRenamed("id", "host_id"))
    assert store.paths("t") == [tables.table_path(small, "star_host")]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_star_report_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(L.load_star_report(spark, root), duck(root), L.LOAD_STAR_REPORT_SQL)


def test_merged_documents_have_unique_object_ids(spark, small):
    store = L.document_store(spark, small, fresh(spark))
    L.apply_updates_into(tables.listing_rows(spark, small), tables.listing_updates(spark, small), store, run_id="u")
    docs = store.read(L.DOCUMENTS, schemas.STORED_DOCUMENT)
    assert docs.where("_id IS NULL").count() == 0
    assert docs.select("_id").distinct().count() == docs.count()


def test_object_ids_follow_the_order_of_the_extract(spark, small):
    """Listing ids occur once in this extract, so they lead back from a document to its line."""
    folder = fresh(spark)
    store = Store(spark, folder)
    rows = tables.listing_rows(spark, small)
    L.load_documents_into(rows, store, run_id="r")
    docs = store.read(L.DOCUMENTS, schemas.STORED_DOCUMENT)
    lines = rows.select("line_no", F.col("id").cast("long").alias("id"))
    numbers = [r.line_no for r in docs.join(lines, "id").orderBy("_id").select("line_no").collect()]
    assert numbers == sorted(numbers)
