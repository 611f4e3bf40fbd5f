"""Eight hand-written listings through both loads and the twelve questions.

The rows are made up for the test. They cover commas and quotes in names, a
line break inside a name, junk and NaN prices, a stay written as 30.0, an id
above 2^53, missing coordinates, and a host whose lines disagree.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from roomtally import schemas
from roomtally.plans import documents as D
from roomtally.plans import loads as L
from roomtally.plans import star as S
from roomtally.sources.store import Store

BIG = 800000000000000001

# id, name, host_id, host_name, neighbourhood, lat, lon, room_type, price, min_nights,
# reviews, last_review, per_month, host_count, availability, ltm, city
EDGE = [
    ("1", 'Loft, "sunny"', "10", "Alex", "Downtown", "30.25", "-97.75", "Entire home/apt", "400", "2", "50",
     "2023-01-05", "1.5", "3", "365", "12", "Austin"),
    ("2", "Two\nlines", "10", "Alex", "Downtown", "30.25", "-97.75", "Entire home/apt", "501", "2", "50",
     "2023-02-01", "1.5", "3", "100", "12", "Austin"),
    ("3", "Boundary", "20", "Alex", "Downtown", "47.6", "-122.3", "Private room", "300", "2", "0", "", "", "1",
     "0", "0", "Seattle"),
    ("4", "Other city", "20", "Alex", "Downtown", "47.6", "-122.3", "Entire home/apt", "350", "2", "7",
     "2022-11-30", "0.4", "9", "1", "2", "Seattle"),
    ("5", "", "30", "", "78704", "30.2", "-97.8", "Private room", "$95", "1", "0", "", "", "7", "20", "0",
     "Austin"),
    ("6", "N/A", "40", "Sam", "Mission", "37.76", "-122.42", "Shared room", "NaN", "30", "3", "2021-06-01", "0.1",
     "2", "365", "0", "San Francisco"),
    (str(BIG), "Big id", "40", "Sam", "Mission", "37.76", "-122.42", "Entire home/apt", "900", "30.0", "3",
     "2021-07-01", "0.1", "2", "5", "0", "San Francisco"),
    ("8", "No coordinates", "50", "Kim", "Mission", "", "", "Hotel room", "700", "1", "99", "2023-03-01", "2.0",
     "1", "10", "30", "San Francisco"),
]
FIELDS = [f for f in schemas.LISTING_FIELDS if f != "neighbourhood_group"]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(i + 1, *[dict(zip(FIELDS, r)).get(f) for f in schemas.LISTING_FIELDS]) for i, r in enumerate(EDGE)]
    return spark.createDataFrame(data, schemas.LISTING_ROWS)


@pytest.fixture(scope="module")
def loaded(spark, rows):
    store = Store(spark, tempfile.mkdtemp(dir="/tmp"))
    L.load_documents_into(rows, store, run_id="docs")
    L.load_star_into(rows, store, run_id="star")
    docs = store.read(L.DOCUMENTS, schemas.STORED_DOCUMENT)
    star = {t: store.read(t, L.STAR_SCHEMAS[t]) for t in L.STAR_TABLES}
    return store, docs, star


def test_documents(loaded):
    _, docs, _ = loaded
    got = {r.id: (r.name, r.price) for r in docs.collect()}
    assert len(got) == 8
    assert got[5] == (None, None) and got[6] == (None, None)
    assert got[BIG] == ("Big id", 900.0)
    assert got[2][0] == "Two\nlines"


def test_star_tables(loaded):
    store, _, star = loaded
    hosts = {r.host_id: (r.host_name, r.calculated_host_listings_count) for r in star["host"].collect()}
    assert len(hosts) == 5 and hosts[20] == ("Alex", 1)
    assert sorted(r.location_id for r in star["location"].collect()) == [1, 3, 5, 6]
    assert sorted(r.review_id for r in star["reviews"].collect()) == [1, 3, 4, 6, 8]
    fact = {r.accommodation_id: r.price for r in star["accommodation"].collect()}
    assert len(fact) == 7 and "8" not in fact and fact["5"] == 0.0 and fact["6"] == 0.0
    rejects = store.read(L.REJECTS, "line_no long, accommodation_id string, reason string").collect()
    assert [(r.accommodation_id, r.reason) for r in rejects] == [("8", "missing coordinates")]


def test_popular_neighbourhoods(loaded):
    _, docs, star = loaded
    doc = [tuple(r) for r in D.popular_neighbourhoods(docs).collect()]
    assert doc == [("Downtown", 2, 3, 417.0), ("Mission", 1, 1, 700.0), ("Mission", 30, 1, 900.0)]
    st = [tuple(r) for r in S.popular_neighbourhoods(star["accommodation"], star["location"]).collect()]
    assert st == [("Downtown", 2, 3, 417.0), ("Mission", 30, 1, 900.0)]


def test_room_types(loaded):
    _, docs, star = loaded
    want = [("Entire home/apt", 4), ("Private room", 2), ("Hotel room", 1), ("Shared room", 1)]
    assert [tuple(r) for r in D.room_type_counts(docs).collect()] == want
    assert [tuple(r) for r in S.room_type_counts(star["accommodation"]).collect()] == [
        w for w in want if w[0] != "Hotel room"
    ]


def test_reviewed(loaded):
    _, docs, star = loaded
    assert D.most_reviewed(docs).first().id == 8
    assert D.least_reviewed(docs).first().id == 3
    assert tuple(S.reviews_extreme(star["reviews"], most=True).first()) == (8, 99, 30, 2.0)
    assert tuple(S.reviews_extreme(star["reviews"], most=False).first()) == (3, 0, 0, 0.0)


def test_available(loaded):
    _, docs, star = loaded
    by_name = {r.name: r.id for r in docs.collect()}
    names = [r.name for r in D.available(docs).collect()]
    assert [by_name.get(n) if n is not None else None for n in names][:3] == [1, None, 2]
    assert [r.accommodation_id for r in S.available(star["accommodation"]).collect()] == [
        "1", "6", "2", "5", str(BIG), "4"
    ]
    assert len(names) == 7


def test_active_hosts(loaded):
    _, docs, star = loaded
    assert [tuple(r) for r in D.active_hosts_by_name(docs).collect()] == [
        ("Alex", 4), ("Sam", 2), (None, 1), ("Kim", 1)
    ]
    assert [tuple(r) for r in S.active_hosts(star["host"]).collect()] == [
        (None, 7), ("Alex", 3), ("Sam", 2), ("Alex", 1), ("Kim", 1)
    ]


def test_alternative_id_header_gives_same_documents(spark, rows):
    store = Store(spark, tempfile.mkdtemp(dir="/tmp"))
    renamed = rows.withColumnRenamed("id", "accommodation_id")
    got = sorted(r.id for r in L.load_documents_into(renamed, store, run_id="r").collect())
    assert got == sorted([1, 2, 3, 4, 5, 6, BIG, 8])


def test_header_only_gives_empty_answers(spark, rows):
    store = Store(spark, tempfile.mkdtemp(dir="/tmp"))
    empty = rows.where(F.lit(False))
    assert L.load_documents_into(empty, store, run_id="e").count() == 0
    docs = store.read(L.DOCUMENTS, schemas.STORED_DOCUMENT)
    out = D.popular_neighbourhoods(docs)
    assert out.count() == 0
    assert out.columns == ["neighbourhood", "minimum_nights", "total_listings", "avg_price"]


@pytest.mark.parametrize(
    "column,value",
    [("minimum_nights", ""), ("minimum_nights", "abc"), ("latitude", "abc")],
)
def test_strict_failures_name_the_column(spark, rows, column, value):
    from pyspark.errors import PySparkException

    bad = rows.withColumn(column, F.when(F.col("line_no") == 3, F.lit(value)).otherwise(F.col(column)))
    for load in (L.load_documents_into, L.load_star_into):
        store = Store(spark, tempfile.mkdtemp(dir="/tmp"))
        with pytest.raises(PySparkException, match=column):
            load(bad, store, run_id="bad")
        assert store.commits() == []


def test_missing_recent_reviews_default_only_in_documents(spark, rows):
    from pyspark.errors import PySparkException

    blank = rows.withColumn(
        "number_of_reviews_ltm", F.when(F.col("line_no") == 3, F.lit("")).otherwise(F.col("number_of_reviews_ltm"))
    )
    store = Store(spark, tempfile.mkdtemp(dir="/tmp"))
    docs = L.load_documents_into(blank, store, run_id="d")
    assert {r.id: r.review.number_of_reviews_ltm for r in docs.collect()}[3] == 0
    with pytest.raises(PySparkException, match="number_of_reviews_ltm"):
        L.load_star_into(blank, Store(spark, tempfile.mkdtemp(dir="/tmp")), run_id="s")
