"""Reading headed listing CSV: quoting, line breaks, header binding, failures."""

from __future__ import annotations

import os
import tempfile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from roomtally.schemas import LISTING_FIELDS
from roomtally.sources import tables
from roomtally.sources.csv import read_listing_csv, write_listing_csv

# Made-up extract: columns out of order, no neighbourhood_group column,
# quoted commas, doubled quotes, a line break inside a name, empty fields.
TEXT = (
    "city,id,name,host_id,host_name,neighbourhood,latitude,longitude,room_type,price,minimum_nights,"
    "number_of_reviews,last_review,reviews_per_month,calculated_host_listings_count,availability_365,"
    "number_of_reviews_ltm\n"
    'Austin,1,"Loft, ""sunny""",10,Alex,Downtown,30.25,-97.75,Entire home/apt,400,2,50,2023-01-05,1.5,3,365,12\n'
    'Austin,2,"Two\nlines",10,Alex ,Downtown,30.25,-97.75,Entire home/apt,501,2,50,2023-02-01,1.5,3,100,12\n'
    'Seattle,3,"",20,Alex,Downtown,47.6,-122.3,Private room,$95,2,0,,,1,0,0\n'
)


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(dir="/tmp")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return folder


def test_reads_quoted_records_by_header_name(spark):
    rows = read_listing_csv(spark, _file(TEXT)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4]
    assert rows[0].name == 'Loft, "sunny"' and rows[0].city == "Austin"
    assert rows[1].name == "Two\nlines" and rows[1].host_name == "Alex "
    assert rows[2].name == "" and rows[2].last_review is None and rows[2].price == "$95"
    assert all(r.neighbourhood_group is None for r in rows)


def test_accommodation_id_header(spark):
    rows = read_listing_csv(spark, _file(TEXT.replace("city,id,", "city,accommodation_id,", 1))).collect()
    assert sorted(r.id for r in rows) == ["1", "2", "3"]


def test_malformed_record_fails(spark):
    # Made-up broken record: an unterminated quote.
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_listing_csv(spark, _file(TEXT + 'Austin,9,"broken,10\n')).collect()


def test_round_trip_keeps_every_field(spark, odd):
    rows = tables.listing_rows(spark, odd)
    folder = os.path.join(tempfile.mkdtemp(dir="/tmp"), "csv")
    write_listing_csv(rows.repartitionByRange(4, "line_no"), folder)
    back = read_listing_csv(spark, folder).select(*LISTING_FIELDS)
    original = rows.select(*LISTING_FIELDS)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_each_file_is_bound_by_its_own_header(spark):
    """Two made-up files with different column orders; the second lacks the price."""
    folder = _file("id,name,city,price\n1,one,Austin,95\n")
    with open(os.path.join(folder, "second.csv"), "w", encoding="utf-8") as f:
        f.write("city,id,name\nSeattle,2,two\n")
    rows = read_listing_csv(spark, folder).orderBy("id").select("id", "name", "city", "price", "line_no").collect()
    assert [tuple(r) for r in rows] == [("1", "one", "Austin", "95", 2), ("2", "two", "Seattle", None, 2)]
