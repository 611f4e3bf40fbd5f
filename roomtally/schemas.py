"""Schemas of the extracts and of the two stored listing models."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 listing fields of a CSV extract, in file order, all delivered as text.
LISTING_FIELDS = (
    "id",
    "name",
    "host_id",
    "host_name",
    "neighbourhood_group",
    "neighbourhood",
    "latitude",
    "longitude",
    "room_type",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "last_review",
    "reviews_per_month",
    "calculated_host_listings_count",
    "availability_365",
    "number_of_reviews_ltm",
    "city",
)

_TEXT_FIELDS = [T.StructField(name, T.StringType(), True) for name in LISTING_FIELDS]

# A snapshot extract: one row per CSV line, every field as text.
LISTING_ROWS = T.StructType([T.StructField("line_no", T.LongType(), True), *_TEXT_FIELDS])

# Later extracts: four delivery columns, then the same 18 text fields.
LISTING_UPDATES = T.StructType(
    [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("scraped_at", T.TimestampType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        *_TEXT_FIELDS,
    ]
)

HOST = T.StructType(
    [
        T.StructField("host_name", T.StringType(), True),
        T.StructField("calculated_host_listings_count", T.LongType(), True),
    ]
)
LOCATION = T.StructType(
    [
        T.StructField("neighbourhood", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)
REVIEW = T.StructType(
    [
        T.StructField("number_of_reviews", T.LongType(), True),
        T.StructField("last_review", T.StringType(), True),
        T.StructField("reviews_per_month", T.DoubleType(), True),
        T.StructField("number_of_reviews_ltm", T.LongType(), True),
    ]
)

# One listing document, without the store's object id.
DOCUMENT_FIELDS = [
    T.StructField("id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("minimum_nights", T.LongType(), True),
    T.StructField("room_type", T.StringType(), True),
    T.StructField("availability_365", T.LongType(), True),
    T.StructField("host", HOST, True),
    T.StructField("location", LOCATION, True),
    T.StructField("review", REVIEW, True),
]
DOCUMENT = T.StructType(DOCUMENT_FIELDS)

# A stored document carries a 24-hex object id that grows with insertion.
STORED_DOCUMENT = T.StructType([T.StructField("_id", T.StringType(), True), *DOCUMENT_FIELDS])
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT_FIELDS]
STORED_DOCUMENT_COLUMNS = ["_id", *DOCUMENT_COLUMNS]

STAR_HOST = T.StructType(
    [
        T.StructField("host_id", T.LongType(), True),
        T.StructField("host_name", T.StringType(), True),
        T.StructField("calculated_host_listings_count", T.LongType(), True),
    ]
)
STAR_LOCATION = T.StructType(
    [
        T.StructField("location_id", T.LongType(), True),
        T.StructField("neighbourhood", T.StringType(), True),
        T.StructField("latitude", T.DoubleType(), True),
        T.StructField("longitude", T.DoubleType(), True),
        T.StructField("city", T.StringType(), True),
    ]
)
STAR_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.LongType(), True),
        T.StructField("number_of_reviews", T.LongType(), True),
        T.StructField("number_of_reviews_ltm", T.LongType(), True),
        T.StructField("reviews_per_month", T.DoubleType(), True),
    ]
)
STAR_ACCOMMODATION = T.StructType(
    [
        T.StructField("accommodation_id", T.StringType(), True),
        T.StructField("host_id", T.LongType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("room_type", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("minimum_nights", T.LongType(), True),
        T.StructField("availability_365", T.LongType(), True),
        T.StructField("location_id", T.LongType(), True),
        T.StructField("review_id", T.LongType(), True),
    ]
)

LOCATION_KEY = ("neighbourhood", "latitude", "longitude", "city")
REVIEW_KEY = ("number_of_reviews", "number_of_reviews_ltm", "reviews_per_month")
FACT_COLUMNS = [f.name for f in STAR_ACCOMMODATION.fields]
