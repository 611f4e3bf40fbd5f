"""Rewrites of the stored document collection for faster reads.

Each rewrite stages the new copy in a fresh attempt folder of the store and
replaces the collection with one commit, so readers keep the old copy until
the new one is complete.

* Clustering by price: range partitioning on (missing-price flag, price),
  with ``_id`` as tie-breaker, then a sort within each partition. Each
  output file holds a price range that touches its neighbours at most at an
  end, and Parquet min/max statistics let a price filter skip the other
  files. Range partitioning samples the data to cut balanced ranges, and
  the tie-breaker splits even a single popular (or missing) price.
* Indexing: price and availability are ranked into as many classes of equal
  size, and files follow a Z-curve through both, so a range of either skips
  most files and a range of both skips more. Bloom filters and dictionaries
  let a search for one host name skip the row groups that can't hold it.
* Partitioning by city: one folder per city. Rows are range-partitioned on
  (city, _id) first, so a city holding a third of all rows is written by
  many tasks instead of one, and each task writes to few cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomtally import schemas
from roomtally.plans import documents
from roomtally.plans.loads import DOCUMENTS, document_store
from roomtally.session import job_folder
from roomtally.sources.store import Store

CITY_FOLDER = "city"
INDEX_BITS = 5  # price and availability have 2 ** 5 classes each


def _partitions(spark: SparkSession, partitions: int | None) -> int:
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


def price_missing() -> F.Column:
    return F.col("price").isNull() | F.isnan("price")


def clustered_by_price(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents range-partitioned and sorted by price; NULL and NaN last.

    ``_id`` breaks ties, so many documents with one price (or none) are cut
    into several balanced ranges instead of landing in one task; a file's
    price range then meets its neighbours' only at their ends.
    """
    keys = [price_missing().alias("_missing"), F.col("price"), F.col("_id")]
    return docs.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def cluster_by_price(store: Store, run_id: str, partitions: int | None = None) -> DataFrame:
    """Replace the collection by a copy clustered on price."""
    done = store.committed(run_id)
    if done is None:
        docs = store.read(DOCUMENTS, schemas.STORED_DOCUMENT)
        attempt = store.new_attempt()
        path = store.stage(attempt, DOCUMENTS, clustered_by_price(docs, _partitions(store.spark, partitions)))
        done = store.commit(run_id, replaces={DOCUMENTS: [path]})
    return store.read(DOCUMENTS, schemas.STORED_DOCUMENT)


def _classes(values: F.Column, splits: list) -> F.Column:
    """How many of the splits a value reaches."""
    return F.size(F.filter(F.array(*map(F.lit, splits)), lambda split: split <= values))


def along_both(docs: DataFrame, partitions: int) -> DataFrame:
    """Documents range-partitioned and sorted along a Z-curve of price and availability.

    Missing prices lie at the end, because one NaN takes a file's price range from its
    statistics. ``_id`` breaks ties, so frequent values fill several files.
    """
    points = [i / (1 << INDEX_BITS) for i in range(1, 1 << INDEX_BITS)]
    price, free = F.when(~price_missing(), F.col("price")), F.col("availability_365")
    splits = docs.agg(*[F.percentile_approx(c, points, 10_000).alias(n) for n, c in (("price", price), ("free", free))]).first()
    place = F.lit(0)
    for column, held, shift in ((price, splits.price, 1), (free, splits.free, 0)):
        number = _classes(column, held) if held else F.lit(0)
        for bit in range(INDEX_BITS):
            place += F.shiftleft(F.shiftright(number, bit).bitwiseAND(F.lit(1)), 2 * bit + shift)
    keys = [price_missing().alias("_missing"), F.when(~price_missing(), place).alias("_place"), free, F.col("_id")]
    return docs.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def index(store: Store, run_id: str, partitions: int | None = None) -> DataFrame:
    """Replace the collection by a copy that serves lookups by price, availability and host name."""
    if store.committed(run_id) is None:
        docs = store.read(DOCUMENTS, schemas.STORED_DOCUMENT)
        bloom = {"parquet.bloom.filter.enabled#host.host_name": "true", "parquet.bloom.filter.adaptive.enabled": "true"}
        path = store.stage(store.new_attempt(), DOCUMENTS, along_both(docs, _partitions(store.spark, partitions)), **bloom)
        store.commit(run_id, replaces={DOCUMENTS: [path]})
    return store.read(DOCUMENTS, schemas.STORED_DOCUMENT)


def partition_by_city(store: Store, run_id: str, partitions: int | None = None) -> DataFrame:
    """Replace the collection by a copy with one folder per city."""
    done = store.committed(run_id)
    if done is None:
        docs = store.read(DOCUMENTS, schemas.STORED_DOCUMENT)
        spread = docs.withColumn(CITY_FOLDER, F.col("location.city")).repartitionByRange(
            _partitions(store.spark, partitions), F.col(CITY_FOLDER), F.col("_id")
        )
        attempt = store.new_attempt()
        path = store.stage(attempt, DOCUMENTS, spread, partition_by=[CITY_FOLDER])
        done = store.commit(run_id, replaces={DOCUMENTS: [path]}, info={"partitioned_by": CITY_FOLDER})
    return read_city_partitioned(store)


def read_city_partitioned(store: Store, city: str | None = None) -> DataFrame:
    """The city-partitioned collection, or one city's folder only."""
    paths = store.paths(DOCUMENTS)
    with_folder = T.StructType([*schemas.STORED_DOCUMENT.fields, T.StructField(CITY_FOLDER, T.StringType())])
    reader = store.spark.read.schema(with_folder).option("basePath", paths[0])
    if city is None:
        df = reader.parquet(*paths)
    else:
        df = reader.parquet(*paths).where(F.col(CITY_FOLDER) == city)
    return df.select(*schemas.STORED_DOCUMENT_COLUMNS)


def dedupe_in_place(store: Store, run_id: str) -> DataFrame:
    """Replace the collection by one document per listing id."""
    done = store.committed(run_id)
    if done is None:
        docs = store.read(DOCUMENTS, schemas.STORED_DOCUMENT)
        attempt = store.new_attempt()
        path = store.stage(attempt, DOCUMENTS, documents.dedupe(docs))
        done = store.commit(run_id, replaces={DOCUMENTS: [path]})
    return store.read(DOCUMENTS, schemas.STORED_DOCUMENT)


# ------------------------------------------------------------------ jobs


def _store(spark: SparkSession, root: str, job: str) -> Store:
    return document_store(spark, root, job_folder(spark, job))


def cluster_documents_by_price(spark: SparkSession, root: str) -> DataFrame:
    """The stored collection rewritten in price order."""
    return cluster_by_price(_store(spark, root, "cluster_documents_by_price"), run_id="cluster by price")


def partition_documents_by_city(spark: SparkSession, root: str) -> DataFrame:
    """The stored collection rewritten one folder per city."""
    return partition_by_city(_store(spark, root, "partition_documents_by_city"), run_id="partition by city")


def dedupe_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored collection with one document per listing."""
    return dedupe_in_place(_store(spark, root, "dedupe_documents"), run_id="dedupe")


def index_documents(spark: SparkSession, root: str) -> DataFrame:
    """The stored collection rewritten for lookups by price, availability and host name."""
    return index(_store(spark, root, "index_documents"), run_id="index")


def clean_store(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate and index the stored collection, then remove the copies that this replaced.

    Returns the copies found without a table that refers to them, and whether they were removed.
    """
    store = _store(spark, root, "clean_store")
    dedupe_in_place(store, run_id="dedupe")
    index(store, run_id="index")
    return store.clean(grace=0)


# ------------------------------------------------------- reference SQL

COLLECTION_SQL = "SELECT * FROM listing_docs"
DEDUPE_SQL = documents.DEDUPED_SQL
