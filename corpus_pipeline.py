"""From raw documents to packed training windows.

Each stage takes the documents that the one before it kept. All but the last
return them with their columns; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm import disclosure, overlap, packing, quality, similar
from roomtally.llm.pieces import read_definition
from roomtally.llm.queries import tokenizer_file
from roomtally.llm.stored import stored
from roomtally.sources.tables import read_table

ROW = "_stored_row"  # column that numbers the rows of a stage's documents


def _numbered(docs: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """Documents stored with a number for each row, and their texts under that number as ``doc_id``.

    Decisions go by row, so null and repeated ids are told apart.
    """
    numbered = stored(docs.withColumn(ROW, F.monotonically_increasing_id()), job)
    return numbered, numbered.select(F.col(ROW).alias("doc_id"), "text")


def _without(numbered: DataFrame, dropped: DataFrame, job: str) -> DataFrame:
    """The numbered documents without the rows in ``dropped``; Spark broadcasts those only if their table is small."""
    dropped = stored(dropped.select(F.col("doc_id").alias(ROW)), job)
    return numbered.join(dropped, ROW, "left_anti").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scorer = quality.train_scorer(docs, read_table(spark, root, "labels"))
    return quality.keep_accepted(docs, scorer)


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, the first stored, of each group of near-duplicates."""
    numbered, texts = _numbered(docs, "near_duplicates_in")
    groups = similar.group_similar(texts, shingle=3, distance=2)
    return _without(numbered, groups.where("doc_id != component_id"), "near_duplicates")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    numbered, texts = _numbered(docs, "contaminated_in")
    found = overlap.find_passages(texts, read_table(spark, root, "benchmark"))
    contaminated = overlap.is_contaminated(overlap.hit_words(F.col("spans")), F.col("n_words"))
    return _without(numbered, found.where(contaminated), "contaminated")


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask personal data and the words that disclose it."""
    return disclosure.redact(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into windows of 1,024."""
    return packing.pack_documents(docs, read_definition(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("benchmark_overlap", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"pipeline_{name}")
    return docs
