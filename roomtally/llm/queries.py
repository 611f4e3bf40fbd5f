"""Jobs over the corpus tables: each applies one operator to its whole table.

Every job takes the session and the folder of the tables. Tokenizer files come
from ``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm import (
    archives,
    chat,
    disclosure,
    fingerprints,
    overlap,
    packing,
    phrases,
    quality,
    similar,
    token_counts,
    token_files,
    urls,
    whitening,
)
from roomtally.llm.pieces import read_definition
from roomtally.session import job_folder
from roomtally.sources.tables import read_table

#: Hosts and paths with a standing decision: host, path, verdict.
URL_RULES = """VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
AS rules(host, path, verdict)"""


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    with open(tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as f:
        return token_counts.count_tokens(read_table(spark, root, "documents"), f.read())


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens, a row per piece."""
    definition = read_definition(tokenizer_file("byte_bpe_50k.json", tokenizers))
    return packing.pack_documents(read_table(spark, root, "documents"), definition)


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents' token ids written as ORC files and read back: position, size and checksum of each."""
    definition = read_definition(tokenizer_file("word_bpe_49k.json", tokenizers))
    path = job_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, root, "documents"), definition, path, end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page by the standing host and path rules."""
    return urls.judge_pages(read_table(spark, root, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of what its training examples hold when read back.

    ``n_turns`` and ``turns_sha256`` cover role and text of all turns,
    ``loss_chars`` and ``loss_sha256`` the trainable texts in order, and
    ``formatted_chars`` the size of all examples.
    """
    examples = chat.read_examples(chat.format_examples(conversations))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("turns", "example").alias("turns"),
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda e: e["reply"]), ""
        ).alias("replies"),
        F.sum("size").alias("formatted_chars"),
    )
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("replies").cast("long").alias("loss_chars"),
        F.sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = similar.group_similar(read_table(spark, root, "documents"), shingle=3, distance=2)
    code = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return groups.select("doc_id", code.alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = overlap.find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    found = found.withColumn("n_hit", overlap.hit_words(F.col("spans")))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        overlap.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data, and words that disclose it.

    ``base_sha256`` digests the spans of the patterns, ``spans`` lists all spans,
    each as kind:start:end in characters.
    """
    found = disclosure.find_spans(read_table(spark, root, "documents"))

    def listed(*kinds: str) -> Column:
        names = F.array(*map(F.lit, disclosure.KINDS))
        spans = F.array_sort(F.concat(*kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in disclosure.PATTERNS],
        F.sha2(listed(*disclosure.PATTERNS), 256).alias("base_sha256"),
        listed(*disclosure.KINDS).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is good, and whether it is accepted."""
    docs = read_table(spark, root, "documents")
    return quality.score_documents(docs, quality.train_scorer(docs, read_table(spark, root, "labels")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy ends in the beginning of the next document instead of its own
    last quarter. ``n_near`` is given for documents whose id is divisible by 50:
    the other documents whose fingerprints are within three bits.
    """
    docs = fingerprints.with_next(read_table(spark, root, "documents"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), quarter)
    )
    docs = docs.withColumn("edited", edited).select(
        "doc_id",
        "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"),
    )
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256"]
    codes = fingerprints.simhash(docs, [*keys, "version"], "text").groupBy(*keys)
    codes = codes.agg(*[F.max(F.when(F.col("version") == i, F.col("code"))).alias(n) for i, n in enumerate(("code", "edited"))])
    codes = codes.checkpoint()

    copies = codes.groupBy("code").agg(F.count("*").alias("copies"))
    pairs = fingerprints.find_near(codes, codes.where("doc_id % 50 = 0")).join(copies.withColumnRenamed("code", "near"), "near")
    near = pairs.groupBy("code").agg((F.sum("copies") - 1).alias("near"))
    following = codes.select(F.col("doc_id").alias("next_id"), F.col("code").alias("next_code")).dropDuplicates(["next_id"])
    text = lambda code: F.lower(F.lpad(F.hex(code), 16, "0"))
    return codes.join(following, "next_id", "left").join(near, "code", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        text("code").alias("fingerprint"),
        text("edited").alias("edited_fingerprint"),
        fingerprints.likeness(F.col("code"), F.col("edited")).alias("near_edited"),
        F.coalesce(fingerprints.likeness(F.col("code"), F.col("next_code")), F.lit(0.0)).alias("near_next"),
        F.when(F.col("doc_id") % 50 == 0, F.col("near")).alias("n_near"),
    )


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together more often than their parts explain."""
    return phrases.collocations(read_table(spark, root, "documents"), longest=3, support=10, within=50, top=2_000)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives and read back: payload, and the page whose copy they revisit."""
    path = job_folder(spark, "page_archives")
    archives.write_archives(read_table(spark, root, "pages"), path)
    records = archives.read_archives(spark, path).where("problem IS NULL")
    return records.select(
        archives.page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        archives.page_number(F.col("refers_to")).alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first eight whitened components of every embedding, on a grid of 1/1,024.

    Embeddings that are null or hold a null, NaN or infinite entry are left out; entries
    beyond 2^42 count as that. A deviation above 64 bits is NULL.
    """
    bound = F.lit(float(1 << 42))
    grid = F.transform("embedding", lambda c: F.floor(1024 * F.greatest(-bound, F.least(bound, c.cast("double")))) + 100_000)
    vectors = read_table(spark, root, "embeddings").where(whitening.is_finite("embedding")).select("vec_id", grid.alias("vector"))
    whitened = whitening.whiten(vectors, "vec_id", "vector", components=8)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))
