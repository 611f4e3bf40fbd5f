"""The corpus pipeline's stages on odd rows: null and repeated ids, clashing columns, no rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roomtally.llm import pieces
from roomtally.llm.queries import tokenizer_file

# Made-up texts; the address is an example one.
LONG = " ".join(f"word{i} and" for i in range(40))
ROWS = [(1, LONG), (1, LONG), (None, LONG), (2, "mail jo@example.org now"), (None, "something else entirely"), (2, "quite another text here"), (3, None)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "own", len(text or ""), "kept") for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, email string").repartition(3)


def test_one_row_of_each_group_stays(spark, docs, small):
    kept = corpus_pipeline.keep_distinct(spark, docs, small)
    assert kept.columns == docs.columns
    assert sorted((row.text or "")[:9] for row in kept.collect()) == ["", "mail jo@e", "quite ano", "something", "word0 and"]


def test_contaminated_rows_go_whatever_their_id(spark, docs, small):
    item = spark.read.parquet(f"{small}/benchmark.parquet").where("length(text) > 200").first().text
    more = spark.createDataFrame([(None, item, "en", "own", 0, "kept"), (1, item, "en", "own", 0, "kept")], docs.schema)
    kept = corpus_pipeline.keep_uncontaminated(spark, docs.unionAll(more), small)
    assert kept.count() == len(ROWS) and item not in {row.text for row in kept.collect()}


def test_masking_keeps_other_columns(spark, docs, small):
    found = corpus_pipeline.mask_personal_data(spark, docs, small).collect()
    assert {row.email for row in found} == {"kept"} and len(found) == len(ROWS)
    assert ["[EMAIL]" in row.text for row in found if "@" in (row.text or "") or "[" in (row.text or "")] == [True]
    assert all(row.n_chars == len(row.text) for row in found if row.text is not None)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_accept_no_documents(spark, docs, small, stage):
    assert stage(spark, docs.limit(0), small).count() == 0


def test_capital_with_a_dot_keeps_the_library_ids():
    texts = ["TEKLİFİ.", "İ, İ! aİ(", "plain text.", "İ"]
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids, counts = pieces.encode_texts(pieces.load_tokenizer(pieces.read_definition(path)), pa.array(texts))
    found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(text, add_special_tokens=False).ids for text in texts]
