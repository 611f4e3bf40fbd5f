"""Corpus operators against plain versions of what they compute, on small made-up tables.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roomtally.llm import (
    chat,
    disclosure,
    fingerprints,
    overlap,
    packing,
    quality,
    similar,
    token_counts,
    token_files,
    urls,
)
from roomtally.llm.pieces import read_definition
from roomtally.llm.queries import conversation_digests, tokenizer_file

PROSE = "The quiet harbour wakes before the sun, and small boats leave for the open water one by one."
TEXTS = [
    None, "", " ", "\n\n", "   ", "a  b", "a   b", "a \n b\n\nc", " lead", "trail  ", "x\t\ty", "don't stop, now!!", "éa É",
    "<|endoftext|> a  <|endoftext|>", "日本語 テスト", "▁a ▁", "a\x02b", PROSE, PROSE, PROSE + " More.", "word " * 3000,
    "Ring +1 (234) 567-8901 or write to jo@mail.example.com_x@y.org.", "4111 1111 1111 1111 at 10.0.0.255 not 10.0.0.256",
    "9" * 9000, "1 " * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with odd rows, and columns whose names clash with the operators' own."""
    rows = [(i * 3, text, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, code string, length int").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_token_counts_match_the_library(docs, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    library, found = SentencePieceProcessor(model_proto=model), by_id(token_counts.count_tokens(docs, model, limit=100))
    for i, text in enumerate(TEXTS):
        tokens = len(library.encode(text or ""))
        assert found[i * 3][1:] == (len((text or "").encode()), tokens, tokens > 100), text
    assert token_counts.count_tokens(empty, model).count() == 0


def test_packed_pieces_hold_every_id_once_without_gaps(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    library, windows, seen = Tokenizer.from_file(path), {}, {}
    for row in packing.pack_documents(docs, read_definition(path), window=64).collect():
        ids = library.encode(TEXTS[row.doc_id // 3] or "", add_special_tokens=False).ids + [0]
        piece = np.array(ids[row.start : row.start + row.length], "<u4")
        assert (len(ids), zlib.crc32(piece)) == (row.doc_tokens, row.ids_crc32)
        seen.setdefault(row.doc_id, []).append((row.start, row.length, len(ids)))
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts, total in [(sorted(p), p[0][2]) for p in seen.values()] + [(sorted(w), None) for w in windows.values()]:
        at = 0
        for start, length, *_ in parts:
            assert start == at
            at += length
        assert at == total if total else at <= 64
    assert len(seen) == len(TEXTS)
    assert packing.pack_documents(empty, read_definition(path)).count() == 0


def test_closest_fill_is_the_best_subset_sum():
    stock = [0] * 101
    for length, count in {7: 3, 20: 1, 33: 2, 50: 1}.items():
        stock[length] = count
    sums = {7 * a + 20 * b + 33 * c + 50 * d for a in range(4) for b in range(2) for c in range(3) for d in range(2)}
    for room in range(101):
        fill = packing.closest_fill(stock, room)
        assert sum(length * count for length, count in fill.items()) == max(s for s in sums if s <= room)
        assert all(count <= stock[length] for length, count in fill.items())


def test_token_files_round_trip(spark, docs, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    library, at, want = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i * 3, at, len(ids), ids))
        at += len(ids)
    token_files.write_token_files(docs, read_definition(path), f"{tmp_path}/ids", end_id=2)
    rows = token_files.read_token_files(spark, f"{tmp_path}/ids")
    assert sorted(map(tuple, rows.collect())) == want
    sums = {row.doc_id: row.ids_crc32 for row in token_files.with_checksums(rows).collect()}
    assert sums == {doc: zlib.crc32(np.array(ids, "<u4")) for doc, _, _, ids in want}


def test_chat_examples_read_back(spark):
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nno & &lt;| &amp;"), (1, 1, "assistant", "<|x <"), (1, 2, "user", None),
        (2, 1, "assistant", "b"), (2, 0, "assistant", "a"), (3, None, None, "only"),
    ]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    examples = chat.read_examples(chat.format_examples(table)).orderBy("conv_id", "example").collect()
    assert [(e.conv_id, e.example, e.reply) for e in examples] == [
        (1, 1, "<|x <"), (1, 2, ""), (2, 0, "a"), (2, 1, "b"), (3, 0, ""),
    ]
    assert [tuple(t) for t in examples[1].turns] == [("user", turns[0][3]), ("assistant", "<|x <"), ("user", "")]
    digest = {row.conv_id: row for row in conversation_digests(table).collect()}[2]
    assert digest.loss_sha256 == hashlib.sha256(b"ab").hexdigest()
    assert conversation_digests(table.limit(0)).count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.sql("SELECT * FROM VALUES ('net','/','block'), ('a.net','/en/','allow'), ('b.org','','block') AS r(host,path,verdict)")
    cases = [
        ("http://x.A.net/en/1?q", "a.net/en/", "allow"), ("http://a.net/de", "net/", "block"), ("http://a.net", None, "allow"),
        ("http://ba.net/en/", "net/", "block"), ("http://b.org?x", "b.org", "block"), ("a.net/en/", None, "allow"), (None, None, "allow"),
    ]
    pages = spark.createDataFrame([(i, url) for i, (url, _, _) in enumerate(cases)], "page_id bigint, url string")
    found = urls.judge_pages(pages.unionAll(pages), rules).orderBy("page_id").collect()
    assert [(row.rule, row.verdict) for row in found[::2]] == [case[1:] for case in cases]
    assert len(found) == 2 * len(cases)
    assert {row.verdict for row in urls.judge_pages(pages, rules.limit(0)).collect()} == {"allow"}


def test_benchmark_passages_match_a_plain_search(spark):
    words = [f"w{i % 7}" for i in range(40)]
    items = [(1, " ".join(words[:20])), (2, " ".join(words[5:30])), (3, "short item"), (4, None), (3, "short item")]
    texts = [" ".join(words), "a short item, and w1 w2 w3", "", None, "w0 " * 30, " ".join(words[3:17] + ["x"] + words[:12])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for max_words in (10_000, 20):
        for row in overlap.find_passages(table, benchmark, max_words=max_words).withColumn("hit", overlap.hit_words("spans")).collect():
            own, hit, found = re.findall("[a-z0-9]+", texts[row.doc_id] or ""), set(), set()
            for item_id, text in items:
                item = re.findall("[a-z0-9]+", text or "")
                size = min(13, len(item))
                windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
                for i in range(len(own) - size + 1):
                    if tuple(own[i : i + size]) in windows:
                        hit |= set(range(i, i + size))
                        found.add(item_id)
            assert (row.n_words, row.hit, set(row["items"])) == (len(own), len(hit), found)


def test_gray_tree_finds_all_near_codes():
    random = np.random.default_rng(5)
    codes = random.integers(0, 1 << 64, 400, np.uint64)
    codes = np.unique(np.concatenate([codes, codes[:200] ^ np.uint64(5), codes[:100] ^ np.uint64(1 << 63)]))
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    codes = codes[np.argsort(rank)]
    query, found = similar.GrayTree(codes).search(codes, 2)
    assert set(zip(query, found)) == set(zip(*np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= 2)))


def test_similar_documents_share_a_group(docs, empty):
    found = by_id(similar.group_similar(docs))
    codes = {doc: np.uint64(row.code % (1 << 64)) for doc, row in found.items()}
    for doc, row in found.items():
        near = {other for other, code in codes.items() if np.bitwise_count(code ^ codes[doc]) <= 2}
        assert {found[other].component_id for other in near} == {row.component_id}
        assert row.component_id <= min(near)
    assert similar.group_similar(empty).count() == 0


def test_personal_data_matches_plain_patterns(docs):
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = by_id(disclosure.find_personal_data(docs))
    for i, text in enumerate(TEXTS):
        for kind, pattern in plain.items():
            spans = [m.span() for m in re.finditer(pattern, text or "") if kind != "ip" or "256" not in m.group()]
            assert [(s.start, s.end) for s in found[i * 3][kind]] == spans
    assert [s.found for s in found[22 * 3].card] == ["4111 1111 1111 1111"]


def test_disclosing_words_are_masked(spark):
    """The codename stands beside one address only, the other words occur everywhere."""
    rows = [f"Project zephyr by ann@lab.example.com is number {n} of the plan." for n in "abcdef"]
    rows += [f"The plan of project number {i} is by the book." for i in range(300)] + ["Ask zephyr.", None]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    clean = by_id(disclosure.redact(table))
    assert clean[0].text == "Project  by [EMAIL] is number a of the plan."
    assert clean[306].text == "Ask ."
    assert clean[50].text == rows[50] and clean[307].text is None
    assert disclosure.redact(table.limit(0)).count() == 0


def test_words_of_one_text_and_of_one_mail_domain_are_masked(spark):
    """Each address stands in one text; a surname is beside one of them, a codename beside all of a domain."""
    rows = ["The plan of Quennell by ann@lab.example.com is the book."]
    rows += [f"The plan of zephyr by {name}@dock.example.com is the book." for name in ("bo", "cy", "di", "ed")]
    rows += ["The plan of the project is by the book."] * 1_000
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    clean = by_id(disclosure.redact(table))
    assert clean[0].text == "The plan of [TERM] by [EMAIL] is the book."
    assert {clean[i].text for i in range(1, 5)} == {"The plan of  by [EMAIL] is the book."}
    assert clean[5].text == rows[5]


def test_fingerprint_search_finds_all_near_codes(spark):
    random = np.random.default_rng(3)
    codes = random.integers(-(1 << 63), 1 << 63, 150)
    codes = [int(c) ^ flip for c in codes for flip in (0, 1, 0b1011, 0b11110000)]
    table = spark.createDataFrame([(c,) for c in codes], "code bigint")
    found = {(row.code, row.near): row.distance for row in fingerprints.find_near(table, table).collect()}
    apart = {(a, b): ((a ^ b) % (1 << 64)).bit_count() for a in codes for b in codes}
    assert found == {pair: distance for pair, distance in apart.items() if distance <= 3}


def test_equal_texts_have_equal_fingerprints_and_follow_each_other(docs):
    codes = by_id(fingerprints.simhash(docs.withColumnRenamed("code", "own"), ["doc_id"], "text"))
    assert codes[17 * 3].code == codes[18 * 3].code != codes[20 * 3].code
    following = by_id(fingerprints.with_next(docs, rows_together=4))
    ids = [i * 3 for i in range(len(TEXTS))]
    assert {doc: row.next_id for doc, row in following.items()} == dict(zip(ids, ids[1:] + ids[:1]))
    assert all(row.next_text == (TEXTS[row.next_id // 3] or "") for row in following.values())


def test_quality_scorer_on_held_out_labels(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    table, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    scorer = quality.train_scorer(table, labels.where("doc_id % 4 != 0"))
    held = quality.score_documents(table, scorer).join(labels.where("doc_id % 4 = 0"), "doc_id")
    rows = held.selectExpr("accepted", "quality = 1 AND toxic = 0 AS good").collect()
    good, bad = [r.accepted for r in rows if r.good], [r.accepted for r in rows if not r.good]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.15 * len(bad)
    assert quality.keep_accepted(table.limit(0), scorer).count() == 0


def test_long_toxic_texts_are_rejected(spark, data_dir):
    """Texts of 20,000 words in each language, put together from documents whose labels the scorer has not seen."""
    root = os.path.join(data_dir, "sf0.1")
    table, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    scorer = quality.train_scorer(table, labels.where("doc_id % 4 != 0"))
    held = table.join(labels.where("doc_id % 4 = 0 AND (toxic = 1 OR quality = 1)"), "doc_id").orderBy("doc_id")
    words = {}
    for row in held.collect():
        words.setdefault((row.lang, row.toxic), []).extend(row.text.split())
    rows = [(toxic, " ".join((own * (20_000 // len(own) + 1))[:20_000])) for (_, toxic), own in words.items()]
    found = quality.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), scorer).collect()
    assert len(found) == 8
    assert all(row.accepted == (row.doc_id == 0) for row in found)


def test_quality_without_labels_finds_what_the_labellers_see(spark, data_dir):
    """English insults and bad form are found from the votes alone; good documents stay."""
    root = os.path.join(data_dir, "sf0.1")
    table, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.score_documents(table, quality.train_scorer(table)).join(labels, "doc_id")
    rows = scored.join(table.select("doc_id", "lang"), "doc_id").collect()
    good = [r.accepted for r in rows if r.quality and not r.toxic]
    bad = [r.accepted for r in rows if not r.quality or (r.toxic and r.lang == "en")]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.05 * len(bad)


def test_estimated_classes_of_votes():
    """Votes drawn at random: two kinds of bad documents, each seen by its own labeller."""
    draw = np.random.default_rng(3)
    kind = draw.choice(3, 5_000, p=[0.8, 0.15, 0.05])
    seen = draw.random((5_000, 2)) < np.where(kind[:, None] == [1, 2], 0.9, 0.005)
    votes = ["".join("01"[int(v)] for v in row) for row in seen]
    patterns, counts = np.unique(votes, return_counts=True)
    found = quality.estimate_posteriors(patterns.tolist(), counts.astype(float), np.full(len(patterns), np.nan))
    for pattern in ("00", "10", "01"):
        share = np.mean(kind[np.array(votes) == pattern] > 0)
        assert abs(found[pattern] - share) < 0.1


def test_repetitive_text_is_bad_at_any_length():
    words = [f"word{i}." for i in range(40)]
    assert [quality.read_text(" ".join(words * n))[0][3] for n in (5, 500)] == [quality.BAD] * 2
    assert quality.read_text(" ".join(f"word{i}." for i in range(20_000)))[0][3] == quality.GOOD


def test_scorer_keeps_odd_rows(spark):
    """Null ids, null and empty texts and repeated rows each give a row; clashing columns stay."""
    rows = [(None, PROSE, "x", 1.5), (1, None, "y", None), (1, "", "y", None), (2, PROSE, None, 0.0), (2, PROSE, None, 0.0)]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string, votes string, score double")
    scorer = quality.train_scorer(odd)
    assert quality.score_documents(odd, scorer).count() == 5
    assert quality.keep_accepted(odd, scorer).columns == odd.columns
