"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

from roomtally.llm import phrases

# Made-up texts: few words, so that phrases repeat, with blanks, line ends and capitals in odd places.
_RANDOM = random.Random(3)
_PIECES = ["Red", "red", "fox", "über", "Ü", "new", "york", "a b", " ", "  ", "\t", "\n", ", ", ".", "!", "\r\n"]
TEXTS = [" ".join(_RANDOM.choices(_PIECES, k=_RANDOM.randrange(60))) for _ in range(150)]
ROWS = [(text, _RANDOM.choice(["en", "en", "", None])) for text in TEXTS]
ROWS += [(None, "en"), ("", None), ("new york city hall " * 400, "en"), ("new york", "en"), ("new york", "en"), ("once", "xx")]


def plain_counts(rows, longest):
    counts = Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            counts["und" if lang is None else lang, ()] += len(words)
            for size in range(1, longest + 1):
                counts.update(("und" if lang is None else lang, tuple(words[i : i + size])) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(rows, longest, support, within, top):
    counts, found = plain_counts(rows, longest), {}
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= support}
    inner = {}
    for (lang, words), a in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                key = lang, words[i : i + size]
                inner[key] = max(a, inner.get(key, 0))
    for (lang, words), a in frequent.items():
        if 100 * inner.get((lang, words), 0) >= within * a:
            continue
        parts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, (l, r) = min((10**6 * a * a // (l * r), k, (l, r)) for k, (l, r) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, counts[lang, ()], -score)
        for lang, best in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1)
    }


def test_collocations_equal_a_plain_count(spark):
    docs = spark.createDataFrame([(text, lang, "x", 1) for text, lang in ROWS], "text string, lang string, phrase string, a int")
    for longest, support, shards, bits, top in [(3, 10, 4, 1 << 20, 5), (4, 3, 1, 64, 2_000), (2, 7, 9, 1 << 10, 2_000)]:
        found = phrases.collocations(docs.repartition(5), longest, support, 50, top, shards=shards, bits=bits)
        assert {tuple(row) for row in found.collect()} == plain_collocations(ROWS, longest, support, 50, top)


def test_long_texts_are_cut_like_short_ones(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_SLICE", 40)
    batch = spark.createDataFrame(ROWS, "text string, lang string").toArrow().combine_chunks().to_batches()
    total = sum(len(words.index) for _, words in phrases._slices(iter(batch)))
    assert total == sum(a for (_, words), a in plain_counts(ROWS, 1).items() if words == ())


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    a, l, r = 3 * 10**12 + 1, 3 * 10**12 + 7, 4 * 10**12 + 3
    counts = [("en", 0, "", 10**14), ("en", 1, "x", l), ("en", 1, "y", r), ("en", 2, "x y", a)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_, **__: spark.createDataFrame(counts, "lang string, size int, phrase string, a bigint"))
    (row,) = phrases.collocations(spark.range(0)).collect()
    assert row.score == 10**6 * a * a // (l * r)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
