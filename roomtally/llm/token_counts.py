"""Token counts by byte-pair merging, without producing token ids.

A text's symbols form a linked list; a heap holds the adjacent pairs that make a
vocabulary piece. The pair of lowest rank is merged again and again, and the
count is the number of initial symbols less the number of merges. A character
outside the vocabulary starts as one symbol per UTF-8 byte, which never merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

_ROWS = 2_000  # documents counted together
_KNOWN = 500_000  # words whose counts a Python worker keeps, about 60 MB
_START = "▁"  # stands for a space in the vocabulary


@lru_cache(maxsize=2)
def load_ranks(model: bytes) -> dict[str, float]:
    """Rank of every mergeable piece of a SentencePiece BPE model; lower ranks merge first."""
    processor = SentencePieceProcessor(model_proto=model)
    return {
        processor.id_to_piece(i): -processor.get_score(i)
        for i in range(processor.get_piece_size())
        if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))
    }


@lru_cache(maxsize=2)
def known_counts(model: bytes) -> dict[str, int]:
    """The worker's store of word counts for one model."""
    return {}


def count_merged(text: str, ranks: dict[str, float]) -> int:
    """Number of tokens of ``text``, in which spaces are already written as the start mark."""
    symbols: list[str] = list(text)
    size = len(symbols)
    following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))
    heap = [(ranks[pair], i, pair) for i in range(size - 1) if (pair := text[i : i + 2]) in ranks]
    heapify(heap)
    count = sum(1 if symbol in ranks else len(symbol.encode("utf-8", "replace")) for symbol in symbols)
    while heap:
        _, left, piece = heappop(heap)
        right = following[left]
        # A pair is stale once either side has merged with something else.
        if right >= size or not symbols[left] or symbols[left] + symbols[right] != piece:
            continue
        symbols[left], symbols[right] = piece, ""
        count -= 1
        after, before = following[right], preceding[left]
        following[left] = after
        if after < size:
            preceding[after] = left
            if (pair := piece + symbols[after]) in ranks:
                heappush(heap, (ranks[pair], left, pair))
        if before >= 0 and (pair := symbols[before] + piece) in ranks:
            heappush(heap, (ranks[pair], before, pair))
    return count


def count_texts(texts: pa.Array, ranks: dict[str, float], known: dict[str, int]) -> np.ndarray:
    """Tokens of each text, merging every distinct word once.

    No piece joins a word's end with a space or holds a line break, so words
    count on their own. Only runs of spaces merge with each other: texts that
    start with a space or hold two together are merged whole.
    """
    whole = pc.match_substring_regex(texts, f"^ |  |{_START}")
    words = pc.split_pattern(pc.replace_substring(pc.if_else(whole, "", texts), "\n", " \n"), " ")
    encoded = words.flatten().dictionary_encode()
    distinct = encoded.dictionary.to_pylist()
    found = {
        word: count_merged(word if word[:1] == "\n" else _START + word, ranks) for word in distinct if word not in known
    }
    counts = np.array([known[word] if word in known else found[word] for word in distinct], np.int64)
    if len(known) < _KNOWN:
        known.update(found)
    offsets = words.offsets.to_numpy()
    totals = np.add.reduceat(counts[encoded.indices.to_numpy()], offsets[:-1] - offsets[0])
    # Nothing is put before an empty text.
    totals[pc.equal(texts, "").to_numpy(zero_copy_only=False)] = 0
    for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
        totals[i] = count_merged(_START + texts[i].as_py().replace(" ", _START), ranks)
    return totals


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` of its UTF-8 text, ``n_tokens`` and whether they exceed ``limit``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``model`` holds
    a SentencePiece BPE model file with byte fallback and unchanged text. A null
    or empty text has no tokens; repeated rows and null ids give a row each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, known = load_ranks(model), known_counts(model)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                texts = pc.fill_null(part.column(1).cast(pa.string()), "")
                tokens = count_texts(texts, ranks, known)
                sizes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), sizes, pa.array(tokens), pa.array(tokens > limit)],
                    ["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
