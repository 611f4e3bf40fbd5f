"""Benchmark passages in training documents, found with a generalised suffix automaton.

The automaton holds every run of words of the benchmark's items. A document's
words stream through it, and after each word it knows the longest run ending
there that some item contains. Where that run reaches the window length, the
window's words are hits, and the document is contaminated once hits cover a
given share of it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1_000_000  # benchmark words in one automaton, a few hundred MB at most
_KEEP = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Words of UTF-8 text: runs of digits, letters A-Z in lower case, and characters beyond ASCII."""
    return text.translate(_KEEP).split()


class PassageAutomaton:
    """Suffix automaton of several items' words, with the items found at each window."""

    def __init__(self, items: tuple[tuple[int | None, bytes], ...], window: int):
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        self.shortest = window
        self._reports: dict[int, list] = {}
        coded = []
        for item_id, text in items:
            words = [self.codes.setdefault(word, len(self.codes)) for word in words_of(text)]
            coded.append((item_id, words))
            last = 0
            for word in words:
                last = self._extend(last, word)
        for item_id, words in coded:
            size = min(window, len(words))
            if size:
                self.shortest = min(self.shortest, size)
                self._mark(item_id, words, size)

    def _state(self, length: int, transitions: dict[int, int], link: int) -> int:
        self.next.append(transitions)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """A copy of ``target`` for the runs of words that end through ``state``."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        target = self.next[last].get(word)
        if target is not None:
            # An earlier item already has this run of words.
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _mark(self, item_id: int | None, words: list[int], size: int) -> None:
        """Note the item at the state of each of its windows."""
        state = 0
        for i, word in enumerate(words):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i + 1 >= size:
                self.ends[state][size].add(item_id)

    def _windows(self, state: int) -> list[tuple[int, set]]:
        """Windows, as size and items, that end where the automaton is in ``state``."""
        if state not in self._reports:
            found, at = [], state
            while at > 0:
                found += self.ends[at].items() if at in self.ends else ()
                at = self.link[at]
            self._reports[state] = found
        return self._reports[state]

    def find(self, words: list[bytes]) -> tuple[np.ndarray | None, set]:
        """Which words lie in an occurrence of a window (None: no word), and the items found."""
        codes = np.fromiter((self.codes.get(word, -1) for word in words), np.int64, len(words))
        unknown = np.flatnonzero(codes < 0)
        # Only runs of known words that can hold a window go through the automaton.
        starts, ends = np.append(0, unknown + 1), np.append(unknown, len(words))
        hits, items = None, set()
        for run in np.flatnonzero(ends - starts >= self.shortest):
            state = length = 0
            first = int(starts[run])
            for i, word in enumerate(codes[first : ends[run]].tolist(), first):
                while word not in self.next[state]:
                    # Every known word leaves the initial state.
                    state = self.link[state]
                    length = self.length[state]
                state = self.next[state][word]
                length += 1
                if length >= self.shortest:
                    for size, found in self._windows(state):
                        if size <= length:
                            hits = np.zeros(len(words), bool) if hits is None else hits
                            hits[i - size + 1 : i + 1] = True
                            items |= found
        return hits, items


@lru_cache(maxsize=1)
def load_automaton(items: tuple[tuple[int | None, bytes], ...], window: int) -> PassageAutomaton:
    """The automaton of the items, built once per Python worker."""
    return PassageAutomaton(items, window)


_FOUND = "doc_id bigint, text string, n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<bigint>"


def _find_in(docs: DataFrame, items: tuple[tuple[int | None, bytes], ...], window: int) -> DataFrame:
    """Documents with the passages of more items added to those found before."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = load_automaton(items, window)
        for batch in batches:
            ids, texts, _, spans, found = batch.columns
            sizes, spans, found = [], spans.to_pylist(), found.to_pylist()
            for row, text in enumerate(texts.cast(pa.binary())):
                words = words_of(text.as_py() or b"")
                hits, own = automaton.find(words)
                edges = [] if hits is None else np.flatnonzero(np.diff(hits, prepend=False, append=False)).tolist()
                sizes.append(len(words))
                spans[row] += [{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])]
                found[row] = list({*found[row], *own})
            span = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
            columns = [ids, texts, pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(find, _FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, max_words: int = MAX_WORDS) -> DataFrame:
    """Per document ``doc_id, n_words, spans, items``: where benchmark passages occur in it.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. A passage is ``window`` consecutive words of an
    item, or a whole item of fewer words. ``spans`` holds the first and last word
    numbers of each hit stretch, ``items`` the ids of the items found. Every row gives
    a row, repeated ids included. Null texts have no words, an empty benchmark has no passages.

    A benchmark of more than ``max_words`` words is cut into groups of items. Documents
    pass the groups' automata one after the other, and each adds what it finds.
    """
    spaces = F.length(F.regexp_replace("text", "[^ ]", ""))
    total = benchmark.agg(F.sum(spaces + 1)).first()[0] or 0
    groups = -(-total // max_words) or 1
    nothing = [F.lit(0).cast("long").alias("n_words"), F.expr("CAST(array() AS array<struct<first:bigint,last:bigint>>)").alias("spans")]
    found = docs.select("doc_id", "text", *nothing, F.expr("CAST(array() AS array<bigint>)").alias("items"))
    for group in range(groups):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).select("item_id", "text")
        items = tuple(sorted(((i, (text or "").encode()) for i, text in own.collect()), key=str))
        found = _find_in(found, items, window)
    return found.drop("text")


def hit_words(spans: Column) -> Column:
    """Number of words in the spans; those of several groups of items may overlap."""
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))).cast("long")


def is_contaminated(n_hit: Column, n_words: Column, share: int = 20) -> Column:
    """True when at least one in ``share`` words is a hit."""
    return (n_hit > 0) & (n_hit * share >= n_words)
