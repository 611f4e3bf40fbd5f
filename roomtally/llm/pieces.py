"""Token ids of whole columns of text, encoding each distinct word once.

A byte-level or word-end BPE tokenizer never joins text across the start of a
word, so a text's ids are the ids of its words put together. Most words of a
batch repeat: the batch is cut into words, the distinct ones are encoded by the
tokenizers library, and numpy lays their ids out in text order. Texts in which
a cut could change the result (three or more white space characters in a row,
two at the end, a special token's own string, the joint mark, or the capital that
turns into two characters in lower case) are encoded whole.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_JOINT = "\x02"  # starts a word that had no space before it
_SPLITS = "\u0130"  # its lower case is an i and a dot of its own, which joins what follows
_SPACE = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]"
_KNOWN = 300_000  # words whose ids a Python worker keeps, about 50 MB


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a definition (JSON text), built once per Python worker."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def known_words(tokenizer: Tokenizer) -> dict[str, bytes]:
    """The worker's store of encoded words for one tokenizer."""
    return {}


def read_definition(path: str) -> str:
    """Text of a tokenizer file; jobs send it to the executors, which need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts at spaces, around line breaks and before punctuation that follows a letter.

    Returns the offsets of each text's words, each word's index, and the
    distinct words. A line break is a word of its own.
    """
    texts = pc.replace_substring_regex(texts, r"(\pL)([!-/:-@\[-`{-~])", rf"\1 {_JOINT}\2")
    texts = pc.replace_substring(texts, "\n", f" \n {_JOINT}")
    words = pc.split_pattern(pc.binary_join_element_wise(_JOINT, texts, ""), " ")
    encoded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], encoded.indices.to_numpy(), encoded.dictionary


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return np.empty(0, np.int64)
    return np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)


def _byte_characters() -> dict[int, str]:
    """The characters by which byte-level tokenizers write bytes: printable ones as
    themselves, the others as the characters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(0x100 + i) for i, b in enumerate(others)}


_BYTES = _byte_characters()


def _encode_new(tokenizer: Tokenizer, words: list[str]) -> Iterator[list[int]]:
    """Ids of each word.

    A word of letters alone is a single unit to the tokenizer's merge model and
    goes there directly; the rest takes the tokenizer's full path.
    """
    space = tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0].removesuffix("a")
    bare = [word.removeprefix(_JOINT) for word in words]
    # Only words of letters are normalised here, so that no white space among them can shift the others.
    letters = [b for b in bare if b.isalpha()]
    text = " ".join(letters)
    normal = (tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text).split(" ")
    direct = {b: n for b, n in zip(letters, normal) if n.isalpha()} if len(normal) == len(letters) else {}
    whole = [b if word[:1] in (_JOINT, "\n") else " " + b for word, b in zip(words, bare) if b not in direct]
    rest = iter(tokenizer.encode_batch_fast(whole, add_special_tokens=False))
    merge = tokenizer.model.tokenize
    for word, b in zip(words, bare):
        if n := direct.get(b):
            written = n if n.isascii() else n.encode().decode("latin-1").translate(_BYTES)
            yield [token.id for token in merge(written if word[0] == _JOINT else space + written)]
        else:
            yield next(rest).ids


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Ids of each word as 32-bit integers; the worker keeps those of up to ``_KNOWN`` words."""
    known = known_words(tokenizer)
    new = [word for word in words if word not in known]
    found = dict(zip(new, (array("I", ids).tobytes() for ids in _encode_new(tokenizer, new))))
    if len(known) < _KNOWN:
        known.update(found)
        return [known[word] for word in words]
    return [known[word] if word in known else found[word] for word in words]


def encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one text after the other, and each text's number of ids.

    The same ids as ``tokenizer.encode(text, add_special_tokens=False)``;
    a null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    if not len(texts):
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    whole = pc.match_substring_regex(texts, f"{_SPACE}{{3}}|{_SPACE}{{2}}$|{_JOINT}|{_SPLITS}")
    for token in tokenizer.get_added_tokens_decoder().values():
        whole = pc.or_(whole, pc.match_substring(texts, token.content))
    offsets, index, words = split_words(pc.if_else(whole, "", texts))
    parts = _encode_words(tokenizer, words.to_pylist())
    counts = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
    starts = np.cumsum(counts) - counts
    laid = np.frombuffer(b"".join(parts), np.uint32)[gather(starts[index], counts[index])]
    per_text = np.add.reduceat(counts[index], offsets[:-1])
    rows = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    if not len(rows):
        return laid, per_text
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    own = [laid[bounds[i] : bounds[i + 1]] for i in range(len(texts))]
    for i in rows:
        own[i] = np.array(tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
    return np.concatenate(own), np.array([len(x) for x in own], np.int64)
