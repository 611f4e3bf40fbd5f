"""Near-duplicate links over several partitions against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from roomtally.llm import similar


def groups_of(codes, distance):
    """The groups of codes that links within ``distance`` bits connect."""
    left, groups = set(codes), set()
    while left:
        group, new = set(), {left.pop()}
        while new:
            group |= new
            new = {c for c in left if any((c ^ n).bit_count() <= distance for n in new)}
            left -= new
        groups.add(frozenset(group))
    return groups


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("capacity", [7, 60, 5_000])
def test_links_connect_what_all_pairs_connect(spark, distance, capacity):
    make = random.Random(capacity)
    codes = {make.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    # One dense group, and scattered codes with partners one to three bits away.
    centre = make.getrandbits(64)
    codes |= {centre ^ (1 << make.randrange(64)) ^ (1 << make.randrange(64)) for _ in range(150)}
    codes |= {c ^ sum(1 << b for b in make.sample(range(64), make.randint(1, 3))) for c in make.sample(sorted(codes), 60)}
    rows = [(c - 2**64 if c >> 63 else c,) for c in codes]
    links = similar.link_codes(spark.createDataFrame(rows, "code bigint"), distance, capacity).collect()
    parent = {code: code for code in codes}

    def root(code):
        while parent[code] != code:
            code = parent[code]
        return code

    for link in links:
        a, b = root(link.src % 2**64), root(link.dst % 2**64)
        parent[a] = b
    found = {}
    for code in codes:
        found.setdefault(root(code), set()).add(code)
    assert set(map(frozenset, found.values())) == groups_of(codes, distance)


def test_fingerprint_equals_the_majority_of_each_bit():
    for text, size in [("a B  c\td e", 3), ("one", 3), ("", 3), (" \n", 2), ("x y " * 50, 3), ("É é", 1)]:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
        shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        plain = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert similar.simhash(text.encode(), size) == plain
