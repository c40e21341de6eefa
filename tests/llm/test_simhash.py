"""Fingerprints and groups against a comparison of every pair."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from retailstar.llm import simhash
from tests.llm.odd_rows import frame, rows


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").replace("\t", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(codes: dict[int, int], distance: int) -> dict[int, int]:
    component = {}
    for start in sorted(codes):
        if start not in component:
            component[start], front = start, [start]
            while front:
                at = front.pop()
                near = [i for i in codes if i not in component and (codes[i] ^ codes[at]).bit_count() <= distance]
                component |= dict.fromkeys(near, start)
                front += near
    return component


def test_odd_rows(spark):
    found = simhash.near_duplicates(frame(spark)).collect()
    assert len(found) == len(rows())
    expected = {r[0]: plain_fingerprint(r[1]) for r in rows() if r[0] is not None}
    assert {r.id: r.fp % (1 << 64) for r in found if r.id is not None} == expected
    assert {r.id: r.component for r in found if r.id is not None} == plain_components(expected, 4)
    assert [r.component for r in found if r.id is None] == [None]
    assert simhash.near_duplicates(frame(spark, [])).collect() == []


def test_links_chain_and_none_is_lost(spark):
    rng = random.Random(5)
    codes = {}
    for _ in range(60):  # families of codes that drift apart in small steps
        code = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            codes[rng.getrandbits(40)] = code
            for bit in rng.sample(range(64), rng.randint(1, 7)):
                code ^= 1 << bit
    distinct = {c: min(i for i in codes if codes[i] == c) for c in codes.values()}
    codes = {i: c for c, i in distinct.items()}
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in codes.items()]
    for block in (3, 4096):  # small blocks cut every large key
        links = simhash.similar_links(spark.createDataFrame(signed, "id long, fp long"), 4, block)
        found = {r.id: r.component for r in simhash.smallest_reachable(links).collect()}
        assert {i: found.get(i, i) for i in codes} == plain_components(codes, 4)


def test_thresholds_cover_the_distance():
    costs = [[0, 5, 50, 500], [0, 1, 3, 900], [0, 100, 1000, 10000]]
    cost, chosen = simhash.allocate_thresholds(costs, 2)
    assert sum(t + 1 for t in chosen) == 3 and cost == 8 and chosen == [0, 1, -1]
    groups = simhash.correlated_partitions(np.zeros((64, 64)), 5)
    assert sorted(sum(groups, [])) == list(range(64))
