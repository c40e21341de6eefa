"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from retailstar.llm import ranked_search
from tests.conftest import data_dir
from tests.llm.odd_rows import PROSE, frame, rows


def expected(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    counted = [(i, Counter(found(text))) for i, text in docs if i is not None]
    n_docs = sum(1 for _, own in counted if own)
    length = sum(own.total() for _, own in counted)
    frequency = Counter(term for _, own in counted for term in own)
    out = []
    for item, text in items:
        scores = []
        for i, own in counted:
            spread = 50 + (50 * own.total() * n_docs) // max(length, 1)
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
            score = sum(weight(t) * (10**9 * own[t] // (1000 * own[t] + 20 * spread)) for t in set(found(text)) if own[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("segment", [ranked_search.SEGMENT, 70])
def test_same_ranking_as_scoring_all(spark, monkeypatch, segment):
    monkeypatch.setattr(ranked_search, "SEGMENT", segment)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 30)
    rng = random.Random(2)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 300}"
    text = lambda most: " ".join(word() for _ in range(rng.randint(0, most)))
    docs = [(i, text(rng.choice([5, 60, 400]))) for i in range(600)]
    docs += [(1000 + i, docs[i][1]) for i in range(100)]  # copies, which tie
    items = [(i, text(40)) for i in range(40)] + [(99, None), (99, "w1 W1 nowhere")]
    frames = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank_documents(*frames, k=20).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs, items, 20)


def test_sample_documents(spark):
    docs, items = (spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("documents", "benchmark"))
    wanted = expected([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()], 50)
    assert sorted(map(tuple, ranked_search.rank_documents(docs, items).collect()), key=str) == wanted


def test_odd_rows(spark):
    items = [(0, PROSE[0]), (1, None), (2, ""), (3, "?!"), (None, "one"), (5, "çà 𝄞")]
    queries = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_search.rank_documents(frame(spark), queries).collect()
    assert sorted(map(tuple, found), key=str) == expected([(r[0], r[1]) for r in rows()], items, 50)
    assert ranked_search.rank_documents(frame(spark, []), queries).collect() == []
    assert ranked_search.rank_documents(frame(spark), queries.limit(0)).collect() == []
