"""The similarity join by shingle sets against a comparison of all documents."""

from __future__ import annotations

import random

import pytest

from retailstar.llm import ngram_join
from tests.llm.odd_rows import frame, rows, texts
from tests.test_plans import plan_text


def expected(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest reachable id of every document, comparing all pairs."""

    def shingles(text: str | None) -> set[tuple[bytes, ...]]:
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text in docs.items()}
    component = {i: i for i in docs}
    ids = sorted(docs)
    linked = [(a, b) for a in ids for b in ids if a < b and sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(component[a], component[b])
            if component[a] != low or component[b] != low:
                component[a] = component[b] = low
                changed = True
    return {i: (len(sets[i]), component[i]) for i in docs}


def found(docs) -> dict[int, tuple[int, int]]:
    return {r.id: (r.n_shingles, r.component) for r in ngram_join.similar_documents(docs).collect()}


@pytest.mark.parametrize("block", [ngram_join.BLOCK_SHINGLES, 300])
def test_same_groups_as_comparing_all(spark, monkeypatch, block):
    # Copies of a few texts with one to twelve words changed, so that many pairs are close to the limit.
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rng = random.Random(5)
    word = lambda: f"w{rng.randint(0, 10**6)}"
    passage = [word() for _ in range(30)]
    docs = {}
    for family in range(6):
        base = [word() for _ in range(rng.choice([3, 20, 60, 150]))] + (passage if family % 2 else [])
        for _ in range(40):
            own = list(base)
            for _ in range(rng.randint(0, min(12, len(base) // 8))):
                own[rng.randrange(len(own))] = word()
            docs[len(docs)] = " ".join(own)
    result = found(spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(4))
    wanted = expected(docs)
    assert result == wanted
    assert 6 < len({c for _, c in wanted.values()}) < len(docs)


def test_odd_rows(spark):
    every = rows()
    result = ngram_join.similar_documents(frame(spark)).collect()
    assert len(result) == len(every)
    wanted = expected({r[0]: r[1] for r in every if r[0] is not None})
    assert {r.id: (r.n_shingles, r.component) for r in result if r.id is not None} == wanted
    assert [r.component for r in result if r.id is None] == [None]
    assert ngram_join.similar_documents(texts(spark).limit(0)).collect() == []


def test_one_id_with_two_texts(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "g h i j k l"), (2, "g h i j k l"), (3, "a b c d e f")], "doc_id long, text string")
    assert sorted(r.component for r in ngram_join.similar_documents(docs).collect()) == [1, 1, 1, 1]


def test_sets_are_read_without_moving_texts(spark):
    docs = spark.createDataFrame([(i, f"made up for the test with number {i // 2} here") for i in range(40)], "id long, text string")
    known = ngram_join._sets(docs).select("id", "set")
    shown = ngram_join._shingles_of(docs, known.where("id in (2, 7)"))
    assert "Exchange" not in plan_text(shown) and "Join" not in plan_text(shown)
    assert sorted((row.id, len(row.shingles)) for row in shown.join(known, ["id", "set"]).collect() if row.id in (2, 7)) == [(2, 5), (7, 5)]
    assert shown.count() < 10
