"""Text operators against plain versions that try every possibility, and on held-out data."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailstar.llm import decontamination, language, line_templates, revisits, sentencepiece_nbest
from retailstar.llm.shards import cut_positions
from tests.conftest import data_dir
from tests.llm.odd_rows import texts


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=8), st.integers(1, 4))
def test_no_smaller_capacity_exists(sizes, shards):
    capacity, ends = cut_positions(sizes, shards)
    largest = lambda cuts: max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
    every = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    assert capacity == largest(ends[:-1]) == min(map(largest, every))
    assert ends == sorted(ends) and ends[-1] == len(sizes)


def test_benchmark_items_by_comparing_all(spark):
    def shingles(text: str | None) -> set[tuple[str, ...]]:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    docs, items = (spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet") for name in ("documents", "benchmark"))
    wanted = {r.item_id: shingles(r.text) for r in items.collect()}
    expected = set()
    for row in docs.collect():
        own = shingles(row.text)
        expected |= {(row.doc_id, item) for item, parts in wanted.items() if parts and len(parts & own) >= 0.8 * len(parts)}
    found = {(r.id, r.item_id) for r in decontamination.contained_items(docs, items).collect()}
    assert found == expected and expected


def test_recurring_lines_by_comparing_all(spark):
    rng = random.Random(3)
    names = [f"{a}{b}" for a in "klmnop" for b in "aeiou"]
    forms = [["Posted", "by", None, "in", None], ["Read", "all", "words", "by", None, "here"], [None] * 6, ["Page", "n7", "of", "n9"], ["one", None]]
    line = lambda: " ".join(rng.choice(names) if word is None else word for word in rng.choice(forms))
    docs = {i: [line() for _ in range(rng.randint(1, 6))] for i in range(80)}
    frame = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs.items()], "doc_id long, text string")
    found = {(r.id, at) for r in line_templates.recurring_lines(frame, min_documents=5).collect() for at in r.lines}

    every = {(i, at): text.split() for i, lines in docs.items() for at, text in enumerate(lines)}
    equal = defaultdict(set)
    for place, words in every.items():
        equal[tuple(words)].add(place)
    expected = {place for own in equal.values() if len({i for i, _ in own}) >= 5 for place in own - {min(own)}}
    for form in forms[:2]:
        of_form = {place for place, words in every.items() if words[:2] == form[:2]}
        expected |= of_form - {min(of_form)}
    assert found == expected
    assert line_templates.recurring_lines(texts(spark)).collect() == []


def test_no_text_is_lost_with_recurring_lines(spark):
    # Every dropped line has a kept one that differs in two words or a fifth of them at most.
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh")
    bases = [[word() for _ in range(rng.choice([4, 5, 9, 20]))] for _ in range(12)]
    line = lambda: " ".join(word() if rng.random() < 0.1 else own for own in rng.choice(bases))
    docs = {i: [line() for _ in range(4)] for i in range(150)}
    frame = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs.items()], "doc_id long, text string")
    dropped = {(r.id, at) for r in line_templates.recurring_lines(frame).collect() for at in r.lines}
    kept = [text.split() for i, lines in docs.items() for at, text in enumerate(lines) if (i, at) not in dropped]
    for i, at in dropped:
        own = docs[i][at].split()
        assert any(len(own) == len(x) and sum(a != b for a, b in zip(own, x, strict=True)) <= max(2, len(own) // 5) for x in kept)
    assert len(dropped) > 100


def test_languages_of_documents_that_declare_none(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("length(text) > 100 and lang is not null")
    held_out = F.col("doc_id") % 4 == 0
    hidden = docs.withColumn("true_lang", F.col("lang")).withColumn("lang", F.when(~held_out, F.col("lang")))
    found = language.identify_language(hidden).where(held_out)
    right, accepted = found.agg(F.avg((F.col("language") == F.col("true_lang")).cast("int")), F.avg(F.col("accepted").cast("int"))).first()
    assert right > 0.98 and accepted > 0.98


def test_latest_earlier_response_by_looking_at_all(spark):
    rng = random.Random(8)
    rows = [(i, f"http://h.example/{rng.randint(0, 3)}", rng.randint(0, 400), rng.choice([200, 304, 304]), {"etag": rng.choice("ab")}) for i in range(400)]
    expected = {}
    for i, url, at, status, headers in rows:
        if status == 304:
            before = [(r[2], r[0], r[4]) for r in rows if r[1] == url and r[3] == 200 and (r[2], r[0]) < (at, i)]
            latest = max(before, key=lambda r: r[:2], default=None)
            expected[i] = latest[1] if latest and latest[2] == headers else None
    frame = spark.createDataFrame(rows, "record_id long, url string, at long, status int, headers map<string,string>")
    found = revisits.resolve_revisits(frame.withColumn("captured_at", F.timestamp_seconds("at"))).collect()
    assert {r.record_id: r.original_id for r in found} == expected


def test_long_word_with_equally_good_segmentations():
    pieces = {"▁": (0, -1), "x": (1, -1), "xx": (2, -2)}  # every segmentation scores the same
    vocabulary = sentencepiece_nbest.Vocabulary(pieces, list(range(3, 259)), -9, [b" ", b"x", b"xx", *(bytes([i]) for i in range(256))])
    found = sentencepiece_nbest.segment(vocabulary, " " + "x" * 20_000, 3)
    assert [score for score, _ in found] == [-20_001] * 3 and len({tuple(ids) for _, ids in found}) == 3
    assert all(b"".join(vocabulary.surface[i] for i in ids) == b" " + b"x" * 20_000 for _, ids in found)
