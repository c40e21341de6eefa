"""Every other operator on odd rows and on an empty table, with its exact results where they are short."""

from __future__ import annotations

from importlib import resources

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retailstar.llm import decontamination, language, licenses, line_templates, revisits, shards
from retailstar.llm.shards import cut_positions
from tests.llm.odd_rows import PROSE, frame, rows, texts


@pytest.mark.parametrize("some", [None, []])
def test_rows_are_kept(spark, some):
    docs, n = frame(spark, some), len(rows()) if some is None else 0
    assert line_templates.drop_recurring_lines(docs).count() == n
    found = language.identify_language(docs).collect()
    assert len(found) == n and not any(r.accepted for r in found if r.doc_id in (0, 1, 2))
    placed = shards.assign_shards(docs, 3).collect()
    assert len(placed) == n
    for shard in range(3):
        own = sorted(r.slot for r in placed if r.shard == shard)
        assert own == list(range(len(own)))
    assert licenses.find_licenses(docs).count() == 0


def test_benchmark_item_in_a_long_text(spark):
    items = texts(spark, PROSE[0], "too short", None).withColumnRenamed("doc_id", "item_id")
    found = decontamination.contained_items(frame(spark), items).collect()
    assert {r.id for r in found} == {4, 7, 8, 9, 10} and {r.item_id for r in found} == {0}


def test_recurring_line_stays_once(spark):
    docs = texts(spark, *(f"Own words of page number {'abcdefghijkl'[i]}\nPosted on day {i}\nOnly {'abcdefghijkl'[i]}" for i in range(12)))
    left = [r.text for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]
    assert left == ["Own words of page number a\nPosted on day 0\nOnly a", *(f"Only {x}" for x in "bcdefghijkl")]


def test_line_that_shares_half_its_words_stays(spark):
    words = lambda name, n: " ".join(f"{name}{a}{b}" for a in "abcdefgh" for b in "klmnopqr")[: n * 4 - 1]
    shared, one, two = words("s", 60), words("t", 50), words("u", 50)
    docs = texts(spark, f"{shared} {one}", f"{shared} {two}", f"{shared} {two}")
    assert [r.text for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()] == [f"{shared} {one}", f"{shared} {two}", ""]


def test_long_passage_of_two_documents(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "klmnopq")
    docs = texts(spark, f"One\n{passage}\nshort line", f"Two\n{passage}\nshort line", "Three")
    assert [r.text for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()] == [f"One\n{passage}\nshort line", "Two\nshort line", "Three"]


def test_rare_language_in_a_large_corpus(spark):
    # Made-up languages: one with many documents, a third of them copies, and one with few.
    word = lambda letters: F.translate(F.hex(F.xxhash64("id")), "0123456789ABCDEF", letters)
    large = spark.range(40_000).select(F.concat(F.lit("the house and the garden "), F.when(F.col("id") % 3 > 0, word("etaoinshrdluetao")).otherwise("")).alias("text"), F.lit("large").alias("lang"))
    rare = spark.range(25).select(F.concat(F.lit("zyk wüx qov jyz kywüq "), word("zykwüxqvjzykwüxq")).alias("text"), F.lit("rare").alias("lang"))
    few = spark.range(4).select(F.lit("the house is small").alias("text"), F.lit("few").alias("lang"))
    found = language.identify_language(large.union(rare).union(few).withColumn("source", F.lit("host")))
    counts = {tuple(r) for r in found.groupBy("lang", "language", "accepted").count().collect()}
    assert counts == {("large", "large", True, 40_000), ("rare", "rare", True, 25), ("few", "few", True, 4)}


def test_smallest_capacity():
    assert cut_positions([4, 1, 1, 4, 2], 3) == (5, [2, 4, 5])
    assert cut_positions([0, 9, 0], 2)[0] == 9


def test_license_spellings(spark):
    docs = texts(spark, "Copyright 2020 Ann\nReleased under the MIT Licence", "Some words.\nALL RIGHTS RESERVED!")
    assert {tuple(r) for r in licenses.find_licenses(docs).collect()} == {(0, "MIT", "document"), (1, "all-rights-reserved", "line")}


def test_full_license_texts(spark):
    files = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in resources.files("retailstar.llm").joinpath("license_texts").iterdir()}
    assert {"Apache-2.0", "BSD-3-Clause", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(files)
    found = licenses.find_licenses(texts(spark, *files.values())).where("scope = 'document'").collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name.partition("~")[0]) for i, name in enumerate(files)}


def test_notices_behind_copyright_statements(spark):
    statements = ["Copyright 2024 Acme.", "(c) 2023 Acme, Inc. and others.", "# © J. R. Smith 2020 -", "Copyright (c) 2019-2021 Ann", "Copyright Acme Ltd."]
    notices = [(name, notice) for name, own in licenses.NOTICES.items() for notice in own]
    cases = [(name, f"Some words.\n{statement} {notice}") for statement in statements for name, notice in notices]
    found = licenses.find_licenses(texts(spark, *(text for _, text in cases), "Copyright 2024 Acme.", "Copyright notice")).collect()
    assert {tuple(r) for r in found} == {(i, name, "line") for i, (name, _) in enumerate(cases)}


def test_full_text_with_other_line_breaks(spark):
    text = resources.files("retailstar.llm").joinpath("license_texts", "MIT.txt").read_text(encoding="utf-8")
    wrapped = text.replace(" copyright notice", "\ncopyright notice")
    docs = texts(spark, wrapped, f"Copyright 2024 Acme. All rights reserved.\n{wrapped}", f"Copyright (c) 2020 Dr. Ann {text}", f"Copyright Ann\n{text}")
    found = licenses.find_licenses(docs).where("license = 'MIT'").collect()
    assert {(r.doc_id, r.scope) for r in found} == {(i, "document") for i in range(4)}


def test_revisits(spark):
    page = [(1, "http://A.example/x/", 10, 200, {"ETag": "a", "Content-Type": "t"}), (2, "https://a.example/x#top", 20, 304, {"etag": "a", "Date": "d"}),
            (3, "https://a.example/x", 9_000, 304, {"etag": "b"}), (6, "http://a.example/z", 10, 200, {"ETag": '"v1"'}),
            (7, "http://a.example/z", 11, 304, {"ETag": 'W/"v1"'}), (None, None, 12, 304, {}), (4, "https://a.example/y", 5, 304, None), (5, None, None, 304, {})]
    rows = spark.createDataFrame(page, "record_id long, url string, at long, status int, headers map<string,string>")
    captures = rows.selectExpr("record_id", "url", "timestamp_seconds(at) AS captured_at", "status", "headers")
    found = {r.record_id: (r.original_id, r.outcome, r.headers) for r in revisits.resolve_revisits(captures).collect()}
    none = (None, "no earlier response", None)
    resolved = {2: (1, "resolved", {"etag": "a", "date": "d", "content-type": "t"}), 7: (6, "resolved", {"etag": 'W/"v1"'})}
    assert found == resolved | {3: (None, "validators differ", None), 4: none, 5: none, None: none}
    assert revisits.resolve_revisits(captures.limit(0)).count() == 0


def test_encoding_round_trip():
    sentencepiece = pytest.importorskip("retailstar.llm.sentencepiece_nbest")
    pieces = {p: (i, -s * sentencepiece.UNIT) for i, (p, s) in enumerate({"▁": 3, "a": 2, "b": 2, "ab": 3, "▁a": 4, "▁ab": 6, "ba": 5}.items(), 256)}
    surface = [bytes([i]) for i in range(256)] + [p.replace("▁", " ").encode() for p in pieces]
    encoder = sentencepiece.Encoder(sentencepiece.Vocabulary(pieces, list(range(256)), -20 * sentencepiece.UNIT, surface), 4)

    def every(text):  # all segmentations, by brute force
        return [s + rest for p, (_, s) in pieces.items() if text.startswith(p) for rest in every(text[len(p) :])] if text else [0]

    given = ["abab ab", "ba", "", "é ▁\n  b", " a" * 40]
    best, ranked = encoder.encode(pa.array(given))
    assert encoder.decode(best).to_pylist() == given
    for text, found in list(zip(given, ranked, strict=True))[:3]:
        assert [score for score, _ in found] == sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:4]
