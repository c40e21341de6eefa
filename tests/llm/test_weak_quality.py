"""Measures against their definition in plain Python, and verdicts against labels."""

from __future__ import annotations

import re
from collections import Counter

from retailstar.llm import weak_quality
from tests.conftest import data_dir
from tests.llm.odd_rows import frame, rows


def plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


def test_measures(spark):
    data = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    for docs in (frame(spark), data):
        expected = Counter((r.doc_id, *plain(r.text)) for r in docs.select("doc_id", "text").collect())
        found = weak_quality.measures(docs).select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        assert Counter(map(tuple, found.collect())) == expected


def test_verdicts_agree_with_labels(spark):
    folder = data_dir("sf0.01")
    judged = weak_quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    judged = judged.drop("quality").join(labels, "doc_id").where("not base_failed")
    good, bad = (judged.where(f"quality = {x}").selectExpr("avg(int(kept))").first()[0] for x in (1, 0))
    assert good > 0.97 and bad < 0.5


def test_odd_rows(spark):
    found = weak_quality.judge_quality(frame(spark)).collect()
    assert len(found) == len(rows())
    assert not any(r.kept for r in found if r.doc_id in (0, 1, 2))
    assert weak_quality.judge_quality(frame(spark, [])).collect() == []
