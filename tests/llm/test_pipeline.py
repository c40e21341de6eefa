"""The corpus pipeline and each of its stages on documents made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.odd_rows import PROSE, frame, rows, texts

COPIES = {i for i, text, *_ in rows() if text and text.lower() == PROSE[0].lower()}
LEAKING = {i for i, text, *_ in rows() if text and PROSE[2] in text}
#: Documents that a stage must drop.
DROPPED = {"language": {0, 1, 2}, "near-duplicates": COPIES - {min(COPIES)}, "benchmark leaks": LEAKING}


@pytest.fixture
def folder(spark, scratch):
    """A corpus of odd rows and a benchmark whose only usable item is a line of them."""
    frame(spark).write.parquet(f"{scratch}/documents.parquet")
    texts(spark, PROSE[2], "too short", None).withColumnRenamed("doc_id", "item_id").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_on_odd_rows(spark, folder, name, stage):
    docs = frame(spark)
    found = stage(spark, docs, folder)
    left = [r.doc_id for r in found.collect()]
    if name == "pieces":
        assert len(left) == len(rows())
        return
    assert found.columns == docs.columns
    assert not DROPPED.get(name, set()) & set(left)
    if name == "near-duplicates":
        assert min(COPIES) in left
    if name == "benchmark leaks":
        assert sorted(left, key=str) == sorted((r[0] for r in rows() if r[0] not in LEAKING), key=str)


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and all(r.decoded_equal for r in found)
    assert not {r.doc_id for r in found} & (DROPPED["language"] | LEAKING)


def test_empty_corpus(spark, folder, scratch):
    frame(spark, []).write.parquet(f"{scratch}/none/documents.parquet")
    spark.read.parquet(f"{scratch}/benchmark.parquet").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").collect() == []
