"""Sums of micro-batches, merged in levels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retailstar.sources.warehouse import Warehouse
from retailstar.streaming import pipelines


def test_fewest_parts_cover_every_batch_once():
    stored = set()
    for batch in range(64):
        stored.add((batch, batch))
        for size in (4, 16, 64):
            if (batch + 1) % size == 0:
                stored.add((batch + 1 - size, batch))
        chosen = pipelines.fewest_parts(stored)
        assert [at for first, last in chosen for at in range(first, last + 1)] == list(range(batch + 1))
        assert len(chosen) <= 9
    assert pipelines.fewest_parts([]) == []


def test_merged_parts_keep_the_sums_and_replays_change_nothing(spark, scratch):
    parts = pipelines.product_day_parts(Warehouse(spark, scratch))
    assert parts.read().count() == 0

    def add(batch, stream="stream-a"):
        rows = [(batch % 3, dt.date(2024, 1, 1), Decimal(batch)), (9, dt.date(2024, 1, 2), Decimal(1))]
        parts.add(spark.createDataFrame(rows, parts.schema), f"{stream}-{batch:09d}")

    def sums():
        return {row.product_id: int(row.daily_sales) for row in parts.read().collect()}

    for batch in range(17):
        add(batch)
    expected = {0: 45, 1: 51, 2: 40, 9: 17}
    assert sums() == expected
    assert len(parts.paths()) == 2
    add(16)
    assert sums() == expected
    # The last batch before a merge is replayed with its merges.
    add(17), add(18), add(19), add(19)
    assert sums() == {0: 63, 1: 70, 2: 57, 9: 20}
    assert len(parts.paths()) == 2
    # Another stream into the same warehouse counts its own batches.
    add(0, "stream-b")
    assert sums() == {0: 63, 1: 70, 2: 57, 9: 21}
