"""Streaming jobs over arriving files equal the batch jobs over the same rows.

The hand-made feeds of ``tests.golden`` (made up for the tests) are written as
tables for the batch jobs, and their order lines are also landed as one
Parquet file per delivery file, with modification times in delivery order, for
the streaming jobs.  Every stream runs with one file per micro-batch, so each
result is assembled from many batches.
"""

from __future__ import annotations

import os
import time
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from retailstar import jobs, schemas
from retailstar.sources.masters import accepted_products, customer_master
from retailstar.streaming import pipelines
from retailstar.streaming import jobs as stream_jobs
from tests import golden

ORDER_LINE_TYPES = pa.schema(
    [
        ("order_id", pa.int64()),
        ("order_date", pa.string()),
        ("product_id", pa.int64()),
        ("quantity_ordered", pa.string()),
        ("customer_id", pa.int64()),
        ("time_id", pa.int32()),
        ("file_name", pa.string()),
        ("line_no", pa.int64()),
    ]
)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return golden.write_feeds(spark, str(tmp_path_factory.mktemp("stream-feeds")))


def land(folder: str) -> int:
    """Write the order lines as one file per delivery file; return the file count."""
    os.makedirs(folder)
    by_file: dict[str, list[tuple]] = {}
    for row in golden.TRANSACTIONS:
        by_file.setdefault(row[6], []).append(row)
    base = time.time() - 1000
    for i, name in enumerate(sorted(by_file)):
        columns = list(zip(*by_file[name]))
        table = pa.table([pa.array(c, t.type) for c, t in zip(columns, ORDER_LINE_TYPES)], schema=ORDER_LINE_TYPES)
        path = os.path.join(folder, f"lines_{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + 10 * i, base + 10 * i))
    return len(by_file)


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    assert land(folder) > 5
    return folder


def test_stream_parse_and_rejects_equal_batch(spark, feeds, landing, scratch):
    work = os.path.join(scratch, "work")
    parsed = stream_jobs.parse(spark, landing, work, 1)
    assert bag(parsed) == bag(jobs.parse_transactions(spark, feeds))
    rejected = stream_jobs.rejects(spark, landing, work, 1)
    batch = jobs.feed_rejects(spark, feeds).filter("feed = 'transactions'")
    assert bag(rejected) == bag(batch)


def test_stream_enrich_and_orphans_split_the_accepted_lines(spark, feeds, landing, scratch):
    enriched = stream_jobs.enrich(spark, feeds, landing, os.path.join(scratch, "enrich"), 1)
    orphans = stream_jobs.orphans(spark, feeds, landing, os.path.join(scratch, "orphans"), 1)
    assert bag(enriched) == bag(jobs.enrich_transactions(spark, feeds))
    assert bag(orphans) == bag(jobs.orphan_transactions(spark, feeds))
    assert enriched.count() + orphans.count() == jobs.parse_transactions(spark, feeds).count()
    reasons = {(r.order_id, r.product_id): r.reason for r in orphans.collect()}
    assert reasons[(104, 99)] == "missing_product"
    assert reasons[(105, 2)] == "missing_customer"


def test_stream_orphans_restart_adds_nothing(spark, feeds, landing, scratch):
    work = os.path.join(scratch, "work")
    first = bag(stream_jobs.orphans(spark, feeds, landing, work, 2))
    again = bag(stream_jobs.orphans(spark, feeds, landing, work, 2))
    assert first == again
    assert sum(first.values()) == jobs.orphan_transactions(spark, feeds).count()


def test_merged_files_hold_the_same_rows_also_after_a_restart(spark, feeds, landing, scratch):
    work = os.path.join(scratch, "work")
    wh = stream_jobs.warehouse(spark, feeds, landing, work, 1)
    tables = (*schemas.DIMENSIONS, "fact_sales")
    before = {table: (bag(wh.read(table)), wh.data_files(table)) for table in tables}
    report = {r.table_name: r for r in stream_jobs.compacted_warehouse(spark, feeds, landing, work, 1).collect()}  # a restart
    again = stream_jobs.warehouse(spark, feeds, landing, work, 1)
    for table, (rows, files) in before.items():
        assert bag(again.read(table)) == rows
        assert report[table][1:3] == (rows.total(), files) and report[table].files_after == again.data_files(table) <= files
    assert report["fact_sales"].files_after < report["fact_sales"].files_before
    # A new stream delivers the same lines again, and then the files are merged once more.
    repeated = os.path.join(scratch, "repeated")
    products, customers = wh.spark.read.parquet(f"{feeds}/product_feed.parquet"), wh.spark.read.parquet(f"{feeds}/customer_feed.parquet")
    stream = pipelines.order_line_stream(spark, landing, 2)
    pipelines.load_star_stream(stream, again, accepted_products(products), customer_master(customers), repeated)
    again.compact("fact_sales")
    assert {table: bag(again.read(table)) for table in tables} == {table: rows for table, (rows, _) in before.items()}
