"""Every job with a SQL statement returns exactly what the statement returns.

The statements are written independently of the DataFrame plans, in plain SQL
over the raw feeds, and run in DuckDB.  Comparison is by multiset of rows, so
row order does not matter (ordering is checked separately).
"""

from __future__ import annotations

import pytest

from retailstar import jobs, sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir

NAMES = sql.names()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, name, folder):
    feed_dir = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, feed_dir), feed_dir, sql.statement(name))


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, n) for n in NAMES)
