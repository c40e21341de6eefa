"""Arrival order of feed rows.

A feed row's position is (``file_name``, ``line_no``): file names compared as
binary strings, then line numbers.  Rows equal in both are exact copies, so the
order is total up to identical rows and every keep-first or keep-last choice is
deterministic however Spark partitions the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARRIVAL_COLUMNS = ("file_name", "line_no")


def arrival_struct(*payload: str) -> Column:
    """A struct that sorts by arrival position first, carrying ``payload``.

    ``min`` of it over a group picks the group's first row and ``max`` its last
    one, in a single aggregation with map-side partial aggregation.
    """
    return F.struct(*[F.col(c) for c in ARRIVAL_COLUMNS], *[F.col(c) for c in payload])


def delivery_day(file_name: str = "file_name") -> Column:
    """The date in a delivery file's name (``.../yyyy/MM/dd/...``); null without a valid one."""
    day = F.regexp_extract(file_name, r"(?:^|/)(\d{4}/\d{2}/\d{2})/", 1)
    return F.try_to_date(day, "yyyy/MM/dd")
