"""Keep-first and keep-last selection by arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import ARRIVAL_COLUMNS, arrival_struct


def by_order(lines: DataFrame, *columns: str) -> DataFrame:
    """``order_id`` and ``columns`` of order lines, each order's lines in one task.

    Use it before picking lines per order.  An order has few lines, so combining them before the
    shuffle saves little, but each task would have to sort all lines that it has read.  This way
    tasks sort only the orders dealt to them, which Spark keeps to an even size.
    """
    return lines.select("order_id", *(c for c in columns if c != "order_id")).repartition("order_id")


def _pick(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None, last: bool) -> DataFrame:
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = [c for c in columns if c not in keys and c not in ARRIVAL_COLUMNS]
    agg = F.max if last else F.min
    picked = df.groupBy(*keys).agg(agg(arrival_struct(*payload)).alias("_pick"))
    out = [F.col(k) for k in keys]
    for c in columns:
        if c not in keys:
            out.append(F.col(f"_pick.{c}").alias(c))
    return picked.select(*out)


def keep_first(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row first in arrival order wins whole.

    This is what a primary key with insert-if-absent does to a batch.  It runs
    as one aggregation of ``min(struct(file_name, line_no, ...))`` with partial
    aggregation before the shuffle, so a hot key is reduced inside each map
    task instead of being sent whole to one reducer.  ``columns`` selects and
    orders the output (keys first by default).
    """
    return _pick(df, keys, columns, last=False)


def keep_last(df: DataFrame, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row last in arrival order wins whole."""
    return _pick(df, keys, columns, last=True)
