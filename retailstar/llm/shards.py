"""Shards of near-equal size that keep equal texts together.

Texts are put in the order of their hash, which makes equal texts one atomic group and cuts
the order into ``RANGES`` ranges of whole groups.  The sizes of the ranges are all the
planner needs, whatever the number of documents:

1. A binary search finds the smallest capacity with which filling one shard after the
   other, greedily and in order, places everything.
2. Each cut then goes where it is nearest to an even share without any shard exceeding
   that capacity.

A group larger than an even share sets the capacity.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.common import stored, text_size

RANGE_BITS = 14
RANGES = 1 << RANGE_BITS
#: Parts of a range that are numbered on their own, so that no group of copies is one task.
PARTS = 64
#: Bytes that a document takes besides its text.
OVERHEAD = 8


def cut_positions(sizes: list[int], shards: int) -> tuple[int, list[int]]:
    """The smallest feasible capacity, and where each shard ends (exclusive) in ``sizes``."""
    before = [0, *accumulate(sizes)]
    total, n = before[-1], len(sizes)

    def reaches_end(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(before, before[at] + capacity) - 1
        return at == n

    low, high = max([*sizes, -(-total // shards)]), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if reaches_end(middle) else (middle + 1, high)
    ends, at = [], 0
    for shard in range(1, shards + 1):
        furthest = bisect_right(before, before[at] + low) - 1
        # What is left must fit into the shards behind this one; greedy filling shows how early this cut may be.
        first, last = at, furthest
        while first < last:
            middle = (first + last) // 2
            rest = middle
            for _ in range(shards - shard):
                rest = bisect_right(before, before[rest] + low) - 1
            first, last = (first, middle) if rest == n else (middle + 1, last)
        even = total * shard // shards
        near = min(max(bisect_right(before, even) - 1, first), furthest)
        if near < furthest and before[near + 1] - even < even - before[near]:
            near += 1
        at = near if shard < shards else n
        ends.append(at)
    return low, ends


def assign_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``.

    Slots number the rows of a shard without gaps, from 0.  Null and empty texts are one
    group.  Repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    group = F.shiftrightunsigned(F.xxhash64(text), 64 - RANGE_BITS).cast("int")
    rows = stored(
        docs.select(
            F.col(id_column).alias("id"),
            (text_size(text) + OVERHEAD).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            group.alias("range"),
            F.pmod(F.xxhash64(F.col(id_column)), F.lit(PARTS)).cast("int").alias("part"),
        ),
        "shard-rows",
    )
    parts = stored(rows.groupBy("range", "part").agg(F.count("*").alias("n"), F.sum("size").alias("size")), "shard-parts")
    sizes = [0] * RANGES
    for row in parts.groupBy("range").agg(F.sum("size").alias("size")).collect():  # RANGES rows at most
        sizes[row.range] = row.size
    _, ends = cut_positions(sizes, shards)
    shard = F.lit(0)
    for end in ends[:-1]:
        shard += (F.col("range") >= end).cast("int")
    behind = Window.partitionBy("shard").orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("shard", shard).select("range", "part", "shard", F.coalesce(F.sum("n").over(behind), F.lit(0)).alias("offset"))
    order = Window.partitionBy("range", "part").orderBy("id", "text_crc32", "size")
    placed = rows.withColumn("at", F.row_number().over(order) - 1).join(offsets, ["range", "part"])
    return placed.select("id", "size", "text_crc32", "shard", (F.col("offset") + F.col("at")).cast("long").alias("slot"))
