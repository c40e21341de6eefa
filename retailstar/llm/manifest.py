"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each row.

Rows are the leaves of one binary tree per group, in a given order, and the roots of the groups are
the leaves of a last tree.  A node's digest is the SHA-256 of its children's digests as hexadecimal
text, also where the last node of a level has a single child.  Whoever holds the root can check one
row with its proof, the siblings of the row's ancestors, without the other rows.

Every node is labelled with the interval of leaf ranks that it covers.  Labels replace pointers:

* an ancestor of a leaf is a node whose interval contains the leaf's rank;
* the sibling of a node covers the parent's interval less the node's own.

The levels are dealt into buckets of twelve.  Within a bucket a node of the top level covers at most
4,096 nodes of the bottom level, which one task handles together however large the group is.  One
join for each bucket attaches to every leaf the node that contains it, with the siblings up to there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.common import stored

#: Levels of a bucket, so that a task handles at most ``2 ** LEVELS`` nodes at once.
LEVELS = 12


def encoded(*columns: Column) -> Column:
    """One text for several values: each as its length in bytes, a colon and the value; null as ``-``."""
    as_text = [column.cast("string") for column in columns]
    return F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in as_text))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def ranked(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``rank``, their place in their group from 0, and the group's size ``total``.

    Spark sorts all rows by ranges; only the sizes of the ranges are summed up, so a group of any
    size is ranked by many tasks.
    """
    place = F.monotonically_increasing_id()
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("__place", place)
    ordered = stored(ordered.withColumn("__range", F.shiftright("__place", 33)), "ranked-rows")
    ranges = ordered.groupBy(group, "__range").agg(F.min("__place").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy(group)  # one row for each range and group
    before = F.sum("__rows").over(whole.orderBy("__range")) - F.col("__rows")
    starts = ranges.select(F.col(group).alias("__group"), F.col("__range").alias("__of"), (before - F.col("__first")).alias("__shift"), F.sum("__rows").over(whole).alias("total"))
    joined = ordered.join(stored(starts, "range-starts"), F.col(group).eqNullSafe(F.col("__group")) & (F.col("__range") == F.col("__of")))
    return joined.select(*rows.columns, (F.col("__place") + F.col("__shift")).alias("rank"), "total")


def climb(nodes: list[tuple[int, int, str]], levels: int) -> tuple[tuple[int, int, str], list[list[str]], list[list[str]]]:
    """The top node over neighbouring nodes, and for each of them its siblings before and after.

    Nodes are (first, last, digest) with the ranks that they cover.  The siblings of a node and
    its ancestors are listed from the bottom; an empty text stands for none.
    """
    before: list[list[str]] = [[] for _ in nodes]
    after: list[list[str]] = [[] for _ in nodes]
    covered = [range(at, at + 1) for at in range(len(nodes))]  # places of the given nodes below each node
    for _ in range(levels):
        parents, below = [], []
        for at in range(0, len(nodes), 2):
            left, right = nodes[at], nodes[at + 1] if at + 1 < len(nodes) else None
            for place in covered[at]:
                before[place].append("")
                after[place].append(right[2] if right else "")
            if right:
                for place in covered[at + 1]:
                    before[place].append(left[2])
                    after[place].append("")
            digest = hashlib.sha256((left[2] + (right[2] if right else "")).encode()).hexdigest()
            parents.append((left[0], (right or left)[1], digest))
            below.append(range(covered[at].start, covered[at + 1 if right else at].stop))
        nodes, covered = parents, below
    return nodes[0], before, after


def _bucket(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes of one level with their siblings within the bucket of levels above it.

    ``nodes`` has (grp, total, first, last, digest).  The first node below each top node also
    carries that node in ``top``.
    """
    block = F.shiftright("first", level + LEVELS)
    placed = nodes.select("grp", "total", "first", "last", "digest", block.alias("block")).repartition("grp", "block").sortWithinPartitions("grp", "block", "first")
    schema = "grp string, first long, last long, before array<string>, after array<string>, top struct<first long, last long, digest string>"

    def families(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, int, list[tuple[int, int, str]]]]:
        here, total, members = None, 0, []
        for batch in batches:
            for grp, size, first, last, digest, own in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (grp, own) != here:
                    if members:
                        yield here[0], total, members
                    here, total, members = (grp, own), size, []
                members.append((first, last, digest))
        if members:
            yield here[0], total, members

    def siblings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grp, total, members in families(batches):
            remaining = (total - 1 >> level).bit_length()  # levels up to the group's root
            top, before, after = climb(members, min(LEVELS, remaining))
            tops = [dict(zip(("first", "last", "digest"), top, strict=True)), *[None] * (len(members) - 1)]
            columns = [
                pa.array([grp] * len(members), pa.string()),
                *(pa.array([node[i] for node in members], pa.int64()) for i in (0, 1)),
                *(pa.array(lists, pa.list_(pa.string())) for lists in (before, after)),
                pa.array(tops, pa.struct([("first", pa.int64()), ("last", pa.int64()), ("digest", pa.string())])),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["grp", "first", "last", "before", "after", "top"])

    return placed.mapInArrow(siblings, schema)


def _tree(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(grp, rank, before, after) for every leaf, and (grp, digest) for every group's root.

    ``leaves`` has (grp, total, rank, digest).
    """
    nodes = leaves.select("grp", "total", F.col("rank").alias("first"), F.col("rank").alias("last"), "digest")
    largest = leaves.agg(F.max("total")).first()[0] or 1
    proofs, level = None, 0
    while True:
        bucket = stored(_bucket(nodes, level), "manifest-siblings")
        if proofs is None:
            proofs = bucket.select("grp", F.col("first").alias("rank"), "before", "after")
        else:
            above = bucket.select(F.col("grp").alias("__grp"), F.col("first").alias("__first"), F.col("last").alias("__last"), F.col("before").alias("__before"), F.col("after").alias("__after"))
            # A leaf's ancestor is in the same bucket of ranks and covers the leaf's rank.
            same = F.col("grp").eqNullSafe(F.col("__grp")) & (F.shiftright("rank", level) == F.shiftright("__first", level))
            proofs = proofs.join(above, same & F.col("rank").between(F.col("__first"), F.col("__last"))).select(
                "grp", "rank", F.concat("before", "__before").alias("before"), F.concat("after", "__after").alias("after")
            )
        tops = bucket.where("top is not null").select("grp", "top.*")
        level += LEVELS
        if largest - 1 >> level == 0:
            return proofs, tops.select("grp", "digest")
        sizes = stored(leaves.select(F.col("grp").alias("__grp"), "total").distinct(), "group-sizes")
        nodes = tops.join(sizes, F.col("grp").eqNullSafe(F.col("__grp"))).select("grp", "total", "first", "last", "digest")


def merkle_proofs(leaves: DataFrame, group: str, *order: str) -> DataFrame:
    """``leaves`` with ``subroot``, ``root``, ``before`` and ``after`` for every row.

    ``leaves`` has a column ``leaf`` with each row's digest.  Groups are ordered by their name, a
    null group first, and rows within a group by ``order``; rows equal in it are ordered by leaf.
    ``before`` and ``after`` are the proof: for each level from the leaf to the root the siblings on
    either side, empty where there is none.  Every row is a leaf, repeated ones too.  An
    empty table gives no rows.
    """
    placed = stored(ranked(leaves, group, *order, "leaf"), "manifest-leaves")
    inner, subroots = _tree(placed.select(F.col(group).cast("string").alias("grp"), "total", "rank", F.col("leaf").alias("digest")))
    tops = ranked(subroots.select("grp", F.col("digest").alias("subroot"), F.lit("").alias("all")), "all", "grp")
    tops = stored(tops, "manifest-groups")
    outer, root = _tree(tops.select(F.col("all").alias("grp"), "total", "rank", F.col("subroot").alias("digest")))
    found = root.first()  # one row, or none for an empty table
    above = tops.join(outer.select("rank", F.col("before").alias("__b"), F.col("after").alias("__a")), "rank")
    whole = F.lit(found.digest if found else None).cast("string").alias("root")
    above = stored(above.select(F.col("grp").alias("__top"), "subroot", whole, "__b", "__a"), "manifest-tops")
    own = inner.select(F.col("grp").alias("__grp"), F.col("rank").alias("__rank"), "before", "after")
    joined = placed.join(own, F.col(group).cast("string").eqNullSafe(F.col("__grp")) & (F.col("rank") == F.col("__rank")))
    joined = joined.join(above, F.col("__grp").eqNullSafe(F.col("__top")))
    return joined.select(*leaves.columns, "subroot", "root", F.concat("before", "__b").alias("before"), F.concat("after", "__a").alias("after"))


def proof_digest(before: Column, after: Column) -> Column:
    """The digest of a proof: all siblings from the leaf to the root."""
    return sha256(F.concat(F.lit(""), F.array_join(F.zip_with(before, after, lambda left, right: F.concat(left, right)), "")))


def folded_root(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and its proof lead to; another than the dataset's if the row was changed."""
    steps = F.arrays_zip(before.alias("before"), after.alias("after"))
    return F.aggregate(steps, leaf, lambda digest, step: sha256(F.concat(step["before"], digest, step["after"])))
