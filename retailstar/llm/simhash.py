"""Near-duplicate documents by SimHash and a generalised pigeonhole search.

Two documents are linked if their 64-bit fingerprints differ in few bits.  The
search splits the bits into partitions and gives each its own threshold ``t``.  When
the thresholds plus one add up to the allowed distance plus one, two linked
fingerprints differ in at most ``t`` bits within at least one partition, so looking
there finds every link.

* Bits that tend to be set together share a partition, which leaves the others
  more selective.
* Dynamic programming picks the thresholds with the least work, estimated from how
  often each partition's values occur over all fingerprints.
* Fingerprints that may agree in a partition meet under a common key and are
  verified by their exact distance.  A key with very many fingerprints is cut into
  blocks, and each pair of blocks is its own unit of work.
* A unit of work returns one link per fingerprint to the smallest one it reaches,
  not all pairs, and the links are joined into components.

Rows with a null id get a fingerprint but no component.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import stored

BITS = 64
SEED = 42
#: Fingerprints that one unit of work compares with each other.
BLOCK = 4096
#: The highest threshold of a partition; beyond it a fingerprint would need thousands of keys.
MOST_LEFT_OUT = 2


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of a text's word shingles, as an unsigned number.

    A-Z count as a-z.  A text with fewer words is one shingle; one without words
    has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    pairs = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in pairs), ">u8", len(words) - width + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):  # bounded memory for very long texts
        part = hashes[at : at + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id, fp): the fingerprint of every row as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(scan, "id long, fp long")


def correlated_partitions(together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` groups of even size, correlated bits together.

    ``together`` holds the absolute correlation of each pair of bits.  Each group
    starts with the free bit that is most correlated with the others and takes the
    bits most correlated with the group.
    """
    free, groups = list(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [max(free, key=lambda bit: (together[bit, free].sum(), -bit))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda bit: (together[bit, group].sum(), -bit)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds whose values plus one add up to ``distance + 1``.

    ``costs[i][t + 1]`` is the work of partition i at threshold t; -1 skips it.
    Returns the total cost and the thresholds.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for step, more in enumerate(own):
                total = min(spent + step, distance + 1)
                if total not in following or cost + more < following[total][0]:
                    following[total] = (cost + more, [*chosen, step - 1])
        best = following
    return best.get(distance + 1, (math.inf, []))


def _packed(fp: Column, bits: list[int]) -> Column:
    """The chosen bits of a fingerprint, the others zero."""
    mask = sum(1 << bit for bit in bits)
    return fp.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def _bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and the absolute correlation of each pair of bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, pairs = 0, np.zeros((BITS, BITS))
        for batch in batches:
            fp = batch.column(0).to_numpy(zero_copy_only=False).astype(">i8")
            bits = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
            pairs += bits.T @ bits
            total += len(bits)
        if total:
            cells = pa.array([*range(BITS * BITS), -1], pa.int32())
            yield pa.RecordBatch.from_arrays([cells, pa.array([*pairs.ravel(), float(total)])], ["cell", "n"])

    counts = codes.select("fp").mapInArrow(count, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = {r.cell: r.n for r in counts.collect()}  # 64 x 64 numbers at any input size
    total = int(cells.pop(-1, 0))
    both = np.array([cells.get(i, 0.0) for i in range(BITS * BITS)]).reshape(BITS, BITS) / max(total, 1)
    share = both.diagonal()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    together = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(together, 0)
    return total, together


def plan_search(codes: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """The partitions and thresholds with the least estimated work for ``codes``."""
    total, together = _bit_statistics(codes)
    options = {parts: correlated_partitions(together, parts) for parts in range(max(1, distance // 2), distance + 2)}
    every = [(parts, i, bits) for parts, groups in options.items() for i, bits in enumerate(groups)]
    keys = F.explode(F.array(*(F.struct(F.lit(p).alias("parts"), F.lit(i).alias("i"), _packed(F.col("fp"), b).alias("value")) for p, i, b in every)))
    sizes = codes.select(keys.alias("k")).groupBy("k.parts", "k.i", "k.value").count()
    pairs = {
        (r.parts, r.i): r.pairs
        for r in sizes.groupBy("parts", "i").agg(F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2).alias("pairs")).collect()
    }
    plans = []
    for parts, groups in options.items():
        costs = []
        for i, bits in enumerate(groups):
            own = [0.0]
            for t in range(min(distance, MOST_LEFT_OUT) + 1):
                near = sum(math.comb(len(bits), j) for j in range(t + 1))
                # Comparing a pair costs far less than dealing out a key.
                own.append(0.01 * pairs.get((parts, i), 0.0) * near + max(total, 1) * math.comb(len(bits), t))
            costs.append(own)
        cost, thresholds = allocate_thresholds(costs, distance)
        plans.append((cost, parts, list(zip(groups, thresholds, strict=True))))
    return min(plans)[2]


def _keys(fp: Column, plan: list[tuple[list[int], int]]) -> Column:
    """The keys under which a fingerprint meets all that agree in some partition.

    For threshold t a key leaves out t of the partition's bits, for every choice.
    """
    masks = []
    for part, (bits, threshold) in enumerate(plan):
        if threshold >= 0:
            masks += [(part, [b for b in bits if b not in out]) for out in itertools.combinations(bits, threshold)]
    return F.array(*(F.xxhash64(F.lit(i), _packed(fp, bits)) for i, (_, bits) in enumerate(masks)))


def _links(fps: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each id to the smallest id that it reaches within this group."""
    order = np.argsort(ids, kind="stable")
    fps, ids = fps[order], ids[order]
    left = np.arange(len(ids))
    high, low = [], []
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = [root]
        while front and len(left):
            near = np.bitwise_count(fps[left] ^ fps[front.pop()]) <= distance
            if near.any():
                reached = left[near]
                front.extend(reached.tolist())
                high.append(ids[reached])
                low.append(np.full(len(reached), ids[root]))
                left = left[~near]
    none = np.zeros(0, np.int64)
    return (np.concatenate(high), np.concatenate(low)) if high else (none, none)


def similar_links(codes: DataFrame, distance: int, block: int = BLOCK) -> DataFrame:
    """(high, low): links that connect all ids whose fingerprints are near.

    ``codes`` has one row (id, fp) for each distinct fingerprint.
    """
    plan = plan_search(codes, distance)
    keyed = codes.select("id", "fp", F.explode(_keys(F.col("fp"), plan)).alias("key"))
    sizes = stored(keyed.groupBy("key").count().where("count > 1"), "simhash-keys")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = (
        keyed.join(sizes, "key")
        .withColumn("blocks", blocks)
        .select("id", "fp", "key", own.alias("own"), other)
        .groupBy("key", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .agg(F.collect_list("fp").alias("fps"), F.collect_list("id").alias("ids"))
        .where(F.size("fps") > 1)
        .select("fps", "ids")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps, ids = batch.column(0), batch.column(1)
            all_fps = fps.values.to_numpy(zero_copy_only=False).view(np.uint64)
            all_ids = ids.values.to_numpy(zero_copy_only=False)
            cuts = fps.offsets.to_numpy()
            found = [_links(all_fps[a:b], all_ids[a:b], distance) for a, b in itertools.pairwise(cuts.tolist())]
            high, low = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])

    return met.mapInArrow(verify, "high long, low long").where("high <> low").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component): for each linked id the smallest id that its links reach.

    Each round hooks every id to its smallest smaller neighbour, follows these hooks
    to their roots, and keeps the links between different roots.  Every id with a
    smaller neighbour drops out, and every step is a join or an aggregation.
    """
    links = stored(links, "links")
    labels = None
    while not links.isEmpty():
        hooks = stored(links.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("root")), "hooks")
        while True:
            up = hooks.select(F.col("id").alias("root"), F.col("root").alias("further"))
            joined = hooks.join(up, "root", "left")
            if joined.where("further is not null").isEmpty():
                break
            hooks = stored(joined.select("id", F.coalesce("further", "root").alias("root")), "hooks")
        if labels is None:
            labels = hooks
        else:
            up = hooks.select(F.col("id").alias("root"), F.col("root").alias("further"))
            moved = labels.join(up, "root", "left").select("id", F.coalesce("further", "root").alias("root"))
            labels = stored(moved.unionByName(hooks), "labels")
        ends = links
        for end in ("high", "low"):
            ends = ends.join(hooks.select(F.col("id").alias(end), "root"), end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        links = stored(
            ends.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct(),
            "links",
        )
    return labels.withColumnRenamed("root", "component") if labels is not None else links.toDF("id", "component")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, distance: int = 4
) -> DataFrame:
    """(id, fp, component): each row's fingerprint and the smallest id it is linked to.

    Links chain: the component of a row is the smallest id reachable over any number
    of links, its own included.  Texts without words share fingerprint 0 and are
    linked like any other; an empty table gives no rows.
    """
    codes = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = stored(codes.where("id is not null").groupBy("fp").agg(F.min("id").alias("id")), "distinct-fingerprints")
    component = smallest_reachable(similar_links(distinct, distance))
    groups = distinct.join(component, "id", "left").select("fp", F.coalesce("component", "id").alias("component"))
    joined = codes.join(stored(groups, "components"), "fp", "left")
    return joined.select("id", "fp", F.when(F.col("id").isNotNull(), F.col("component")).alias("component"))
