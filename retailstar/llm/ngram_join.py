"""Joins documents whose sets of word shingles are alike, by a token-group matrix.

Two documents are linked if the Jaccard similarity of their sets of five-word shingles is 0.8 or
more, and links chain.  Documents with equal sets count as one set.  The search is exact:

1. *Groups.*  Sets that share a smallest shingle hash, under either of two orders, are likely to
   be alike.  They are compared in blocks of bounded size, and what is linked there forms a group.
   Any grouping gives right results; a good one leaves less to do.
2. *Matrix.*  A set can leave out a fifth of its shingles in a linked one, so two linked sets share
   at least one of their rarest shingles, a fifth of the set and one more.  These are the cells
   (shingle, group) of a sparse matrix, in which a large group of near copies counts once.
3. *Bound.*  A set that meets another group in a cell can only be linked to a member if the union
   of the group's shingles holds four fifths of its own.  Unions are stored as bitmaps: every bit of
   a set that its bitmap lacks stands for a shingle that the union lacks.  The smaller of two groups
   asks the larger.
4. *Opened groups.*  Only groups that pass the bound are read and compared set by set, in blocks, so
   that no task handles a large group alone.

The most frequent shingles rank last among a set's, so that a passage shared by very many documents
brings together only those that consist of it.  Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import hash_bits, may_hold, stored
from retailstar.llm.shingles import shingle_sets
from retailstar.llm.simhash import smallest_reachable

#: Shingles that one task compares with each other at a time, and those of a block of an opened group.
BLOCK_SHINGLES = 1 << 16
#: Shingles counted together when looking for frequent ones.
COUNTED_TOGETHER = 1 << 22
#: The frequent shingles that every task knows; the bound of what is broadcast (16 MB).
MOST_FREQUENT = 1 << 20
#: Numbers of 64 bits in a bitmap of shingles.  Sets of some thousand shingles fill it up; their groups are always opened.
BITMAP = 32
#: Sets of an opened group that one task compares with a set that asks.
GROUP_BLOCK = 256
_OTHER_ORDER = np.uint64(0xBF58476D1CE4E5B9)


def _texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def _digest(found: np.ndarray) -> int:
    """A set's own number, as a signed long."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).astype(np.int64))


def bitmap(found: np.ndarray) -> np.ndarray:
    """A set's bitmap: the first bits of each shingle say which bit it sets."""
    bits = np.zeros(64 * BITMAP, np.uint8)
    bits[found >> np.uint64(64 - (64 * BITMAP - 1).bit_length())] = 1
    return np.packbits(bits).view(np.int64)


def _sets(docs: DataFrame) -> DataFrame:
    """(id, n, set, keys, bits): the size and digest of every row's shingle set, its two group keys and its bitmap.

    Rows without words have no set, keys and bitmap.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, bits = [], [], [], []
            for found in shingle_sets(_texts(batch.column(1))):
                sizes.append(len(found))
                if len(found):
                    digests.append(_digest(found))
                    keys.append([found[0].astype(np.int64), (found * _OTHER_ORDER).min().astype(np.int64)])
                    bits.append(bitmap(found))
                else:
                    digests.append(None)
                    keys.append(None)
                    bits.append(None)
            longs = pa.list_(pa.int64())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), pa.array(keys, longs), pa.array(bits, longs)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "set", "keys", "bits"])

    return docs.mapInArrow(scan, "id long, n long, set long, keys array<long>, bits array<long>")


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and in how many texts each was counted.

    Each task counts its texts some millions of shingles at a time and reports those that repeat,
    which every frequent shingle does.  At most ``MOST_FREQUENT`` come to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held, seen = [], 0, set()

        def repeated() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts > 1
            columns = [pa.array(found[often].view(np.int64)), pa.array(counts[often].astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, ["shingle", "n"])

        for batch in batches:
            for found in shingle_sets(_texts(batch.column(1))):
                digest = _digest(found)
                if digest not in seen:
                    seen.add(digest)
                    waiting.append(found)
                    held += len(found)
                if held >= COUNTED_TOGETHER:
                    yield repeated()
                    waiting, held, seen = [], 0, set()
        if waiting:
            yield repeated()

    counts = stored(docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "repeated-shingles")
    # How many shingles have which count: few rows, since high counts are rare.
    level = F.least("n", F.lit(10_000))
    least, room = 10_001, MOST_FREQUENT
    for row in counts.groupBy(level.alias("n")).agg(F.count("*").alias("shingles")).orderBy(F.desc("n")).collect():
        room -= row.shingles
        if room < 0:
            break
        least = row.n
    known = counts.where(F.col("n") >= least).toArrow()
    shingles = known.column("shingle").to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], known.column("n").to_numpy()[order]


class Rarity:
    """Ranks the shingles of a set, the rarest first."""

    def __init__(self, frequent: np.ndarray, counts: np.ndarray):
        self.frequent, self.counts = frequent, counts
        # Most shingles are not frequent, which their first bits show without a search.
        self.possible = np.zeros(1 << 24, bool)
        self.possible[frequent >> np.uint64(40)] = True

    def rarest(self, found: np.ndarray) -> np.ndarray:
        """The rarest shingles of a set: one more than a linked set can lack."""
        wanted = len(found) - (4 * len(found) + 4) // 5 + 1
        often = np.zeros(len(found), np.int64)
        maybe = np.flatnonzero(self.possible[found >> np.uint64(40)])
        if len(maybe):
            at = np.minimum(np.searchsorted(self.frequent, found[maybe]), len(self.frequent) - 1)
            often[maybe] = np.where(self.frequent[at] == found[maybe], self.counts[at], 0)
        rare = found[often == 0]
        return rare[:wanted] if len(rare) >= wanted else found[np.argsort(often, kind="stable")[:wanted]]


def _cells(docs: DataFrame) -> DataFrame:
    """(shingle, set) for the rarest shingles of every set."""
    shared = docs.sparkSession.sparkContext.broadcast(_frequent(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, seen = Rarity(*shared.value), set()
        for batch in batches:
            cells, sets = [], []
            for found in shingle_sets(_texts(batch.column(1))):
                digest = _digest(found)
                if len(found) and digest not in seen:  # copies within a task give their cells once
                    if len(seen) > 1 << 18:
                        seen.clear()
                    seen.add(digest)
                    cells.append(rarity.rarest(found))
                    sets.append(np.full(len(cells[-1]), digest, np.int64))
            if cells:
                columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (cells, sets)]
                yield pa.RecordBatch.from_arrays(columns, ["shingle", "set"])

    return docs.mapInArrow(scan, "shingle long, set long")


def _row_hash(found: int, row: int) -> int:
    """The unsigned hash of a set's digest and the id of a text that is the set."""
    return (found ^ row << 37) & (1 << 64) - 1


def _shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, set, shingles, bits) for the rows (id, set) of ``wanted``, and for few others.

    The texts stay where they are: each task reads its own and sends on only the sets asked for.  Join
    the result by id and set.
    """
    hashes = wanted.select(F.col("set").bitwiseXOR(F.shiftleft("id", 37)))
    asked = docs.sparkSession.sparkContext.broadcast(hash_bits(hashes))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(batch.column(0).to_pylist(), shingle_sets(_texts(batch.column(1))), strict=True)
            rows = [(row, digest, own) for row, own in found if len(own) and may_hold(asked.value, _row_hash(digest := _digest(own), row))]
            if rows:
                ends = np.cumsum([0, *(len(own) for _, _, own in rows)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([own for _, _, own in rows]).view(np.int64)))
                bits = pa.array([bitmap(own) for _, _, own in rows], pa.list_(pa.int64()))
                columns = [pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*columns, lists, bits], ["id", "set", "shingles", "bits"])

    return docs.select("id", "text").mapInArrow(scan, "id long, set long, shingles array<long>, bits array<long>")


def block_links(shingles: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (reached, root) between positions that connect all that are linked within a block."""
    sizes = np.array([len(x) for x in shingles])
    codes = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    marked = np.zeros(codes.max() + 1, np.int32)
    free = np.ones(len(shingles), bool)
    links = []
    for root in range(len(shingles)):
        if not free[root]:
            continue
        free[root] = False
        front = [root]
        while front and free.any():
            own = front.pop()
            mine = codes[starts[own] : starts[own] + sizes[own]]
            marked[mine] = 1
            both = np.add.reduceat(marked[codes], starts)
            marked[mine] = 0
            near = free & (5 * both >= 4 * (sizes + sizes[own] - both))
            reached = np.flatnonzero(near).tolist()
            links += [(other, root) for other in reached]
            front += reached
            free &= ~near
    return links


def _likely_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(high, low): links between sets that share a group key and a block."""
    keyed = sets.select("set", "id", "n", F.posexplode("keys").alias("order", "key"))
    sizes = keyed.groupBy("order", "key").agg(F.count("*").alias("members"), F.sum("n").alias("held")).where("members > 1")
    blocks = F.ceil(F.col("held") / BLOCK_SHINGLES)
    placed = stored(
        keyed.join(sizes, ["order", "key"]).select("set", "id", "order", "key", F.pmod(F.xxhash64("set", "order"), blocks).alias("block")),
        "likely-groups",
    )
    shown = _shingles_of(docs, placed.select("id", "set")).drop("bits")
    place = ("order", "key", "block")
    rows = placed.join(shown, ["id", "set"]).select("set", *place, "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, members, shingles = None, [], []

        def links() -> pa.RecordBatch:
            found = block_links(shingles) if len(members) > 1 else []
            pairs = [(max(members[a], members[b]), min(members[a], members[b])) for a, b in found]
            columns = [pa.array([pair[i] for pair in pairs], pa.int64()) for i in (0, 1)]
            return pa.RecordBatch.from_arrays(columns, ["high", "low"])

        for batch in batches:
            arrays = batch.column("shingles")
            values, cuts = arrays.values.to_numpy(), arrays.offsets.to_numpy()
            places = zip(*(batch.column(name).to_pylist() for name in place), strict=True)
            for row, (own, member) in enumerate(zip(places, batch.column("set").to_pylist(), strict=True)):
                if own != here:
                    if len(members) > 1:
                        yield links()
                    here, members, shingles = own, [], []
                members.append(member)
                shingles.append(values[cuts[row] : cuts[row + 1]].copy())
        if len(members) > 1:
            yield links()

    return rows.repartition(*place).sortWithinPartitions(*place).mapInArrow(compare, "high long, low long")


def _lacking(bits: Column, other: Column) -> Column:
    """How many bits of one bitmap another lacks, which is at most the number of shingles it lacks."""
    return sum((F.bit_count(bits[i].bitwiseAND(F.bitwise_not(other[i]))) for i in range(BITMAP)), F.lit(0))


def _alike(left: Column, right: Column) -> Column:
    both = F.size(F.array_intersect(left, right))
    return 5 * both >= 4 * (F.size(left) + F.size(right) - both)


def _links_between_groups(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """(high, low): links between sets of different groups.

    ``groups`` has (set, group) for the sets that are in a group with others.
    """
    cells = stored(_cells(docs), "group-cells")
    met = cells.groupBy("shingle").count().where("count > 1").select("shingle")
    # Every set with its group, which is the set itself where it is alone.
    member = F.coalesce("group", "set").alias("group")
    grouped = stored(sets.join(groups, "set", "left").select("set", "id", "n", "bits", member), "grouped-sets")
    union = F.array(*(F.bit_or(F.col("bits")[i]) for i in range(BITMAP))).alias("union")
    unions = grouped.groupBy("group").agg(F.count("*").alias("members"), F.min("n").alias("least"), F.max("n").alias("most"), union)
    unions = stored(unions, "group-unions")

    matrix = cells.join(met, "shingle").join(grouped.select("set", "group"), "set").select("shingle", "set", "group").distinct()
    matrix = stored(matrix.join(unions.select("group", "members"), "group"), "group-matrix")
    theirs = matrix.select("shingle", F.col("group").alias("other"), F.col("members").alias("others")).distinct()
    smaller = F.struct("members", "group") < F.struct("others", "other")
    asked = matrix.join(theirs, "shingle").where(smaller).select("set", F.col("other").alias("group")).distinct()
    asking = stored(asked, "asked-groups").join(grouped.select("set", "id", "n", "bits"), "set").join(unions, "group")
    missing = _lacking(F.col("bits"), F.col("union"))
    enough = (5 * missing <= F.col("n")) & (5 * F.col("n") >= 4 * F.col("least")) & (4 * F.col("n") <= 5 * F.col("most"))
    blocks = F.ceil(F.col("members") / GROUP_BLOCK).alias("blocks")
    qualified = stored(asking.where(enough).select("set", "id", "group", blocks), "qualified-groups")

    block = F.pmod(F.xxhash64("set"), "blocks").alias("block")
    inside = stored(grouped.join(qualified.select("group", "blocks").distinct(), "group").select("set", "id", "group", block), "asked-members")
    needed = inside.select("id", "set").union(qualified.select("id", "set"))
    shown = stored(_shingles_of(docs, needed), "shown-sets")
    opened = inside.join(shown, ["id", "set"]).select("group", "block", F.struct("set", "bits", "shingles").alias("member"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    own = stored(qualified.select("set", "id", "group", every), "asked-blocks").join(shown, ["id", "set"]).drop("id")
    differing = _lacking(F.col("bits"), F.col("member.bits")) + _lacking(F.col("member.bits"), F.col("bits"))
    near = 9 * differing <= F.size("shingles") + F.size("member.shingles")
    met = own.join(opened, ["group", "block"]).withColumn("partner", F.col("member.set"))
    found = met.where(F.when(near, _alike(F.col("shingles"), F.col("member.shingles"))))
    return found.select(F.greatest("set", "partner").alias("high"), F.least("set", "partner").alias("low"))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component): each row's set size and the smallest id that it is linked to.

    The component is the smallest id reachable over any number of links, its own included.  Null
    and empty texts have no shingles and are linked with nothing.  Rows with a null id have a null
    component.  Rows that repeat an id each give a row.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    every = stored(_sets(rows), "shingle-sets")
    known = rows.where("id is not null and text is not null")
    kept = every.where("id is not null and set is not null")
    # One row stands for all with the same set.
    sets = stored(kept.groupBy("set").agg(F.min(F.struct("id", "n", "keys", "bits")).alias("first")).select("set", "first.*"), "different-sets")
    # A repeated row can meet itself.
    likely = stored(_likely_links(known, sets).where("high <> low").distinct(), "likely-links")
    followers = stored(smallest_reachable(likely).select(F.col("id").alias("set"), F.col("component").alias("group")), "set-followers")
    groups = stored(followers.union(followers.select("group", "group").distinct()), "set-groups")
    between = _links_between_groups(known, sets, groups)
    component = smallest_reachable(likely.union(between).distinct()).select(F.col("id").alias("set"), F.col("component").alias("group"))
    placed = stored(sets.join(component, "set", "left").select("set", "id", F.coalesce("group", "set").alias("group")), "placed-sets")
    smallest = placed.groupBy("group").agg(F.min("id").alias("component"))
    labels = stored(placed.join(smallest, "group").select("set", "component"), "set-components")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component")
    return every.join(labels, "set", "left").select("id", F.col("n").alias("n_shingles"), own)
