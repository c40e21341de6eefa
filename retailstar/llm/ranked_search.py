"""Ranks all documents for many queries by their shared terms, skipping by pair bounds.

The index deals the documents into segments of bounded size, which tasks build and search on their
own.  A segment holds each asked term's documents with the term's share of the score (its impact),
and the highest impact in every block of a few documents.  For pairs of terms that a query asks
together it also holds their intersection list: the blocks with a document that has both terms, and
the highest joint impact of such a document.

A block's bound for a query adds up, pair by pair, the highest of the joint impact and the two single
ones.  Since two terms rarely have their highest impacts in one document, this is tighter than the
sum of the terms' own maxima.  Blocks whose bound is below the lowest score that still counts are
skipped, so no document that belongs to the best is missed.

Terms are runs of letters, digits and all characters beyond ASCII; only A-Z count as a-z.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.common import stored

#: Documents of a segment and of a block.
SEGMENT = 8192
BLOCK = 32
#: Queries that are answered in one pass; their terms and best documents are in each task's memory.
QUERIES_AT_ONCE = 5000
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Queries:
    """Queries as lists of term numbers, with what the whole corpus says about the terms."""

    ids: list
    asked: list[list[int]]  # by query, rare terms first
    number: dict[bytes, int]
    weight: np.ndarray
    documents: int
    length: int

    def pairs(self) -> list[tuple[int, int]]:
        """Neighbours in each query's order: rare terms seldom meet, which makes their bound tight."""
        return sorted({tuple(pair) for own in self.asked for pair in itertools.batched(own, 2) if len(pair) == 2})


def _statistics(docs: DataFrame, number: dict[bytes, int]) -> dict[int, int]:
    """Documents for each term number, and under -1 and -2 all documents and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(1):
                own = terms(text.as_py())
                if own:
                    found[-1] += 1
                    found[-2] += len(own)
                    found.update(map(number.__getitem__, number.keys() & set(own)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int32()), pa.array(found.values(), pa.int64())], ["term", "n"])

    totals = docs.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {row.term: row.n for row in totals.collect()}  # one row for each asked term


def prepare(docs: DataFrame, items: list[tuple]) -> Queries:
    """Number and weigh the terms of ``items``, (id, text) each, by the documents (id, text)."""
    asked = [(item, dict.fromkeys(terms(text))) for item, text in items]
    number = {term: i for i, term in enumerate(dict.fromkeys(t for _, own in asked for t in own))}
    counts = _statistics(docs, number)
    documents = counts.get(-1, 0)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(number))], np.int64)
    order = lambda own: sorted((number[t] for t in own if number[t] in counts), key=lambda i: (counts[i], i))
    return Queries([item for item, _ in asked], [order(own) for _, own in asked], number, weight, documents, counts.get(-2, 0))


def _segment(found: list[tuple[int, int, dict[int, int]]], queries: Queries, pairs: list[tuple[int, int]]) -> dict:
    """The index of some documents, (id, number of terms, {term: occurrences}) each."""
    # Documents with the same commonest asked term lie together, which leaves other blocks without the term.
    found.sort(key=lambda doc: (max(doc[2], key=lambda t: (doc[2][t], t)), doc[0]))
    size = np.array([len(own) for *_, own in found])
    doc = np.repeat(np.arange(len(found)), size)
    term = np.fromiter((t for *_, own in found for t in own), np.int64, len(doc))
    times = np.fromiter((n for *_, own in found for n in own.values()), np.int64, len(doc))
    length = np.array([n for _, n, _ in found], np.int64)[doc]
    order = np.argsort(term, kind="stable")
    doc, term, times, length = doc[order], term[order], times[order], length[order]
    spread = 50 + 50 * length * queries.documents // queries.length
    impact = queries.weight[term] * (1_000_000_000 * times // (1000 * times + 20 * spread))
    starts = np.searchsorted(term, np.arange(len(queries.weight) + 1))

    met, blocks, joint = [], [], []
    impact_of = np.zeros(len(found), np.int64)
    for pair, (a, b) in enumerate(pairs):
        one, other = slice(starts[a], starts[a + 1]), slice(starts[b], starts[b + 1])
        if one.start == one.stop or other.start == other.stop:
            continue
        impact_of[doc[one]] = impact[one]
        both = impact_of[doc[other]] > 0
        if both.any():
            block = doc[other][both] // BLOCK
            first = np.flatnonzero(np.diff(block, prepend=-1))
            met.append(np.full(len(first), pair))
            blocks.append(block[first])
            joint.append(np.maximum.reduceat((impact_of[doc[other]] + impact[other])[both], first))
        impact_of[doc[one]] = 0
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    ids = np.array([i for i, *_ in found], np.int64)
    return {"ids": ids, "starts": starts, "docs": doc, "impacts": impact, "pairs": join(met), "blocks": join(blocks), "joint": join(joint)}


_INDEX = {"ids": "long", "starts": "int", "docs": "int", "impacts": "long", "pairs": "int", "blocks": "int", "joint": "long"}


def build_index(docs: DataFrame, queries: Queries) -> DataFrame:
    """One row for each segment of the documents (id, text), for the terms that ``queries`` ask."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, queries.pairs()))

    def row(found: list) -> pa.RecordBatch:
        index = _segment(found, *shared.value)
        kinds = {"long": pa.int64(), "int": pa.int32()}
        return pa.RecordBatch.from_arrays([pa.array([index[name]], pa.list_(kinds[kind])) for name, kind in _INDEX.items()], list(_INDEX))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found = shared.value[0].number, []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = terms(text.as_py())
                asked = Counter(number[t] for t in own if t in number)
                if asked:
                    found.append((doc, len(own), asked))
                if len(found) == SEGMENT:
                    yield row(found)
                    found = []
        if found:
            yield row(found)

    return docs.mapInArrow(scan, ", ".join(f"{name} array<{kind}>" for name, kind in _INDEX.items()))


class Segment:
    """A segment of the index, ready for search."""

    def __init__(self, row: dict[str, np.ndarray], pairs: list[tuple[int, int]]):
        self.ids, self.starts, self.docs, self.impacts = row["ids"], row["starts"], row["docs"], row["impacts"]
        self.size = (len(self.ids) + BLOCK - 1) // BLOCK
        self.joint = {}
        for at in np.split(np.arange(len(row["pairs"])), np.flatnonzero(np.diff(row["pairs"])) + 1):
            if len(at):
                self.joint[pairs[row["pairs"][at[0]]]] = row["blocks"][at], row["joint"][at]
        # The highest impact of each term in each block.
        term = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        cell = term * self.size + self.docs // BLOCK
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        self.highest = np.zeros((len(self.starts) - 1, self.size), np.int64)
        if len(first):
            self.highest.ravel()[cell[first]] = np.maximum.reduceat(self.impacts, first)

    def bounds(self, asked: list[int]) -> np.ndarray:
        """For each block a score that none of its documents exceeds."""
        total = np.zeros(self.size, np.int64)
        for pair in itertools.batched(asked, 2):
            most = self.highest[list(pair)].max(0)
            if pair in self.joint:
                blocks, joint = self.joint[pair]
                most[blocks] = np.maximum(most[blocks], joint)
            total += most
        return total

    def scores(self, asked: list[int], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the documents in the chosen blocks that have a score above 0."""
        total = np.zeros(len(self.ids), np.int64)
        for term in asked:
            own = slice(self.starts[term], self.starts[term + 1])
            inside = chosen[self.docs[own] // BLOCK]
            total[self.docs[own][inside]] += self.impacts[own][inside]
        found = np.flatnonzero(total)
        return total[found], self.ids[found]

    def search(self, asked: list[int], best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best of ``best`` and this segment: highest scores first, then smallest ids."""
        bounds = self.bounds(asked)
        promising = np.zeros(self.size, bool)
        promising[np.argsort(-bounds)[: 2 * k // BLOCK + 1]] = True
        for turn in (promising, ~promising):  # the first turn raises the score that the others must reach
            least = best[0][-1] if len(best[0]) == k else 1
            chosen = turn & (bounds >= least)
            if chosen.any():
                scores, ids = (np.concatenate(x) for x in zip(best, self.scores(asked, chosen), strict=True))
                order = np.lexsort((ids, -scores))[:k]
                best = scores[order], ids[order]
        return best


def search(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """(query, id, score): each task's ``k`` best documents for every query, by the query's place."""
    shared = index.sparkSession.sparkContext.broadcast((queries.asked, queries.pairs()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, pairs = shared.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        for batch in batches:
            for at in range(len(batch)):
                segment = Segment({name: batch.column(name)[at].values.to_numpy() for name in _INDEX}, pairs)
                best = [segment.search(own, so_far, k) if own else so_far for own, so_far in zip(asked, best, strict=True)]
        columns = [np.repeat(np.arange(len(best)), [len(s) for s, _ in best]), *(np.concatenate([b[i] for b in best] or [none]) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], ["query", "id", "score"])

    return index.mapInArrow(scan, "query int, id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): for every item the ``k`` documents with the highest scores above 0.

    Equal scores are ranked by id.  ``items`` has the columns item_id and text; it is the set of
    queries, read by the driver some thousands at a time.  Documents with a null id are left out.
    Rows that repeat an id or an item are documents or queries of their own.  Null and empty texts
    have no terms and are never found.
    """
    spark = docs.sparkSession
    rows = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    wanted = items.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    for some in itertools.batched(wanted, QUERIES_AT_ONCE):
        queries = prepare(rows, [tuple(item) for item in some])
        index = stored(build_index(rows, queries), "search-index")
        found = stored(search(index, queries, k), "search-results")
        first = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")).alias("rank")
        names = spark.createDataFrame(list(enumerate(queries.ids)), "query int, item_id long")
        ranked = found.select("query", "id", "score", first).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        out = out.union(ranked.select("item_id", "rank", F.col("id").alias("doc_id"), "score"))
    return out
