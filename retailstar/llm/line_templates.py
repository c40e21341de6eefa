"""Removes lines whose template recurs across documents.

Lines are parsed as a log parser does, by a tree of fixed depth: the number of words, the leading
words and a third of the other words choose a leaf.  Words that hold a digit are variable fields from
the start.  In the lines of a leaf, a position at which no word stands in more than half of the
different lines is a variable field too.  The others are the leaf's template, if

* it leaves out two words or a fifth of the line at most, and
* it fixes three words at least.

A line belongs to the template that it fits in the leaf with the most documents.  It is dropped if its
template is found in ``MIN_DOCUMENTS`` documents, or if it is equal in so many but for fields
with digits.  Equal lines of ``LONG`` words and more are dropped from two documents on.

The first line with a template (smallest document id, then line) always stays.  So each dropped line
has a kept one that differs in variable fields only, and no other text is lost.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import hash_bits, may_hold, stored

#: Words that lead to a leaf, besides the number of words.
LEADING = 2
#: Documents that must share a template before its lines are dropped, unless it is long.
MIN_DOCUMENTS = 10
#: Words that a template fixes at least.
MIN_FIXED = 3
#: Fixed words with which equal lines recur from two documents on: so long a passage is no coincidence.
LONG = 50
_DIGIT = re.compile("[0-9]")


def _words(line: str) -> list[str]:
    words = line.split()
    return ["<*>" if _DIGIT.search(word) else word for word in words] if _DIGIT.search(line) else words


def line_key(words: list[str]) -> int:
    """The key of a line without its fields with digits, odd if it has at least ``LONG`` other words."""
    long = len(words) >= LONG and len(words) - words.count("<*>") >= LONG
    return xxhash.xxh64_intdigest(" ".join(words)) & ~1 | long


def leaves(words: list[str]) -> list[int]:
    """The leaves of a line: one for each third of the words behind the leading ones."""
    n = len(words)
    if n <= MIN_FIXED:
        return []
    rest = n - LEADING
    cuts = [LEADING + rest * third // 3 for third in range(4)]
    lead = f"{n} {' '.join(words[:LEADING])} "
    return [xxhash.xxh64_intdigest(lead + " ".join(words[cuts[i] : cuts[i + 1]]), i) for i in range(3) if cuts[i] < cuts[i + 1]]


def _longs(numbers: list[int]) -> pa.Array:
    return pa.array(np.array(numbers, np.uint64).view(np.int64))


def _keyed_lines(docs: DataFrame) -> DataFrame:
    """(id, line, key, leaves) for every line with a word; ``docs`` has the columns id and text."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, keys, own, cuts = [], [], [], [], [0]
            for row, text in enumerate(batch.column(1)):
                for at, line in enumerate(text.as_py().split("\n")):
                    words = _words(line)
                    if words:
                        rows.append(row)
                        lines.append(at)
                        keys.append(line_key(words))
                        own += leaves(words)
                        cuts.append(len(own))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(lines, pa.int32()), _longs(keys)]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), _longs(own))], ["id", "line", "key", "leaves"])

    return docs.mapInArrow(parse, f"id {docs.schema['id'].dataType.simpleString()}, line int, key long, leaves array<long>")


def _words_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, words): the hashed words of all lines with one of ``keys``, and of some others.

    The texts stay where they are: each task reads its own and sends on only the words of such lines.
    """
    wanted = docs.sparkSession.sparkContext.broadcast(hash_bits(keys))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found, words = [], []
            for text in batch.column(0):
                for line in map(_words, text.as_py().split("\n")):
                    key = line_key(line) if line else None
                    if line and may_hold(wanted.value, key) and key not in seen:  # equal lines within a task give their words once
                        if len(seen) > 1 << 18:
                            seen.clear()
                        seen.add(key)
                        found.append(key)
                        words.append(np.array([xxhash.xxh64_intdigest(word) for word in line], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([_longs(found), pa.array(words, pa.list_(pa.int64()))], ["key", "words"])

    return docs.select("text").mapInArrow(read, "key long, words array<long>").dropDuplicates(["key"])


def _fitting(docs: DataFrame, different: DataFrame, min_documents: int) -> DataFrame:
    """(key, leaf): for each line that fits the template of a leaf the one with the most documents.

    ``different`` has one row (key, n, leaves) for all equal lines, n of them.
    """
    placed = different.select("key", "n", F.explode("leaves").alias("leaf"))
    large = placed.groupBy("leaf").agg(F.sum("n").alias("n"), F.count("*").alias("members")).where((F.col("n") >= min_documents) & (F.col("members") > 1))
    members = stored(placed.select("key", "leaf").join(large, "leaf"), "leaf-members")
    read = stored(_words_of(docs, members.select("key")), "leaf-words")
    lines = stored(members.select("leaf", "key", "n", "members").join(read, "key"), "leaf-lines")

    counts = lines.select("leaf", "members", F.posexplode("words").alias("at", "word")).groupBy("leaf", "members", "at", "word").count()
    fixed = counts.where(2 * F.col("count") > F.col("members")).groupBy("leaf").agg(F.map_from_entries(F.collect_list(F.struct("at", "word"))).alias("fixed"))
    varying = F.size("words") - F.size("fixed")
    few = (varying <= F.greatest(F.lit(2), F.floor(F.size("words") / 5))) & (F.size("fixed") >= MIN_FIXED)
    fits = F.forall(F.map_entries("fixed"), lambda field: F.get("words", field["key"]) == field["value"])
    best = F.max(F.struct("n", "leaf")).alias("best")
    return lines.join(fixed, "leaf").where(few & fits).groupBy("key").agg(best).select("key", "best.leaf")


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lines): for each document the numbers of its lines to drop, from 0.

    Documents without such a line have no row, and neither have null texts or null
    ids.  Rows that repeat an id count as one document.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    keyed = stored(_keyed_lines(rows), "keyed-lines")
    per_document = keyed.groupBy("key", "id").agg(F.min(F.struct("line", "leaves")).alias("own"))
    first = F.min(F.struct("id", "own.line", "own.leaves")).alias("first")
    different = stored(
        per_document.groupBy("key").agg(F.count("*").alias("n"), first).select("key", "n", F.struct("first.id", "first.line").alias("first"), "first.leaves"),
        "different-lines",
    )
    fitting = stored(_fitting(rows, different, min_documents), "fitting-lines")
    enough = F.when(F.col("key").bitwiseAND(1) == 1, min(2, min_documents)).otherwise(min_documents)
    equal = different.where(F.col("n") >= enough).select("key", "first")
    of_leaf = keyed.join(fitting, "key").groupBy("leaf", "id").agg(F.min("line").alias("line"))
    alike = of_leaf.groupBy("leaf").agg(F.count("*").alias("n"), F.min(F.struct("id", "line")).alias("first")).where(F.col("n") >= min_documents)
    common = equal.union(fitting.join(alike, "leaf").select("key", "first"))
    # Where both hold, the first line of the template is the only one to stay.
    common = stored(common.groupBy("key").agg(F.min("first").alias("first")), "recurring-templates")
    dropped = keyed.select("id", "line", "key").join(common, "key").where(F.struct("id", "line") != F.col("first"))
    return dropped.groupBy("id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the recurring lines taken out of the text; all other columns as they are.

    Every row stays, if need be with an empty text.  A null text stays null.
    """
    found = recurring_lines(docs, min_documents, id_column, text_column).toDF("__id", "__lines")
    lines = F.split(F.col(text_column), "\n")
    left = F.filter(lines, lambda _, at: ~F.array_contains("__lines", at))
    text = F.when(F.col("__lines").isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n"))
    # The list grows with the corpus, so it is never sent whole to every task.
    joined = docs.join(stored(found, "dropped-lines").hint("merge"), F.col(id_column) == F.col("__id"), "left")
    return joined.withColumn(text_column, text).select(*docs.columns)
