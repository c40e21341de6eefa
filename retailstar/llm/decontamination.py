"""Finds benchmark items inside documents, however long the documents are.

An item is found if a document contains at least 80 % of its different five-word
shingles.  Comparing whole-document MinHash signatures would fail here, since a short
item is a tiny part of a long text.  The search works on containment instead:

1. Items are partitioned by size.  Each keeps a MinHash sketch, its smallest shingle
   hashes, with as many values as its size class needs: one more than the most shingles
   that a match may lack.  A document that contains the item therefore shares at least
   one value of the sketch, so no match is missed.
2. The shingle hashes of every document are looked up in the sketches, which gives the
   pairs to check.
3. The pairs are verified by the exact share of the item's shingles in the document.

Words are runs of letters and digits, in lower case.  All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _each_shingle(items: Column, shingle) -> Column:
    """``shingle(items, start)`` for every start; empty if there are fewer than five items."""
    last = F.size(items) - SHINGLE_WORDS + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: shingle(items, at))


def _hashes(words: Column) -> Column:
    """The hash of every shingle, from the hashes of its words."""
    hashed = F.array(F.transform(words, lambda word: F.xxhash64(word)))
    combine = lambda own, at: F.xxhash64(*(F.element_at(own, at + i) for i in range(SHINGLE_WORDS)))
    return F.transform(hashed, lambda own: _each_shingle(own, combine))[0]


def _shingles(words: Column) -> Column:
    """The different shingles as text."""
    combine = lambda own, at: F.array_join(F.slice(own, at, SHINGLE_WORDS), " ")
    return F.array_distinct(F.transform(F.array(words), lambda own: _each_shingle(own, combine))[0])


def contained_items(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, item_id, containment): every item found in a document, once for each id.

    ``items`` has the columns item_id and text.  Null texts and ids, and items of fewer
    than five words, are never found.
    """
    known = stored(
        items.where("item_id is not null and text is not null")
        .select("item_id", _words(F.col("text")).alias("words"))
        .where(F.size("words") >= SHINGLE_WORDS)
        .select("item_id", "words", F.array_sort(F.array_distinct(_hashes(F.col("words")))).alias("hashes")),
        "benchmark-items",
    )
    largest = F.pow(2, F.floor(F.log2(F.size("hashes"))) + 1) - 1  # of the item's size class
    values = F.floor((1 - containment) * largest + 1e-9).cast("int") + 1
    sketches = stored(known.select("item_id", F.explode(F.slice("hashes", 1, values)).alias("hash")), "benchmark-sketches")
    texts = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    texts = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    looked_up = texts.select("id", F.explode(_hashes(_words(F.col("text")))).alias("hash"))
    pairs = stored(looked_up.join(sketches, "hash").select("id", "item_id").distinct(), "benchmark-pairs")
    wanted = known.select("item_id", _shingles(F.col("words")).alias("wanted"))
    shared = F.size(F.array_intersect("wanted", _shingles(_words(F.col("text"))))) / F.size("wanted")
    checked = texts.join(pairs, "id").join(wanted, "item_id").select("id", "item_id", shared.alias("containment"))
    return checked.where(F.col("containment") >= containment).groupBy("id", "item_id").agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no item is found; rows with a null id or text stay."""
    found = stored(contained_items(docs, items, CONTAINMENT, id_column, text_column).select(F.col("id").alias("__id")).distinct(), "contaminated")
    return docs.join(found, F.col(id_column) == F.col("__id"), "left_anti")
