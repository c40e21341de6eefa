"""Document quality from weak rules that vote, instead of a filter that all must pass.

Each rule looks at one property of a text and votes for good, votes for bad, or
abstains.  Nobody labels documents: expectation-maximisation compares the votes with
each other over all documents and estimates how often each rule is right about good and
about bad ones.  A document's votes then give the posterior probability that it is good.

Two rules are absolute, and a text that breaks them is never kept: at least 50 words, and
at most half of the words inside three-word windows that occur again in the text.

The texts are read once.  The documents' votes are counted by pattern, of which there are
at most three to the power of the number of rules, so the estimation works on a table
whose size does not grow with the input.  All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import SPACES, stored

MIN_WORDS = 50
#: Words per window of the repetition count.
WINDOW = 3


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more; ``words`` is an array."""

    def windows(own: Column) -> Column:
        last = F.size(own) - WINDOW
        starts = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(F.xxhash64(*(F.get(own, at + i) for i in range(WINDOW))).alias("key"), at.alias("at")))

    def again(ordered: Column) -> Column:
        beside = lambda x, at: F.coalesce(F.get(ordered, at)["key"] == x["key"], F.lit(False))
        repeated = F.filter(ordered, lambda x, at: beside(x, at - 1) | beside(x, at + 1))
        return F.sort_array(F.transform(repeated, lambda x: x["at"]))

    def covered(starts: Column) -> Column:
        own = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    # Most texts repeat no window, which their keys alone show.
    keys = lambda found: F.transform(found, lambda x: x["key"])
    count = lambda found: F.when(F.size(F.array_distinct(keys(found))) == F.size(found), 0).otherwise(_bind(_bind(F.sort_array(found), again), covered))
    return _bind(_bind(words, windows), count)


def measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the counts that the rules use; all 0 for a null text.

    n_words, word_chars (code points in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words, n_upper
    (capital letters), n_lines (with a word) and n_ended (lines that end a sentence).
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    words = F.filter(F.split("text", f"[{SPACES}]+"), lambda word: word != "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
    ends = lambda line: F.right(F.rtrim(line), F.lit(1)).isin(".", "!", "?")
    by_words = _bind(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("again")))
    by_lines = _bind(
        lines,
        lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"), F.size(F.filter(x, ends)).alias("ended")),
    )
    marks = F.regexp_replace("text", r"[^#*$%&|<>\p{Lu}]+", "")  # symbols and capital letters
    counted = rows.select("id", by_words.alias("w"), by_lines.alias("l"), marks.alias("marks")).withColumn(
        "n_upper", F.length(F.regexp_replace("marks", "[#*$%&|<>]+", ""))
    )
    out = {
        "n_words": F.col("w.n"), "word_chars": F.col("w.chars"), "n_symbols": F.length("marks") - F.col("n_upper"), "n_dup_lines": F.col("l.dup"),
        "n_repeat_words": F.col("w.again"), "n_upper": F.col("n_upper"), "n_lines": F.col("l.n"), "n_ended": F.col("l.ended"),
    }
    return counted.select("id", *(value.cast("long").alias(name) for name, value in out.items()))


def rules() -> dict[str, Column]:
    """The votes over the columns of ``measures``: 1 good, -1 bad, 0 no opinion."""
    words, lines, chars = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "n_lines", "word_chars"))
    bounds = {  # measured value, good up to, bad from
        "symbols": (F.col("n_symbols") / words, 0.05, 0.1),
        "capitals": (F.col("n_upper") / chars, 0.08, 0.25),
        "duplicate_lines": (F.col("n_dup_lines") / lines, 0.05, 0.3),
        "repetition": (F.col("n_repeat_words") / words, 0.1, 0.3),
        "unended_lines": (1 - F.col("n_ended") / lines, 0.1, 0.5),
        "word_length": (F.abs(chars / words - 5.5), 1.5, 3.5),
    }
    return {name: F.when(value <= good, 1).when(value >= bad, -1).otherwise(0) for name, (value, good, bad) in bounds.items()}


def estimate_quality(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 200) -> list[float]:
    """For each pattern of votes the probability that its documents are good.

    ``patterns`` are (votes, number of documents).  Bad documents come in kinds that
    different rules recognise, so there is one class of good documents and, for every
    rule, one of bad ones.  Each round computes how well the rules' votes tell the classes
    apart, then how likely each pattern belongs to each class.  It starts from the documents that
    a rule calls bad, and counts one extra document for every class and vote, so a vote that
    never occurs keeps a probability.
    """
    if not patterns:
        return []
    votes = np.array([v for v, _ in patterns])
    documents = np.array([n for _, n in patterns], float)
    bad = votes == -1
    belongs = np.column_stack([np.where(bad.any(1), 0.1, 0.9), np.where(bad.any(1)[:, None], 0.9 * bad / np.maximum(bad.sum(1, keepdims=True), 1), 0.1 / votes.shape[1])])
    for _ in range(rounds):
        weights = belongs * documents[:, None]
        sizes = weights.sum(0)
        scores = np.tile(np.log((sizes + 1) / (sizes + 1).sum()), (len(votes), 1))
        for rule in range(votes.shape[1]):
            for vote in (-1, 0, 1):
                given = votes[:, rule] == vote
                scores[given] += np.log((weights[given].sum(0) + 1) / (sizes + 3))
        scores[~bad.any(1), 1:] = -np.inf  # what no rule calls bad is good
        before, belongs = belongs, np.exp(scores - scores.max(1, keepdims=True))
        belongs /= belongs.sum(1, keepdims=True)
        if np.abs(before - belongs).max() < 1e-9:
            break
    return belongs[:, 0].tolist()


def judge_quality(docs: DataFrame, threshold: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: the measures, base_failed, the posterior ``quality`` and kept.

    A null or empty text has no words and is not kept; repeated rows are judged alike.
    """
    votes = rules()
    measured = stored(measures(docs, id_column, text_column), "quality-measures")
    voted = measured.select("*", *(vote.cast("int").alias(f"vote_{name}") for name, vote in votes.items()))
    names = [f"vote_{name}" for name in votes]
    patterns = [(tuple(r)[:-1], r["count"]) for r in voted.groupBy(*names).count().orderBy(*names).collect()]  # at most 3 ** len(votes)
    rated = [(*v, quality) for (v, _), quality in zip(patterns, estimate_quality(patterns), strict=True)]
    quality = docs.sparkSession.createDataFrame(rated, ", ".join([*(f"{name} int" for name in names), "quality double"]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = voted.join(F.broadcast(quality), names).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)).withColumnRenamed("id", id_column)
