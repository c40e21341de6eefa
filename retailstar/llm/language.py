"""Language identification that fuses the text with what is known about its address.

Evidence, combined by Bayes' rule for each document:

* the text: a naive Bayes model over three-byte sequences of the whole text.  Neighbouring
  sequences are not independent, so the evidence of a long text counts like that of
  ``EVIDENCE`` sequences at most;
* the declared language, as in a page's markup, which is right most of the time;
* the host: how often its documents are in each language.  Few documents say little
  about a host, so its shares are smoothed towards those of its address suffix, and the
  suffix's towards those of all documents.

The text model is fitted on about ``SAMPLE`` different texts of each declared language, chosen
by their hash, so neither a large language nor a much copied text displaces a small language.  Scores, and the counts by host and suffix, cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.common import stored

SAMPLE = 5_000
#: Different values that a three-byte sequence is hashed to.
BUCKETS = 1 << 14
EVIDENCE = 60
#: How often a declared language is right.
DECLARED_RIGHT = 0.9
#: Documents that the next wider level counts as, when it smooths a host or a suffix.
SMOOTHING = 10.0
#: A language must be declared by this many documents, or by this share of them if that is less.
MIN_DOCUMENTS = 20
MIN_SHARE = 0.001
#: Ranges of hashes that the choice of texts tells apart.
HASHES = 1 << 40


def _sequences(text: str) -> np.ndarray:
    """The hashed three-byte sequences of a text; digits, marks and the case of A-Z don't count."""
    data = np.frombuffer(b" " + text.encode().lower() + b" ", np.uint8)
    letters = ((data >= 97) & (data <= 122)) | (data >= 128)
    kept = letters.copy()
    kept[1:] |= letters[:-1]  # one space behind each word
    data = np.where(letters, data, 32)[kept].astype(np.uint32)
    return ((data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def fit_text_model(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """The languages and their log-probabilities of each sequence.

    ``docs`` has the columns text and declared.  Without any declared language there is
    the single language ``und``.
    """
    known = docs.where("text is not null and declared is not null").select("declared", "text", F.xxhash64("text").alias("hash"))
    enough = min(MIN_DOCUMENTS, MIN_SHARE * known.count())
    sizes = known.groupBy("declared", "hash").count().groupBy("declared").agg(F.sum("count").alias("documents"), F.count("*").alias("texts"))
    shares = {row.declared: min(sample / row.texts, 1) for row in sizes.where(F.col("documents") >= enough).collect()}
    if not shares:
        return ["und"], np.zeros((1, BUCKETS), np.float32)
    below = F.create_map(*(F.lit(x) for language, share in shares.items() for x in (language, int(share * HASHES))))
    chosen = known.where(F.pmod("hash", F.lit(HASHES)) < below[F.col("declared")])

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # no more than the chosen texts, however many copies they have
        for batch in batches:
            new = []
            for at, key in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                if key not in seen:
                    seen.add(key)
                    new.append(at)
            yield batch.take(pa.array(new, pa.int64()))

    different = chosen.mapInArrow(once, chosen.schema).dropDuplicates(["declared", "hash"]).select("text", "declared")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, language in zip(*batch.columns, strict=True):
                own = totals.setdefault(language.as_py(), np.zeros(BUCKETS, np.int64))
                own += np.bincount(_sequences(text.as_py()), minlength=BUCKETS)
        for language, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at, pa.int32()), pa.array(own[at])], ["language", "bucket", "n"])

    counts = different.mapInArrow(count, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    languages = sorted(shares)
    table = {language: np.full(BUCKETS, 0.5) for language in languages}
    for row in counts.collect():  # languages times BUCKETS at most, whatever the input
        table[row.language][row.bucket] += row.n
    seen = np.array([table[language] for language in languages])
    return languages, np.log(seen / seen.sum(1, keepdims=True)).astype(np.float32)


def _normalised(weights: Column) -> Column:
    total = lambda own: F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.transform(F.array(weights), lambda own: F.transform(own, lambda x: x / total(own)))[0]


def _sums(weights: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(weights)[i]) for i in range(size)))


def identify_language(
    docs: DataFrame, text_column: str = "text", declared_column: str = "lang", host_column: str = "source", sample: int = SAMPLE
) -> DataFrame:
    """``docs`` with the columns language, probability and accepted added.

    A document is accepted if its text has letters and some language is more likely than
    all others together.  Texts without letters (null and empty ones too) have the
    language ``und`` and are rejected.  A null host or declared language says nothing.
    A language that too few documents declare for a model of its own can't be told from the text:
    these documents keep the declared one, which is as certain as declarations are, and are accepted.
    Added columns replace columns of the same name.
    """
    declared, host = F.col(declared_column), F.col(host_column)
    languages, model = fit_text_model(docs.select(F.col(text_column).alias("text"), declared.alias("declared")), sample)
    n = len(languages)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def likelihoods(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            scores = []
            for text in batch:
                found = _sequences(text or "")
                if len(found):
                    mean = sent.value[:, found].mean(1, dtype=np.float64)
                    own = np.exp((mean - mean.max()) * (len(found) * EVIDENCE / (len(found) + EVIDENCE)))
                    scores.append(own / own.sum())
                else:
                    scores.append(None)
            yield pd.Series(scores, dtype=object)

    likelihoods = likelihoods.asNondeterministic()  # else Spark may score each text more than once
    wrong = (1 - DECLARED_RIGHT) / max(n - 1, 1)
    by_declared = F.array(*(F.when(declared == x, DECLARED_RIGHT).otherwise(wrong) for x in languages))
    says = F.when(declared.isin(languages), by_declared).otherwise(F.array(*[F.lit(1.0)] * n))
    fused = lambda a, b: F.zip_with(a, b, lambda x, y: x * y)
    scored = docs.withColumn("__own", likelihoods(F.col(text_column)))
    evidence = scored.select(host.alias("host"), _normalised(fused(F.col("__own"), says)).alias("own")).where("own is not null")

    suffix = F.coalesce(F.regexp_extract("host", r"\.([A-Za-z]{2,})$", 1), F.lit(""))
    hosts = stored(evidence.groupBy("host").agg(_sums("own", n).alias("own")).withColumn("suffix", suffix), "host-languages")
    smoothed = lambda own, wider: _normalised(F.zip_with(own, wider, lambda x, y: x + SMOOTHING * y))
    overall = hosts.agg(F.coalesce(_sums("own", n), F.array(*[F.lit(1.0)] * n)).alias("own")).first().own
    flat = [1.0 if x is None else x + 1.0 for x in overall]
    every = F.array(*(F.lit(x / sum(flat)) for x in flat))
    suffixes = hosts.groupBy("suffix").agg(_sums("own", n).alias("all")).select("suffix", smoothed(F.col("all"), every).alias("wider"))
    priors = stored(hosts.where("host is not null").join(suffixes, "suffix").select(F.col("host").alias("__host"), smoothed(F.col("own"), F.col("wider")).alias("__prior")), "host-priors")

    joined = scored.join(priors, host == F.col("__host"), "left")
    posterior = _normalised(fused(fused(F.col("__own"), says), F.coalesce(F.col("__prior"), every)))
    ranked = joined.withColumn("__posterior", posterior).withColumn("__most", F.array_max("__posterior"))
    best = F.element_at(F.array(*map(F.lit, languages)), F.array_position("__posterior", F.col("__most")).cast("int"))
    rare = F.col("__own").isNotNull() & declared.isNotNull() & ~declared.isin(languages)
    return (
        ranked.withColumn("__rare", F.when(rare, declared))
        .withColumn("language", F.coalesce("__rare", best, F.lit("und")))
        .withColumn("probability", F.when(F.col("__rare").isNotNull(), DECLARED_RIGHT).otherwise(F.coalesce("__most", F.lit(0.0))))
        .withColumn("accepted", F.col("probability") > 0.5)
        .drop("__own", "__host", "__prior", "__posterior", "__most", "__rare")
    )
