"""The text operators applied to the tables of a folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import (
    decontamination,
    language,
    licenses,
    line_templates,
    manifest,
    ngram_join,
    pii,
    ranked_search,
    sentencepiece_nbest,
    shards,
    simhash,
    weak_quality,
)
from retailstar.llm.common import read_table


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, with its three best segmentations."""
    return sentencepiece_nbest.encode_documents(read_table(spark, folder, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``base_sha256`` is the digest of the email, ip, card and phone spans, ``spans`` lists all.
    """
    base = ("email", "ip", "card", "phone")
    found = pii.find_personal_data(read_table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(_listed(of(*base)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS if kind not in base),
    )


def recurring_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain."""
    found = decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, probability of being good, and whether it is kept."""
    judged = weak_quality.judge_quality(read_table(spark, folder, "documents"))
    base = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select(*base, "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, its probability, and whether it is certain enough."""
    return language.identify_language(read_table(spark, folder, "documents")).select("doc_id", "language", "probability", "accepted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal bytes."""
    placed = shards.assign_shards(read_table(spark, folder, "documents"), 24)
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents are or state."""
    return licenses.find_licenses(read_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of different shingles and the smallest document it is linked to."""
    found = ngram_join.similar_documents(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, roots and proof, checked against a copy with some changed rows.

    In the copy, ``n_chars`` is one higher where 7 divides the checksum of the id.  ``verified`` is
    false exactly for the rows that this changed.
    """
    docs = read_table(spark, folder, "documents")
    leaf = lambda n_chars: manifest.sha256(manifest.encoded(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text")))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(changed, leaf(F.col("n_chars") + 1)).alias("changed"))
    proven = manifest.merkle_proofs(leaves, "lang", "doc_id")
    folded = manifest.folded_root(F.coalesce("changed", "leaf"), F.col("before"), F.col("after")).alias("folded_root")
    out = proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("before"), F.col("after")).alias("proof_sha256"), folded)
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents with the highest lexical score for each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 50)
