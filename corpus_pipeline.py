"""Prepares a corpus for training: from raw documents to token ids.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder) and returns the
documents for the next one; the last returns their token ids.  ``run`` applies them to the
``documents`` of a folder and stores every step's result, so that a lost executor costs no
more than the step it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import decontamination, language, line_templates, sentencepiece_nbest, simhash
from retailstar.llm.common import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a certain language; ``lang`` becomes the identified one."""
    identified = language.identify_language(docs).where("accepted")
    return identified.select(*(F.col("language").alias("lang") if name == "lang" else F.col(name) for name in docs.columns))


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines whose template recurs across documents; ``n_chars`` follows the text."""
    left = line_templates.drop_recurring_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    found = simhash.near_duplicates(docs, shingle_words=4, distance=4)
    others = stored(found.where("component <> id").select(F.col("id").alias("__id")), "near-duplicates")
    return docs.join(others, F.col("doc_id") == F.col("__id"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return sentencepiece_nbest.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("recurring lines", drop_recurring_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents of a folder that pass the stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
