"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.sources.warehouse import new_location

#: Characters that separate words, as the inside of a regular-expression class.
SPACES = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    The stored table is computed once, survives lost executors, and has a known
    size, so that Spark can broadcast it when it is small and split a skewed join
    on it when it is not.
    """
    path = new_location(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_size(text) -> Column:
    """UTF-8 bytes of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


#: First bits of a hash that choose its bit in ``hash_bits``; the filter takes 16 MB, whatever it holds.
FILTER_BITS = 27


def hash_bits(hashes: DataFrame) -> bytes:
    """A filter of bounded size that knows every 64-bit hash in the only column of ``hashes``.

    Spark merges the bits before they reach the driver.  Tasks that hold the filter can drop most rows
    that a later join would drop, without moving them.  It also lets through some hashes that it was not
    given, the more the fuller it is, so the join is still needed.
    """
    value = F.col(hashes.columns[0])
    word = F.shiftrightunsigned(value, 64 - FILTER_BITS + 6).alias("word")
    bit = F.shiftrightunsigned(value, 64 - FILTER_BITS).bitwiseAND(63).cast("int").alias("bit")
    merged = hashes.select(word, bit).groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow()
    out = np.zeros(1 << (FILTER_BITS - 6), "<i8")
    out[merged.column("word").to_numpy()] = merged.column("bits").to_numpy()
    return out.tobytes()


def may_hold(bits: bytes, value: int) -> bool:
    """Whether the filter may have been given the hash ``value``, an unsigned number; never wrong about a "no"."""
    return bool(bits[value >> (64 - FILTER_BITS + 3)] >> (value >> (64 - FILTER_BITS) & 7) & 1)
