"""Reading feeds delivered as CSV export files.

Each export file has one header line followed by comma-separated records whose
fields bind by position; extra fields are ignored and missing trailing fields
are NULL.  The reader keeps every record's arrival position exactly:
``file_name`` is the file's path and ``line_no`` its line within the file (the
header is line 1), so the loaders' first-wins rules work on CSV deliveries as
they do on feed tables.

Line numbers are computed without reading any file whole in one task: the
text source splits large files into blocks, each line is numbered within its
block, and each block is offset by the line counts of the earlier blocks of
its file (one small aggregate per block).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from retailstar.functions import strip_control
from retailstar.functions.parsing import INTEGER_TEXT
from retailstar.sources.feeds import FEED_SCHEMAS

# A character that never occurs in the feeds: turns quoting off when used as the quote.
NO_QUOTE = "\u0000"
# A quoted field, with doubled quotes inside.
QUOTED_FIELD = r'"([^"]|"")*"'


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every non-blank line of the files under ``path`` with (file_name, line_no)."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
    )
    in_block = raw.withColumn(
        "index", F.row_number().over(Window.partitionBy("file_name", "block_start").orderBy("position"))
    )
    blocks = raw.groupBy("file_name", "block_start").agg(F.count(F.lit(1)).alias("lines"))
    earlier = F.coalesce(
        F.sum("lines").over(
            Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    offsets = blocks.select("file_name", "block_start", earlier.alias("offset"))
    numbered = in_block.join(offsets, ["file_name", "block_start"]).select(
        "file_name", (F.col("offset") + F.col("index")).cast("bigint").alias("line_no"), "line"
    )
    return numbered.filter(strip_control("line") != "")


def read_csv_feed(spark: SparkSession, path: str, name: str, quoted: bool = True) -> DataFrame:
    """Read CSV export files of feed ``name`` into the feed table's schema.

    The header line of each file is skipped.  With ``quoted=False`` quotes are
    ordinary characters and every comma separates fields.  Id fields are read
    as integers after stripping blank padding; an id that is not an integer is
    read as NULL, so the row is rejected as ``missing_columns``.  For the
    product feed, which carries no file columns, the positions are dropped.
    """
    schema = FEED_SCHEMAS[name]
    fields = [f for f in schema.fields if f.name not in ("file_name", "line_no")]
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in fields])
    options = {"mode": "PERMISSIVE", "quote": '"' if quoted else NO_QUOTE}
    lines = numbered_lines(spark, path).filter(F.col("line_no") > 1)
    # The CSV parser reads an empty field and a missing one both as NULL; the
    # number of fields present (commas outside quotes, plus one) tells them apart.
    bare = F.regexp_replace("line", QUOTED_FIELD, "") if quoted else F.col("line")
    records = lines.select(
        "file_name",
        "line_no",
        F.size(F.split(bare, ",", -1)).alias("present"),
        F.from_csv("line", text_schema.simpleString(), options).alias("r"),
    )
    cols = []
    for i, f in enumerate(fields):
        value = F.col(f"r.{f.name}")
        value = F.when(value.isNull() & (F.col("present") > i), F.lit("")).otherwise(value)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            text = strip_control(value)
            value = F.when(text.rlike(INTEGER_TEXT), text.try_cast(f.dataType))
        cols.append(value.alias(f.name))
    if "file_name" in schema.fieldNames():
        cols += [F.col("file_name"), F.col("line_no")]
    return records.select(*cols)
