"""Micro-batch pipelines over arriving order-line files.

Order lines land as Parquet files in a folder; the file source takes them in
arrival (modification-time) order, at most ``files_per_batch`` files per
micro-batch, and ``availableNow`` stops the query once every file present at
start has been processed.  No watermark applies: rows of any date are loaded.

Every sink is exactly-once across restarts:

* enriched lines and audit records use the Parquet file sink, whose commit
  log records each batch once;
* parsed lines and their rejects are written by one ``foreachBatch`` query
  into per-batch folders with overwrite, so each file is read once;
* the star load runs in ``foreachBatch`` and merges each batch under a load
  tag made of the stream's identity (its checkpoint folder) and the batch id,
  so a replayed batch recomputes the same new rows and overwrites only its own
  output (see ``retailstar.sources.warehouse``).

Both masters are snapshotted into the checkpoint folder when the stream first
starts and reused on restart, so a replay sees the same master data.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from retailstar import schemas
from retailstar.operators.enrich import AUDIT_COLUMNS, enrich_transactions, orphan_transactions
from retailstar.plans import load
from retailstar.plans.reports import daily_product_sales, flag_spikes
from retailstar.sources.transactions import TRANSACTION_COLUMNS, validate_transactions
from retailstar.sources.warehouse import Warehouse

DEFAULT_FILES_PER_BATCH = 8


def order_line_stream(spark: SparkSession, landing_dir: str,
                      files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> DataFrame:
    """Order lines from files landing in ``landing_dir``, in bounded micro-batches."""
    return (
        spark.readStream.schema(schemas.TRANSACTION_FEED)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select(*schemas.TRANSACTION_FEED.fieldNames())
    )


def snapshot_masters(spark: SparkSession, checkpoint: str, products: DataFrame,
                     customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write both masters once into the stream's checkpoint folder and read them back.

    Every restart reads the snapshot of the first start.  A marker written behind both
    masters shows that it is complete; a start that was killed before that writes it again.
    """
    marker = f"{checkpoint.rstrip('/')}/masters/complete"
    spark.createDataFrame([], "complete boolean").write.mode("ignore").parquet(f"{marker}/part=init")
    complete = not spark.read.schema("complete boolean, part string").parquet(marker).where("complete").isEmpty()
    out = []
    for name, df, schema in (
        ("products", products, schemas.PRODUCTS),
        ("customers", customers, schemas.CUSTOMERS),
    ):
        path = f"{checkpoint.rstrip('/')}/masters/{name}"
        if not complete:
            df.write.mode("overwrite").parquet(path)
        out.append(spark.read.schema(schema).parquet(path))
    if not complete:
        spark.createDataFrame([(True,)], "complete boolean").write.mode("overwrite").parquet(f"{marker}/part=done")
    return out[0], out[1]


def _run(writer, checkpoint: str) -> StreamingQuery:
    query = writer.option("checkpointLocation", f"{checkpoint.rstrip('/')}/query").trigger(
        availableNow=True
    ).start()
    query.awaitTermination()
    return query


def _file_sink(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return _run(df.writeStream.format("parquet").option("path", path).outputMode("append"), checkpoint)


BATCH_COLUMN = "batch"


def parse_stream(stream: DataFrame, output: str, rejects_output: str, checkpoint: str) -> None:
    """Accepted lines to ``output`` and rejected lines to ``rejects_output``.

    One query reads each file once: every micro-batch is validated once, kept
    in executor storage, and split into its accepted and rejected rows, each
    written with overwrite into the batch's own ``batch=<id>`` folder, so a
    replayed batch replaces its own output and nothing else.
    """
    def split(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_transactions(batch_df).persist()
        try:
            accepted = validated.filter(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
            rejected = validated.filter(F.col("reason").isNotNull()).select(
                F.lit("transactions").alias("feed"),
                "reason",
                F.col("order_id").alias("record_key"),
                "file_name",
                "line_no",
            )
            folder = f"{BATCH_COLUMN}={batch_id:09d}"
            accepted.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{folder}")
            rejected.write.mode("overwrite").parquet(f"{rejects_output.rstrip('/')}/{folder}")
        finally:
            validated.unpersist()

    _run(stream.writeStream.foreachBatch(split), checkpoint)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by ``parse_stream`` into ``path``, batch folders merged."""
    with_batch = T.StructType(schema.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
    # An empty initial folder makes the output readable before the first batch.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}=init")
    return spark.read.schema(with_batch).parquet(path).drop(BATCH_COLUMN)


def read_appended(written: DataFrame, path: str) -> DataFrame:
    """All rows that a stream with the columns of ``written`` has appended to ``path``; none before the first batch."""
    spark = written.sparkSession
    spark.createDataFrame([], written.schema).write.mode("ignore").parquet(path)
    return spark.read.schema(written.schema).parquet(path)


def enrich_stream(stream: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Stream-static join of arriving lines to the master snapshot.

    A line without a match is dropped for good; it is not retried later.
    """
    validated = validate_transactions(stream)
    accepted = validated.filter(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    return enrich_transactions(accepted, products, customers)


def write_enriched_stream(stream: DataFrame, products: DataFrame, customers: DataFrame,
                          output: str, checkpoint: str, audit_only: bool = False) -> None:
    """Append enriched lines (or only their audit records) exactly once."""
    enriched = enrich_stream(stream, products, customers)
    if audit_only:
        enriched = enriched.select(*AUDIT_COLUMNS)
    _file_sink(enriched, output, checkpoint)


def orphan_stream(stream: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Arriving accepted lines that the master snapshot cannot match, with the reason.

    The same stream-static left joins as the batch check: each line is tested
    against the masters once, when its file arrives, so these are exactly the
    lines ``enrich_stream`` drops.
    """
    validated = validate_transactions(stream)
    accepted = validated.filter(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    return orphan_transactions(accepted, products, customers)


def write_orphan_stream(stream: DataFrame, products: DataFrame, customers: DataFrame,
                        output: str, checkpoint: str) -> None:
    """Append each micro-batch's orphaned lines exactly once."""
    _file_sink(orphan_stream(stream, products, customers), output, checkpoint)


def stream_tag(checkpoint: str) -> str:
    """A stable identity for a stream: batch ids restart with a new checkpoint."""
    return hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]


BatchHook = Callable[[Warehouse, DataFrame, str], None]


def load_star_stream(stream: DataFrame, wh: Warehouse, products: DataFrame, customers: DataFrame,
                     checkpoint: str, after_batch: BatchHook | None = None) -> None:
    """Merge each micro-batch into the star: quarantine, dimensions, then the fact.

    ``after_batch(wh, new_fact_rows, tag)`` runs after the batch's fact merge,
    for views kept current per batch.
    """
    identity = stream_tag(checkpoint)

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"stream-{identity}-{batch_id:09d}"
        batch = load.prepare_batch(batch_df, products, customers, materialize="persist")
        try:
            new_fact = load.merge_batch(wh, batch, tag, f"stream-{identity}-")
            if after_batch is not None:
                after_batch(wh, new_fact, tag)
        finally:
            batch.release()

    _run(stream.writeStream.foreachBatch(merge), checkpoint)


# --- views kept current per batch ----------------------------------------------------

#: This many parts of one level are merged into one part of the next.
MERGED_TOGETHER = 4

Span = tuple[int, int]


def fewest_parts(stored_spans: Iterable[Span]) -> list[Span]:
    """The longest parts that follow each other from batch 0 on, as (first, last) batch."""
    longest: dict[int, int] = {}
    for first, last in stored_spans:
        longest[first] = max(last, longest.get(first, last))
    out, at = [], 0
    while at in longest:
        out.append((at, longest[at]))
        at = longest[at] + 1
    return out


class Parts:
    """Sums per micro-batch, merged in levels so that reading them all opens few parts.

    Layout: ``<location>/parts/<name>/load=<stream>-<first batch>-<last batch>``.  Each batch
    writes its own part.  Every fourth batch also merges the last four parts into one, every
    sixteenth four of those, and so on.  After n batches a reader needs at most three parts of
    each level, and each row has been rewritten once per level.  A batch that is replayed
    writes the same parts again, its own first; merged parts are left where they are.
    """

    def __init__(self, wh: Warehouse, name: str, keys: str, measure: str):
        self.spark = wh.spark
        self.folder = f"{wh.location}/parts/{name}"
        self.schema = f"{keys}, {measure} decimal(38,2)"
        self.keys = [key.split()[0] for key in keys.split(", ")]
        self.measure = measure

    def _path(self, stream: str, span: Span) -> str:
        return f"{self.folder}/load={stream}-{span[0]:09d}-{span[1]:09d}"

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum(self.measure).cast(schemas.TOTAL).alias(self.measure))

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def add(self, rows: DataFrame, tag: str) -> None:
        """Store the sums of one batch, whose tag ends in its number, and merge what is due."""
        stream, _, number = tag.rpartition("-")
        batch = int(number)
        rows.write.mode("overwrite").parquet(self._path(stream, (batch, batch)))
        size = 1
        while (batch + 1) % (size * MERGED_TOGETHER) == 0:
            first = batch + 1 - size * MERGED_TOGETHER
            merged = [self._path(stream, (at, at + size - 1)) for at in range(first, batch + 1, size)]
            self._sum(self._read(merged)).write.mode("overwrite").parquet(self._path(stream, (first, batch)))
            size *= MERGED_TOGETHER

    def paths(self) -> list[str]:
        """The parts to read for all batches of all streams so far; no job runs for it."""
        self.spark.createDataFrame([], self.schema).write.mode("ignore").parquet(f"{self.folder}/load=init")
        files = self.spark.read.schema(self.schema).parquet(self.folder).inputFiles()
        spans = defaultdict(set)
        for stream, first, last in re.findall(r"/load=([^/]+)-(\d{9})-(\d{9})/", "\n".join(files)):
            spans[stream].add((int(first), int(last)))
        return [self._path(stream, span) for stream in sorted(spans) for span in fewest_parts(spans[stream])]

    def read(self) -> DataFrame:
        """The sums over all batches, one row per key."""
        return self._sum(self._read(self.paths()))


def store_quarter_parts(wh: Warehouse) -> Parts:
    """Revenue per store id and quarter."""
    return Parts(wh, "store_quarter", "store_id bigint, quarter int", "total_sales")


def product_day_parts(wh: Warehouse) -> Parts:
    """Revenue per product and day."""
    return Parts(wh, "product_day", "product_id bigint, order_date date", "daily_sales")


CURRENT = "current"


def current_path(wh: Warehouse, name: str) -> str:
    """Folder of a result kept current after every micro-batch."""
    return f"{wh.location}/{CURRENT}/{name}"


def update_store_quarter_parts(wh: Warehouse, new_fact: DataFrame, tag: str) -> None:
    """Add the batch's revenue per store id and quarter, then refresh the current result.

    The batch's part is small (stores x quarters); the current result is
    recomputed from the parts, never from the fact.
    """
    part = new_fact.groupBy("store_id", F.quarter("order_date").cast("int").alias("quarter")).agg(
        F.sum("total_sale").cast(schemas.TOTAL).alias("total_sales")
    )
    store_quarter_parts(wh).add(part, tag)
    current_store_quarterly_sales(wh).write.mode("overwrite").parquet(current_path(wh, "store_quarterly_sales"))


def update_product_day_parts(wh: Warehouse, new_fact: DataFrame, tag: str) -> None:
    """Add the batch's revenue per product and day, then refresh the current flags.

    Late rows update past days, and a product's mean and flags change with
    every new day; the current result is recomputed from the pre-aggregated
    parts (one row per product and day), never from the fact.
    """
    product_day_parts(wh).add(daily_product_sales(new_fact), tag)
    current_daily_sales_spikes(wh).write.mode("overwrite").parquet(current_path(wh, "daily_sales_spikes"))


def current_store_quarterly_sales(wh: Warehouse) -> DataFrame:
    """Store-by-quarter revenue from the per-batch parts and the stored stores."""
    return (
        store_quarter_parts(wh).read().join(wh.read("dim_store"), "store_id")
        .groupBy("store_name", "quarter")
        .agg(F.sum("total_sales").cast(schemas.TOTAL).alias("total_sales"))
    )


def current_daily_sales_spikes(wh: Warehouse) -> DataFrame:
    """Daily revenue per product with mean and flag, from the per-batch parts."""
    return flag_spikes(product_day_parts(wh).read())
