"""Parquet storage of the warehouse tables, with insert-if-absent merges.

Layout: ``<location>/<table>/load=<tag>/part-*.parquet``.  Every load (a batch
run, or one micro-batch of a stream) writes its new rows into its own ``load``
folder with overwrite, after an anti-join against the rows stored by *other*
loads.  Hence:

* keys already stored win, and stored rows are never rewritten;
* a replayed load recomputes exactly the same new rows and overwrites only its
  own folder, so a retry after a failure adds nothing twice;
* reading a table is one Parquet scan of its folder; the ``load`` partition
  column lets the merge exclude the load's own folder by partition pruning.

Many small loads leave many small files.  ``compact`` writes the rows of all loads so far
into few large files, a *generation* beside the loads:

    <location>/generations/<table>/rows/generation=<name>/part-*.parquet
    <location>/generations/<table>/loads/generation=<name>/part-*.parquet

The second folder lists the loads that the generation replaces.  It is written last, which
makes the generation complete.  Readers take the newest complete generation and the loads that
it does not list.  No load is deleted or changed, so a stop midway costs nothing but the
attempt, an older reader stays right, and the replay of a replaced load changes nothing.

Plain Parquet has no multi-table transaction, so loads write dimensions before
the fact: a fact row is only visible once its dimension rows are.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from retailstar import schemas

LOAD_COLUMN = "load"
GENERATION_COLUMN = "generation"


def shared_scratch_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs that need working storage create their own sub-folders here.  On a
    cluster the folder must be named (``spark.checkpoint.dir``); only a
    single-machine ``local`` session, where every task shares one disk, gets a
    fresh temporary folder when none is named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retailstar-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints and warehouse output"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the shared folder the session names."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_scratch_root(spark)}/rdd")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared scratch root for one job run."""
    return f"{shared_scratch_root(spark)}/retailstar/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and read it back.

    Later steps read only the columns they need, its size is known to the planner,
    and a join to it can be split where a key is very common.
    """
    path = new_location(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_load_tag(prefix: str = "run") -> str:
    """A load tag unique to one batch run."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


@dataclass(frozen=True)
class Generation:
    """The merged files of a table and the loads that they replace."""

    rows: str
    loads: frozenset[str]


class Warehouse:
    """The warehouse tables under one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._created: set[str] = set()
        self._generations: dict[str, Generation | None] = {}

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def schema(self, table: str) -> T.StructType:
        return schemas.TABLES[table][0]

    def keys(self, table: str) -> tuple[str, ...]:
        return schemas.TABLES[table][1]

    def init(self, tables: Sequence[str] | None = None) -> "Warehouse":
        """Create every table folder that does not exist yet (never drops one)."""
        for table in tables or schemas.TABLES:
            empty = self.spark.createDataFrame([], self.schema(table))
            empty.write.mode("ignore").parquet(f"{self.path(table)}/{LOAD_COLUMN}=init")
        return self

    def create(self) -> "Warehouse":
        """Create all tables of a new warehouse; fails if one exists.

        Only tables made this way can be dropped again by ``reset``.
        """
        for table in schemas.TABLES:
            empty = self.spark.createDataFrame([], self.schema(table)).withColumn(LOAD_COLUMN, F.lit("init"))
            empty.write.mode("error").partitionBy(LOAD_COLUMN).parquet(self.path(table))
            self._created.add(table)
        return self.init()

    def reset(self) -> "Warehouse":
        """Drop all rows of every table and create the tables empty again.

        Works only on a warehouse that this object created, so no data of earlier runs can be
        lost by naming the wrong folder.
        """
        foreign = set(schemas.TABLES) - self._created
        if foreign:
            raise ValueError(f"not created by this run, so not dropped: {', '.join(sorted(foreign))}")
        for table in schemas.TABLES:
            empty = self.spark.createDataFrame([], self.schema(table)).withColumn(LOAD_COLUMN, F.lit("init"))
            writer = empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy(LOAD_COLUMN).parquet(self.path(table))
        return self.init()

    def _stored_schema(self, table: str) -> T.StructType:
        return T.StructType(self.schema(table).fields + [T.StructField(LOAD_COLUMN, T.StringType())])

    def _loads(self, table: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema(table)).parquet(self.path(table))

    def _files(self, table: str) -> list[tuple[str, str]]:
        """(load, file) for every file that loads have written; no job runs for it."""
        found = ((re.search(f"/{LOAD_COLUMN}=([^/]+)/", file), file) for file in self._loads(table).inputFiles())
        return [(load[1], file) for load, file in found if load]

    def generation(self, table: str) -> Generation | None:
        """The newest complete generation when this object first looked, or its own last one."""
        if table not in self._generations:
            folder = f"{self.location}/generations/{table}"
            try:
                listed = self.spark.read.schema(f"{LOAD_COLUMN} string, {GENERATION_COLUMN} string").parquet(f"{folder}/loads")
            except AnalysisException as missing:
                if missing.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._generations[table] = None
            else:
                newest = listed.agg(F.max(GENERATION_COLUMN)).first()[0]
                loads = listed.where(F.col(GENERATION_COLUMN) == newest).collect()  # one short row for each load
                rows = f"{folder}/rows/{GENERATION_COLUMN}={newest}"
                self._generations[table] = Generation(rows, frozenset(row[LOAD_COLUMN] for row in loads)) if newest else None
        return self._generations[table]

    def _scan(self, table: str) -> DataFrame:
        merged = self.generation(table)
        if merged is None:
            return self._loads(table)
        later = self._loads(table).where(~F.col(LOAD_COLUMN).isin(*merged.loads))
        return self.spark.read.schema(self._stored_schema(table)).parquet(merged.rows).unionByName(later)

    def data_files(self, table: str) -> int:
        """How many files a read of the table opens."""
        merged = self.generation(table)
        replaced = merged.loads if merged else ()
        own = sum(load not in replaced for load, _ in self._files(table))
        return own + (len(self.spark.read.parquet(merged.rows).inputFiles()) if merged else 0)

    def compact(self, table: str) -> None:
        """Merge the files of all loads so far into a new generation, if that makes them fewer.

        Run it between loads: a load that is just being written may not be complete.
        """
        loads = sorted({load for load, _ in self._files(table)})
        folder, name = f"{self.location}/generations/{table}", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows = f"{folder}/rows/{GENERATION_COLUMN}={name}"
        # Spark sizes the parts by their bytes, so a small table becomes a single file.
        self._scan(table).hint("rebalance").write.option("compression", "zstd").parquet(rows)
        if len(self.spark.read.schema(self._stored_schema(table)).parquet(rows).inputFiles()) < self.data_files(table):
            listed = self.spark.createDataFrame([(load,) for load in loads], f"{LOAD_COLUMN} string")
            listed.coalesce(1).write.parquet(f"{folder}/loads/{GENERATION_COLUMN}={name}")
            self._generations[table] = Generation(rows, frozenset(loads))

    def read(self, table: str) -> DataFrame:
        """All stored rows of a table."""
        return self._scan(table).drop(LOAD_COLUMN)

    def stored_except(self, table: str, tag: str) -> DataFrame:
        """Rows stored by loads other than ``tag`` (pruned by partition)."""
        return self._scan(table).filter(F.col(LOAD_COLUMN) != F.lit(tag)).drop(LOAD_COLUMN)

    def write_load(self, table: str, rows: DataFrame, tag: str) -> None:
        """Write a load's rows into its own folder, replacing a previous attempt."""
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema(table).fields]
        rows.select(*cols).write.mode("overwrite").option("compression", "zstd").parquet(f"{self.path(table)}/{LOAD_COLUMN}={tag}")

    def has_other_loads(self, table: str, own: str) -> bool:
        """Whether loads whose tag does not start with ``own`` may have stored rows."""
        return any(load != "init" and not load.startswith(own) for load, _ in self._files(table))

    def new_rows(self, table: str, incoming: DataFrame, tag: str) -> DataFrame:
        """Incoming rows whose key no other load has stored.

        ``incoming`` must already hold one row per key.  The first load of a table needs no
        comparison.  Later ones store the incoming rows first, since they are read twice: the
        stored table is reduced to the keys that they carry (a semi-join, which adaptive
        execution broadcasts when the batch is small), so a small load probes a large table
        without shuffling all of its keys; only the key columns are read.
        """
        if not self.has_other_loads(table, tag):
            return incoming
        incoming = stored(incoming, f"incoming-{table}")
        keys = list(self.keys(table))
        incoming_keys = incoming.select(*keys)
        stored_keys = self.stored_except(table, tag).select(*keys).join(incoming_keys, keys, "left_semi")
        return incoming.join(stored_keys, keys, "left_anti")

    def read_load(self, table: str, tag: str) -> DataFrame:
        """The rows one load stored in a table."""
        return self._scan(table).filter(F.col(LOAD_COLUMN) == F.lit(tag)).drop(LOAD_COLUMN)

    def insert_if_absent(self, table: str, incoming: DataFrame, tag: str) -> None:
        """Append rows with unseen keys; never change a stored row."""
        self.write_load(table, self.new_rows(table, incoming, tag), tag)

    def quarantine(self, rejects: DataFrame, tag: str, feed: str, family: str | None = None) -> None:
        """Store one feed's rejected rows, once per delivered line.

        Lines already quarantined by another load are skipped, so reloading a file
        adds nothing, while repeated rows inside a file stay.  Loads whose tags
        start with ``family`` are parts of one delivery, such as the micro-batches
        of a stream, and never hide each other's rejects.  Product rejects carry no
        file: one is skipped if its product was rejected for the same reason before.  Each feed of a load has its own
        partition, so the loads of the three feeds under one tag do not replace each
        other's rejects.
        """
        tag = f"{tag}-{feed}"
        rejects = rejects.filter(F.col("feed") == F.lit(feed))
        if self.has_other_loads("rejects", family or tag):
            known = self._scan("rejects").filter(~F.col(LOAD_COLUMN).startswith(family or tag)).filter(F.col("feed") == F.lit(feed))
            of_lines = known.filter(F.col("file_name").isNotNull()).select("file_name", "line_no")
            of_keys = known.filter(F.col("file_name").isNull()).select(F.col("record_key").alias("known_key"), F.col("reason").alias("known_reason"))
            with_file = rejects.filter(F.col("file_name").isNotNull()).join(of_lines, ["file_name", "line_no"], "left_anti")
            same = F.col("record_key").eqNullSafe(F.col("known_key")) & (F.col("reason") == F.col("known_reason"))
            rejects = with_file.unionByName(rejects.filter(F.col("file_name").isNull()).join(of_keys, same, "left_anti"))
        self.write_load("rejects", rejects, tag)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in schemas.TABLES}
