"""Versioned Parquet storage of the loaded tables.

A ``Warehouse`` lives under one root folder.  Every write goes to a new,
never-reused folder; a version becomes visible only when its commit record
is written to ``_log/version=N``.  Readers resolve a table through the
latest commit, so:

* a failed or rejected load leaves the previous version readable;
* a job never overwrites a path it is reading (it reads version N and writes
  new folders for version N+1);
* a rerun after a stop starts from the last committed version, and folders
  of an uncommitted attempt are simply never referenced.

A table in a version is a list of folders: an unchanged table keeps the
previous folders, an append adds one, a rewrite replaces them.  Commit
records also carry named marks (such as the last loaded arrival time), so a
mark moves only together with the rows it covers, and the number of rows of each
table, counted while they were written.

A table may be stored in buckets, one folder each. A later version can then
replace some of its buckets and keep the files of all others.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = T.StructType(
    [
        T.StructField("table", T.StringType()),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("mark", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("version", T.IntegerType()),
    ]
)


@dataclass
class Layout:
    """Physical layout of a written table: partition folders and sort order."""

    partition_by: list[str] = field(default_factory=list)
    cluster_by: list[str] = field(default_factory=list)
    range_by: list[str] = field(default_factory=list)
    sort_by: list[str] = field(default_factory=list)
    files_per_partition: int | None = None


class LoadRejected(RuntimeError):
    """Raised when a staged version fails its checks; nothing is published."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_log"

    # -- reading ---------------------------------------------------------------
    def _log(self) -> list:
        try:
            log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)
            latest = log.agg(F.max("version")).first()[0]
        except AnalysisException:
            return []
        if latest is None:
            return []
        return log.where(F.col("version") == latest).collect()

    def current_version(self) -> int:
        rows = self._log()
        return rows[0]["version"] if rows else 0

    def manifest(self) -> dict[str, list[str]]:
        return {r["table"]: list(r["paths"]) for r in self._log() if r["paths"]}

    def row_counts(self) -> dict[str, int]:
        """Rows of each stored table, as counted when they were written."""
        return {r["table"]: r["rows"] for r in self._log() if r["rows"] is not None}

    def marks(self) -> dict[str, str]:
        return {r["table"]: r["mark"] for r in self._log() if r["mark"] is not None}

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self.manifest().get(table)
        if paths is None:
            raise KeyError(f"table {table!r} is not in the warehouse at {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("mergeSchema", "false").parquet(*paths)

    # -- writing ---------------------------------------------------------------
    def begin(self) -> "Transaction":
        return Transaction(self)


class Transaction:
    """Writes of one new version; nothing is visible until ``commit``."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.base_version = warehouse.current_version()
        self.version = self.base_version + 1
        self.tables = warehouse.manifest()
        self.marks = warehouse.marks()
        self.rows = warehouse.row_counts()
        self.token = uuid.uuid4().hex[:8]

    def _new_path(self, table: str) -> str:
        return f"{self.wh.root}/{table}/v{self.version:06d}-{self.token}-{uuid.uuid4().hex[:6]}"

    def _write(self, table: str, df: DataFrame, layout: Layout | None) -> tuple[str, int]:
        path = self._new_path(table)
        layout = layout or Layout()
        out = df
        if layout.cluster_by:
            n = layout.files_per_partition
            out = out.repartition(n, *layout.cluster_by) if n else out.repartition(*layout.cluster_by)
        if layout.range_by:
            out = out.repartitionByRange(*layout.range_by)
        if layout.sort_by:
            out = out.sortWithinPartitions(*layout.sort_by)
        written = Observation()
        writer = out.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if layout.partition_by:
            writer = writer.partitionBy(*layout.partition_by)
        writer.parquet(path)
        return path, written.get["rows"]

    def write_folders(
        self, table: str, df: DataFrame, by: list[str], counts: dict[str, Column], dealt: bool = False
    ) -> tuple[dict[str, str], dict]:
        """Write ``df`` to one folder per value of ``by``, without adding them to a table yet.

        Returns the path of each folder by its name, such as ``bucket=3``, and the
        results of the aggregates ``counts``. Adaptive execution splits large folders
        over several tasks and files, unless ``df`` is ``dealt`` by folder already.
        """
        path, seen = self._new_path(table), Observation()
        out = df if dealt else df.hint("rebalance", *by)
        out = out.observe(seen, *(c.alias(name) for name, c in counts.items()))
        out.write.mode("errorifexists").partitionBy(*by).parquet(path)
        files = self.wh.spark.read.schema(df.schema).parquet(path).inputFiles()
        names = {"/".join(file.split("/")[-len(by) - 1 : -1]) for file in files}
        return {name: f"{path}/{name}" for name in sorted(names)}, seen.get

    def replace(self, table: str, df: DataFrame, layout: Layout | None = None) -> str:
        """Rewrite ``table`` in the new version."""
        path, self.rows[table] = self._write(table, df, layout)
        self.tables[table] = [path]
        return path

    def append(self, table: str, df: DataFrame, layout: Layout | None = None) -> str:
        """Add the rows of ``df`` to ``table`` in the new version."""
        path, rows = self._write(table, df, layout)
        self.tables[table] = self.tables.get(table, []) + [path]
        self.rows[table] = self.rows.get(table, 0) + rows
        return path

    def drop(self, table: str) -> None:
        """Leave ``table`` out of the new version; earlier versions keep it."""
        self.tables.pop(table, None)
        self.rows.pop(table, None)

    def staged(self, table: str) -> DataFrame:
        """A table as the new version will show it, before it is committed."""
        return self.wh.spark.read.parquet(*self.tables[table])

    def set_mark(self, table: str, mark: str | None) -> None:
        self.marks[table] = mark

    def commit(self) -> int:
        """Publish the new version by writing its commit record."""
        rows = [
            (name, paths, self.marks.get(name), self.rows.get(name), self.version) for name, paths in sorted(self.tables.items())
        ]
        rows += [(name, [], mark, None, self.version) for name, mark in self.marks.items() if name not in self.tables]
        record = self.wh.spark.createDataFrame(rows, LOG_SCHEMA).drop("version")
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.wh.log_dir}/version={self.version}")
        return self.version
