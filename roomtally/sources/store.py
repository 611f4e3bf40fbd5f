"""Parquet tables published through a commit log.

A *store* is a folder holding named tables. Data is written by Spark into a
fresh attempt folder first; nothing a reader sees changes until one small
commit record is added to ``_log``. A commit may append files to several
tables and replace others, so a load publishes all of its tables or none.

* Restart safety: each commit carries a run id. A run whose id is already
  committed is not written again, so a stopped load restarts without
  doubling rows; an attempt that died before committing is never read.
* Replacement: a rewrite (clustering, deduplication, ...) commits with
  ``replace``, so the old copy stays current until the new one is complete.
* Existing Parquet data can be registered without copying it.

Files are reached through the Hadoop FileSystem API of the session, so the
same code runs on a local disk, HDFS or an object store. One writer per
store at a time is assumed; a second writer racing for the same version
fails instead of overwriting.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG = "_log"
FILE_ROWS = 5_000_000  # most rows of one written file


@dataclass
class Commit:
    version: int
    run_id: str
    tables: dict[str, dict] = field(default_factory=dict)
    info: dict = field(default_factory=dict)


class Store:
    """Named Parquet tables under ``root``, changed only by commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(self._conf)
        self._io = jvm.org.apache.commons.io.IOUtils
        # Commit records never change once written, so each is parsed once.
        self._seen: dict[str, Commit] = {}
        self._made: set[str] = set()

    # ------------------------------------------------------------ log

    def _log_dir(self) -> str:
        return f"{self.root}/{_LOG}"

    def commits(self) -> list[Commit]:
        """Every commit, oldest first."""
        log = self._Path(self._log_dir())
        if not self._fs.exists(log):
            return []
        for status in self._fs.listStatus(log):
            name = status.getPath().getName()
            if not name.endswith(".json") or name.startswith(".") or name in self._seen:
                continue
            stream = self._fs.open(status.getPath())
            try:
                record = json.loads(self._io.toString(stream, "UTF-8"))
            finally:
                stream.close()
            self._seen[name] = Commit(record["version"], record["run_id"], record["tables"], record.get("info", {}))
        return sorted(self._seen.values(), key=lambda c: c.version)

    def committed(self, run_id: str) -> Commit | None:
        """The commit of ``run_id``, if that run already published."""
        for c in self.commits():
            if c.run_id == run_id:
                return c
        return None

    def paths(self, table: str) -> list[str]:
        """Data folders that make up the current state of ``table``."""
        current: list[str] = []
        for c in self.commits():
            change = c.tables.get(table)
            if change is None:
                continue
            current = list(change["paths"]) if change["mode"] == "replace" else current + list(change["paths"])
        return current

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The current rows of ``table`` (empty with ``schema`` if none)."""
        paths = self.paths(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def commit(
        self,
        run_id: str,
        appends: dict[str, list[str]] | None = None,
        replaces: dict[str, list[str]] | None = None,
        info: dict | None = None,
    ) -> Commit:
        """Publish appends and replacements of several tables at once."""
        tables = {t: {"mode": "append", "paths": p} for t, p in (appends or {}).items()}
        tables.update({t: {"mode": "replace", "paths": p} for t, p in (replaces or {}).items()})
        version = len(self.commits()) + 1
        record = {"version": version, "run_id": run_id, "tables": tables, "info": info or {}, "time": time.time()}
        self._fs.mkdirs(self._Path(self._log_dir()))
        final = self._Path(f"{self._log_dir()}/{version:020d}.json")
        tmp = self._Path(f"{self._log_dir()}/.{version:020d}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(tmp, False)
        try:
            stream.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            stream.close()
        if self._fs.exists(final) or not self._fs.rename(tmp, final):
            raise RuntimeError(f"commit {version} of {self.root} lost a race with another writer")
        commit = Commit(version, run_id, tables, info or {})
        self._seen[final.getName()] = commit
        return commit

    # ---------------------------------------------------------- writes

    def new_attempt(self) -> str:
        """A fresh folder for one attempt's staged files."""
        name = uuid.uuid4().hex
        self._made.add(name)
        return f"{self.root}/data/{name}"

    def stage(self, attempt: str, name: str, df: DataFrame, **options) -> str:
        """Write ``df`` into the attempt folder; readers do not see it yet."""
        path = f"{attempt}/{name}"
        writer = df.write.mode("errorifexists").option("maxRecordsPerFile", FILE_ROWS)
        partition_by = options.pop("partition_by", None)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.parquet(path)
        return path

    def stage_many(self, attempt: str, frames: dict[str, DataFrame]) -> dict[str, str]:
        """Write independent frames as concurrent Spark jobs; returns their paths.

        Each write is its own job; running them side by side keeps executors
        busy while another job waits on its last tasks.
        """
        with ThreadPoolExecutor(max_workers=max(1, len(frames))) as pool:
            futures = {name: pool.submit(self.stage, attempt, name, df) for name, df in frames.items()}
            return {name: f.result() for name, f in futures.items()}

    def compact(
        self,
        table: str,
        schema: T.StructType,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        files: int | None = None,
    ) -> Commit | None:
        """Rewrite ``table``'s current files as fewer files, as one replacement.

        ``fold`` may reduce the rows first (for example summing per-batch
        increments); it must not change what the table means. Tables that
        grow by one folder per micro-batch stay cheap to list and read.
        Returns None when there is nothing to compact.
        """
        paths = self.paths(table)
        if len(paths) <= 1:
            return None
        df = self.spark.read.schema(schema).parquet(*paths)
        if fold is not None:
            df = fold(df)
        if files:
            df = df.repartition(files)
        attempt = self.new_attempt()
        return self.commit(f"compact {table} {uuid.uuid4().hex}", replaces={table: [self.stage(attempt, table, df)]})

    def clean(self, grace: float = 3_600.0) -> DataFrame:
        """Remove this run's copies that no published table refers to; returns ``folder, bytes, removed``.

        Such copies are those of attempts that never committed and those since replaced.
        Only copies written through this object and unchanged for ``grace`` seconds are
        removed: others may belong to an attempt still running, or be read by a
        query planned before the replacement. What other runs left is listed and stays.
        """
        tables = {table for commit in self.commits() for table in commit.tables}
        current = {"/".join(path.rstrip("/").split("/")[-2:]) for table in tables for path in self.paths(table)}
        data, found = self._Path(f"{self.root}/data"), []
        for attempt in self._fs.listStatus(data) if self._fs.exists(data) else []:
            made = attempt.getPath().getName() in self._made
            for copy in self._fs.listStatus(attempt.getPath()):
                folder = f"{attempt.getPath().getName()}/{copy.getPath().getName()}"
                if folder in current:
                    continue
                size = self._fs.getContentSummary(copy.getPath()).getLength()
                old = time.time() - copy.getModificationTime() / 1_000 >= grace
                found.append((folder, size, bool(made and old and self._fs.delete(copy.getPath(), True))))
        return self.spark.createDataFrame(found, "folder string, bytes bigint, removed boolean")

    def register(self, table: str, paths: list[str], run_id: str = "register") -> Commit:
        """Make existing Parquet data the current state of ``table``, without copying."""
        return self.commit(run_id, replaces={table: paths})
