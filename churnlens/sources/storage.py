"""Where jobs write, and how they publish a table without losing the old one.

Jobs never overwrite their input and never write to a machine-local temporary
folder: every output goes to a fresh folder under a shared root. The root is
the cluster's ``spark.checkpoint.dir``, unless the caller passes a path. Only
local sessions fall back to their warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and job output.

    Without ``spark.checkpoint.dir`` only a local session may use its warehouse
    folder; on a cluster that folder can lie on one machine.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


_run_folders: ContextVar[list[str] | None] = ContextVar("run_folders", default=None)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared root."""
    path = f"{shared_root(spark)}/churnlens/{name}-{uuid.uuid4().hex[:12]}"
    if (folders := _run_folders.get()) is not None:
        folders.append(path)
    return path


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Remove the folders that jobs name by ``work_path`` within it, once it is left.

    For runs whose results are written to a place of the caller's own or
    collected inside: tables that jobs returned can't be read afterwards.
    Folders that the caller named stay, as do those of a run that failed.
    """
    folders: list[str] = []
    outer = _run_folders.set(folders)
    try:
        yield
    finally:
        _run_folders.reset(outer)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)


def write_snapshot(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to a new location and return the table read back.

    ``mode("errorifexists")`` refuses to replace anything already there, so a
    snapshot is never written over the table it was computed from, and
    nothing at ``path`` is ever deleted. Jobs pick a new folder per run, so
    running a stopped job again writes beside the unfinished attempt.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    reader = df.sparkSession.read.schema(df.schema)
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.parquet(path)


class VersionedTable:
    """A Parquet table kept as numbered versions under ``root``.

    Version ``n`` is written as a fresh attempt folder
    ``<root>/v=<n>/attempt=<id>`` and becomes visible only when the attempt's
    commit marker exists, so readers always see a complete version and the
    previous version stays readable. Nothing is overwritten or deleted:
    writing version ``n`` again (for example when a streaming micro-batch is
    replayed after a restart) adds another attempt with the same content,
    and readers take the first committed attempt of a version.
    """

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def _committed(self) -> dict[int, str]:
        """Version number -> path of its first committed attempt, by the time of the commit."""
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return {}
        found = {}
        for version_dir in fs.listStatus(root):
            name = version_dir.getPath().getName()
            if not (name.startswith("v=") and version_dir.isDirectory()):
                continue
            attempts = []
            for attempt in fs.listStatus(version_dir.getPath()):
                marker = jvm.org.apache.hadoop.fs.Path(attempt.getPath(), self.MARKER)
                if attempt.getPath().getName().startswith("attempt=") and fs.exists(marker):
                    attempts.append((fs.getFileStatus(marker).getModificationTime(), attempt.getPath().toString()))
            if attempts:
                found[int(name[2:])] = min(attempts)[1]
        return found

    def versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        return sorted(self._committed())

    def path(self, version: int) -> str:
        """Location of the committed attempt of ``version``."""
        return self._committed()[version]

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def read(self, version: int | None = None, schema=None) -> DataFrame | None:
        committed = self._committed()
        if not committed:
            return None
        path = committed[max(committed) if version is None else version]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def commit(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as a new attempt of ``version``, mark it committed, return its path."""
        path = f"{self.root}/v={version}/attempt={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(path)
        self._mark(path)
        return path

    def _mark(self, path: str) -> None:
        fs, jvm = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(path, self.MARKER), True).close()

    def upsert_batch(self, batch: DataFrame, keys: list[str], version: int) -> None:
        """Upsert a streaming micro-batch as ``version``, computing the batch once.

        The batch is first written to a new staging folder and read back, so
        its stateful work is not repeated by the two reads of the upsert; the
        staging folder, made by this call, is removed after the commit.
        """
        staging = f"{self.root}/_staging/v={version}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(staging)
        self.upsert(self.spark.read.schema(batch.schema).parquet(staging), keys, version)
        fs, jvm = self._fs()
        fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)

    def upsert(self, changes: DataFrame, keys: list[str], version: int) -> None:
        """Commit ``version`` as the previous version with ``changes`` replacing rows by key.

        Rows of the previous version whose key appears in ``changes`` are
        dropped (an anti join on the key) and ``changes`` are added.
        """
        base = self.latest_before(version)
        if base is None:
            merged = changes
        else:
            old = self.read(base, schema=changes.schema)
            merged = old.join(changes.select(*keys), keys, "left_anti").unionByName(changes)
        self.commit(merged, version)


#: How many files a task may write at once before it sorts its rows to write one file after the other.
OPEN_FILES = 16


@contextmanager
def unsorted_parts(spark: SparkSession) -> Iterator[None]:
    """Within it, tasks that write few parts keep a file open for each, and don't sort all their rows by part first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def commit_parts(df: DataFrame, root: str, part: str, values: list[str]) -> tuple[list[str], dict[str, int]]:
    """Write ``df`` once, as the next version of one ``VersionedTable`` per value of its column ``part``.

    The tables are ``<root>/<part>=<value>``. ``values`` are all that ``df`` may
    hold, as text; those without rows get an empty version. Returns the paths
    written and each value's version.
    """
    spark, attempt = df.sparkSession, uuid.uuid4().hex[:12]
    tables = {value: VersionedTable(spark, f"{root}/{part}={value}") for value in values}
    versions = {value: max(table.versions(), default=0) + 1 for value, table in tables.items()}
    version = F.element_at(F.create_map(*[F.lit(x) for pair in versions.items() for x in pair]), F.col(part).cast("string"))
    # Rebalanced by value, so that each table is a few files and not one of every task.
    rows = df.hint("rebalance", part).withColumns({"v": version, "attempt": F.lit(attempt)})
    with unsorted_parts(spark):
        rows.write.mode("append").partitionBy(part, "v", "attempt").parquet(root)
    paths = []
    for value, table in tables.items():
        path = f"{table.root}/v={versions[value]}/attempt={attempt}"
        fs, jvm = table._fs()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(path)):
            table._mark(path)
        else:
            path = table.commit(spark.createDataFrame([], df.drop(part).schema), versions[value])
        paths.append(path)
    return paths, versions


def write_bucketed(
    df: DataFrame, table: str, path: str, key: str, buckets: int
) -> DataFrame:
    """Save ``df`` as an external catalog table at ``path``, bucketed and sorted by ``key``.

    Two tables bucketed on the same key into the same number of buckets join
    without a shuffle: each bucket of one meets the same bucket of the other.
    Returns the table as read from the catalog.
    """
    (
        df.write.mode("errorifexists")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
