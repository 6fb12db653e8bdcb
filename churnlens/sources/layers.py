"""A keyed Parquet table that writes only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlens.sources.storage import VersionedTable


class LayeredTable:
    """Rows by key under ``root``, kept as a full table and later layers of changed rows.

    A commit writes only the rows it changes or adds, as the layer of its
    version. Readers take each key's row from its newest layer. Once more
    than ``compact_after`` layers lie above the full table, their outcome is
    written as a new full table; nothing is overwritten or deleted. Committing
    a version again with the same rows, as a restarted stream does, changes
    nothing. Every layer holds a key once.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], schema: StructType, compact_after: int = 16):
        self.spark = spark
        self.keys = keys
        self.schema = schema
        self.compact_after = compact_after
        self.changes = VersionedTable(spark, f"{root.rstrip('/')}/changes")
        self.full = VersionedTable(spark, f"{root.rstrip('/')}/full")

    def versions(self) -> list[int]:
        """Numbers of all commits, oldest first."""
        return self.changes.versions()

    def layers(self, version: int | None = None) -> tuple[int | None, list[int]]:
        """The full table that readers of ``version`` (default: the latest) start from, and the layers above it."""
        full = max((v for v in self.full.versions() if version is None or v <= version), default=None)
        above = [v for v in self.versions() if (full is None or v > full) and (version is None or v <= version)]
        return full, above

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version``, by default the latest; without commits it is empty."""
        full, above = self.layers(version)
        parts = [] if full is None else [self.full.read(full, self.schema)]
        parts += [self.changes.read(v, self.schema) for v in above]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        if len(parts) == 1:
            return parts[0]
        rows = parts[0].withColumn("layer", F.lit(0))
        for layer, part in enumerate(parts[1:], 1):
            rows = rows.unionByName(part.withColumn("layer", F.lit(layer)))
        others = [c for c in self.schema.names if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "layer").alias("newest"))
        return newest.select(*self.keys, "newest.*").select(*self.schema.names)

    def commit(self, changed: DataFrame, version: int | None = None) -> int:
        """Write ``changed`` rows as the layer of ``version``, by default the next one; compact if it is time."""
        if version is None:
            version = max(self.versions(), default=0) + 1
        self.changes.commit(changed.select(*self.schema.names), version)
        if len(self.layers(version)[1]) > self.compact_after:
            self.full.commit(self.read(version), version)
        return version
