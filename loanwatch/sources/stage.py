"""Stage tables: the intermediate results a monthly run stores and reloads.

A ``Workspace`` is one folder in storage every executor can reach (by default
below ``spark.checkpoint.dir``). Each stage is a Parquet table under it.
Writing a stage and reading it back cuts the lineage, so later steps and
restarts start from stored data instead of recomputing the large scans.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from loanwatch.session import checkpoint_root


class Workspace:
    """A folder of named stage tables, stream checkpoints and models."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Workspace":
        """A new, empty workspace below the session's checkpoint folder."""
        return cls(spark, f"{checkpoint_root(spark)}/loanwatch/{label}-{uuid.uuid4().hex[:12]}")

    @classmethod
    def shared(cls, spark: SparkSession, label: str) -> "Workspace":
        """The workspace of ``label`` for this application, reused across calls."""
        app = spark.sparkContext.applicationId
        return cls(spark, f"{checkpoint_root(spark)}/loanwatch/{app}/{label}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def exists(self, name: str) -> bool:
        """True when stage ``name`` was written completely (it has a success marker)."""
        fs, jpath = self._fs(self.path(name) + "/_SUCCESS")
        return bool(fs.exists(jpath))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` as stage ``name``, replacing the previous version whole."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read(name)

    def write_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> DataFrame:
        """Replace only the partitions of stage ``name`` that ``df`` holds rows for.

        Uses dynamic partition overwrite, so the other stored partitions stay
        untouched. The input must not read the partitions it replaces; callers
        checkpoint such input first.
        """
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        self._mark_done(name)
        return self.read(name)

    def _mark_done(self, name: str) -> None:
        """Write the success marker a dynamic overwrite leaves in its staging folder only."""
        fs, jpath = self._fs(self.path(name) + "/_SUCCESS")
        if not fs.exists(jpath):
            fs.create(jpath, True).close()

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def cached(self, name: str, build, partition_by: list[str] | None = None) -> DataFrame:
        """Read stage ``name`` when a finished copy exists, else build and store it."""
        if self.exists(name):
            return self.read(name)
        return self.write(build(), name, partition_by)
