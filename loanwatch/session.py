"""Spark session settings the jobs expect.

Adaptive execution stays on so that shuffle partitions coalesce and skewed
joins split at run time; the session time zone is pinned so that dates and
timestamps without a zone are read the same everywhere.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def scale_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
               min_partitions: int = 8) -> dict[str, str]:
    """Partition settings for a run over ``input_bytes`` of snapshot data.

    Shuffle partitions are sized so that each holds about ``partition_bytes``
    before adaptive execution coalesces the small ones; scans split files at
    the same size, so one task's input and one shuffle partition fit in an
    executor's memory at any scale.
    """
    parts = max(min_partitions, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "loanwatch",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ship_package_code() -> None:
    """Send this package's code with pickled functions, so Python workers need no install.

    ``applyInPandas`` functions refer to package modules; registering the
    package with cloudpickle serialises them by value instead of by name.
    """
    import loanwatch
    from pyspark import cloudpickle

    try:
        cloudpickle.register_pickle_by_value(loanwatch)
    except ValueError:
        pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stage tables, stream checkpoints and saved models live below it, so that
    every executor of a cluster sees them. The setting must be present.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
