"""Session helpers: building a session for command-line runs and locating shared working storage."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "civicflow", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    On a cluster, leave ``master`` and ``shuffle_partitions`` unset so the submitter decides; adaptive query
    execution then coalesces small shuffles and splits skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else one in the warehouse, which is shared too; every
    persistent table and stream state lives under it."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def pinned(df: DataFrame) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, so that later steps neither recompute it nor
    depend on the executors that made it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for a named table or stream state."""
    return "/".join([checkpoint_root(spark), "civicflow", *parts])


def dataset_tag(*values: str) -> str:
    """Short stable tag for a set of inputs, so state kept for different inputs never mixes."""
    return hashlib.sha1("|".join(values).encode()).hexdigest()[:12]


def setting(spark: SparkSession, key: str, default: str) -> str:
    """Read a job setting from the session configuration."""
    return spark.conf.get(key, default)
