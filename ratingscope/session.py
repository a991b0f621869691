"""Spark session settings and the shared work folder.

Jobs store intermediate and final tables under the folder the cluster names in
`spark.checkpoint.dir`, which is shared by all executors. A session without
that setting gets one below its warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from real shuffle sizes, and splits skewed join partitions.
# Shuffles start from `spark.sql.shuffle.partitions` (set it high on a cluster,
# e.g. a few thousand) and adaptive execution merges them toward the advisory
# size; scans split files into pieces of at most `maxPartitionBytes`. Both sizes
# keep a task's input well inside executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let Spark remove the checkpoint files of lineage cuts once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ratingscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set below the warehouse if unset."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/ratingscope/{name}-{uuid.uuid4().hex[:16]}"


# With this setting, Spark removes a query's shuffle files once the query is done. It holds for frames made while it is set.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` as a reliable checkpoint so later actions see one fixed copy.

    The shuffle files that led to it are removed at once. Otherwise they stay until
    the driver collects garbage, and a job of many steps holds those of all steps.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        own = df.select("*")
    finally:
        if before is None:
            spark.conf.unset(_REMOVE_SHUFFLES)
        else:
            spark.conf.set(_REMOVE_SHUFFLES, before)
    return own.checkpoint(eager=True)
