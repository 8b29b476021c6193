"""Session settings and shared storage locations.

Spark decides how to execute every job; this module only fixes the settings
the results depend on (UTC calendar, ANSI arithmetic) and finds the shared
folders used for written tables and lineage checkpoints.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.marketlens.outputDir"

# Settings every job relies on: day boundaries in UTC, ANSI casts and arithmetic
# (strict staging fails on bad input, overflow is an error rather than a wrong
# number), adaptive execution for runtime join selection, skew splitting and
# partition coalescing.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def cluster_conf(input_bytes: int, executor_cores: int, executor_memory_gb: int = 16,
                 target_partition_mb: int = 256) -> dict[str, str]:
    """Settings sized for a cluster run over ``input_bytes`` of raw Parquet.

    Shuffle partitions start at roughly one per ``target_partition_mb`` of input
    (adaptive execution coalesces the small ones and splits skewed ones), at
    least two per core; scans split files at the same size, so each task's
    input fits comfortably in its share of executor memory.
    """
    target = target_partition_mb * 1024 * 1024
    partitions = max(2 * executor_cores, -(-input_bytes // target))
    per_task_mb = max(64, min(target_partition_mb, executor_memory_gb * 1024 // (4 * max(1, executor_cores))))
    return {
        **REQUIRED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": f"{per_task_mb}m",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{per_task_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * per_task_mb}m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings results depend on to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "marketlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the required settings and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **REQUIRED_CONF, **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables and documents.

    ``spark.marketlens.outputDir`` when set, else a ``marketlens`` folder in
    the session's warehouse directory, which a cluster points at shared storage.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/marketlens"


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, from ``spark.checkpoint.dir``.

    Only when the session names none is one set, inside the output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage.

    Used where a result is read more than once (sampling, counting, then the
    main pass) so the upstream joins run once and every pass sees the same rows.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
