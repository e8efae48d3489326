"""Session helpers: a local session for development, and the shared work
folder that jobs write intermediate and published layers under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "recordflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.
    Only a local session without the setting gets a fresh folder of its own,
    which is then registered as the session's checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            # Given as a session option only: DataFrame checkpoints read the context.
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running recordflow jobs")
    folder = tempfile.mkdtemp(prefix="recordflow-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return spark.conf.get("spark.checkpoint.dir").rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/recordflow/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return the
    reloaded frame, so later stages neither recompute nor carry its plan."""
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    # Cached first, so writing the checkpoint does not compute the rows again.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def spread(df):
    """Spread ``df`` over every core when its scan yields fewer partitions
    than the cluster has, before CPU-heavy per-row work (parsing bodies).

    Large inputs already arrive in many splits and pass through unchanged,
    so no shuffle is added where the scan is parallel.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
