"""Session helpers: a local session for development and the shared work folder.

Jobs never depend on session settings for correctness. Settings here only
size a local session; a cluster supplies its own session.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "supplyscope") -> SparkSession:
    """A local session sized for development runs, with AQE enabled."""
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("SUPPLYSCOPE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``), and without one a folder in the
    warehouse, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root for one run of a stateful job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it to the shared folder and read it back.

    The result is a plain Parquet scan: its lineage starts at the written
    files, so later stages that reuse it survive the loss of executors
    without recomputing the whole chain, and the optimizer sees its real
    size when choosing join strategies. Each call writes a new folder. The
    shuffle files behind it are freed at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path = work_folder(spark, f"materialized/{purpose}")
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY, "false")
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return spark.read.parquet(path)
