"""Session settings and the shared working folder.

Jobs that cut lineage or publish tables write below the folder named by
``spark.checkpoint.dir`` (a shared filesystem on a cluster). Only a local
session may leave it unset; it then gets a fresh local folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "platewise") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "16g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on (UTC clock); safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a local session without one gets a new local folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-ckpt-"))
        current = sc.getCheckpointDir()
    return current


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder (a job's output or state area)."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, *parts])


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared checkpoint folder for one run."""
    return shared_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage", path: str | None = None) -> DataFrame:
    """Writes ``df`` once as Parquet in a new shared folder and returns the re-read table.

    ``path`` names the folder to create instead; it must not exist yet.

    Multi-pass jobs (fitting, exact quantiles) scan the written copy instead of
    recomputing the pipeline for every pass; the copy lives on the shared
    filesystem, so losing an executor loses nothing.
    """
    path = path or fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_fs_path(path), exist_ok=True)
