"""Session-level helpers: table loading and stage locations.

Stage tables and checkpoints live under the shared folder the cluster names in
``spark.checkpoint.dir``.  The library never invents a machine-local folder:
when the setting is absent it uses a folder under the session's warehouse
directory (``spark.sql.warehouse.dir``, shared storage on a cluster) and
records that choice in the session so every later step agrees.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "neither spark.checkpoint.dir nor spark.sql.warehouse.dir is set; point "
                "spark.checkpoint.dir at shared storage so stage tables survive executor loss"
            )
        root = f"{warehouse.rstrip('/')}/reportforge-checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_stage_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stage table.  Stages are never overwritten."""
    return f"{checkpoint_root(spark)}/stages/{name}/{uuid.uuid4().hex}"


def new_output_path(spark: SparkSession, area: str, name: str) -> str:
    """A fresh folder under ``<checkpoint dir>/<area>/<name>/``."""
    return f"{checkpoint_root(spark)}/{area}/{name}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over all cores when it has fewer partitions
    than the cluster can run at once (a small file read as one split).

    Use before CPU-heavy narrow work such as the regex chain; on large inputs,
    which already have more splits than cores, it changes nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
