"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Maps each DataFrame that `materialize` returned in this process to its scratch directory.
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/jobloom-{app_id}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame,
    prefix: str,
    *partition_by: str,
    read_with: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and return a DataFrame that reads them back.

    Unlike caching, this survives executor loss, truncates lineage, and gives later queries column
    pruning and accurate size statistics. Pass `read_with` to read the result in another session,
    which is useful because a stateful stream's session runs with AQE disabled.
    """
    spark = read_with or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _SCRATCH_FOLDERS[materialized_df] = path
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a DataFrame from `materialize`. It must not be read afterwards."""
    spark = df.sparkSession
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(_SCRATCH_FOLDERS.pop(df))
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )
