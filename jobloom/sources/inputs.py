"""Readers for an input directory with one Parquet file or dataset per table: `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobloom.schemas import Table
from jobloom.sources.files import read_files


def input_path(data_dir: str, table: Table) -> str:
    """Return the path of a table in an input directory."""
    return f"{data_dir}/{table.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from an input directory."""
    return read_files(spark, table, input_path(data_dir, table))


def read_for_parsing(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table that is expensive to parse, spreading the work across cores.

    Only repartitions when the input has fewer than half as many splits as there are cores.
    """
    df = read_input(spark, data_dir, table)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 < num_cores else df
    )
