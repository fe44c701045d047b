"""Table I/O and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobloom.schemas import Table

# Reader and writer options that make values round-trip losslessly.
FORMAT_OPTIONS: dict[str, dict[str, str]] = {
    "parquet": {},
    "text": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
        "mode": "FAILFAST",
    },
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "quoteAll": "true",
        "nullValue": "\uffff",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
}


def read_files(
    spark: SparkSession,
    table: Table,
    *paths: str,
    base: str | None = None,
    located: bool = False,
) -> DataFrame:
    """Read files or directories using the table's declared schema and format.

    Partition discovery starts at `base`. If `located`, add a `file` column with the source path.
    """
    reader = spark.read.schema(table.ddl).options(**FORMAT_OPTIONS[table.format])
    if base and table.partition_by and paths != (base,):
        reader = reader.option("basePath", base)
        paths = tuple(re.sub(r"[][{}*?]", r"\\\g<0>", path) for path in paths)
    df = reader.format(table.format).load(list(paths))
    df = df.select(
        *table.columns, *[col("_metadata.file_path").alias("file")] * located
    )
    # Partition paths don't distinguish '' from null, and partition columns are never null.
    return df.fillna("", list(table.partition_by)) if table.partition_by else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, such as company lists or logs, as one row per `line`."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_files(
    df: DataFrame, table: Table, directory: str, append: bool = False
) -> None:
    """Write rows using the table's format and partitioning. Never overwrites existing files."""
    writer = table.conform(df).write.options(**FORMAT_OPTIONS[table.format])
    if table.partition_by:
        writer = writer.partitionBy(*table.partition_by)
    writer.format(table.format).mode("append" if append else "errorifexists").save(
        directory
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return an absolute path that is independent of the working directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        hadoop_path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path)
    ).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Recursively list the data files Spark would read from a path, mapped to their sizes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if (status := fs.getFileStatus(hadoop_path)).isFile():
        return {path: status.getLen()}
    file_sizes = {}
    for name in list_names(spark, path):
        if not name.startswith(("_", ".")):
            file_sizes |= list_data_files(spark, f"{path}/{name}")
    return file_sizes


def path_with_ancestors(path: str) -> list[str]:
    """Return a path and its ancestor directories, without the URI scheme and authority."""
    segments = re.sub(r"^[\w+.-]+:(//[^/]*)?", "", path).split("/")
    return ["/".join(segments[:depth]) for depth in range(len(segments), 1, -1)]


def split_parts_by_scanned_files(
    spark: SparkSession, parts: Iterable[str], uris: Collection[str]
) -> tuple[list[str], list[str], dict[str, int]]:
    """Return the parts containing `uris`, the matched files, and those parts' other files with sizes."""
    scanned_paths = {
        ancestor for uri in uris for ancestor in path_with_ancestors(unquote(uri))
    }
    matched_parts = [
        part for part in parts if path_with_ancestors(part)[0] in scanned_paths
    ]
    part_files = {
        file: size
        for part in matched_parts
        for file, size in list_data_files(spark, part).items()
    }
    unmatched_files = {
        file: size
        for file, size in part_files.items()
        if path_with_ancestors(file)[0] not in scanned_paths
    }
    if len(part_files) - len(unmatched_files) != len(uris):
        raise FileNotFoundError(
            f"the table's parts don't hold all of {sorted(uris)[:3]}"
        )
    return matched_parts, sorted(part_files.keys() - unmatched_files), unmatched_files


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Raise FileExistsError if the path already exists."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
