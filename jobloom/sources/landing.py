"""Landing zones: directories that crawlers write to and batch and streaming jobs ingest from."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from jobloom.schemas import Table
from jobloom.sources.files import FORMAT_OPTIONS, read_files, write_files


@dataclass(frozen=True)
class Landing:
    """An unpartitioned, append-only directory of files for one table, in that table's format."""

    spark: SparkSession
    table: Table
    folder: str

    def deliver(self, df: DataFrame) -> None:
        """Append rows as new files."""
        write_files(df, replace(self.table, partition_by=()), self.folder, append=True)

    def read(self) -> DataFrame:
        """Read all landed files as a batch DataFrame."""
        return read_files(self.spark, self.table, self.folder)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the files, reading each once and optionally limiting the files per micro-batch."""
        reader = self.spark.readStream.schema(self.table.ddl).format(self.table.format)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.options(**FORMAT_OPTIONS[self.table.format]).load(self.folder)
