"""Readers for the five input tables in a dataset directory, each a Parquet file or directory."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardtally import schemas
from wardtally.sources import storage
from wardtally.sources.archive import scan_archive


@dataclass(frozen=True)
class Dataset:
    """Reads each table with its declared schema to avoid the cost of schema inference.

    Streaming reads are limited to ``batch_bytes`` of files per micro-batch. Jobs cache each
    decoded batch, so increase this only if the cluster has enough memory.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 2 * 2**30

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def archive(self) -> DataFrame:
        """Read the archive, with one row per arrival."""
        return scan_archive(self.spark, self.path("arrival_archive"))

    def messages(self) -> DataFrame:
        """Read the retained topic, with one row per message."""
        return self._read("arrival_messages", schemas.MESSAGES_SCHEMA)

    def exports(self) -> DataFrame:
        """Read the CSV exports, with one row per delivered file."""
        return self._read("arrival_files", schemas.EXPORTS_SCHEMA)

    def readings(self) -> DataFrame:
        """Read the counter readings, with one row per snapshot of a store's counters."""
        return self._read("counter_readings", schemas.READINGS_SCHEMA)

    def targets(self) -> DataFrame:
        """Read the target departments, with one row per department included in reports."""
        return self._read("target_departments", schemas.TARGETS_SCHEMA)

    def message_stream(self) -> DataFrame:
        """Read the retained topic as a stream, starting from the earliest message."""
        return self._stream("arrival_messages", schemas.MESSAGES_SCHEMA)

    def export_stream(self) -> DataFrame:
        """Read the CSV exports as a stream."""
        return self._stream("arrival_files", schemas.EXPORTS_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _stream(self, table: str, schema: str) -> DataFrame:
        if not storage.exists(self.spark, self.path(table)):
            raise FileNotFoundError(f"there is no table at {self.path(table)}")
        # The file stream source rejects a single file's path but accepts a glob matching only it.
        pattern = re.sub(r"parquet$", "{parquet}", self.path(table))
        reader = self.spark.readStream.schema(schema).options(
            **storage.UNLIMITED_FILE_AGE_OPTIONS
        )
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(pattern)
