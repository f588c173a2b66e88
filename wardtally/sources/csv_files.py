"""Batch and streaming readers for a directory of CSV exports."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, current_timestamp, xxhash64
from pyspark.sql.streaming import DataStreamReader

from wardtally.sources import storage

CSV_GLOB = "*.[cC][sS][vV]"
LONG_FILE_BYTES = 64 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvFolder:
    """Reads UTF-8 files of any size at ``path`` whose names match the glob ``pattern``.

    Output columns are ``file_id``, ``file_name``, ``loaded_at``, ``file_text`` and ``block``. A
    file of at most ``longest`` bytes produces one row with a null ``block``. Larger files are split
    across tasks, with one row per line. ``clock`` sets ``loaded_at`` and defaults to the current
    timestamp. Raises ``FileNotFoundError`` if the directory does not exist.
    """

    spark: SparkSession
    path: str
    clock: Column | None = None
    longest: int = LONG_FILE_BYTES
    pattern: str = CSV_GLOB
    _reported: set[str] = field(default_factory=set, init=False, repr=False)

    def __post_init__(self) -> None:
        if not storage.exists(self.spark, self.path):
            raise FileNotFoundError(f"there is no CSV input at {self.path}")

    def read(self) -> DataFrame:
        """Read the files currently in the directory as a batch."""
        return self._exports(lambda: self.spark.read)

    def watch(self) -> DataFrame:
        """Return a stream that reads each file once, as it arrives."""
        options = {
            "maxBytesPerTrigger": str(2 * 2**30),
            **storage.UNLIMITED_FILE_AGE_OPTIONS,
        }
        return self._exports(lambda: self.spark.readStream.options(**options))

    def left_out(self) -> list[str]:
        """Return the names of skipped files, logging each as a warning once.

        These are files that do not match the pattern or that Spark treats as hidden or in progress.
        """
        matches = re.compile(
            storage.glob_as_regex(self.spark, self.pattern), re.DOTALL
        ).fullmatch
        skipped = [
            name
            for name in storage.list_names(self.spark, self.path)
            if not matches(name)
            or name.startswith(("_", "."))
            or name.endswith("._COPYING_")
        ]
        if unreported := sorted(set(skipped) - self._reported):
            _LOG.warning("not loaded from %s: %s", self.path, ", ".join(unreported))
            self._reported.update(unreported)
        return skipped

    def _exports(
        self, reader: Callable[[], DataFrameReader | DataStreamReader]
    ) -> DataFrame:
        self.left_out()
        files = reader().load(
            self.path, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter=self.pattern
        )
        lines = reader().text(self.path, lineSep="\n", pathGlobFilter=self.pattern)
        metadata_columns = [
            xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
                "file_id"
            ),
            col("_metadata.file_name"),
            (current_timestamp() if self.clock is None else self.clock).alias(
                "loaded_at"
            ),
        ]
        small_files = files.filter(col("length") <= self.longest).select(
            *metadata_columns, col("content").cast("string").alias("file_text")
        )
        large_file_lines = lines.filter(
            col("_metadata.file_size") > self.longest
        ).select(
            *metadata_columns,
            col("value").alias("file_text"),
            col("_metadata.file_block_start").alias("block"),
        )
        return small_files.unionByName(large_file_lines, allowMissingColumns=True)
