"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardtally.functions.times import EPOCH, timestamp_literal, to_micros
from wardtally.session import default_settings
from wardtally.sources.tables import BATCH_LABEL_PREFIX, StoredTable

# Use RocksDB for state that grows with the data and would not fit on the executor heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming query over messages that maintains tables under ``folder``.

    Spark replays interrupted micro-batches. To keep writes idempotent, each batch has a label
    that is stable across restarts, and a table commits each label only once.
    """

    output_mode = "append"
    # Compaction threshold: roughly caps the number of directories a batch reads per table.
    compact_after = 32
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, messages: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame."""

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one non-empty micro-batch of the query's output. Called by ``take``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result stored so far. Safe to read while the job is running."""

    def start(
        self, messages: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job. Without ``trigger_interval``, it stops once caught up."""
        writer = self.plan(messages).writeStream.outputMode(self.output_mode)
        with default_settings(messages.sparkSession, self.settings):
            return start_query(
                writer.foreachBatch(self._on_batch),
                f"{self.folder}/checkpoint",
                trigger_interval,
            )

    def catch_up(self, messages: DataFrame) -> DataFrame:
        """Process all messages received since the last run and return the result."""
        self.start(messages).awaitTermination()
        return self.result()

    def table(self, name: str, schema: str, **table_options) -> StoredTable:
        """Define a job table. Keyed or day-partitioned tables are compacted as the job runs."""
        if table_options.keys() & {"keys", "day"}:
            table_options.setdefault("compact_after", self.compact_after)
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, **table_options)

    def take(self, batch_df: DataFrame, label: str) -> None:
        """Cache one micro-batch of the query's output and store it unless it is empty."""
        batch_df.persist()
        try:
            # count() also advances the query's state when the tables already contain this batch.
            if batch_df.count():
                self.store(batch_df, label)
        finally:
            batch_df.unpersist()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep labels unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.take(batch_df, f"{BATCH_LABEL_PREFIX}{query_id}-{batch_id}")


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: timedelta | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if the interval is None."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    if trigger_interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{to_micros(trigger_interval)} microseconds"
    ).start()


def has_rows(df: DataFrame) -> bool:
    """Return whether ``df`` has rows. Stops at the first, whereas ``isEmpty`` opens every partition."""
    return df.select().first() is not None


def get_time_range(df: DataFrame, column: str) -> tuple[datetime, datetime]:
    """Return the min and max timestamps in ``column``, used to limit scans of historical data."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(column)), unix_micros(F.max(column))
    ).first()
    return EPOCH + timedelta(microseconds=min_micros or 0), EPOCH + timedelta(
        microseconds=max_micros or 0
    )


def is_between(column: str, start: datetime, end: datetime) -> Column:
    """Build an inclusive time range filter that supports predicate pushdown."""
    return col(column).between(timestamp_literal(start), timestamp_literal(end))
