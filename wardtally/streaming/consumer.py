"""Streaming consumers that archive every arrival and update the cumulative metrics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wardtally.functions import arrival
from wardtally.operators.cleaning import find_invalid_measures
from wardtally.operators.messages import (
    decode_messages,
    get_rejected_messages,
    stamp_ingest_time,
)
from wardtally.operators.running import merge_increment, running_metrics
from wardtally.session import run_concurrently
from wardtally.sources.archive import archive_table, quarantine_table, rows_from_topic
from wardtally.sources.metrics import metrics_table
from wardtally.streaming.job import StreamJob, has_rows

_WARNINGS_SCHEMA = """
    message_id bigint, patient_id string, raw_age string, raw_wait string,
    bad_age boolean, bad_wait boolean
"""


class Archiver(StreamJob):
    """Appends each arrival to the archive, unchanged, and quarantines all other messages.

    ``stored_at`` is the message's ``received_at``, or the batch start time if ``wall_clock`` is
    set. Tables are stored under ``folder``; ``archive_path`` overrides the archive location.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive_path: str | None = None,
        wall_clock: bool = False,
    ):
        super().__init__(spark, folder)
        self.archive = archive_table(spark, archive_path or f"{folder}/archive")
        self.quarantine = quarantine_table(spark, f"{folder}/quarantine")
        self.wall_clock = wall_clock

    def plan(self, messages: DataFrame) -> DataFrame:
        ingest_time = None if self.wall_clock else col("received_at")
        return stamp_ingest_time(decode_messages(messages), ingest_time)

    def take(self, batch: DataFrame, label: str) -> None:
        """Cache and store a non-empty batch. The query has no state to advance with a count."""
        # Check before caching, or this would wait for a whole partition to be decoded.
        if not has_rows(batch):
            return
        batch.persist()
        try:
            self.store(batch, label)
        finally:
            batch.unpersist()

    def store(self, batch: DataFrame, label: str) -> None:
        # Run this write first to populate the cache. Concurrent writes could repeat the decoding.
        self.quarantine.upsert(get_rejected_messages(batch), label)
        arrivals = batch.filter("is_arrival")
        run_concurrently(
            self.spark, *(partial(write, arrivals, label) for write in self.writers())
        )

    def writers(self) -> list[Callable[[DataFrame, str], None]]:
        """Return the write methods to call concurrently with each batch's arrivals and label."""
        return [self.store_arrivals]

    def store_arrivals(self, arrivals: DataFrame, label: str) -> None:
        """Append a batch's arrivals to the archive."""
        self.archive.append(rows_from_topic(arrivals), label)

    def result(self) -> DataFrame:
        return self.archive.read()


class Consumer(Archiver):
    """An archiver that also updates cumulative metrics and records arrivals with invalid measures.

    Metrics are updated only after a batch has been archived. Messages are not deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive_path: str | None = None,
        metrics_path: str | None = None,
        wall_clock: bool = False,
    ):
        super().__init__(spark, folder, archive_path, wall_clock)
        self.metrics = metrics_table(spark, metrics_path or f"{folder}/metrics")
        self.warnings = self.table("warnings", _WARNINGS_SCHEMA)

    def store(self, batch: DataFrame, label: str) -> None:
        super().store(batch, label)
        arrivals = batch.filter("is_arrival")
        merged = merge_increment(
            running_metrics(arrivals), self.metrics.read(), self.metrics.keys
        )
        self.metrics.upsert(merged, label)

    def writers(self) -> list[Callable[[DataFrame, str], None]]:
        return [*super().writers(), self.store_warnings]

    def store_warnings(self, arrivals: DataFrame, label: str) -> None:
        """Append arrivals with an invalid age or wait time to the warnings table."""
        self.warnings.append(find_invalid_measures(arrivals), label)

    def result(self) -> DataFrame:
        return self.metrics.read()

    def audited_result(self) -> DataFrame:
        """Return the metrics with each department's archive row count in ``archived``."""
        by_department = self.archive.read().groupBy(
            arrival.department().alias("department")
        )
        archive_counts = by_department.agg(count("*").alias("archived"))
        return self.metrics.read().join(archive_counts, "department", "full").fillna(0)
