"""End-to-end ingestion from CSV exports to messages, the archive and a report or dashboard.

Each batch of files is published as messages and consumed under the same label, so every file is
processed exactly once, even after a restart at any stage.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardtally.functions.times import HOUR
from wardtally.jobs.dashboard import refresh_consumer_dashboard
from wardtally.jobs.reports import save_window_report
from wardtally.operators.dashboard import metrics_summary
from wardtally.operators.long_exports import exports_to_messages, may_contain_lines
from wardtally.schemas import MESSAGES_SCHEMA, TARGET_DEPARTMENTS
from wardtally.sources.csv_files import CsvFolder
from wardtally.streaming.consumer import Archiver, Consumer
from wardtally.streaming.job import StreamJob, has_rows


class IngestionJob(StreamJob):
    """Publishes a stream of exports to the ``topic`` table and feeds its messages to a consumer."""

    def __init__(self, consumer: Archiver):
        super().__init__(consumer.spark, consumer.folder)
        self.consumer = consumer
        self.topic = self.table("topic", MESSAGES_SCHEMA)

    def plan(self, exports: DataFrame) -> DataFrame:
        return exports

    def take(self, batch: DataFrame, label: str) -> None:
        """Store a non-empty batch. Batches of whole files need one pass, so they are not cached."""
        if may_contain_lines(batch):
            super().take(batch, label)
        elif has_rows(batch):
            self.store(batch, label)

    def store(self, batch: DataFrame, label: str) -> None:
        self.topic.append(exports_to_messages(batch), label)
        self.consumer.take(self.consumer.plan(self.topic.written(label)), label)

    def result(self) -> DataFrame:
        return self.consumer.result()


def exports_to_report(
    exports: DataFrame,
    folder: str,
    as_of: datetime,
    window_duration: timedelta = HOUR,
    targets: Sequence[str] = TARGET_DEPARTMENTS,
) -> DataFrame:
    """Ingest and archive new files from a stream of exports, then report on the archive."""
    archive = IngestionJob(Archiver(exports.sparkSession, folder)).catch_up(exports)
    return save_window_report(
        archive, f"{folder}/reports", as_of, window_duration, targets
    )


def exports_to_dashboard(
    exports: DataFrame, folder: str, targets: Sequence[str] = TARGET_DEPARTMENTS
) -> DataFrame:
    """Ingest and archive new files from a stream of exports, then update and summarize metrics."""
    metrics = IngestionJob(Consumer(exports.sparkSession, folder)).catch_up(exports)
    return metrics_summary(metrics, targets)


def watch_drop_folder(
    files: CsvFolder,
    folder: str,
    interval: timedelta,
    targets: Sequence[str] = TARGET_DEPARTMENTS,
) -> StreamingQuery:
    """Ingest, archive and aggregate CSV files as they arrive, until the query is stopped.

    Dashboard panels are published to ``<folder>/panels`` after every batch.
    """
    return _DashboardIngestionJob(files, folder, targets).start(files.watch(), interval)


class _DashboardIngestionJob(IngestionJob):
    def __init__(self, files: CsvFolder, folder: str, targets: Sequence[str]):
        super().__init__(Consumer(files.spark, folder))
        self.files, self.targets = files, targets

    def store(self, batch: DataFrame, label: str) -> None:
        super().store(batch, label)
        refresh_consumer_dashboard(self.result(), f"{self.folder}/panels", self.targets)
        self.files.left_out()
