"""Streaming jobs that maintain counts and sums using the running-metrics rules."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardtally.functions.times import hour_start, timestamp_literal
from wardtally.operators.dashboard import add_running_means
from wardtally.operators.messages import decode_arrivals
from wardtally.operators.running import merge_increment, metric_totals, running_metrics
from wardtally.schemas import MESSAGES_SCHEMA, empty_dataframe
from wardtally.session import materialize
from wardtally.sources.metrics import metrics_table
from wardtally.sources.tables import publish, read_published
from wardtally.streaming.job import StreamJob, is_between, get_time_range

_HOURLY_KPIS_SCHEMA = """
    hour_start timestamp, department string, patients bigint, admitted bigint, discharged bigint,
    total_age double, total_wait double
"""


class RunningAggregate(StreamJob):
    """Maintains any small message aggregate in the state store and publishes it after each batch."""

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        aggregate: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder)
        self.aggregate = aggregate
        self.path = f"{folder}/aggregate"

    def plan(self, messages: DataFrame) -> DataFrame:
        return self.aggregate(messages)

    def store(self, batch_df: DataFrame, label: str) -> None:
        publish(batch_df, self.path)

    def result(self) -> DataFrame:
        try:
            return read_published(self.spark, self.path)
        except FileNotFoundError:
            return self.plan(empty_dataframe(self.spark, MESSAGES_SCHEMA))


class MetricsPublisher(StreamJob):
    """Publishes the dashboard counters without an archive, using one state row per department."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.metrics = metrics_table(spark, f"{folder}/metrics")

    def plan(self, messages: DataFrame) -> DataFrame:
        return running_metrics(decode_arrivals(messages))

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.metrics.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.metrics.read()


class _BackfilledAggregate(StreamJob):
    """Backfills once from archive rows before ``cutover``, then streams messages from that time on."""

    def __init__(
        self, spark: SparkSession, folder: str, archive: DataFrame, cutover: datetime
    ):
        super().__init__(spark, folder)
        self.history = archive.filter(col("stored_at") < timestamp_literal(cutover))
        self.cutover = cutover

    def take_in_history(self) -> None:
        """Backfill from the archive, unless a previous run already did."""
        self.store(self.history, "history")

    def start(
        self, messages: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        self.take_in_history()
        return super().start(messages, trigger_interval)

    def plan(self, messages: DataFrame) -> DataFrame:
        messages_since_cutover = messages.filter(
            col("received_at") >= timestamp_literal(self.cutover)
        )
        return decode_arrivals(messages_since_cutover).drop("payload")


class RunningTotals(_BackfilledAggregate):
    """Maintains the all-time summary KPIs. The result has exactly one row."""

    def __init__(
        self, spark: SparkSession, folder: str, archive: DataFrame, cutover: datetime
    ):
        super().__init__(spark, folder, archive, cutover)
        self.metrics = metrics_table(spark, f"{folder}/metrics")

    def store(self, batch_df: DataFrame, label: str) -> None:
        updated_metrics = merge_increment(
            running_metrics(batch_df), self.metrics.read(), self.metrics.keys
        )
        self.metrics.upsert(updated_metrics, label)

    def result(self) -> DataFrame:
        totals = metric_totals(self.metrics.read())
        return add_running_means(totals).select(*totals.columns, "avg_age", "avg_wait")


class HourlyKpis(_BackfilledAggregate):
    """Maintains counts and sums per hour and department, upserting only the affected keys."""

    def __init__(
        self, spark: SparkSession, folder: str, archive: DataFrame, cutover: datetime
    ):
        super().__init__(spark, folder, archive, cutover)
        self.kpis = self.table(
            "kpis", _HOURLY_KPIS_SCHEMA, keys=("hour_start", "department")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        if label in self.kpis.labels():
            return
        increment = materialize(
            running_metrics(batch_df, [hour_start("stored_at").alias("hour_start")])
        )
        existing = self.kpis.read(
            where=is_between("hour_start", *get_time_range(increment, "hour_start"))
        )
        self.kpis.upsert(
            merge_increment(
                increment.select(*existing.columns), existing, self.kpis.keys
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.kpis.read()
