"""Alerts based on stateful hourly aggregations.

An alert is emitted as soon as its hourly window qualifies and is updated as more data arrives. By
default there is no watermark, so late messages are always accepted. If ``lateness`` is set, windows
behind the watermark are evicted from state and their late messages are dropped.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, try_divide, window

from wardtally.functions import arrival
from wardtally.functions.text import unknown_if_empty
from wardtally.functions.times import (
    WEEK,
    hour_of_day,
    timestamp_literal,
    to_micros,
    weekday,
)
from wardtally.operators.kpis import filter_trailing_window
from wardtally.operators.messages import decode_arrivals
from wardtally.operators.trends import is_surge
from wardtally.session import materialize
from wardtally.streaming.job import ROCKSDB_STATE_CONFIG, StreamJob


class SurgeAlerts(StreamJob):
    """Flags hours with far more arrivals than the archive's baseline for that hour of the week.

    The baseline is the mean over the ``baseline_weeks`` weeks ending at ``baseline_end``.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: DataFrame,
        baseline_end: datetime,
        baseline_weeks: int = 4,
        lateness: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self.lateness = lateness
        self.norm = materialize(
            filter_trailing_window(archive, baseline_end, baseline_weeks * WEEK)
            .filter(col("stored_at") < timestamp_literal(baseline_end))
            .groupBy(_hour_of_week("stored_at").alias("hour_of_week"))
            .agg((count("*") / baseline_weeks).alias("baseline"))
        )
        self.alerts = self.table(
            "alerts",
            "hour_start timestamp, arrivals bigint, baseline double, ratio double",
            keys=("hour_start",),
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return (
            _with_watermark(decode_arrivals(messages, {}), self.lateness)
            .groupBy(window("received_at", "1 hour"))
            .agg(count("*").alias("arrivals"))
            .select(col("window.start").alias("hour_start"), "arrivals")
        )

    def store(self, batch: DataFrame, label: str) -> None:
        counts = batch.withColumn("hour_of_week", _hour_of_week("hour_start"))
        # Broadcast the baseline, which has at most 168 rows.
        joined = counts.join(broadcast(self.norm), "hour_of_week", "left").fillna(
            0, "baseline"
        )
        surges = joined.filter(is_surge(col("arrivals"), col("baseline")))
        self.alerts.upsert(
            surges.withColumn("ratio", try_divide("arrivals", "baseline")), label
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class WaitAlerts(StreamJob):
    """Flags each site and hour whose mean valid wait time exceeds ``limit`` minutes.

    An alert is retracted if later arrivals bring the hourly mean back within the limit.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limit: float = 60,
        lateness: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self.limit, self.lateness = limit, lateness
        self.alerts = self.table(
            "alerts",
            "site string, hour_start timestamp, waits bigint, avg_wait double, max_wait double",
            keys=("site", "hour_start"),
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        arrivals = decode_arrivals(
            messages, {"Site": "site", "Patient Waittime": "patient_waittime"}
        )
        return (
            _with_watermark(arrivals, self.lateness)
            .withColumn("wait", arrival.valid_wait())
            .filter(col("wait").isNotNull())
            .groupBy(
                unknown_if_empty(col("site")).alias("site"),
                window("received_at", "1 hour"),
            )
            .agg(
                count("*").alias("waits"),
                avg("wait").alias("avg_wait"),
                F.max("wait").alias("max_wait"),
            )
            .withColumn("hour_start", col("window.start"))
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.alerts.upsert(batch, label, keep=col("avg_wait") > self.limit)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _hour_of_week(timestamp_col: str) -> Column:
    return weekday(timestamp_col) * 24 + hour_of_day(timestamp_col)


def _with_watermark(arrivals: DataFrame, lateness: timedelta | None) -> DataFrame:
    if lateness is None:
        return arrivals
    return arrivals.withWatermark("received_at", f"{to_micros(lateness)} microseconds")
