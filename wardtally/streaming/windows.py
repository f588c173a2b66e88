"""Streaming aggregations over time windows.

Each job uses its output table as state and updates it incrementally. No watermark is needed, so
late messages are never dropped and the latest window is available immediately.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from wardtally.functions import arrival
from wardtally.functions.times import (
    HOUR,
    MINUTE,
    to_utc_date,
    hour_start,
    to_micros,
    utc_date,
)
from wardtally.operators import kpis
from wardtally.operators.messages import decode_arrivals, decode_fields
from wardtally.operators.running import merge_increment
from wardtally.schemas import TARGET_DEPARTMENTS
from wardtally.streaming.job import StreamJob, is_between, get_time_range


class SlidingReport(StreamJob):
    """Computes the trailing-window report for the end of each period directly from the messages."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = HOUR,
        period: timedelta = MINUTE,
        targets: Sequence[str] = TARGET_DEPARTMENTS,
    ):
        super().__init__(spark, folder)
        self.length = length
        self.period = period
        self.targets = targets
        count_columns = [
            "total_arrivals",
            "admitted",
            "discharged",
            *kpis.target_columns(targets),
        ]
        schema_fields = [
            "window_end timestamp",
            *(f"`{name}` bigint" for name in count_columns),
            *(
                f"{name} double"
                for name in ("total_age", "total_wait", "avg_wait", "avg_age")
            ),
        ]
        self.reports = self.table(
            "reports", ", ".join(schema_fields), keys=("window_end",)
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        return decode_arrivals(messages).drop("payload")

    def store(self, batch_df: DataFrame, label: str) -> None:
        increment = kpis.sliding_sums(batch_df, self.length, self.period, self.targets)
        min_ts, max_ts = get_time_range(batch_df, "stored_at")
        existing = self.reports.read(
            where=is_between("window_end", min_ts, max_ts + self.length)
        )
        sums = merge_increment(increment, existing, self.reports.keys)
        self.reports.upsert(sums.select("*", *kpis.means_from_sums()), label)

    def result(self) -> DataFrame:
        return kpis.report_from_sums(self.reports.read(), ["window_end"], self.targets)


class HourlyArrivals(StreamJob):
    """Maintains exact hourly counts of arrivals, distinct patients and rejected messages."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = self.table(
            "hours",
            "hour_start timestamp, arrivals bigint, patients bigint, rejected bigint",
            keys=("hour_start",),
        )
        self.seen = self.table(
            "seen", "hour_start timestamp, patient_id string, day date", day="day"
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        decoded = decode_fields(messages, {"Patient Id": "patient_id"})
        hour = hour_start("received_at").alias("hour_start")
        return decoded.select(hour, "patient_id", "is_arrival")

    def store(self, batch_df: DataFrame, label: str) -> None:
        min_ts, max_ts = get_time_range(batch_df, "hour_start")
        is_in_range = is_between("hour_start", min_ts, max_ts)
        dedup_keys = ["hour_start", "patient_id"]
        new_patient_hours = (
            batch_df.filter(arrival.has_patient())
            .select(*dedup_keys)
            .distinct()
            .join(
                self.seen.read(to_utc_date(min_ts), to_utc_date(max_ts), is_in_range),
                dedup_keys,
                "left_anti",
            )
        )
        self.seen.append(
            new_patient_hours.withColumn("day", utc_date("hour_start")), label
        )
        new_patients_by_hour = self.seen.written(label).groupBy("hour_start")
        patient_counts = new_patients_by_hour.agg(count("*").alias("patients"))
        message_counts = batch_df.groupBy("hour_start").agg(
            count_if("is_arrival").alias("arrivals"),
            count_if(~col("is_arrival")).alias("rejected"),
        )
        increment = message_counts.join(patient_counts, "hour_start", "left").fillna(0)
        existing = self.hours.read(where=is_in_range)
        self.hours.upsert(merge_increment(increment, existing, self.hours.keys), label)

    def result(self) -> DataFrame:
        return self.hours.read()


class HourlyArrivalsBySendTime(StreamJob):
    """Counts arrivals per send-time hour as ``on_time``, ``late`` or ``ahead`` of the receive time.

    Arrivals that are not on time, including ``undated`` ones, also go to a side table with the reason.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after: timedelta = HOUR):
        super().__init__(spark, folder)
        self.late_after = late_after
        self.hours = self.table(
            "hours",
            "hour_start timestamp, on_time bigint, late bigint, ahead bigint",
            keys=("hour_start",),
        )
        self.set_aside = self.table(
            "set_aside",
            "message_id bigint, received_at timestamp, sent_at timestamp, reason string, "
            "payload string",
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        delay_micros = unix_micros("received_at") - unix_micros("sent_at")
        reason = (
            when(delay_micros.isNull(), "undated")
            .when(delay_micros < 0, "ahead")
            .when(delay_micros > to_micros(self.late_after), "late")
            .otherwise("on_time")
        )
        return (
            decode_arrivals(messages, {"Patient Admin Date": "patient_admin_date"})
            .withColumn("sent_at", arrival.sent_at())
            .select(
                "message_id",
                "received_at",
                "sent_at",
                reason.alias("reason"),
                "payload",
            )
            .withColumn("payload", when(col("reason") != "on_time", col("payload")))
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        reason = col("reason")
        self.set_aside.append(batch_df.filter(reason != "on_time"), label)
        increment = (
            batch_df.filter(reason != "undated")
            .groupBy(hour_start("sent_at").alias("hour_start"))
            .agg(
                *(
                    count_if(reason == name).alias(name)
                    for name in ("on_time", "late", "ahead")
                )
            )
        )
        # Use epoch microseconds because sender timestamps may be outside Python's datetime range.
        hour_micros = unix_micros("hour_start")
        bounds = increment.agg(F.min(hour_micros), F.max(hour_micros)).first()
        is_in_range = col("hour_start").between(
            *(timestamp_micros(lit(x or 0)) for x in bounds)
        )
        self.hours.upsert(
            merge_increment(
                increment, self.hours.read(where=is_in_range), self.hours.keys
            ),
            label,
        )

    def result(self) -> DataFrame:
        return self.hours.read()
