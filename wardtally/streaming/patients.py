"""Per-patient streaming jobs. Patient IDs are matched exactly; null or empty IDs are excluded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from wardtally.functions import arrival
from wardtally.functions.times import to_utc_date, timestamp_literal, utc_date
from wardtally.operators.joins import lookup
from wardtally.operators.kpis import filter_trailing_window
from wardtally.operators.messages import decode_arrivals
from wardtally.operators.patients import (
    RETURN_PERIOD,
    SAME_VISIT_THRESHOLD,
    match_recent_discharges,
)
from wardtally.schemas import POSITION_COLUMNS
from wardtally.streaming.job import (
    ROCKSDB_STATE_CONFIG,
    StreamJob,
    is_between,
    get_time_range,
)

_PATIENTS_SCHEMA = """
    patient_id string, arrivals bigint, first_seen timestamp, last_seen timestamp,
    last_message_id bigint, last_department string, last_status string
"""
_VISIT_SCHEMA = """
    message_id bigint, log_partition bigint, log_offset bigint, patient_id string,
    received_at timestamp
"""


class PatientUpsert(StreamJob):
    """Maintains each patient's arrival count and latest arrival, regardless of message order.

    The state store holds one row per patient, and each batch upserts only the changed patients.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_CONFIG

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.patients = self.table(
            "patients", _PATIENTS_SCHEMA, keys=("patient_id",), compact_after=256
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        visit = struct(
            col("received_at").alias("last_seen"),
            col("message_id").alias("last_message_id"),
            arrival.department().alias("last_department"),
            arrival.admission_status().alias("last_status"),
        )
        return (
            decode_arrivals(messages)
            .filter(arrival.has_patient())
            .groupBy("patient_id")
            .agg(
                count("*").alias("arrivals"),
                F.min("received_at").alias("first_seen"),
                F.max(visit).alias("latest"),
            )
            .select("patient_id", "arrivals", "first_seen", "latest.*")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.patients.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.patients.read()


class ReturnAlerts(StreamJob):
    """Emits an alert for each arrival of a recently discharged patient.

    Discharges come from both the archive and the stream. A late-arriving discharge still creates
    or updates alerts for subsequent arrivals, so the job maintains a narrow table of all visits
    and reads only the time range around each batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: DataFrame,
        after: timedelta = SAME_VISIT_THRESHOLD,
        within: timedelta = RETURN_PERIOD,
    ):
        super().__init__(spark, folder)
        self.archive = archive
        self.after = after
        self.within = within
        self.visits = self.table(
            "visits", f"{_VISIT_SCHEMA}, discharged boolean, day date", day="day"
        )
        self.alerts = self.table(
            "alerts",
            f"{_VISIT_SCHEMA}, discharged_at timestamp, day date",
            keys=POSITION_COLUMNS,
            day="day",
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        visits = decode_arrivals(messages).filter(arrival.has_patient())
        is_discharged = arrival.is_discharged().alias("discharged")
        return visits.select(
            "message_id", *POSITION_COLUMNS, "patient_id", "received_at", is_discharged
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.visits.append(batch_df.withColumn("day", utc_date("received_at")), label)
        min_ts, max_ts = get_time_range(batch_df, "received_at")
        start = min_ts - self.within
        end = max_ts + self.within
        is_alert_candidate = col("received_at") >= timestamp_literal(min_ts)
        is_relevant = is_between("received_at", start, end) & (
            is_alert_candidate | col("discharged")
        )
        stream_visits = self.visits.read(
            to_utc_date(start), to_utc_date(end), is_relevant
        ).drop("day")
        archived_discharges = filter_trailing_window(
            self.archive, min_ts, self.within
        ).filter(
            (col("stored_at") <= timestamp_literal(end))
            & arrival.has_patient()
            & arrival.is_discharged()
        )
        history = archived_discharges.select(
            col("archive_id").alias("message_id"),
            "patient_id",
            col("stored_at").alias("received_at"),
            lit(True).alias("discharged"),
            lit(False).alias("asks"),
        )
        visits = stream_visits.withColumn("asks", is_alert_candidate).unionByName(
            history, allowMissingColumns=True
        )
        if max_ts - min_ts < self.within:
            # A batch with a short time range affects few patients, so filter the history to those.
            batch_patients = batch_df.select("patient_id").distinct()
            visit_counts = (
                visits.groupBy("patient_id").count().join(batch_patients, "patient_id")
            )
            visits = lookup(
                visits,
                visit_counts,
                ["patient_id"],
                matches="count",
                spread_by="message_id",
            )
        return_visits = match_recent_discharges(visits, self.after, self.within)
        existing_alerts = self.alerts.read(to_utc_date(min_ts), to_utc_date(end))
        alert_updates = return_visits.join(
            existing_alerts, [*POSITION_COLUMNS, "discharged_at"], "left_anti"
        )
        self.alerts.upsert(
            alert_updates.withColumn("day", utc_date("received_at")), label
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("day", *POSITION_COLUMNS)
