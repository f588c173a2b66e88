"""Queries that run each streaming job until it has processed all retained topic messages."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardtally.plans.moments import CUTOVER, TOPIC_START
from wardtally.session import new_scratch_path
from wardtally.sources.dataset import Dataset
from wardtally.streaming.alerts import SurgeAlerts, WaitAlerts
from wardtally.streaming.patients import PatientUpsert, ReturnAlerts
from wardtally.streaming.resends import ResendDeduplicator
from wardtally.streaming.totals import HourlyKpis, RunningTotals
from wardtally.streaming.windows import (
    HourlyArrivals,
    HourlyArrivalsBySendTime,
    SlidingReport,
)


def stream_running_totals(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Bootstrap all-time headline KPIs from the archive, then update them from the stream."""
    dataset = Dataset(spark, data_dir)
    job = RunningTotals(
        spark, new_scratch_path(spark, "totals"), dataset.archive(), cutover
    )
    return job.catch_up(dataset.message_stream())


def upsert_hourly_kpis(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Bootstrap hourly KPIs per department from the archive, then upsert each micro-batch."""
    dataset = Dataset(spark, data_dir)
    job = HourlyKpis(spark, new_scratch_path(spark, "kpis"), dataset.archive(), cutover)
    return job.catch_up(dataset.message_stream())


def stream_sliding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last-hour report for every minute directly from the message stream."""
    job = SlidingReport(spark, new_scratch_path(spark, "reports"))
    return job.catch_up(Dataset(spark, data_dir).message_stream())


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals, distinct patients and rejected messages per hour."""
    job = HourlyArrivals(spark, new_scratch_path(spark, "hours"))
    return job.catch_up(Dataset(spark, data_dir).message_stream())


def stream_send_time_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late and early arrivals per hour of producer send time."""
    job = HourlyArrivalsBySendTime(spark, new_scratch_path(spark, "send-times"))
    return job.catch_up(Dataset(spark, data_dir).message_stream())


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages, and return each original with its resend count."""
    job = ResendDeduplicator(spark, new_scratch_path(spark, "resends"))
    return job.catch_up(Dataset(spark, data_dir).message_stream()).drop("payload")


def stream_patient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each patient's latest arrival and visit count into a table."""
    job = PatientUpsert(spark, new_scratch_path(spark, "patients"))
    return job.catch_up(Dataset(spark, data_dir).message_stream())


def stream_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each arriving patient who was discharged within the last 72 hours."""
    dataset = Dataset(spark, data_dir)
    job = ReturnAlerts(spark, new_scratch_path(spark, "returns"), dataset.archive())
    return job.catch_up(dataset.message_stream())


def stream_surge_alerts(
    spark: SparkSession, data_dir: str, norm_until: datetime = TOPIC_START
) -> DataFrame:
    """Alert when hourly arrivals exceed twice the archive's baseline for that hour of the week."""
    dataset = Dataset(spark, data_dir)
    job = SurgeAlerts(
        spark, new_scratch_path(spark, "surges"), dataset.archive(), norm_until
    )
    return job.catch_up(dataset.message_stream())


def stream_wait_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each site and hour with a mean wait above 60 minutes."""
    job = WaitAlerts(spark, new_scratch_path(spark, "long-waits"))
    return job.catch_up(Dataset(spark, data_dir).message_stream())
