"""Queries for the last-hour report, its variants and the KPI history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardtally.functions import arrival
from wardtally.jobs.reports import (
    write_kpi_rollup,
    write_sliding_report,
    write_window_report,
)
from wardtally.operators import kpis, running
from wardtally.operators.cleaning import CleaningRules, clean
from wardtally.plans.moments import AS_OF
from wardtally.session import new_scratch_path
from wardtally.sources.dataset import Dataset


def window_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report arrivals, admissions, discharges, means and target referrals for the last hour."""
    archive_path = Dataset(spark, data_dir).path("arrival_archive")
    return write_window_report(
        spark, archive_path, new_scratch_path(spark, "report"), as_of
    )


def sliding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the last-hour report for every minute of the archive's history."""
    return write_sliding_report(
        Dataset(spark, data_dir).archive(), new_scratch_path(spark, "reports")
    )


def site_window_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the last-hour report for each site."""
    archive = Dataset(spark, data_dir).archive().withColumn("site", arrival.site())
    return kpis.window_report(archive, as_of, by=["site"])


def last_hour_referrals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last hour's referrals per target department, numbered in arrival order."""
    dataset = Dataset(spark, data_dir)
    return kpis.referral_queue(dataset.archive(), dataset.targets(), as_of)


def fill_departments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count last-hour and all-time referrals per target department, including zero counts."""
    dataset = Dataset(spark, data_dir)
    return kpis.referral_totals(dataset.archive(), dataset.targets(), as_of)


def clean_arrivals_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full archive as a typed table, cleaned using the window rules."""
    return clean(Dataset(spark, data_dir).archive(), CleaningRules.WINDOW).select(
        "archive_id",
        "patient_id",
        col("patient_admin_date").alias("admin_date"),
        "age",
        "wait_time",
        "admission_flag",
        "department",
        "stored_at",
    )


def department_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's share of all patients, discharge rate, mean wait and mean age."""
    return running.department_distribution(Dataset(spark, data_dir).archive())


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up KPIs by day and department, with day, week, department and grand totals."""
    return write_kpi_rollup(
        Dataset(spark, data_dir).archive(), new_scratch_path(spark, "rollup")
    )
