"""Queries for the dashboard and its underlying counter stores."""

from pyspark.sql import DataFrame, SparkSession

from wardtally.jobs import dashboard as dashboard_jobs
from wardtally.operators import dashboard, readings
from wardtally.session import new_scratch_path
from wardtally.sources.dataset import Dataset


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each store's KPI tiles, department bars, status breakdown and summary table."""
    raw_readings = Dataset(spark, data_dir).readings()
    return dashboard_jobs.refresh_dashboards(
        raw_readings, new_scratch_path(spark, "dashboard")
    )


def parse_counter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw counter reading into typed totals, running means and display text."""
    totals = readings.parse_readings(Dataset(spark, data_dir).readings())
    formatted = dashboard.format_kpis(dashboard.add_running_means(totals))
    return formatted.drop("department_counts", "rounded_wait", "rounded_age")


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admitted and discharged counts per reading, each with its share of their total."""
    totals = readings.parse_readings(Dataset(spark, data_dir).readings())
    breakdown = dashboard.status_breakdown(
        totals, ["reading_id", "store_id", "read_at"]
    )
    return breakdown.select(
        "reading_id", "status", "store_id", "read_at", "patients", "share"
    )


def rebuild_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost counter store from the archive, using the keys that dashboards read."""
    archive = Dataset(spark, data_dir).archive()
    return dashboard_jobs.rebuild_counters(archive, new_scratch_path(spark, "counters"))


def merge_store_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest department counts across all stores, including hidden departments."""
    dataset = Dataset(spark, data_dir)
    return readings.merge_store_counters(dataset.readings(), dataset.targets())


def counter_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly arrivals, admissions and discharges per store from cumulative counters."""
    return readings.counter_increments(Dataset(spark, data_dir).readings())


def counter_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-hour metrics per reading against the same store's counters an hour earlier."""
    return readings.counter_window(Dataset(spark, data_dir).readings())


def counter_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are unparseable or internally inconsistent."""
    return readings.find_counter_problems(Dataset(spark, data_dir).readings())
