"""Arrival time series and trend queries."""

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators import trends
from wardtally.sources.dataset import Dataset


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per hour, omitting empty hours."""
    return trends.hourly_arrivals(Dataset(spark, data_dir).archive())


def arrival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly arrival series with hour-over-hour change."""
    return trends.arrival_trend(Dataset(spark, data_dir).archive())


def hourly_department_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each target department's hourly workload and running total for the day."""
    dataset = Dataset(spark, data_dir)
    return trends.hourly_department_workload(dataset.archive(), dataset.targets())


def department_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily referrals, 7-day mean and week-over-week change per target department."""
    dataset = Dataset(spark, data_dir)
    return trends.department_daily_trend(dataset.archive(), dataset.targets())


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and peak arrival counts per hour of the week, for staff planning."""
    return trends.weekday_hour_profile(Dataset(spark, data_dir).archive())


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's busiest 60-minute sliding window."""
    return trends.daily_peak_hour(Dataset(spark, data_dir).archive())


def arrival_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with arrivals above twice the time-of-day baseline."""
    return trends.arrival_surges(Dataset(spark, data_dir).archive())


def smoothed_arrival_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each site's hourly arrivals to get a trend and an expected count."""
    return trends.smoothed_arrival_rate(Dataset(spark, data_dir).archive())
