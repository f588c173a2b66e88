"""Patient-level queries across multiple arrivals."""

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators import episodes, patients
from wardtally.sources.dataset import Dataset


def return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each discharge, report whether the patient returned within 72 hours and was admitted."""
    return patients.return_visits(Dataset(spark, data_dir).archive())


def patient_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's arrivals into 72-hour care episodes to count cases instead of events."""
    return episodes.patient_episodes(Dataset(spark, data_dir).archive())


def frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 patient IDs by distinct visit days, with their most common department."""
    return patients.find_frequent_patients(Dataset(spark, data_dir).archive())


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct patient counts."""
    return patients.approx_distinct_patients(Dataset(spark, data_dir).archive())


def approx_heavy_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find placeholder and shared IDs: heavy hitters with at least 0.2% of rows that have an ID."""
    return patients.find_heavy_hitter_ids(Dataset(spark, data_dir).archive())
