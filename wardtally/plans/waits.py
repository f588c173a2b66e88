"""Wait time queries."""

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators import clipping, waits
from wardtally.sources.dataset import Dataset


def wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of valid waits per day and department."""
    return waits.wait_percentiles(Dataset(spark, data_dir).archive())


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of valid waits per week and department."""
    return waits.approx_wait_quantiles(Dataset(spark, data_dir).archive())


def longest_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest waits per day and target department."""
    dataset = Dataset(spark, data_dir)
    return waits.longest_waits(dataset.archive(), dataset.targets())


def clipped_wait_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's mean wait after iteratively removing outliers until none remain."""
    return clipping.clipped_wait_means(Dataset(spark, data_dir).archive())


def age_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival count, admission rate and mean wait per age band and target department."""
    dataset = Dataset(spark, data_dir)
    return waits.age_band_outcomes(dataset.archive(), dataset.targets())


def waiting_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count waiting patients per site at 15-minute intervals."""
    return waits.waiting_census(Dataset(spark, data_dir).archive())


def wait_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's mean wait, bucketed by its arrival count in the preceding hour."""
    return waits.wait_by_load(Dataset(spark, data_dir).archive())
