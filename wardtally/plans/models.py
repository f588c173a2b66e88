"""Queries that train models on the archive and apply them to it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardtally.functions.times import timestamp_literal
from wardtally.models import (
    admission,
    forecast,
    odd_records,
    referral,
    site_groups,
    wait,
)
from wardtally.plans.moments import FORECAST_START, TRAINING_END
from wardtally.session import new_scratch_path
from wardtally.sources.dataset import Dataset


def predict_admission(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on arrivals before ``training_end`` and predict admission probability for the rest."""
    archive = Dataset(spark, data_dir).archive()
    model_path = new_scratch_path(spark, "admission-model")
    is_train = col("stored_at") < timestamp_literal(training_end)
    admission.train(archive.filter(is_train), model_path)
    return admission.score(archive.filter(~is_train), model_path)


def predict_wait(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on arrivals before ``training_end`` and predict wait time for the rest."""
    archive = Dataset(spark, data_dir).archive()
    model_path = new_scratch_path(spark, "wait-model")
    is_train = col("stored_at") < timestamp_literal(training_end)
    wait.train(archive.filter(is_train), model_path)
    return wait.score(archive.filter(~is_train), model_path)


def suggest_missing_referral(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict a department for unlabeled arrivals, and for holdout arrivals as validation."""
    dataset = Dataset(spark, data_dir)
    model_path = new_scratch_path(spark, "referral-model")
    arrivals = referral.add_referral_label(dataset.archive(), dataset.targets())
    is_train = (col("stored_at") < timestamp_literal(training_end)) & col(
        "referral"
    ).isNotNull()
    referral.train(arrivals.filter(is_train), dataset.targets(), model_path)
    return referral.score(arrivals.filter(~is_train), model_path)


def forecast_hourly_arrivals(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly arrivals, overall and per target department, alongside actuals."""
    dataset = Dataset(spark, data_dir)
    return forecast.forecast_hourly_arrivals(
        dataset.archive(), dataset.targets(), start
    )


def cluster_site_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites into three clusters by their daily arrival profile."""
    return site_groups.cluster_site_profiles(Dataset(spark, data_dir).archive())


def flag_odd_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all records by anomaly score over age, wait, department and status combined."""
    return odd_records.rank_anomalies(Dataset(spark, data_dir).archive())
