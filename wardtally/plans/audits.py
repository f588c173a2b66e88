"""Data quality audits of the exports, the topic and the archive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardtally.operators import feed_audits, quality
from wardtally.plans.moments import AS_OF, TOPIC_START
from wardtally.sources.dataset import Dataset


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV export for header problems, ragged records and duplicate delivery."""
    return feed_audits.csv_file_audit(Dataset(spark, data_dir).exports())


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types that producers send each day."""
    return feed_audits.detect_schema_drift(Dataset(spark, data_dir).messages())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's missing offsets and the offset a consumer should resume from."""
    return feed_audits.topic_offset_audit(Dataset(spark, data_dir).messages())


def reconcile_topic_archive(
    spark: SparkSession,
    data_dir: str,
    start: datetime = TOPIC_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Find messages missing from the archive and archive rows with no matching message."""
    dataset = Dataset(spark, data_dir)
    return feed_audits.find_unmatched_records(
        dataset.archive(), dataset.messages(), start, end
    )


def rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report and dashboard cleaning rules on the same rows, by day."""
    return quality.compare_cleaning_rules(Dataset(spark, data_dir).archive())


def field_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid and padded values per arrival field and day."""
    return quality.field_quality_daily(Dataset(spark, data_dir).archive())


def department_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of target departments, which exclude referrals from reports."""
    dataset = Dataset(spark, data_dir)
    return quality.find_department_misspellings(dataset.archive(), dataset.targets())


def ingest_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag from producer to archive, by day."""
    return quality.ingest_lag_daily(Dataset(spark, data_dir).archive())


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than ten minutes and the backlog after each."""
    return quality.feed_gaps(Dataset(spark, data_dir).archive())


def audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample five archived arrivals per day and target department for manual audit."""
    dataset = Dataset(spark, data_dir)
    return quality.audit_sample(dataset.archive(), dataset.targets(), seed=seed)
