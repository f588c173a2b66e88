"""The cumulative metrics table, maintained by the consumer and read by the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from wardtally.sources.tables import StoredTable


def metrics_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of counts and sums per department. Totals derive from it for consistency."""
    schema = """
        department string, patients bigint, admitted bigint, discharged bigint,
        total_age double, total_wait double, warned bigint
    """
    return StoredTable(spark, path, schema, keys=("department",), compact_after=16)


def scan_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed metrics. The result is empty before the first commit."""
    return metrics_table(spark, path).read()
