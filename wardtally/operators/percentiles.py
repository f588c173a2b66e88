"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wardtally.operators.ordered import add_prefix_sums
from wardtally.session import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` and prefix sums per key and distinct value, as input to ``percentile``.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. Here
    equal values are aggregated before the shuffle, and high-cardinality groups are ranked in
    slices. Null values are counted but excluded from the ranking.
    """
    histogram = materialize(df.groupBy(*keys, value_col).count())
    non_null_count = when(col(value_col).isNotNull(), col("count")).otherwise(0)
    return add_prefix_sums(histogram, keys, [value_col], non_null_count)


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate ``rank_values`` output to the value at rank ceil(n * percent / 100) of n values."""
    reaches_rank = (col("sum_before") + col("count")) * 100 >= col(
        "sum_overall"
    ) * percent
    return F.min(when(reaches_rank, col(value_col)))


def count_where(condition: Column) -> Column:
    """Aggregate ``rank_values`` output to the number of source rows that meet ``condition``."""
    return F.sum(when(condition, col("count")).otherwise(0))
