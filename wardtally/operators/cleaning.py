"""Two sets of cleaning rules that parse raw arrival strings into typed columns.

The *window* rules are used by the last-hour report, and the *running* rules by the all-time
counters. They handle dirty rows differently:

===================  =================================  ======================================
                     window rules                       running rules
===================  =================================  ======================================
invalid age or wait  only that value becomes 0          both become 0, and the row is reported
NaN, infinity        kept                               invalid
whitespace           only U+0020 is trimmed             all Unicode whitespace is stripped
blank department     stays blank                        ``Unknown``
===================  =================================  ======================================

All functions support both batch and streaming DataFrames.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, trim, when

from wardtally.functions import arrival
from wardtally.functions.numbers import finite_number, number

_MEASURES = {"age": "patient_age", "wait_time": "patient_waittime"}


class CleaningRules(Enum):
    """A set of cleaning rules."""

    WINDOW = "window"
    RUNNING = "running"


def clean(arrivals: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add ``age``, ``wait_time``, ``admission_flag`` and ``department`` using the given rules."""
    with_flag = normalize_flag(arrivals, rules)
    if rules is CleaningRules.WINDOW:
        return normalize_department_window(coerce_measures(with_flag))
    return normalize_department_running(coerce_measure_pair(with_flag))


def coerce_measures(arrivals: DataFrame) -> DataFrame:
    """Add ``age`` and ``wait_time``, each defaulting to 0 if null or unparsable."""
    return arrivals.withColumns(
        {name: coalesce(number(col(raw)), lit(0.0)) for name, raw in _MEASURES.items()}
    )


def coerce_measure_pair(arrivals: DataFrame) -> DataFrame:
    """Add ``age``, ``wait_time`` and ``measures_valid``; both values are 0 if either is invalid."""
    parsed = _with_strict_measures(arrivals).withColumn(
        "measures_valid", col("age").isNotNull() & col("wait_time").isNotNull()
    )
    return parsed.withColumns(
        {
            name: when(col("measures_valid"), col(name)).otherwise(0.0)
            for name in _MEASURES
        }
    )


def find_invalid_measures(arrivals: DataFrame) -> DataFrame:
    """Return decoded messages whose age or wait fails the running rules, for staff to correct."""
    return (
        _with_strict_measures(arrivals)
        .select(
            "message_id",
            "patient_id",
            col("patient_age").alias("raw_age"),
            col("patient_waittime").alias("raw_wait"),
            col("age").isNull().alias("bad_age"),
            col("wait_time").isNull().alias("bad_wait"),
        )
        .filter("bad_age OR bad_wait")
    )


def normalize_flag(arrivals: DataFrame, rules: CleaningRules) -> DataFrame:
    """Add ``admission_flag``, trimmed and lowercased but not validated."""
    flag = (
        lower(trim("patient_admission_flag"))
        if rules is CleaningRules.WINDOW
        else arrival.admission_flag()
    )
    return arrivals.withColumn("admission_flag", flag)


def normalize_department_window(arrivals: DataFrame) -> DataFrame:
    """Add ``department``, trimmed of spaces; only null becomes ``Unknown``."""
    return arrivals.withColumn("department", arrival.trimmed_department())


def normalize_department_running(arrivals: DataFrame) -> DataFrame:
    """Add ``department``, stripped of whitespace; null and blank become ``Unknown``."""
    return arrivals.withColumn("department", arrival.department())


def _with_strict_measures(arrivals: DataFrame) -> DataFrame:
    """Parse the measures: null or empty becomes 0, and unparsable or non-finite becomes null."""

    def parse_strict(text: Column) -> Column:
        return when(text != "", finite_number(text)).otherwise(0.0)

    return arrivals.withColumns(
        {name: parse_strict(col(raw)) for name, raw in _MEASURES.items()}
    )
