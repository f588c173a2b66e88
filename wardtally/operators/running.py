"""Cumulative counts and sums under the running cleaning rules, and the tables derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardtally.functions import arrival
from wardtally.functions.times import week_start
from wardtally.operators.cleaning import CleaningRules, clean
from wardtally.operators.kpis import means_from_sums, measure_sums, status_sums
from wardtally.session import materialize

# Maps each counter name that dashboards fetch to its metric column.
COUNTER_NAMES = {
    "total_patients": "total_arrivals",
    "admitted_count": "admitted",
    "discharged_count": "discharged",
    "total_age": "total_age",
    "total_wait": "total_wait",
}
DEPARTMENT_COUNTER = "department_counts"


def running_metrics(arrivals: DataFrame, group_by: Sequence[Column] = ()) -> DataFrame:
    """Aggregate raw arrivals, batch or streaming, into counts and sums per department.

    ``warned`` counts the arrivals whose age and wait time were rejected.
    """
    return (
        clean(arrivals, CleaningRules.RUNNING)
        .groupBy(*group_by, "department")
        .agg(
            count("*").alias("patients"),
            *status_sums(),
            *measure_sums(),
            count_if(~col("measures_valid")).alias("warned"),
        )
    )


def metric_totals(metrics: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Sum the metrics across departments into exactly one row, with zeros for empty input."""
    totals = [zeroifnull(F.sum(name)).alias(name) for name in COUNTER_NAMES.values()]
    return metrics.withColumn("total_arrivals", col("patients")).agg(
        *totals, *extra_aggregates
    )


def merge_increment(
    increment: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the stored values for the matching key to each row of ``increment``."""
    value_cols = increment.drop(*keys).columns
    existing = stored.select(*keys, struct(*value_cols).alias("stored"))
    sums = [
        (col(name) + zeroifnull(col("stored")[name])).alias(name) for name in value_cols
    ]
    return increment.join(existing, list(keys), "left").select(*keys, *sums)


def metrics_to_counters(metrics: DataFrame) -> DataFrame:
    """Convert metrics to the counter store format: five totals and a count per department."""
    totals = metric_totals(metrics).select(
        *(
            col(total).cast("double").alias(name)
            for name, total in COUNTER_NAMES.items()
        )
    )
    scalars = totals.unpivot([], list(COUNTER_NAMES), "counter_name", "amount")
    return metrics.select(
        lit(DEPARTMENT_COUNTER).alias("counter_name"),
        "department",
        col("patients").cast("double").alias("amount"),
    ).unionByName(scalars.withColumn("department", lit("")))


def department_distribution(archive: DataFrame) -> DataFrame:
    """Compute each department's patient share, rank, discharge rate and mean age and wait time."""
    metrics = materialize(running_metrics(archive))
    # Departments are free text, so rank their distinct sizes instead: at most sqrt(2 * rows).
    larger_sizes = Window.orderBy(desc("patients")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total_patients = F.sum(col("patients") * col("count")).over(Window.partitionBy())
    size_histogram = metrics.groupBy("patients").count()
    ranks = size_histogram.select(
        "patients",
        (col("patients") / total_patients).alias("share"),
        (zeroifnull(F.sum("count").over(larger_sizes)) + 1)
        .cast("int")
        .alias("patient_rank"),
    )
    known_status_count = col("admitted") + col("discharged")
    return metrics.join(ranks, "patients").select(
        "department",
        "patients",
        "share",
        "patient_rank",
        "admitted",
        "discharged",
        try_divide("discharged", known_status_count).alias("discharge_rate"),
        *means_from_sums("patients"),
    )


def kpi_rollup(archive: DataFrame) -> DataFrame:
    """Compute KPIs per day and department, rolled up by day, week, department and overall.

    Distinct patient counts are not additive across groups, but first-visit counts are. Rows are
    therefore aggregated to one per patient, day and department, and only a patient's first row in
    each coarser group is counted. All subtotals then come from the small day-department table.
    """
    day = col("day")
    department = col("department")
    patient = col("patient")
    all_periods = lit("all")
    all_departments = lit("")
    patient_window = Window.partitionBy(xxhash64(patient), patient)

    def is_first_occurrence(value: Column, order_by: Column) -> Column:
        return ~lag(value).over(patient_window.orderBy(order_by)).eqNullSafe(value)

    # Grain -> (period, department, whether the row is the patient's first in that group).
    grains = {
        "day_department": (day, department, lit(True)),
        "day": (day, all_departments, is_first_occurrence(day, day)),
        "week": (
            week_start(day),
            all_departments,
            is_first_occurrence(week_start(day), day),
        ),
        "department": (
            all_periods,
            department,
            is_first_occurrence(department, department),
        ),
        "total": (all_periods, all_departments, is_first_occurrence(patient, day)),
    }
    first_flags = {
        f"first_in_{name}": is_first for name, (_, _, is_first) in grains.items()
    }
    grain_structs = [
        struct(
            lit(name).alias("grain"),
            period.cast("string").alias("period"),
            grain_department.alias("department"),
            col(f"first_in_{name}").alias("patients"),
        )
        for name, (period, grain_department, _) in grains.items()
    ]
    keys = ["grain", "period", "department"]
    metric_cols = ["arrivals", "admitted", "discharged", "total_age", "total_wait"]
    sums = [F.sum(metric).alias(metric) for metric in metric_cols]
    return (
        clean(archive, CleaningRules.RUNNING)
        .groupBy(
            arrival.patient_id().alias("patient"),
            arrival.stored_date().alias("day"),
            department,
        )
        .agg(count("*").alias("arrivals"), *status_sums(), *measure_sums())
        .withColumns(first_flags)
        .groupBy(day, department)
        .agg(
            *sums,
            *(count(when(col(flag), patient)).alias(flag) for flag in first_flags),
        )
        .select(inline(array(*grain_structs)), *metric_cols)
        .groupBy(*keys)
        .agg(F.sum("patients").alias("patients"), *sums)
        .select(
            *keys,
            "arrivals",
            "patients",
            "admitted",
            "discharged",
            *means_from_sums("arrivals"),
        )
    )
