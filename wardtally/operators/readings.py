"""Counter readings that dashboards fetched from their stores: cumulative values as raw strings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    try_add,
    try_divide,
    try_subtract,
    try_sum,
    unix_micros,
    when,
    zeroifnull,
)

from wardtally.functions.entries import in_effect
from wardtally.functions.numbers import (
    finite_or_null,
    finite_number,
    mean_or_zero,
    number,
    truncate_to_long,
    whole_number,
)
from wardtally.functions.times import HOUR, hour_start, to_micros
from wardtally.operators.ordered import add_previous_non_null, asof_self_join
from wardtally.operators.running import COUNTER_NAMES
from wardtally.session import materialize

COUNT_COLUMNS = ("total_patients", "admitted_count", "discharged_count")
TOTAL_COLUMNS = ("total_age", "total_wait")


def coerce_counts(df: DataFrame, columns: Sequence[str], default: int = 0) -> DataFrame:
    """Parse string columns as integers, truncating toward zero; use ``default`` if unparsable."""
    return df.withColumns(
        {name: coalesce(whole_number(col(name)), lit(default)) for name in columns}
    )


def coerce_totals(
    df: DataFrame, columns: Sequence[str], default: float = 0.0
) -> DataFrame:
    """Parse string columns as finite numbers; use ``default`` if unparsable."""
    return df.withColumns(
        {name: coalesce(finite_number(col(name)), lit(default)) for name in columns}
    )


def parse_readings(readings: DataFrame) -> DataFrame:
    """Parse the five counters as numbers and rename them to the standard metric names."""
    return coerce_totals(
        coerce_counts(readings, COUNT_COLUMNS), TOTAL_COLUMNS
    ).withColumnsRenamed(COUNTER_NAMES)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each store, breaking ties by the highest id."""
    payload = struct(*readings.drop("store_id").columns)
    latest = max_by(payload, struct("read_at", "reading_id")).alias("newest")
    return readings.groupBy("store_id").agg(latest).select("store_id", "newest.*")


def merge_store_counters(readings: DataFrame, targets: DataFrame) -> DataFrame:
    """Merge all stores' latest department counts into one distribution, including every target."""
    latest = get_latest_readings(readings.drop(*COUNT_COLUMNS, *TOTAL_COLUMNS))
    counts = materialize(
        coerce_counts(
            _deduplicate_departments(latest).select(inline("department_counts")),
            ["patients"],
        )
        .groupBy("department")
        .agg(F.count("*").alias("stores"), try_sum("patients").alias("patients"))
        .join(targets, "department", "full")
        .fillna(0, ["stores", "patients"])
    )
    total_patients = counts.agg(try_sum("patients")).scalar()
    return counts.select(
        "department",
        col("list_position").isNotNull().alias("is_target"),
        "stores",
        "patients",
        try_divide("patients", total_patients).alias("share"),
    )


def counter_increments(readings: DataFrame) -> DataFrame:
    """Sum arrival, admission and discharge deltas between consecutive readings per store and hour.

    A decrease in the total indicates a counter reset, in which case the reading's own counts are
    the delta. Readings with an unparsable count are skipped.
    """
    parsed = coerce_counts(
        readings.filter(_count_unparsable(COUNT_COLUMNS) == 0), COUNT_COLUMNS
    )
    with_baseline = add_previous_non_null(
        parsed,
        ["store_id"],
        ["read_at", "reading_id"],
        struct(*COUNT_COLUMNS),
        "baseline",
    )
    return (
        with_baseline.filter(col("baseline").isNotNull())
        .groupBy("store_id", hour_start("read_at").alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            count_if(_was_reset()).alias("resets"),
            try_sum(_counter_delta("total_patients")).alias("arrivals"),
            try_sum(_counter_delta("admitted_count")).alias("admitted"),
            try_sum(_counter_delta("discharged_count")).alias("discharged"),
        )
    )


def counter_window(readings: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Compute trailing-window metrics from cumulative counters for each reading with a baseline.

    The baseline is the store's latest parsable reading that is at least ``duration`` older. If the
    total has decreased since, the counters were reset and the baseline is treated as zero.
    """
    counters = ["total_patients", *TOTAL_COLUMNS]
    parsable = readings.filter(_count_unparsable(counters) == 0)
    read_micros = unix_micros("read_at")
    parsed = coerce_totals(
        coerce_counts(parsable, ["total_patients"]), TOTAL_COLUMNS
    ).withColumns({"at": read_micros, "id": col("reading_id"), "asks": lit(True)})
    reading = struct("reading_id", "read_at", *counters)
    with_baseline = asof_self_join(
        parsed, "store_id", to_micros(duration), reading, "baseline"
    )
    return with_baseline.filter(col("baseline").isNotNull()).select(
        "reading_id",
        "store_id",
        col("baseline.reading_id").alias("baseline_id"),
        ((read_micros - unix_micros("baseline.read_at")) / 1e6).alias("span_seconds"),
        _was_reset().alias("was_reset"),
        _counter_delta("total_patients").alias("arrivals"),
        mean_or_zero(
            _counter_delta("total_wait"), _counter_delta("total_patients")
        ).alias("avg_wait"),
        mean_or_zero(
            _counter_delta("total_age"), _counter_delta("total_patients")
        ).alias("avg_age"),
    )


def find_counter_problems(readings: DataFrame) -> DataFrame:
    """Return one row per reading and failed check, with the size of the problem in ``excess``.

    ``unreadable`` flags unparsable counters and skips the other checks. ``status_over_total``
    means admissions plus discharges exceed arrivals, and ``department_mismatch`` means the
    department counts do not sum to the total.
    """
    counts = transform(
        "department_counts.patients", lambda text: number(coalesce(text, lit("0")))
    )
    num_unparsable = size(
        F.filter("counts", lambda count: finite_or_null(count).isNull())
    )
    checked = (
        _deduplicate_departments(readings)
        .withColumn("counts", counts)
        .withColumn(
            "unreadable",
            _count_unparsable(COUNT_COLUMNS + TOTAL_COLUMNS) + num_unparsable,
        )
    )
    department_total = aggregate(
        "counts",
        lit(0).cast("long"),
        lambda acc, count: try_add(acc, zeroifnull(truncate_to_long(count))),
    )
    status_excess = try_subtract(
        try_add("admitted_count", "discharged_count"), "total_patients"
    )
    discrepancies = coerce_counts(checked, COUNT_COLUMNS).withColumns(
        {
            "status_over_total": greatest(status_excess, lit(0)),
            "department_mismatch": try_subtract(department_total, "total_patients"),
        }
    )

    def build_problem_array(*names: str) -> Column:
        return array(
            *(
                struct(lit(name).alias("problem"), col(name).alias("excess"))
                for name in names
            )
        )

    problems = when(col("unreadable") > 0, build_problem_array("unreadable")).otherwise(
        build_problem_array("status_over_total", "department_mismatch")
    )
    return (
        discrepancies.select("*", inline(problems))
        .filter(col("excess") != 0)
        .select("reading_id", "problem", "store_id", "read_at", "excess")
    )


def _deduplicate_departments(readings: DataFrame) -> DataFrame:
    """Deduplicate each reading's ``department_counts`` by department."""
    counts = in_effect(col("department_counts"), "department")
    return readings.withColumn("department_counts", counts)


def _count_unparsable(counters: Sequence[str]) -> Column:
    """Count the given counters that are neither null nor a finite number."""
    raw_values = map(col, counters)
    return sum(
        (raw.isNotNull() & finite_number(raw).isNull()).cast("long")
        for raw in raw_values
    )


def _was_reset() -> Column:
    return col("total_patients") < col("baseline.total_patients")


def _counter_delta(counter: str) -> Column:
    delta = try_subtract(counter, col("baseline")[counter])
    return when(_was_reset(), col(counter)).otherwise(delta)
