"""Window functions that stay parallel under data skew.

A plain window sends all rows of a key to one task. Here a hot key is range-partitioned into
consecutive slices that are processed independently, then combined with a small summary of the
preceding slices. Random sampling only determines the slice boundaries: every row is processed,
and the result does not depend on the boundaries.

Keys must not be null, and ``order`` must be unique within each key. The input is scanned more
than once but shuffled only once; materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    last,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from wardtally.session import materialize, get_skew_threshold

# Beyond this many slices, slice size grows with the input, which bounds the two broadcast tables.
MAX_SLICES = 200_000
_SAMPLES_PER_SLICE = 24


def add_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column
) -> DataFrame:
    """Add per-key sums: ``sum_before`` over preceding rows and ``sum_overall`` over all rows."""
    sliced = split_hot_keys(df, keys, order)
    if sliced is None:
        return df.withColumns(_window_sums(value, keys, order))
    slice_summaries = (
        sliced.filter("is_busy")
        .groupBy(*keys, "slice")
        .agg(F.sum(value).alias("in_slice"))
        .withColumns(_window_sums(col("in_slice"), keys, ["slice"]))
        .select(*keys, "slice", struct("sum_before", "sum_overall").alias("carried"))
    )
    return (
        sliced.withColumns(_window_sums(value, [*keys, "slice"], order))
        .join(broadcast(slice_summaries), [*keys, "slice"], "left")
        .withColumn("sum_before", col("sum_before") + zeroifnull("carried.sum_before"))
        .withColumn("sum_overall", coalesce("carried.sum_overall", "sum_overall"))
        .drop("is_busy", "slice", "carried")
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based bigint row number within each key."""
    with_counts = add_prefix_sums(df, keys, order, lit(1))
    return with_counts.withColumn(output_col, col("sum_before") + 1).drop(
        "sum_before", "sum_overall"
    )


def add_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the last non-null ``value`` among preceding rows with the same key."""
    last_non_null = last(value, ignorenulls=True)
    sliced = split_hot_keys(df, keys, order)
    if sliced is None:
        return df.withColumn(
            output_col, last_non_null.over(_preceding_rows_window(keys, order))
        )
    from_earlier_slices = last("in_slice", ignorenulls=True).over(
        _preceding_rows_window(keys, ["slice"])
    )
    slice_summaries = (
        sliced.filter("is_busy")
        .groupBy("slice", *keys)
        .agg(max_by(value, when(value.isNotNull(), struct(*order))).alias("in_slice"))
        .select(*keys, "slice", from_earlier_slices.alias("carried"))
    )
    return (
        sliced.withColumn(
            output_col,
            last_non_null.over(_preceding_rows_window([*keys, "slice"], order)),
        )
        .join(broadcast(slice_summaries), [*keys, "slice"], "left")
        .withColumn(output_col, coalesce(output_col, "carried"))
        .drop("is_busy", "slice", "carried")
    )


def asof_self_join(
    df: DataFrame, key: str, min_lag: int, value: Column, output_col: str
) -> DataFrame:
    """Perform an as-of self-join without generating row pairs within a key.

    ``df`` needs bigint columns ``at`` and ``id`` and a boolean column ``asks``. Rows where ``asks``
    is true are returned with ``output_col``: the last non-null ``value`` among rows with the same
    key whose ``at`` is at least ``min_lag`` lower. Ties on ``at`` go to the highest ``id``.
    """
    is_probe = col("is_question")
    probe_flags = when(col("asks"), lit([False, True])).otherwise(lit([False]))
    with_probes = (
        df.withColumn("is_question", explode(probe_flags))
        .filter(is_probe | value.isNotNull())
        .withColumn("at", col("at") - when(is_probe, min_lag).otherwise(0))
    )
    order = ["at", "is_question", "id"]
    filled = add_previous_non_null(
        with_probes, [key], order, when(~is_probe, value), output_col
    )
    return filled.filter(is_probe).drop("asks", *order)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Flag hot keys as ``is_busy`` and add ``slice``, which increases with ``order`` within them.

    Other keys get slice 0. Rows that tie on ``order`` share a slice. Returns ``None`` if there
    are no hot keys.
    """
    row_count = df.count()
    slice_size = max(get_skew_threshold(df.sparkSession), row_count // MAX_SLICES)
    if row_count <= slice_size:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, slice_size)
    sort_key = struct(*order)
    boundaries = materialize(
        df.select(*keys, sort_key.alias("cut"))
        .sample(samples_per_slice / slice_size, seed=0)
        .withColumn("draw", row_number().over(Window.partitionBy(*keys).orderBy("cut")))
        .filter(col("draw") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_set("cut")).alias("cuts"))
    )
    max_boundaries = boundaries.agg(F.max(size("cuts"))).first()[0]
    if not max_boundaries:
        return None
    with_boundaries = df.join(broadcast(boundaries), list(keys), "left").withColumns(
        {"is_busy": col("cuts").isNotNull(), "sought": sort_key}
    )
    sliced = add_bucket_index(
        with_boundaries, col("cuts"), max_boundaries, col("sought"), "slice"
    )
    return sliced.drop("cuts", "sought")


def add_bucket_index(
    df: DataFrame,
    boundaries: Column,
    max_boundaries: int,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the number of ``boundaries`` less than or equal to ``value``.

    ``boundaries`` must be sorted and have at most ``max_boundaries`` elements.
    """
    df = df.withColumn(output_col, lit(0))
    # Binary search, resolving one bit of the index per step.
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = col(output_col) + 2**bit
        can_advance = try_element_at(boundaries, candidate) <= value
        df = df.withColumn(
            output_col, when(can_advance, candidate).otherwise(col(output_col))
        )
    # Each step references the previous one three times. For a join on the result, the optimizer
    # would inline them into an exponentially large expression; the generator prevents that.
    return df.withColumn(output_col, explode(array(output_col)))


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    # Lead with a hash: Spark sorts fastest on a key's 8-byte prefix, which ids tend to share.
    window = Window.partitionBy(xxhash64(*keys), *keys)
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _window_sums(
    value: Column, keys: Sequence[str], order: Sequence[str]
) -> dict[str, Column]:
    preceding_window = _preceding_rows_window(keys, order)
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "sum_before": zeroifnull(F.sum(value).over(preceding_window)),
        "sum_overall": F.sum(value).over(full_window),
    }
