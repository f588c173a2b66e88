"""Iterative sigma clipping, for mean wait times that are robust to data entry errors.

Each pass over the data aggregates a department's remaining waits into narrow log-scale bins, so the
bin count is independent of the row count. Clipping then iterates on the bins alone as long as both
bounds fall between bins. Only a bound that splits a bin requires another pass, so waits recorded in
whole or half minutes need just one.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    col,
    collect_list,
    exists,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from wardtally.operators.joins import lookup
from wardtally.operators.waits import filter_valid_waits
from wardtally.session import materialize

_BINS_PER_DOUBLING = 2048
_CLIP_ROUNDS_PER_PASS = 64
# Prevents rounding error from dropping a wait that lies exactly on a bound.
_TOLERANCE_FACTOR = 1 + 1e-12


def clipped_wait_means(archive: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Return each department's mean valid wait before and after sigma clipping.

    Waits more than ``num_stddevs`` population standard deviations from the mean are permanently
    dropped, repeating until convergence. ``rounds`` counts the iterations that dropped any.
    """
    if num_stddevs < 1:
        raise ValueError("fewer than one standard deviation could drop every wait")
    histogram = materialize(
        filter_valid_waits(archive).groupBy("department", "wait_time").count()
    )
    initial_state = _make_state(lit(-math.inf), lit(math.inf), lit(0), "going")
    clipped = _run_clipping_pass(
        histogram.withColumn("state", initial_state), num_stddevs
    )
    while not clipped.filter(col("state.status") != "done").isEmpty():
        bounds = clipped.select("department", "state", "values")
        joined = lookup(
            histogram, bounds, ["department"], matches="values", spread_by="wait_time"
        )
        in_bounds = col("wait_time").between(col("state.low"), col("state.high"))
        clipped = _run_clipping_pass(joined.filter(in_bounds), num_stddevs)
    raw_stats = histogram.groupBy("department").agg(
        F.sum("count").alias("waits"),
        (F.sum(col("count") * col("wait_time")) / F.sum("count")).alias("raw_mean"),
    )
    retained_bins = col("bins")
    return clipped.join(raw_stats, "department").select(
        "department",
        "waits",
        _sum_bins(retained_bins, lambda bin_: bin_["waits"]).cast("long").alias("kept"),
        "state.rounds",
        "raw_mean",
        _mean(retained_bins).alias("clipped_mean"),
        array_max(retained_bins["longest"]).alias("max_kept"),
    )


def _run_clipping_pass(histogram: DataFrame, num_stddevs: float) -> DataFrame:
    """Bin the waits and advance each department's ``state`` as far as its bins allow."""
    wait, count = col("wait_time"), col("count")
    bin_index = floor(log2(wait + 1) * _BINS_PER_DOUBLING)
    edge = F.pow(2, bin_index / _BINS_PER_DOUBLING) - 1
    # Normalize to the bin's lower edge to avoid precision loss and overflow when squaring.
    offset = (wait - col("edge")) / (col("edge") + 1)
    bin_stats = struct(
        "edge",
        F.sum(count).alias("waits"),
        F.sum(count * wait).alias("waited"),
        F.sum(count * offset).alias("offsets"),
        F.sum(count * offset**2).alias("squares"),
        F.min(wait).alias("shortest"),
        F.max(wait).alias("longest"),
    )

    def advance_state(state: Column, _: Column) -> Column:
        return when(
            state["status"] == "going", _clip_once(state, num_stddevs)
        ).otherwise(state)

    rounds = sequence(lit(1), lit(_CLIP_ROUNDS_PER_PASS))
    next_state = aggregate(
        rounds, col("state").withField("status", lit("going")), advance_state
    )
    return materialize(
        histogram.withColumn("edge", edge)
        .groupBy("department", "state", "edge")
        .agg(bin_stats.alias("bin"), F.count("*").alias("values"))
        .groupBy("department", "state")
        .agg(
            sort_array(collect_list("bin")).alias("bins"),
            F.sum("values").alias("values"),
        )
        .withColumn("state", next_state)
        .withColumn("bins", _bins_in_range(col("state")))
    )


def _clip_once(state: Column, num_stddevs: float) -> Column:
    """Return the next state: ``done`` if nothing is dropped, ``split`` if a bound splits a bin."""

    def apply_bounds(bins: Column, low: Column, high: Column) -> Column:
        def has_outliers(bin_: Column) -> Column:
            return (bin_["shortest"] < low) | (bin_["longest"] > high)

        def is_split(bin_: Column) -> Column:
            return (
                has_outliers(bin_)
                & (bin_["longest"] >= low)
                & (bin_["shortest"] <= high)
            )

        next_fields = (
            greatest(low, state["low"]),
            least(high, state["high"]),
            state["rounds"] + 1,
        )
        return (
            when(exists(bins, is_split), _make_state(*next_fields, "split"))
            .when(exists(bins, has_outliers), _make_state(*next_fields, "going"))
            .otherwise(state.withField("status", lit("done")))
        )

    def clip_bins(bins: Column, mean: Column) -> Column:
        max_deviation = num_stddevs * _TOLERANCE_FACTOR * _stddev(bins, mean)
        return _evaluate_once(
            max_deviation, lambda delta: apply_bounds(bins, mean - delta, mean + delta)
        )

    return _evaluate_once(
        _bins_in_range(state),
        lambda bins: _evaluate_once(_mean(bins), lambda mean: clip_bins(bins, mean)),
    )


def _make_state(low: Column, high: Column, rounds: Column, status: str) -> Column:
    return struct(
        low.alias("low"),
        high.alias("high"),
        rounds.alias("rounds"),
        lit(status).alias("status"),
    )


def _bins_in_range(state: Column) -> Column:
    return F.filter(
        "bins", lambda bin_: bin_["shortest"].between(state["low"], state["high"])
    )


def _mean(bins: Column) -> Column:
    return _sum_bins(bins, lambda bin_: bin_["waited"]) / _sum_bins(
        bins, lambda bin_: bin_["waits"]
    )


def _stddev(bins: Column, mean: Column) -> Column:
    normalizer = mean + 1

    def sum_squares(bin_: Column) -> Column:
        shift = (bin_["edge"] - mean) / normalizer
        scale = (bin_["edge"] + 1) / normalizer
        offset_terms = scale * (scale * bin_["squares"] + 2 * shift * bin_["offsets"])
        multi_value_sum = offset_terms + bin_["waits"] * shift**2
        single_value_sum = bin_["waits"] * ((bin_["longest"] - mean) / normalizer) ** 2
        return when(bin_["shortest"] == bin_["longest"], single_value_sum).otherwise(
            multi_value_sum
        )

    return normalizer * sqrt(
        _sum_bins(bins, sum_squares) / _sum_bins(bins, lambda bin_: bin_["waits"])
    )


def _sum_bins(bins: Column, value_fn) -> Column:
    return aggregate(bins, lit(0.0), lambda acc, bin_: acc + value_fn(bin_))


def _evaluate_once(value: Column, fn) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once instead of at every reference."""
    return transform(array(value), fn)[0]
