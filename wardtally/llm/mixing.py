"""Source mixing to target weights using Pareto order sampling (Rosén, 1997).

Each document has an expected number of copies. The integer part is guaranteed, and the fractional
part is the inclusion probability of one more copy. Within a source, documents are ranked by the
odds of a uniform random value divided by the odds of that probability, and the lowest ranks form a
sample whose size is fixed in advance.

Only built-in Spark functions are used, and no text is shuffled as long as the per-source table is
small enough to broadcast.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wardtally.llm.frames import (
    WORD_PATTERN,
    join_lookup,
    scratch_space,
    store,
    unique_column_name,
)
from wardtally.operators.joins import broadcast_if_small
from wardtally.operators.ordered import add_row_number, add_prefix_sums

# Number of rank histogram bins per source. Only the bin containing the cutoff is sorted.
_RANK_BINS = 4096


def round_robin_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, null last."""
    sources = store(documents.select("source").distinct())
    with_sort_keys = sources.withColumns(
        {"all": lit(0), "unnamed": col("source").isNull()}
    )
    pattern_index = (col("place") - 1) % len(pattern)
    weight = lit([float(weight) for weight in pattern])[pattern_index.cast("int")]
    numbered = add_row_number(with_sort_keys, ["all"], ["unnamed", "source"], "place")
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    length_bias: float = 0.25,
    sample_unit: Literal["words", "documents"] = "words",
    seed: int = 0,
) -> DataFrame:
    """Plan a mix, adding ``size``, ``source_size``, ``target``, ``expected_copies`` and ``copies``.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated to sources
    by ``weights`` (columns ``source`` and ``weight``). Each target is capped at ``max_copies`` times
    the source's size, and the excess is redistributed to the other sources. Within a source, a
    document's expected copies are proportional to ``size ** length_bias``, capped at ``max_copies``.
    The default slightly favours long documents, which are useful for long-context training.

    The sample size is fixed in units of ``sample_unit``. With words, each source is within half a
    document of its target. With documents, it meets its target in expectation.

    A null source is treated as a separate source, and sources without a weight are not sampled. A
    null or blank text has size 0 and no copies. The random value depends only on ``seed``,
    ``doc_id`` and ``text``, so sampling is deterministic and duplicate rows are selected or
    rejected together.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    sample_hash = xxhash64(lit(seed), "doc_id", "text")
    with scratch_space(documents.sparkSession) as scratch:
        doc_sizes = scratch.store(
            documents.select(
                _source_key().alias("key"),
                word_count.alias("size"),
                sample_hash.alias("draw"),
            )
        )
        size_histogram = scratch.store(
            doc_sizes.groupBy("key", "size").agg(F.sum("size").alias("words"))
        )
        targets = scratch.store(
            _compute_source_targets(size_histogram, weights, share, max_copies)
        )
        rates = scratch.store(
            _compute_sampling_rates(size_histogram, targets, max_copies, length_bias)
        )
        expected = _expected_copies(col("rate"), col("size"), max_copies, length_bias)
        candidates = doc_sizes.join(broadcast_if_small(rates), "key").select(
            "key",
            (expected % 1).alias("chance"),
            _pareto_rank(col("draw"), expected % 1).alias("rank"),
            {"words": col("size"), "documents": lit(1)}[sample_unit].alias("units"),
        )
        source_plans = store(
            rates.join(
                _compute_rank_cutoffs(candidates.filter("chance > 0")), "key", "left"
            )
        )

    lookup_col = unique_column_name(documents, "plan")
    plan = col(lookup_col)
    expected = col("expected_copies")
    is_sampled = _pareto_rank(sample_hash, expected % 1) <= plan["cut"]
    return (
        join_lookup(
            documents, broadcast_if_small(source_plans), lookup_col, key=_source_key()
        )
        .withColumns(
            {
                "size": word_count,
                "source_size": plan["source_size"],
                "target": plan["target"],
            }
        )
        .withColumn(
            "expected_copies",
            _expected_copies(plan["rate"], col("size"), max_copies, length_bias),
        )
        .withColumn(
            "copies", (floor(expected) + when(is_sampled, 1).otherwise(0)).cast("int")
        )
        .drop(lookup_col)
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mix by repeating each row of a plan ``copies`` times."""
    copy_col = unique_column_name(plan, "copy")
    return plan.withColumn(copy_col, explode(array_repeat(lit(0), "copies"))).drop(
        copy_col
    )


def _source_key() -> Column:
    """Return a non-null string join key for ``source``."""
    return coalesce(concat(lit("="), "source"), lit(""))


def _compute_source_targets(
    size_histogram: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's actual and target word counts."""
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    total_words = size_histogram.agg(F.sum("words")).first()[0] or 0
    sources = (
        size_histogram.groupBy("key")
        .agg(F.sum("words").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
        .withColumn("room", col("source_size") * max_copies)
    )
    capacities = sources.withColumns(
        {"key": lit(""), "amount": lit(float(share * total_words))}
    )
    solution = _solve_water_filling(capacities).first()
    target = least(
        col("room"), col("weight") * (solution["level"] if solution else 0.0)
    )
    return sources.select("key", "source_size", target.alias("target"))


def _compute_sampling_rates(
    size_histogram: DataFrame, targets: DataFrame, max_copies: int, length_bias: float
) -> DataFrame:
    """Add to ``targets`` the ``rate`` at which a source's expected word count meets its target."""
    capacities = size_histogram.join(broadcast_if_small(targets), "key").select(
        "key",
        col("target").alias("amount"),
        (col("words") * F.pow("size", length_bias)).alias("weight"),
        (col("words") * max_copies).alias("room"),
    )
    return targets.join(
        _solve_water_filling(capacities).withColumnRenamed("level", "rate"),
        "key",
        "left",
    )


def _solve_water_filling(capacities: DataFrame) -> DataFrame:
    """Find the ``level`` per ``key`` at which the sum of min(room, level * weight) is ``amount``.

    Rows are ordered by the level at which they reach capacity. Assuming any prefix is saturated
    gives a lower bound on the level, and the correct prefix gives it exactly, so take the maximum.
    """
    saturation_levels = capacities.filter("weight > 0 AND room > 0").withColumn(
        "full_at", col("room") / col("weight")
    )
    sort_keys = ["full_at", "room"]
    # Merge rows that tie on saturation level so that both prefix sums use the same order.
    merged = saturation_levels.groupBy("key", "amount", "full_at").agg(
        F.sum("room").alias("room"), F.sum("weight").alias("weight")
    )
    with_capacity_sums = add_prefix_sums(
        merged, ["key"], sort_keys, col("room")
    ).withColumnRenamed("sum_before", "held")
    with_weight_sums = add_prefix_sums(
        with_capacity_sums, ["key"], sort_keys, col("weight")
    )
    unsaturated_weight = greatest(col("sum_overall") - col("sum_before"), col("weight"))
    level = (col("amount") - col("held")) / unsaturated_weight
    return with_weight_sums.groupBy("key").agg(F.max(level).alias("level"))


def _expected_copies(
    rate: Column, size: Column, max_copies: int, length_bias: float
) -> Column:
    # Round so that floating-point error cannot leave a whole number of copies just below its value.
    expected = rint(least(rate * F.pow(size, length_bias), lit(max_copies)) * 1e9) / 1e9
    return when(size > 0, expected).otherwise(0.0)


def _pareto_rank(sample_hash: Column, inclusion_prob: Column) -> Column:
    """Return the odds ratio of a uniform value to ``inclusion_prob``, or null if that is 0."""
    uniform = (shiftrightunsigned(sample_hash, 12) + 0.5) / 2.0**52
    return try_divide(uniform / (1 - uniform), inclusion_prob / (1 - inclusion_prob))


def _compute_rank_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find the rank cutoff (``cut``) per source whose sample is closest to the expected size."""
    binned = candidates.withColumn(
        "bin", floor(_RANK_BINS * (1 - 1 / (1 + col("rank"))))
    )
    source_window = Window.partitionBy("key")
    preceding_units = F.sum("in_bin").over(source_window.orderBy("bin")) - col("in_bin")
    cutoff_bins = store(
        binned.groupBy("key", "bin")
        .agg(
            F.sum("units").alias("in_bin"),
            F.sum(col("units") * col("chance")).alias("due"),
            F.max("rank").alias("top"),
        )
        .withColumn(
            "lacking", F.round(F.sum("due").over(source_window), 4) - preceding_units
        )
        .withColumn("rank_before", lag("top").over(source_window.orderBy("bin")))
        .filter("lacking > 0 AND lacking <= in_bin")
        .select("key", "bin", "lacking", "rank_before")
    )
    cutoff_candidates = (
        binned.join(broadcast_if_small(cutoff_bins), ["key", "bin"])
        .groupBy("key", "lacking", "rank_before", "rank")
        .agg(F.sum("units").alias("units"))
    )
    fits_budget = col("sum_before") + col("units") / 2 <= col("lacking")
    return (
        add_prefix_sums(cutoff_candidates, ["key"], ["rank"], col("units"))
        .groupBy("key")
        .agg(
            F.max(when(fits_budget, col("rank")).otherwise(col("rank_before"))).alias(
                "cut"
            )
        )
    )
