"""Sort a corpus into shards of similar byte size using histogram sort (Kalé and Krishnan, 1993).

Splitters are computed before any text is shuffled. Each pass aggregates exact byte and row counts
between candidate keys across all partitions, and the next pass refines only the key ranges that
still contain an unresolved splitter. The texts are then shuffled once into range partitions,
several per shard, so that a shard is not bottlenecked on a single task.
"""

from bisect import bisect_left, bisect_right
from itertools import accumulate
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    split,
    xxhash64,
    zeroifnull,
)

from wardtally.llm.frames import (
    join_lookup,
    num_chunks,
    scratch_space,
    shuffle_partitions,
    store,
    text_digest,
    unique_column_name,
)
from wardtally.operators.ordered import add_bucket_index

# Capped because the driver collects a few hundred counts per range.
MAX_RANGES = 20_000


class _KeyRange(NamedTuple):
    """Statistics for the rows between two adjacent candidate keys."""

    low: str
    high: str
    size: int
    rows: int


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus 1) and zero-based ``shard`` and ``slot``.

    Shards and their slots follow the byte order of the string or binary ``key``; a null key is
    treated as empty. The default is a deterministic pseudorandom order that keeps duplicate texts
    adjacent. Duplicates share a shard unless that would exceed the tolerance.

    Each shard's starting byte offset differs from its target by at most ``tolerance`` times the
    shard size or half the largest row, whichever is greater. Rows with duplicate keys (by default,
    the same ``doc_id`` and ``text``) are adjacent in arbitrary order. If there are too many for one
    task or for the tolerance, they are also split, at the cost of an extra write of the corpus. A
    null text has size 1. If there are too few rows, some shards are empty.
    """
    if not 1 <= shards <= MAX_RANGES:
        raise ValueError(f"shards must be between 1 and {MAX_RANGES}")
    spark = documents.sparkSession
    size = zeroifnull(octet_length("text")).cast("long") + 1
    if key is None:
        hex_key = concat(F.hex(text_digest()), lpad(F.hex(xxhash64("doc_id")), 16, "0"))
    else:
        hex_key = coalesce(F.hex(key.cast("binary")), lit(""))
    ranges_per_shard = min(
        num_chunks(shuffle_partitions(spark), shards), MAX_RANGES // shards
    )
    sort_col, range_col, lookup_col = (
        unique_column_name(documents, name) for name in ("order", "range", "place")
    )

    def compute_splits(df: DataFrame) -> tuple[list[str], list[int]] | None:
        with scratch_space(spark) as scratch:
            keys = scratch.store(
                df.select(col(sort_col).alias("key"), size.alias("size"))
            )
            return find_splitters(keys, shards, ranges_per_shard, tolerance)

    keyed = documents.withColumn(sort_col, hex_key)
    if (splits := compute_splits(keyed)) is None:
        keyed = _make_keys_unique(keyed, sort_col)
        splits = compute_splits(keyed)
    splitters, row_offsets = splits

    range_lookup = [
        (
            range_id,
            range_id // ranges_per_shard,
            offset - row_offsets[range_id - range_id % ranges_per_shard],
        )
        for range_id, offset in enumerate(row_offsets)
    ]
    range_lookup = spark.createDataFrame(
        range_lookup, "number int, shard int, first_slot long"
    )
    boundaries = split(lit(",".join(splitters)), ",")
    bucketed = add_bucket_index(
        keyed, boundaries, len(splitters), col(sort_col), range_col
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(sort_col)) - 1
    )
    indexed = bucketed.repartitionById(len(row_offsets), range_col).withColumn(
        "slot", index_in_range
    )
    return (
        join_lookup(indexed, broadcast(range_lookup), lookup_col, number=col(range_col))
        .withColumns({"size": size, "shard": col(lookup_col)["shard"]})
        .withColumn("slot", col(lookup_col)["first_slot"] + col("slot"))
        .drop(sort_col, range_col, lookup_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys: DataFrame, shards: int, ranges_per_shard: int, tolerance: float
) -> tuple[list[str], list[int]] | None:
    """Return the start key of each range except the first, and the row offset of every range.

    Each row of ``keys`` has a ``key`` of uppercase hex digits and dashes, and a ``size``.
    Returns ``None`` if a splitter would have to fall between rows with duplicate keys.
    """
    num_ranges = shards * ranges_per_shard
    *global_stats, max_row_size = keys.agg(
        *_key_range_aggregates(), F.max("size")
    ).first()
    if max_row_size is None:
        return [], [0]
    key_ranges = [_KeyRange(*global_stats)]
    total = key_ranges[0].size
    # Range boundaries inside a shard only affect task load balancing, so they can be less precise.
    shard_tol, range_tol = (
        max(x, max_row_size / 2)
        for x in (tolerance * total / shards, total / num_ranges / 4)
    )
    targets = [
        (total * k / num_ranges, range_tol if k % ranges_per_shard else shard_tol)
        for k in range(1, num_ranges)
    ]
    while True:
        byte_offsets = [0, *accumulate(key_range.size for key_range in key_ranges)]
        coarse = set()
        for target, max_error in targets:
            enclosing_range = key_ranges[bisect_right(byte_offsets, target) - 1]
            if (
                abs(byte_offsets[_nearest_index(byte_offsets, target)] - target)
                > max_error
                and enclosing_range.rows > 1
            ):
                coarse.add(enclosing_range)
        if not coarse:
            break
        if any(key_range.low == key_range.high for key_range in coarse):
            return None
        key_ranges = _split_coarse_ranges(keys, key_ranges, coarse)
    split_indices = [_nearest_index(byte_offsets, target) for target, _ in targets]
    start_keys = [
        *(key_range.low for key_range in key_ranges),
        key_ranges[-1].high + "0",
    ]
    row_offsets = [0, *accumulate(key_range.rows for key_range in key_ranges)]
    return [start_keys[i] for i in split_indices], [
        0,
        *(row_offsets[i] for i in split_indices),
    ]


def _make_keys_unique(df: DataFrame, key: str) -> DataFrame:
    """Append a unique id to each key and materialize the result so retries cannot change it."""
    row_id = lpad(F.hex(monotonically_increasing_id()), 16, "0")
    # A dash sorts before every digit, so a key still sorts before any key it is a prefix of.
    return store(df.withColumn(key, concat(key, lit("-"), row_id)))


def _key_range_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), count("*")]


def _nearest_index(sorted_values: list[int], target: float) -> int:
    index = bisect_left(sorted_values, target)
    return index - (target - sorted_values[index - 1] < sorted_values[index] - target)


def _split_coarse_ranges(
    keys: DataFrame, key_ranges: list[_KeyRange], coarse: set[_KeyRange]
) -> list[_KeyRange]:
    """Split each coarse range on the first digit where its keys differ, in a single pass."""
    prefixes = [
        (commonprefix([key_range.low, key_range.high]), key_range.low, key_range.high)
        for key_range in coarse
    ]
    prefix_lengths = sorted({len(prefix) for prefix, _, _ in prefixes})
    prefix_lookup = keys.sparkSession.createDataFrame(
        prefixes, "stem string, low string, high string"
    )
    subranges = (
        keys.withColumn("depth", explode(lit(prefix_lengths)))
        .filter(length("key") >= col("depth"))
        .withColumn("stem", left("key", "depth"))
        .join(broadcast(prefix_lookup), "stem")
        .filter(col("key").between(col("low"), col("high")))
        .groupBy(left("key", col("depth") + 1))
        .agg(*_key_range_aggregates())
        .collect()
    )
    return sorted(set(key_ranges) - coarse | {_KeyRange(*row[1:]) for row in subranges})
