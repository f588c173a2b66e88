"""Pairwise comparison of rows within hash buckets of any size.

Row pairs are never shuffled. Each group is split into blocks of bounded size. Every block of query
rows (``ask_block``) is paired with every block of candidate rows (``answer_block``) to form a
*tile*, which is processed by a single task.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from wardtally.llm.arrays import is_run_start
from wardtally.llm.frames import ScratchStore
from wardtally.llm.workers import prepare_workers

TILE_KEYS = ["group", "ask_block", "answer_block"]


def with_bucket_leaders(entries: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Keep entries whose bigint ``bucket`` has multiple nodes; add the smallest as ``leader``."""
    shared_buckets = scratch.store(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.max("node").alias("last"))
        .filter(col("leader") < col("last"))
        .drop("last")
    )
    return entries.join(shared_buckets.hint("shuffle_hash"), "bucket")


def assign_tiles(
    node: Column, is_query: bool, query_blocks: Column, candidate_blocks: Column
) -> Column:
    """Return a row's tiles for a single role, either query or candidate.

    The result is an array of (``ask_block``, ``answer_block``, ``asks``) structs.
    """
    own_blocks, other_blocks = (
        (query_blocks, candidate_blocks)
        if is_query
        else (candidate_blocks, query_blocks)
    )
    own_block = pmod(xxhash64(node), own_blocks).cast("int")

    def make_tile(other_block: Column) -> Column:
        query, candidate = (
            (own_block, other_block) if is_query else (other_block, own_block)
        )
        return struct(
            query.alias("ask_block"),
            candidate.alias("answer_block"),
            lit(is_query).alias("asks"),
        )

    return transform(sequence(lit(0), other_blocks.cast("int") - 1), make_tile)


def assign_tile_roles(
    node: Column, is_query: Column, query_blocks: Column, candidate_blocks: Column
) -> Column:
    """Return a row's candidate tiles, plus its query tiles if ``is_query`` is true."""
    query_tiles, candidate_tiles = (
        assign_tiles(node, role, query_blocks, candidate_blocks)
        for role in (True, False)
    )
    return when(is_query, concat(query_tiles, candidate_tiles)).otherwise(
        candidate_tiles
    )


def map_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], dict[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply ``compare(queries, candidates)`` to each tile with both, and combine the results."""
    prepare_workers(df.sparkSession)

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            is_query = batch["asks"].to_numpy(zero_copy_only=False)
            query_starts = offsets[1:] - np.add.reduceat(
                is_query, offsets[:-1], dtype=np.int64
            )
            results = [
                compare(batch[query_start:stop], batch[start:query_start])
                for start, query_start, stop in zip(offsets, query_starts, offsets[1:])
                if start < query_start < stop
            ]
            if results:
                columns = {
                    name: np.concatenate([x[name] for x in results])
                    for name in results[0]
                }
                yield pa.record_batch(columns)

    sorted_df = df.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS, "asks")
    return sorted_df.mapInArrow(compare_tiles, schema)


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to tile boundaries, yielding each batch with its tile offsets."""
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        starts = np.flatnonzero(
            is_run_start(*(batch[name].to_numpy() for name in TILE_KEYS))
        )
        if len(starts) > 1:
            yield batch[: starts[-1]], starts
        if len(starts):
            pending = batch[starts[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])
