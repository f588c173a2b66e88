"""Find passages whose anchor also occurs in another text, without shuffling any text.

Only these passages can contain duplicates. Each anchor is shuffled as a bucket id and a 32-bit
*tag*, so there may be a few false positives but no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, desc, flatten, xxhash64

from wardtally.llm.arrays import (
    isin_sorted,
    list_array,
    splitmix64,
    is_run_start,
    deduplicate_best_effort,
)
from wardtally.llm.frames import num_chunks, shuffle_partitions
from wardtally.llm.passages import split_passages

# Maximum number of most frequent anchors to broadcast. They only affect partitioning.
MAX_HOT_ANCHORS = 4_000_000
_SAMPLES_PER_HOT_ANCHOR = 16
_ANCHORS_PER_BUCKET = 640_000


def find_shared_passages(
    texts: DataFrame, window: int, num_passages: int, hot_threshold: float
) -> DataFrame:
    """Return the ``starts`` of potentially shared passages for each text ``key`` (its xxhash64).

    ``texts`` has ``digest`` and binary ``text`` columns, and about ``num_passages`` passages. A start
    is bitwise inverted, making it negative, if its anchor has more than ``hot_threshold`` passages.
    """
    spark = texts.sparkSession
    num_partitions = shuffle_partitions(spark)
    buckets = num_partitions * num_chunks(
        num_passages, num_partitions * _ANCHORS_PER_BUCKET
    )
    hot_anchors = _find_hot_anchors(
        texts, window, max(hot_threshold, num_passages / MAX_HOT_ANCHORS)
    )
    partition_fn = partial(
        _partition_anchors,
        busy=spark.sparkContext.broadcast(hot_anchors),
        window=window,
        buckets=buckets,
    )
    return (
        texts.select("digest", xxhash64("text").alias("key"), "text")
        .mapInArrow(partition_fn, "bucket int, tags binary, keys binary, starts binary")
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _filter_shared_passages(bucket, hot_threshold),
            "key long, starts array<int>",
        )
        .groupBy("key")
        .agg(flatten(collect_list("starts")).alias("starts"))
    )


def _find_hot_anchors(texts: DataFrame, window: int, min_passages: float) -> np.ndarray:
    """Return the sorted anchors estimated from a sample to have at least ``min_passages`` passages."""

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for passages in split_passages(batch["text"], window):
                yield pa.record_batch({"anchor": passages.anchors.view(np.int64)})

    fraction = min(1.0, _SAMPLES_PER_HOT_ANCHOR / min_passages)
    sampled_anchors = (
        texts.select("text")
        .sample(fraction, seed=0)
        .mapInArrow(extract_anchors, "anchor long")
    )
    hot_anchors = (
        sampled_anchors.groupBy("anchor")
        .count()
        .filter(col("count") >= fraction * min_passages)
    )
    top_anchors = hot_anchors.orderBy(desc("count")).limit(MAX_HOT_ANCHORS).toArrow()
    return np.sort(top_anchors["anchor"].to_numpy().view(np.uint64))


def _partition_anchors(
    batches: Iterable[pa.RecordBatch], busy: Broadcast, window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per batch and bucket with the packed tags, keys and starts of its passages."""
    # Duplicate texts would only add load to the same buckets.
    for batch in deduplicate_best_effort(batches, "digest"):
        chunks = [
            (
                x.anchors,
                batch["key"].to_numpy()[x.rows],
                x.starts_in_text.astype(np.int32),
            )
            for x in split_passages(batch["text"], window)
        ]
        anchors, keys, starts = map(np.concatenate, zip(*chunks))
        # Hot anchors are known to be shared. Tag them 0 and partition by text and offset to avoid skew.
        is_hot = isin_sorted(anchors, busy.value)
        tags = np.where(is_hot, 0, anchors | 1).astype(np.uint32)
        anchors[is_hot] = splitmix64((keys[is_hot] + starts[is_hot]).view(np.uint64))
        bucket_ids = (anchors >> 32).astype(np.uint32) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        bucket_offsets = np.flatnonzero(is_run_start(bucket_ids[order]))
        bounds = np.append(bucket_offsets, len(order))
        packed = [
            _pack_binary(column[order], bounds) for column in (tags, keys, starts)
        ]
        unique_bucket_ids = bucket_ids[order[bucket_offsets]].astype(np.int32)
        yield pa.record_batch(
            [unique_bucket_ids, *packed], ["bucket", "tags", "keys", "starts"]
        )


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice between adjacent bounds into a binary value that Spark shuffles unparsed."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _filter_shared_passages(bucket: pa.Table, hot_threshold: float) -> pa.Table:
    tags, keys, starts = (
        np.frombuffer(b"".join(bucket[name].to_pylist()), dtype)
        for name, dtype in (
            ("tags", np.uint32),
            ("keys", np.int64),
            ("starts", np.int32),
        )
    )
    tag_order = np.argsort(tags)
    tags = tags[tag_order]
    keys = keys[tag_order]
    starts = starts[tag_order]
    is_start = is_run_start(tags)
    run_ids = np.cumsum(is_start)
    has_multiple_texts = np.bincount(run_ids, is_run_start(keys) & ~is_start) > 0
    is_hot = (tags == 0) | (np.bincount(run_ids)[run_ids] > hot_threshold)
    is_shared = (tags == 0) | has_multiple_texts[run_ids]
    keys = keys[is_shared]
    starts = np.where(is_hot, ~starts, starts)[is_shared]

    text_order = np.lexsort((starts, keys))
    text_order = text_order[is_run_start(keys[text_order], starts[text_order])]
    key_offsets = np.flatnonzero(is_run_start(keys[text_order]))
    start_lists = list_array(
        starts[text_order], np.append(key_offsets, len(text_order))
    )
    return pa.table({"key": keys[text_order[key_offsets]], "starts": start_lists})
