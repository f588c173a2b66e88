"""Remove passages duplicated from earlier documents, using a bucketed suffix array.

Suffixes are partitioned by the anchor of their leading bytes (see ``passages``), which co-locates
those with the same prefix. An initial anchor-only shuffle finds the buckets with more than one
text; the rest cannot contain duplicates, so their bytes are never shuffled. Each task sorts its
suffixes blockwise with a difference cover (see ``suffix_array``). Adjacent suffixes with a long
enough common prefix form a run, and only the earliest document in each run keeps its bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    first,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from wardtally.llm.arrays import (
    isin_sorted,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    is_run_start,
)
from wardtally.llm.frames import (
    join_lookup,
    num_chunks,
    scratch_space,
    doc_id_sort_key,
    shuffle_partitions,
    store,
    text_bytes,
    text_digest,
    unique_column_name,
)
from wardtally.llm.passages import Passages, split_passages, mean_windows_per_passage
from wardtally.llm.shared_passages import find_shared_passages
from wardtally.llm.suffix_array import SuffixSorter
from wardtally.llm.workers import prepare_workers

_MAX_CACHED_WINDOWS = 200_000
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    documents: DataFrame, *, min_length: int = 50, task_passages: int = 40_000
) -> DataFrame:
    """Add ``removed`` (byte spans duplicated from an earlier document) and the ``remaining`` bytes.

    A byte of the UTF-8 text is removed if it falls in a window of ``min_length`` bytes that also
    occurs in the original text of a document with a smaller ``doc_id``. Spans are maximal, sorted,
    zero-based and exclusive of ``stop``. They may split a multibyte character, so ``remaining`` is
    binary. Each task sorts up to about ``task_passages`` passages at a time.

    A null text is treated as empty. A null ``doc_id`` sorts last. Rows with the same id, including
    duplicate rows, are not deduplicated against each other.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8")
    spark = documents.sparkSession
    prepare_workers(spark)
    num_partitions = shuffle_partitions(spark)
    texts = documents.select(
        doc_id_sort_key().alias("rank"),
        text_digest().alias("digest"),
        text_bytes().alias("text"),
    )
    with scratch_space(spark) as scratch:
        nodes = scratch.store(
            texts.groupBy("digest", xxhash64("text").alias("key"))
            .agg(F.min("rank").alias("rank"), F.sum(length("text")).alias("bytes"))
            .withColumn("node", monotonically_increasing_id())
        )
        num_passages = (
            nodes.agg(F.sum("bytes")).first()[0] or 0
        ) // mean_windows_per_passage(min_length)
        shared_starts = scratch.store(
            find_shared_passages(texts, min_length, num_passages, task_passages / 4)
        )
        num_shared = shared_starts.agg(F.sum(F.size("starts"))).first()[0]
        buckets = num_partitions * num_chunks(
            num_shared, num_partitions * task_passages
        )
        candidates = nodes.join(shared_starts, "key").select(
            "digest", "node", "rank", "starts"
        )
        spans = _find_repeated_spans(texts, candidates, min_length, buckets)
        span_lookup = store(
            nodes.join(spans, "node", "left").select("digest", "rank", "spans")
        )

    lookup_col = unique_column_name(documents, "outcome")
    result = col(lookup_col)
    size = length(text_bytes())
    is_exact_duplicate = (result["rank"] < doc_id_sort_key()) & (size >= min_length)
    full_span = array(struct(lit(0).alias("start"), size.alias("stop")))
    removed = when(is_exact_duplicate, full_span).otherwise(result["spans"])
    return (
        join_lookup(documents, span_lookup, lookup_col, digest=text_digest())
        .withColumn("removed", coalesce(removed, array().cast(_SPANS_TYPE)))
        .withColumn(
            "remaining", arrow_udf(_remove_spans, "binary")(text_bytes(), "removed")
        )
        .drop(lookup_col)
    )


def _find_repeated_spans(
    texts: DataFrame, candidates: DataFrame, window: int, buckets: int
) -> DataFrame:
    """Find the ``spans`` to remove from the earliest document of each ``node``."""
    return (
        texts.groupBy("digest")
        .agg(first("text").alias("text"))
        .join(candidates, "digest")
        .mapInArrow(
            partial(_partition_passages, window=window, buckets=buckets),
            "bucket int, node long, rank long, start int, windows int, content binary",
        )
        .repartitionById(shuffle_partitions(texts.sparkSession), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _find_bucket_duplicates(bucket, window),
            "node long, span long",
        )
        .groupBy("node")
        .agg(collect_list("span").alias("spans"))
        .withColumn("spans", arrow_udf(_merge_spans, _SPANS_TYPE)("spans"))
    )


def _partition_passages(
    batches: Iterable[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Assign candidate passages to buckets. Passages with a hot anchor are partitioned per window.

    For identical hot windows, a task emits the content only for the earliest document it has seen.
    The rest are known duplicates and are emitted with null content.
    """
    min_rank_cache: dict[bytes, int] = {}
    for batch in batches:
        nodes, ranks = batch["node"].to_numpy(), batch["rank"].to_numpy()
        parent_rows = batch["starts"].value_parent_indices().to_numpy()
        starts = batch["starts"].flatten().to_numpy()
        # Each array also contains the other's starts, as negative values that match no position key.
        cold_keys, hot_keys = (
            np.sort(parent_rows << 32 | x) for x in (starts, ~starts)
        )

        def build_batch(
            passages: Passages, hashes: np.ndarray, contents: list
        ) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "bucket": (hashes % buckets).astype(np.int32),
                    "node": nodes[passages.rows],
                    "rank": ranks[passages.rows],
                    "start": passages.starts_in_text.astype(np.int32),
                    "windows": passages.windows.astype(np.int32),
                    "content": pa.array(contents, pa.binary()),
                }
            )

        output_batches = []
        for passages in split_passages(batch["text"], window):
            position_keys = passages.rows << 32 | passages.starts_in_text
            cold_passages = passages[isin_sorted(position_keys, cold_keys)]
            hot_windows = passages[
                isin_sorted(position_keys, hot_keys)
            ].single_windows()
            output_batches.append(
                build_batch(
                    cold_passages, cold_passages.anchors, cold_passages.contents(window)
                )
            )
            is_duplicate = _check_and_cache_windows(
                hot_windows.contents(window), ranks[hot_windows.rows], min_rank_cache
            )
            duplicates, contents = hot_windows[is_duplicate].joined(), hot_windows[
                ~is_duplicate
            ].contents(window)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
            output_batches.append(
                build_batch(hot_windows[~is_duplicate], hashes, contents)
            )
            hashes = splitmix64(nodes[duplicates.rows].view(np.uint64))
            output_batches.append(build_batch(duplicates, hashes, [None] * len(hashes)))
        yield pa.concat_batches(output_batches)


def _check_and_cache_windows(
    windows: list[bytes], ranks: np.ndarray, min_rank_cache: dict
) -> np.ndarray:
    """Cache each window's minimum rank and flag the windows seen in an earlier document."""
    if len(min_rank_cache) > _MAX_CACHED_WINDOWS:
        min_rank_cache.clear()
    for content, rank in zip(windows, ranks.tolist()):
        if min_rank_cache.setdefault(content, rank) > rank:
            min_rank_cache[content] = rank
    return np.fromiter(map(min_rank_cache.get, windows), np.int64) < ranks


def _find_bucket_duplicates(bucket: pa.Table, window: int) -> pa.Table:
    """Find a bucket's spans that occur in an earlier document, packing start and stop in a bigint."""
    nodes, ranks, starts, windows = (
        bucket[name].to_numpy().astype(np.int64)
        for name in ("node", "rank", "start", "windows")
    )
    encoded = bucket["content"].combine_chunks().dictionary_encode()
    contents = encoded.dictionary.to_pylist()
    has_content = encoded.is_valid().to_numpy(zero_copy_only=False)
    content_ids = encoded.indices.drop_null().to_numpy()
    lengths = np.array([len(content) for content in contents], np.int64)
    offsets = lengths_to_offsets(lengths)[:-1]

    # Compute each position's minimum document rank, first per passage and then per run of suffixes.
    min_ranks = np.full(len(contents), np.iinfo(np.int64).max)
    np.minimum.at(min_ranks, content_ids, ranks[has_content])
    min_ranks = np.repeat(min_ranks, lengths)
    sorter = SuffixSorter(b"".join(contents))
    for order in sorter.buckets(concat_ranges(offsets, lengths - window + 1)):
        is_start = sorter.differs_from_last(order, window)
        run_min_ranks = np.minimum.reduceat(min_ranks[order], np.flatnonzero(is_start))
        min_ranks[order] = run_min_ranks[np.cumsum(is_start) - 1]

    rows = np.repeat(np.arange(len(bucket)), windows)
    is_duplicate = ~has_content[rows]
    positions = concat_ranges(offsets[content_ids], windows[has_content])
    is_duplicate[~is_duplicate] = min_ranks[positions] < np.repeat(
        ranks[has_content], windows[has_content]
    )
    rows = rows[is_duplicate]
    text_offsets = concat_ranges(starts, windows)[is_duplicate]
    is_start = is_run_start(rows, text_offsets - np.arange(len(text_offsets)))
    stops = text_offsets[np.roll(is_start, -1)] + window
    return pa.table(
        {"node": nodes[rows[is_start]], "span": text_offsets[is_start] << 32 | stops}
    )


def _merge_spans(packed: pa.Array) -> pa.Array:
    """Sort each list of spans and merge those that are adjacent or overlapping."""
    rows = packed.value_parent_indices().to_numpy()
    spans = packed.flatten().to_numpy()
    starts = np.sort(rows << 32 | spans >> 32)
    stops = np.sort(rows << 32 | spans % 2**32)
    is_start = np.append(True, starts[1:] > stops[:-1])
    starts = starts[is_start]
    stops = stops[np.roll(is_start, -1)]
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return list_array(merged, starts.searchsorted(np.arange(len(packed) + 1) << 32))


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(text)]
        return b"".join(text[start:stop] for start, stop in zip(starts, stops))

    return pa.array(
        map(remove_from_text, texts.to_pylist(), removed.to_pylist()), pa.binary()
    )
