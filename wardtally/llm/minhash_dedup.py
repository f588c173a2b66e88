"""Near-duplicate document detection using a multi-index Hamming join of b-bit MinHash signatures.

If two signatures differ in at most r positions and are split into r // 2 + 1 chunks, some chunk
differs in at most one position (the pigeonhole principle; Norouzi et al., 2012). Each chunk is
indexed once per position, with that position masked, so all pairs within the radius share a bucket.
Candidate pairs are verified against their full shingle sets.

Each text is first compared only with the leader of its buckets, which resolves a cluster of near
duplicates in linear time. Only texts outside a leader's cluster are compared with the other members
of its buckets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from wardtally.llm.arrays import distinct, splitmix64
from wardtally.llm.buckets import map_tiles, assign_tile_roles, with_bucket_leaders
from wardtally.llm.components import connected_components
from wardtally.llm.frames import (
    ScratchStore,
    join_lookup,
    broadcast_if_small,
    scratch_space,
    store,
    text_bytes,
    text_digest,
    unique_column_name,
)
from wardtally.llm.workers import prepare_workers

_SYMBOL_DTYPE = np.dtype("<u2")
# Approximate upper bound on the text size of one block of a tile.
_BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and signature parameters for near-duplicate detection.

    A signature has ``hashes`` symbols of ``bits`` bits each. A pair whose Jaccard similarity is
    exactly ``threshold`` falls outside the Hamming radius with probability at most ``miss_rate``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 128
    bits: int = 16
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 1 <= self.bits <= 16:
            raise ValueError("threshold must lie in (0, 1], and bits between 1 and 16")

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, between the signatures of a candidate pair."""
        mismatch_prob = (1 - self.threshold) * (1 - 2.0**-self.bits)
        n = self.hashes
        tail_prob = 0.0
        for k in range(n, 0, -1):
            tail_prob += (
                math.comb(n, k) * mismatch_prob**k * (1 - mismatch_prob) ** (n - k)
            )
            if tail_prob > self.miss_rate:
                return k
        return 0

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct word shingles of a text, with ASCII letters lowercased."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def are_near(self, left: set, right: set) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold, using exact arithmetic."""
        threshold = _as_fraction(self.threshold)
        overlap = len(left & right)
        return (
            overlap * threshold.denominator
            >= (len(left) + len(right) - overlap) * threshold.numerator
        )


def find_near_duplicates(
    documents: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    *,
    block_rows: int = 256
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with ASCII letters lowercased. A text with fewer words than
    the shingle width forms a single shingle. ``component_id`` is the smallest ``doc_id`` in the
    connected component, and a row is ``kept`` if it has that id. Each task compares two blocks of
    up to about ``block_rows`` texts at a time.

    A null or blank text has no shingles and matches nothing. Rows that share a ``doc_id`` are
    matched independently by text, and every row whose id is its component's id is kept. A null
    ``doc_id`` sorts last, so ``component_id`` is null only if all ids in the component are null.
    """
    components = _resolve_components(documents, similarity, block_rows)
    lookup_col = unique_column_name(documents, "outcome")
    component = col(lookup_col)
    component_id = when(component["n_shingles"] > 0, component["component_id"])
    return (
        join_lookup(documents, components, lookup_col, digest=text_digest())
        .withColumn("n_shingles", component["n_shingles"])
        .withColumn("component_id", component_id.otherwise(col("doc_id")))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        .drop(lookup_col)
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    *,
    block_rows: int = 256
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged and at most one per component.

    Ties on the smallest ``doc_id`` are broken by the smallest digest. Null and blank texts belong
    to no component and are always kept.
    """
    duplicate_groups = store(
        _resolve_components(documents, similarity, block_rows)
        .filter("n_shingles > 0 AND (copies > 1 OR NOT is_head)")
        .select("digest", "component_id", "is_head")
    )
    lookup_col = unique_column_name(documents, "group")
    row_number_col = unique_column_name(documents, "number")
    group = col(lookup_col)
    annotated = join_lookup(
        documents,
        broadcast_if_small(duplicate_groups, 128),
        lookup_col,
        digest=text_digest(),
    )
    is_representative = group["is_head"] & col("doc_id").eqNullSafe(
        group["component_id"]
    )
    # Spark applies the window limit per partition before shuffling the few affected rows.
    row_number = F.row_number().over(
        Window.partitionBy(text_digest()).orderBy("doc_id")
    )
    representatives = (
        annotated.filter(is_representative)
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
    )
    return (
        annotated.filter(group.isNull())
        .union(representatives.drop(row_number_col))
        .drop(lookup_col)
    )


def index_entries(signatures: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return a ``node``, ``bucket`` row for each masked position of each ``signature``."""
    num_chunks = min(similarity.radius // 2 + 1, similarity.hashes)
    bounds = [
        chunk * similarity.hashes // num_chunks for chunk in range(num_chunks + 1)
    ]
    spans = [
        (start, stop)
        for start, stop in zip(bounds, bounds[1:])
        for _ in range(start, stop)
    ]
    masked_position = col("error")
    start, stop = (
        lit(np.array(endpoints, np.int32))[masked_position] for endpoints in zip(*spans)
    )

    def slice_signature(begin: Column, end: Column) -> Column:
        width = _SYMBOL_DTYPE.itemsize
        return substring("signature", begin * width + 1, (end - begin) * width)

    bucket = xxhash64(
        masked_position,
        slice_signature(start, masked_position),
        slice_signature(masked_position + 1, stop),
    )
    positions = explode(sequence(lit(0), lit(similarity.hashes - 1)))
    return signatures.withColumn("error", positions).select(
        "node", bucket.alias("bucket")
    )


@cache
def _as_fraction(threshold: float) -> Fraction:
    return Fraction(str(threshold))


def _resolve_components(
    documents: DataFrame, similarity: MinHashConfig, block_rows: int
) -> DataFrame:
    """Return each distinct text's component and whether it is that component's representative."""
    spark = documents.sparkSession
    prepare_workers(spark)
    texts = documents.select(
        "doc_id", text_digest().alias("digest"), text_bytes().alias("text")
    )
    with scratch_space(spark) as scratch:
        nodes = scratch.store(_distinct_texts(texts, similarity))
        entries = index_entries(nodes.filter("n_shingles > 0"), similarity)
        node_leaders = scratch.store(
            with_bucket_leaders(entries, scratch).select("node", "leader").distinct()
        )
        candidates = scratch.store(_with_texts(nodes, node_leaders, texts, scratch))
        clusters = scratch.store(_cluster_by_leader(candidates, similarity))
        tiles = _build_tiles(candidates, node_leaders, clusters, block_rows, scratch)
        compare = partial(
            _compare_tile, similarity=similarity, radius=similarity.radius
        )
        edges = scratch.store(map_tiles(tiles, compare, "node long, other long"))
        cluster_roots = connected_components(edges, scratch).withColumnRenamed(
            "node", "side"
        )
        node_roots = scratch.store(
            clusters.join(cluster_roots, "side", "left")
            .join(nodes, "node")
            .select(
                "node", "first_id", "digest", coalesce("root", "side").alias("root")
            )
        )
        representative = F.min(
            struct(col("first_id").isNull(), "first_id", "digest")
        ).alias("head")
        representatives = scratch.lookup(
            node_roots.groupBy("root").agg(representative), 128
        )
        node_representatives = node_roots.join(representatives, "root").select(
            "node", "head"
        )
        return store(
            nodes.join(node_representatives, "node", "left").select(
                "digest",
                "n_shingles",
                "copies",
                coalesce("head.first_id", "first_id").alias("component_id"),
                (coalesce("head.digest", "digest") == col("digest")).alias("is_head"),
            )
        )


def _distinct_texts(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with its MinHash signature."""

    @arrow_udf("n_shingles long, signature binary")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        rng = np.random.default_rng(similarity.seed)
        multipliers = (
            rng.integers(2**32, size=(similarity.hashes, 1), dtype=np.uint32) | 1
        )
        shingle_hashes = [
            _hash_shingles(text, similarity.shingle_words) for text in batch.to_pylist()
        ]
        signatures = [
            _minhash_signature(hashes, multipliers, similarity.bits)
            for hashes in shingle_hashes
        ]
        columns = pa.array(map(len, shingle_hashes), pa.int64()), pa.array(
            signatures, pa.binary()
        )
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature"])

    # The most duplicated text in a group is likely the original; a lower node id makes it leader.
    priority_offset = shiftleft(floor(log2("copies")), 56)
    return (
        texts.select("doc_id", "digest", compute_signatures("text").alias("signed"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("signed").alias("signed"),
        )
        .withColumn("node", monotonically_increasing_id() - priority_offset)
        .select("node", "digest", "first_id", "copies", "signed.*")
    )


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return a 64-bit hash of each distinct shingle."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = min(width, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[offset : offset + len(hashes)]
        )
    return distinct(splitmix64(hashes))


def _minhash_signature(hashes: np.ndarray, multipliers: np.ndarray, bits: int) -> bytes:
    """Return ``bits`` bits of the minimum hash under each multiplicative permutation."""
    hashes32 = hashes.astype(np.uint32) | 1
    min_hashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes32), 1024):
        np.minimum(
            min_hashes,
            (multipliers * hashes32[start : start + 1024]).min(axis=1),
            out=min_hashes,
        )
    return ((min_hashes >> 1) % 2**bits).astype(_SYMBOL_DTYPE).tobytes()


def _with_texts(
    nodes: DataFrame, node_leaders: DataFrame, texts: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """Return the nodes that share a bucket, each with its text and its lowest-id ``leader``."""
    candidates = scratch.store(
        nodes.join(
            node_leaders.groupBy("node").agg(F.min("leader").alias("leader")), "node"
        )
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("digest"), 96), "digest", "semi"
    )
    return candidates.join(
        candidate_texts.groupBy("digest").agg(first("text").alias("text")), "digest"
    )


def _cluster_by_leader(candidates: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Assign each node a cluster id (``side``): its leader if a near duplicate, else itself."""

    @arrow_udf("boolean")
    def is_near_duplicate(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        matches = [
            left == right
            or similarity.are_near(*map(similarity.shingles, (left, right)))
            for left, right in zip(left_texts.to_pylist(), right_texts.to_pylist())
        ]
        return pa.array(matches, pa.bool_())

    leaders = candidates.select(
        col("node").alias("leader"), col("text").alias("leader_text")
    )
    cluster_id = when(
        is_near_duplicate("text", "leader_text"), col("leader")
    ).otherwise(col("node"))
    return candidates.join(leaders, "leader").select(
        "node", length("text").alias("bytes"), cluster_id.alias("side")
    )


def _build_tiles(
    candidates: DataFrame,
    node_leaders: DataFrame,
    clusters: DataFrame,
    block_rows: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Group and tile nodes by their leaders' clusters, with nodes of other clusters as probes."""
    groups = clusters.select(col("node").alias("leader"), col("side").alias("group"))
    members = scratch.store(
        node_leaders.join(groups, "leader")
        .select("group", "node")
        .distinct()
        .join(clusters, "node")
    )
    is_probe = col("side") != col("group")
    node = col("node")
    block_fraction = greatest(lit(1 / block_rows), col("bytes") / _BLOCK_BYTES)
    block_counts = (
        members.groupBy("group")
        .agg(
            ceil(F.sum(when(is_probe, block_fraction).cast("decimal(20,6)"))).alias(
                "ask_blocks"
            ),
            ceil(F.sum(block_fraction.cast("decimal(20,6)"))).alias("answer_blocks"),
        )
        .filter("ask_blocks > 0")
    )
    grid_shape = col("ask_blocks").cast("long"), col("answer_blocks").cast("long")
    roles = assign_tile_roles(node, is_probe, *grid_shape)
    return (
        members.join(scratch.lookup(block_counts, 64), "group")
        .join(candidates, "node")
        .select("group", "node", "side", "signature", "text", inline(roles))
    )


def _compare_tile(
    askers: pa.RecordBatch,
    answerers: pa.RecordBatch,
    similarity: MinHashConfig,
    radius: int,
) -> dict[str, np.ndarray]:
    """Return the edges between clusters in a tile, skipping pairs that are already connected.

    ``askers`` is the probe side of the comparison and ``answerers`` is the build side.
    """
    rows = pa.concat_batches([answerers, askers])
    texts = rows["text"].to_pylist()
    nodes = rows["node"].to_numpy()
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), _SYMBOL_DTYPE)
    signatures = signatures.reshape(len(rows), -1)
    get_shingles = cache(lambda index: similarity.shingles(texts[index]))
    cluster_ids = rows["side"].to_numpy()
    roots = cluster_ids.copy()
    build_slice = slice(len(answerers))
    is_build_only = cluster_ids[build_slice] == rows["group"][0].as_py()
    for probe_index in range(len(answerers), len(rows)):
        is_within_radius = (signatures[build_slice] != signatures[probe_index]).sum(
            axis=1
        ) <= radius
        # If both rows are probes, compare the pair once, with the higher node id as the probe.
        is_eligible = is_build_only | (nodes[build_slice] < nodes[probe_index])
        for build_index in np.flatnonzero(is_within_radius & is_eligible).tolist():
            if roots[build_index] != roots[probe_index]:
                if similarity.are_near(
                    get_shingles(probe_index), get_shingles(build_index)
                ):
                    low, high = sorted((roots[build_index], roots[probe_index]))
                    roots[roots == high] = low
    return {
        "node": cluster_ids[roots != cluster_ids],
        "other": roots[roots != cluster_ids],
    }
