"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar et al., 2004).

On the unit sphere, a cosine similarity threshold is equivalent to a distance threshold. Each hash
table buckets vectors by their quantised Gaussian projections, and candidates that share a bucket
are verified by exact cosine similarity. The tables store only ids. Each vector is then fetched once
per distinct leader of its buckets, which for near-duplicates is far less than once per table.

Vectors within half the threshold angle of the same leader form a *clique*: by the triangle
inequality, every pair is linked. These links are counted without pairwise comparison, so a large
cluster of vectors that differ by little more than rounding error takes linear time.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    inline,
    lit,
    map_from_entries,
    map_values,
    max_by,
    md5,
    mode,
    monotonically_increasing_id,
    sequence,
    struct,
    to_json,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wardtally.llm.arrays import splitmix64, find_component_roots
from wardtally.llm.buckets import map_tiles, assign_tile_roles, with_bucket_leaders
from wardtally.llm.components import connected_components
from wardtally.llm.frames import (
    ScratchStore,
    join_lookup,
    scratch_space,
    store,
    unique_column_name,
)
from wardtally.llm.workers import prepare_workers

# Quantisation width of a projection, as a multiple of the maximum distance between linked vectors.
_WIDTH_IN_RADII = 8
# Expected number of unrelated vectors that collide with a given vector in one table.
_FALSE_POSITIVE_RATE = 0.01
# Margin added to the cosine threshold for clique membership, well above floating-point error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: the number of tables, projections per table and quantisation width."""

    tables: int
    projections: int
    width: float

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float
    ) -> "HashTables":
        """Size the tables for ``n_vectors`` and a target false negative rate at the threshold."""
        radius = max(math.sqrt(2 - 2 * threshold), 1e-3)
        width = _WIDTH_IN_RADII * radius
        p_near, p_far = (
            _collision_probability(width / distance)
            for distance in (radius, math.sqrt(2))
        )
        projections = math.ceil(
            math.log(_FALSE_POSITIVE_RATE / max(n_vectors, 1)) / math.log(p_far)
        )
        tables = math.ceil(math.log(miss_rate) / math.log1p(-(p_near**projections)))
        return cls(tables, projections, width)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    miss_rate: float = 1e-4,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    The input must have ``vec_id``, ``embedding`` and ``label`` columns. Rows with the same label
    and dimension are linked if their double-precision cosine similarity is at least ``threshold``.
    A pair exactly at the threshold is missed with probability ``miss_rate``, more similar pairs far
    less often, and pairs below it are never linked. ``n_links`` counts the other directly linked
    rows, ``component_id`` is the smallest ``vec_id`` in the connected component, and ``kept`` marks
    rows with that ``vec_id``. Each task compares two blocks of about ``block_rows`` vectors at once.

    A row has no links if its label is null, or its vector is null, empty or zero or contains a null
    or non-finite element. Duplicate rows link to each other. A null ``vec_id`` sorts last, so
    ``component_id`` is null only if every id in the component is null.
    """
    if not 0.5 <= threshold <= 1:
        raise ValueError("threshold must be between 0.5 and 1")
    spark = embeddings.sparkSession
    prepare_workers(spark)
    with scratch_space(spark) as scratch:
        nodes = scratch.store(
            embeddings.select(
                "vec_id", "embedding", "label", _vector_digest().alias("digest")
            )
            .groupBy("digest")
            .agg(
                F.min("vec_id").alias("first_id"),
                count("*").alias("copies"),
                first(col("label").cast("string")).alias("label"),
                first("embedding").alias("vector"),
            )
            .filter(col("digest").isNotNull())
            .withColumn("node", monotonically_increasing_id())
        )
        shape = HashTables.sized_for(nodes.count(), threshold, miss_rate)
        bucket_entries = nodes.select(
            "node", xxhash64("label").alias("label"), "vector"
        ).mapInArrow(
            partial(_hash_vectors, shape=shape, seed=seed),
            "node long, table int, bucket long",
        )
        candidates = _with_cliques(
            nodes, with_bucket_leaders(bucket_entries, scratch), threshold, scratch
        )
        tiles = _build_tiles(nodes, candidates, shape, block_rows, scratch)
        compare = partial(_compare_tile, threshold=threshold)
        cross_clique_edges = map_tiles(
            tiles, compare, "node long, other long, links long"
        )
        edges = scratch.store(
            cross_clique_edges.unionByName(_clique_links(candidates, scratch))
        )
        components = store(_resolve_components(nodes, edges, scratch))

    temp_name = unique_column_name(embeddings, "outcome")
    component = col(temp_name)
    return (
        join_lookup(embeddings, components, temp_name, digest=_vector_digest())
        .withColumn("n_links", zeroifnull(component["n_links"]))
        .withColumn("component_id", coalesce(component["component_id"], "vec_id"))
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        .drop(temp_name)
    )


def _collision_probability(width_ratio: float) -> float:
    """Return a pair's collision probability for one projection, given the width/distance ratio."""
    correction = (
        math.sqrt(2 / math.pi) / width_ratio * (1 - math.exp(-(width_ratio**2) / 2))
    )
    return math.erf(width_ratio / math.sqrt(2)) - correction


def _vector_digest() -> Column:
    """Return the 16-byte MD5 digest of a row's label and vector, or null if either is invalid."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return when(is_valid, unhex(md5(to_json(struct("label", "embedding")))))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack same-dimension vectors, scaling by powers of two to avoid overflow when squaring."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Stack same-dimension vectors into a matrix with L2-normalised rows."""
    scaled = _to_scaled_matrix(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_similarities(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """Compute row-wise cosine similarity. Paired vectors must have the same dimension."""
    similarities = np.zeros(len(ours))
    dimensions = ours.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        similarities[mask] = (
            _to_unit_vectors(ours.filter(mask)) * _to_unit_vectors(theirs.filter(mask))
        ).sum(axis=1)
    return pa.array(similarities)


def _hash_vectors(
    batches: Iterable[pa.RecordBatch], shape: HashTables, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each node's LSH bucket in each hash table."""
    for batch in batches:
        dimensions = batch["vector"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions).tolist():
            rows = batch.filter(dimensions == dimension)
            unit_vectors = _to_unit_vectors(rows["vector"])
            labels = rows["label"].to_numpy().view(np.uint64)
            rng = np.random.default_rng([seed, dimension])
            for table in range(shape.tables):
                directions = rng.standard_normal((dimension, shape.projections))
                shifts = rng.random(shape.projections)
                hash_coeffs = rng.integers(
                    2**64, size=shape.projections + 1, dtype=np.uint64
                )
                cells = np.floor(
                    unit_vectors @ directions / shape.width + shifts
                ).astype(np.int64)
                buckets = (
                    splitmix64(cells.view(np.uint64) @ hash_coeffs[1:] + hash_coeffs[0])
                    ^ labels
                )
                table_ids = np.full(len(rows), table, np.int32)
                yield pa.record_batch(
                    {
                        "node": rows["node"],
                        "table": table_ids,
                        "bucket": buckets.view(np.int64),
                    }
                )


def _with_cliques(
    nodes: DataFrame, bucket_leaders: DataFrame, threshold: float, scratch: ScratchStore
) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its ``by_table`` leader map and ``clique``.

    The clique id is the id of its centre, the most frequent bucket leader of each member. A vector
    too far from that leader forms a singleton clique with a negative id.
    """
    candidates = scratch.store(
        bucket_leaders.groupBy("node").agg(
            map_from_entries(collect_list(struct("table", "leader"))).alias("by_table"),
            mode("leader", deterministic=True).alias("centre"),
        )
    )
    centres = nodes.select(
        col("node").alias("centre"), col("vector").alias("centre_vector")
    )
    similarity = arrow_udf(_cosine_similarities, "double")("vector", "centre_vector")
    in_clique = similarity >= math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    clique = when(in_clique, col("centre")).otherwise(bitwise_not("node"))
    return scratch.store(
        candidates.join(nodes, "node")
        .join(centres, "centre")
        .select("node", "copies", "by_table", clique.alias("clique"))
    )


def _clique_links(candidates: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Count each node's intra-clique ``links``, with the clique's smallest node as ``other``."""
    cliques = (
        candidates.groupBy("clique")
        .agg(
            F.min("node").alias("other"),
            F.sum("copies").alias("rows"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return candidates.join(scratch.lookup(cliques, 64), "clique").select(
        "node", "other", link_count
    )


def _build_tiles(
    nodes: DataFrame,
    candidates: DataFrame,
    shape: HashTables,
    block_rows: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Group vectors by bucket leader and assign them to tiles, with their per-table ``leaders``.

    Every vector in a group is a comparison target, but only those outside the group's largest
    clique (``main``) are queries.
    """
    members = candidates.withColumn(
        "group", explode(array_distinct(map_values("by_table")))
    )
    multi_clique_groups = (
        members.groupBy("group", "clique")
        .count()
        .groupBy("group")
        .agg(
            max_by("clique", "count").alias("main"),
            ceil((F.sum("count") - F.max("count")) / block_rows).alias("ask_blocks"),
            ceil(F.sum("count") / block_rows).alias("answer_blocks"),
        )
        .filter("ask_blocks > 0")
    )
    node = col("node")
    block_counts = (col("ask_blocks"), col("answer_blocks"))
    # A vector in a singleton bucket is its own leader.
    leaders = transform(
        sequence(lit(0), lit(shape.tables - 1)),
        lambda table: coalesce(try_element_at("by_table", table), node),
    )
    roles = assign_tile_roles(node, col("clique") != col("main"), *block_counts)
    return (
        members.join(scratch.lookup(multi_clique_groups, 64), "group")
        .join(nodes.select("node", "vector"), "node")
        .withColumn("leaders", leaders)
        .select(
            "group",
            "node",
            "clique",
            "main",
            "copies",
            "vector",
            "leaders",
            inline(roles),
        )
    )


def _compare_tile(
    askers: pa.RecordBatch, answerers: pa.RecordBatch, threshold: float
) -> dict[str, np.ndarray]:
    """Compare a tile's queries (``askers``) with its targets (``answerers``).

    Return each node's cross-clique link count and a spanning forest of the linked nodes.
    """
    sides = askers, answerers
    queries, targets = (_to_scaled_matrix(side["vector"]) for side in sides)
    query_nodes, target_nodes = (side["node"].to_numpy() for side in sides)
    query_cliques, target_cliques = (side["clique"].to_numpy() for side in sides)
    sq_norm_products = np.outer(
        (queries * queries).sum(axis=1), (targets * targets).sum(axis=1)
    )
    is_match = queries @ targets.T / np.sqrt(sq_norm_products) >= threshold
    query_idx, target_idx = np.nonzero(
        is_match & (query_cliques[:, None] != target_cliques)
    )

    # A pair can appear in several groups, so count it only under its smallest shared leader.
    query_leaders, target_leaders = (
        side["leaders"].flatten().to_numpy().reshape(len(side), -1) for side in sides
    )
    group = askers["group"][0].as_py()
    is_canonical = np.zeros(len(query_idx), bool)
    for start in range(0, len(query_idx), 4096):
        chunk = slice(start, start + 4096)
        left = query_leaders[query_idx[chunk]]
        right = target_leaders[target_idx[chunk]]
        is_canonical[chunk] = (
            np.where(left == right, left, group + 1).min(axis=1) == group
        )
    query_idx = query_idx[is_canonical]
    target_idx = target_idx[is_canonical]

    nodes = np.concatenate([query_nodes, target_nodes])
    query_counts = np.bincount(
        query_idx, answerers["copies"].to_numpy()[target_idx], len(askers)
    )
    target_counts = np.bincount(
        target_idx, askers["copies"].to_numpy()[query_idx], len(answerers)
    )
    # Nodes outside the main clique already have their links counted on the query side.
    link_counts = np.concatenate(
        [query_counts, target_counts * (target_cliques == answerers["main"].to_numpy())]
    )
    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    root_idx = find_component_roots(
        len(unique_nodes), node_idx[query_idx], node_idx[len(askers) + target_idx]
    )
    roots = unique_nodes[root_idx[node_idx]]
    should_emit = (link_counts > 0) | (roots != nodes)
    return {
        "node": nodes[should_emit],
        "other": roots[should_emit],
        "links": link_counts[should_emit].astype(np.int64),
    }


def _resolve_components(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchStore
) -> DataFrame:
    """Return the link count and component id of each distinct vector with at least one link."""
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = scratch.store(
        nodes.join(link_counts, "node", "left")
        .join(connected_components(edges, scratch), "node", "left")
        .select(
            "digest",
            "first_id",
            coalesce("root", "node").alias("root"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return linked_nodes.join(scratch.lookup(component_ids, 48), "root").drop(
        "root", "first_id"
    )
