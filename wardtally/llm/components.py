"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregation and a join, so a node's neighbours are never collected into one row.
The number of steps is logarithmic in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from wardtally.llm.frames import ScratchStore, broadcast_if_small


def connected_components(links: DataFrame, scratch: ScratchStore) -> DataFrame:
    """Map each ``node`` to its ``root``, given edges with bigint columns ``node`` and ``other``.

    The root is the smallest node in a component and has no row of its own in the result.
    """
    edges = links.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    while True:
        min_neighbours = scratch.store(_lowest_neighbours(edges))
        lookup = broadcast_if_small(min_neighbours, 64)
        non_roots = lookup.select(col("node").alias("root"), lit(True).alias("goes_on"))
        if (
            min_neighbours.join(non_roots, "root", "left")
            .filter("forks OR goes_on")
            .isEmpty()
        ):
            return min_neighbours.drop("forks")
        edges = scratch.store(_small_star(edges, lookup))
        edges = _large_star(edges, scratch.lookup(_lowest_neighbours(edges), 64))


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest lower neighbour as ``root``, with ``forks`` if it has several."""
    return edges.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("root"), (F.min("low") < F.max("low")).alias("forks")
    )


def _small_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    new_high = when(col("low") == col("root"), col("high")).otherwise(col("low"))
    joined = edges.join(min_neighbours.withColumnRenamed("node", "high"), "high")
    return joined.select(new_high.alias("high"), col("root").alias("low")).distinct()


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Link each node's higher neighbours to its lowest neighbour, if it has a lower one."""
    joined = edges.join(min_neighbours.withColumnRenamed("node", "low"), "low", "left")
    return joined.select("high", coalesce("root", "low").alias("low"))
