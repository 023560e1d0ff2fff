"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of edges never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize


def find_connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum id in its component. Roots have no row.

    ``raw_edges`` has two columns of non-null node ids. Each iteration is checkpointed to shared storage,
    which truncates lineage and limits recomputation after executor loss to part of one iteration.
    """
    edges = materialize(
        raw_edges.select(
            F.greatest(*raw_edges.columns).alias("high"),
            F.least(*raw_edges.columns).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    edges_with_min = skew_join(edges, min_neighbours, ["low"], "left")
    return edges_with_min.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = skew_join(edges, _min_neighbours(edges), ["high"], "inner")
    return edges_with_min.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS inner")
    )
    return node_flags.filter("inner").isEmpty()
