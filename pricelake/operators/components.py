"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows only with the logarithm of a component's size, regardless of its diameter,
and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.functions.frames import join_group_values
from pricelake.workspace import checkpoint_eagerly


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to its `root`, the smallest node in its component.

    Root nodes have no row of their own in the result.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = checkpoint_eagerly(directed_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_eagerly(_small_star(checkpoint_eagerly(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    with_min_neighbour = join_group_values(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return with_min_neighbour.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_neighbour = join_group_values(edges, _min_neighbours(edges), ["node"])
    return with_min_neighbour.select(
        new_source.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one outgoing edge or a root with only incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (vertex, points)")
    degrees = endpoints.groupBy("vertex").agg(
        F.sum("points").alias("outgoing"), F.count("*").alias("edges")
    )
    return degrees.filter("outgoing > 0 AND edges > 1").isEmpty()
