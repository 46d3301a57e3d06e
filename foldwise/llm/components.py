"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from foldwise.operators.joins import join_lookup
from foldwise.storage import store


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its connected component.

    Roots have no row of their own. Every step is an aggregation or a join whose skewed keys Spark can split, and
    the edge count never grows. Each iteration is materialized, so losing an executor costs at most one iteration.
    """
    endpoints = [
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    ]
    edges = store(edge_list.select(*endpoints).filter("node != root").distinct())
    while not _is_forest_of_stars(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _min_neighbours(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("root")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    roles = edges.selectExpr("stack(2, node, true, root, false) AS (node, hangs)")
    return (
        roles.groupBy("node")
        .agg((bool_or("hangs") & (count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )
