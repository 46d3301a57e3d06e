"""Graph features that treat a DataFrame of pairs as an undirected edge list."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    base64,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sha2,
    struct,
    substring,
    unbase64,
    unhex,
    when,
    zeroifnull,
)

from foldwise.operators.joins import join_lookup
from foldwise.storage import store


def _hash_node_id(column: str) -> Column:
    """Hash the value to a 128-bit node ID to avoid shuffling long strings."""
    return substring(unhex(sha2(col(column).cast("string"), 256)), 1, 16)


def count_neighbours(
    pairs: DataFrame, pair_id: str, first_col: str, second_col: str
) -> DataFrame:
    """Return each pair's node degrees (``first_degree``, ``second_degree``) and common neighbour count (``shared``).

    Duplicate and reversed pairs count as one edge, a self-loop makes a node its own neighbour, and null
    nodes have no neighbours.
    """
    hashed = store(
        pairs.select(
            pair_id,
            _hash_node_id(first_col).alias("a"),
            _hash_node_id(second_col).alias("b"),
        )
    )
    both_not_null = isnotnull("a") & isnotnull("b")
    hashed = hashed.withColumns(
        {"low": when(both_not_null, least("a", "b")), "high": greatest("a", "b")}
    )
    edges = store(hashed.filter(both_not_null).select("low", "high").distinct())
    nodes = store(
        edges.select(
            explode(array_distinct(array("low", "high"))).alias("node"),
            expr("low = high AS is_loop"),
        )
        .groupBy("node")
        .agg(count("*").alias("degree"), count_if("is_loop").alias("loops"))
    )

    joined_df = join_lookup(
        hashed, _count_triangles_per_edge(edges, nodes), ["low", "high"]
    )
    for endpoint in ("a", "b"):
        joined_df = join_lookup(
            joined_df,
            nodes.toDF(endpoint, f"{endpoint}_degree", f"{endpoint}_loops"),
            endpoint,
        )
    # The common neighbours are the third node of each triangle, plus any endpoint with a self-loop.
    shared_count = when(col("a") == col("b"), col("a_degree")).otherwise(
        zeroifnull("triangles") + col("a_loops") + col("b_loops")
    )
    return joined_df.select(
        pair_id,
        zeroifnull("a_degree").alias("first_degree"),
        zeroifnull("b_degree").alias("second_degree"),
        zeroifnull(shared_count).alias("shared"),
    )


def _count_triangles_per_edge(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the exact ``triangles`` count for each edge that belongs to at least one triangle.

    Each edge is directed towards its higher-degree endpoint (Schank and Wagner, 2005). Hubs then have few
    outgoing edges, and with ``m`` edges no out-degree exceeds ``sqrt(2m)``, which bounds the size of the
    successor lists. Each triangle is found once, at the edge between its two lowest-degree nodes.
    """
    # A node of degree 1 cannot be part of a triangle.
    candidate_nodes = nodes.filter(col("degree") > 1).select("node", "degree")
    candidate_edges = edges.filter(col("low") != col("high"))
    for end in ("low", "high"):
        candidate_edges = join_lookup(
            candidate_edges, candidate_nodes.toDF(end, f"{end}_degree"), end, "inner"
        )
    directed_edges = store(
        candidate_edges.selectExpr(
            "IF(low_degree <= high_degree, low, high) AS tail",
            "IF(low_degree <= high_degree, high, low) AS head",
        )
    )
    # Base64-encode the IDs because Spark intersects string arrays by hashing but compares binary arrays pairwise.
    successors = directed_edges.groupBy("tail").agg(
        collect_list(base64("head")).alias("successors")
    )
    wedges = join_lookup(
        directed_edges, successors.toDF("head", "head_successors"), "head", "inner"
    )
    wedges = join_lookup(wedges, successors, "tail", "inner")
    triangles = wedges.select(
        "tail",
        "head",
        explode(array_intersect("successors", "head_successors")).alias("apex"),
    ).withColumn("apex", unbase64("apex"))
    edge_cols = [
        struct(least(*edge).alias("low"), greatest(*edge).alias("high"))
        for edge in (("tail", "head"), ("tail", "apex"), ("head", "apex"))
    ]
    return (
        triangles.select(inline(array(*edge_cols)))
        .groupBy("low", "high")
        .agg(count("*").alias("triangles"))
    )


def mirror_pairs(df: DataFrame, column_pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return each row twice: once unchanged, and once with ``mirrored`` true and each of ``column_pairs`` swapped."""
    swap_map = {**dict(column_pairs), **{right: left for left, right in column_pairs}}
    exploded_df = df.withColumn("mirrored", explode(lit([False, True])))
    return exploded_df.withColumns(
        {
            name: when(col("mirrored"), col(other)).otherwise(col(name))
            for name, other in swap_map.items()
        }
    )
