"""Connected components of rows that share keys.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014). The edge count never grows, and each iteration roughly halves
path lengths. Every step is a pre-aggregated minimum and a many-to-one join, so a component is never
collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from paystrata.operators.joins import join_parent
from paystrata.operators.skew import find_hot_keys
from paystrata.sources.parquet import materialize


def find_components_by_key(
    memberships: DataFrame, node_col: str, key: str
) -> DataFrame:
    """Map each connected node to ``root``, the smallest node reachable through shared keys.

    Roots and isolated nodes are omitted.
    """
    key_minimums = (
        memberships.groupBy(key)
        .agg(F.min(node_col).alias("low"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    hot = find_hot_keys(memberships, key, spread_by=node_col)
    edges = join_parent(memberships, key_minimums, [key], hot=hot).select(
        col(node_col).alias("high"), "low"
    )
    return find_connected_components(edges).toDF(node_col, "root")


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots are omitted.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges.toDF("node", "root")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_parent(
        edges, min_neighbours, ["low"], "left", hot=find_hot_keys(edges, "low", "high")
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = join_parent(edges, _find_min_neighbours(edges), ["high"])
    return joined.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    not_converged = bool_or(col("end") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
