"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows with the logarithm of a component's size rather than with its diameter,
and the edge count never increases. Neighbours are only aggregated with `min`, so high-degree nodes
do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from feedlens.operators.skew import look_up
from feedlens.session import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each linked `node` with the minimum node in its `component`. Links are undirected."""
    edges = links.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("low").distinct().select(col("low").alias("high"), "low")
    return edges.unionByName(roots).toDF("node", "component")


def _min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined = look_up(edges, _min_neighbour(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = look_up(edges, _min_neighbour(edges, "high"), ["high"])
    return joined.select(node.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    unconverged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
