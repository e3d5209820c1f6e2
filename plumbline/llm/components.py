"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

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

from plumbline.llm.documents import aggregate_by_key, stage_to_storage


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return (node, component) for non-isolated nodes, labelling components by their smallest node.

    ``raw_edges`` has two integer columns. Edge direction, duplicate edges, self-loops and edges
    with a null endpoint are ignored. No step collects a node's neighbours, so even a high-degree
    node is spread across tasks.
    """
    endpoints = raw_edges.columns
    edges = raw_edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    while True:
        edges = stage_to_storage(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    leaves = edges.select(col("high").alias("node"), col("low").alias("component"))
    return stage_to_storage(
        leaves.union(leaves.select("component", "component").distinct())
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, "high", F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    return edges.join(parents, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges), "high")
    return joined.select(child.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return nodes.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
