"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.stored import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` holds undirected links between ids in columns ``a`` and ``b``;
    repeated links and links of a node with itself are allowed. Returns
    (node, component), one row per node of a link that joins two nodes.

    Each step replaces links by links to smaller nodes until every component
    is a star around its smallest node. The smallest neighbour of each node
    is written before it is joined back, so that the links of a node with
    very many neighbours can be split over tasks.
    """
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    while True:
        # In a star, the centre has larger neighbours only, and any other node has the centre only.
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = stored(both.groupBy("u").agg(
            F.least("u", F.min("v")).alias("m"),
            ((F.min("v") > F.col("u")) | (F.count(F.lit(1)) == 1)).alias("settled")), "least")
        if least.where("not settled").isEmpty():
            return least.select(F.col("u").alias("node"), F.col("m").alias("component"))
        # Large star: link each node's larger neighbours to its smallest neighbour.
        edges = stored(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .distinct(), "links")
        # Small star: link each node and its smaller neighbours to the smallest of them.
        least = stored(edges.groupBy("u").agg(F.min("v").alias("m")), "least")
        near = edges.join(least, "u")
        edges = stored(near.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                       .union(least.select("u", F.col("m").alias("v"))).distinct(), "links")


def joined_components(components: DataFrame, links: DataFrame, a: str, b: str) -> DataFrame:
    """Components after further ``links``, from the ``components`` before them.

    Only links between different components are searched, each component
    standing for all of its nodes, so the work follows the new links alone.
    """
    known = components.select("node", "component")

    def component_of(df: DataFrame, node: str) -> DataFrame:
        return df.join(known.toDF(node, "_" + node), node, "left").withColumn(node, F.coalesce("_" + node, node))

    between = component_of(component_of(links.select(F.col(a).alias("x"), F.col(b).alias("y")), "x"), "y")
    merged = stored(connected_components(between, "x", "y"), "merged-components")
    moved = known.join(merged.toDF("component", "to"), "component", "left").select(
        "node", F.coalesce("to", "component").alias("component"))
    # Nodes without a component before stand for themselves.
    return moved.union(merged.join(known, "node", "left_anti"))
