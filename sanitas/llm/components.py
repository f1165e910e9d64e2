"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sanitas.llm.common import stored


def connected(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns a, b) can reach: node, component.

    Each round merges every node into its smallest neighbour, so that the links
    left over join ever fewer nodes; it ends when no link is left.  Links may
    repeat and run either way.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(spark, both.where("a != b").distinct(), "links")
    nodes = stored(spark, both.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct(), "nodes")
    while not edges.isEmpty():
        merged = stored(spark, edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "merged")
        nodes = stored(spark, nodes.join(merged, nodes.component == merged.a, "left").select(
            "node", F.coalesce("to", "component").alias("component")), "nodes")
        from_a, from_b = merged.toDF("a", "new_a"), merged.toDF("b", "new_b")
        edges = stored(spark, edges.join(from_a, "a").join(from_b, "b").where("new_a != new_b")
                       .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
    return nodes
