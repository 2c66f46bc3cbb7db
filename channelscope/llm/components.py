"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.session import fresh_folder


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """node and component, the smallest node that links (a, b) reach, for every linked node.

    Alternates two steps until links stop changing: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  Links shrink to stars around the smallest nodes in
    a number of rounds that follows the logarithm of the nodes.  Only the smallest neighbour per
    node is aggregated, and it is written before it is joined back, so adaptive execution can split a
    node with very many links over many tasks.  Each round is written below the shared folder, so a
    lost executor costs one round at most.
    """
    spark = links.sparkSession
    folder = fresh_folder(spark, "components")
    edges = links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    edges.write.parquet(f"{folder}/0")
    edges, before = spark.read.parquet(f"{folder}/0"), None
    for step in range(1, max_rounds + 1):
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("root")).write.parquet(f"{folder}/{step}-least")
        least = spark.read.parquet(f"{folder}/{step}-least")
        large = both.join(least, "node").filter("to > node").select(F.col("to").alias("node"), F.col("root").alias("to")).distinct()
        root = large.groupBy("node").agg(F.min("to").alias("root"))
        small = (large.join(root, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("root").alias("to"))
                 .filter("node != to").distinct())
        small.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        before = now
    raise RuntimeError(f"links still change after {max_rounds} rounds")
