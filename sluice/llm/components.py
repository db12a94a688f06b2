"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import stage


def _with_least(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest v of its u. The minimum per node is pre-aggregated and
    written before it is joined back, so that Spark can split the join of a node with very many links."""
    return edges.join(stage(spark, edges.groupBy("u").agg(F.min("v").alias("m")), "least"), "u")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that has a link.

    ``links`` has columns ``a`` and ``b``; self-links, repeats and nulls are ignored. Each round
    writes its edges under the checkpoint folder, which cuts the lineage; only one checksum row per
    round reaches the driver. An empty table gives an empty result.
    """
    edges = stage(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = stage(spark, _with_least(spark, both).where("v > u").select(
            F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct(), "links")
        least = _with_least(spark, large)
        small = (least.select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct())
        edges = stage(spark, small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
