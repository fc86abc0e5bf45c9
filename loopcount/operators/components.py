"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopcount.session import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every linked node.

    ``links`` has two columns of node ids. Alternates two steps until nothing changes: every
    node hands its larger neighbours its smallest one, then every node hands its smaller
    neighbours the smallest of them. Edges never outnumber those given, so a node with very
    many neighbours is only ever a key of aggregated or skew-split joins. Links with a null
    end or between a node and itself are ignored.
    """
    a, b = links.columns
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
        .distinct())
    state = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest(both).withColumn("low", F.least("a", "low"))
        large = (both.join(low, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = _lowest(large)
        small = (large.join(low, "a").where("b > low").select(F.col("b").alias("a"), "low")
                 .union(low)).toDF("a", "b").distinct()
        edges = cut_lineage(small)
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state = new
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
