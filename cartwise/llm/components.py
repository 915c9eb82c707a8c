"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.scratch import Scratch


def _state(edges: DataFrame) -> tuple:
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    )


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; root is the smallest node reachable.

    Each step rewires every edge towards the smallest neighbour of one of its
    ends, so the number of edges never exceeds the number of links and no
    node's neighbours are gathered in one place: minima are pre-aggregated and
    the joins back can be split at hot nodes. Self-links and repeated links
    change nothing; a node without a link to another node is not returned.
    """
    edges = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (now := _state(edges)) != before:
        before = now
        lowest = (
            edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            .groupBy("a")
            .agg(F.min("b").alias("m"))
        )
        large = scratch.keep(
            edges.join(lowest.select(F.col("a").alias("b"), "m"), "b")
            .select("a", F.least("b", "m").alias("b"))
            .distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = scratch.keep(
            large.join(lowest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a <> b")
            .unionByName(lowest.select("a", F.col("m").alias("b")))
            .distinct()
        )
        scratch.drop(edges)
        scratch.drop(large)
        edges = small
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
