"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.storage import written


def component_roots(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``: the smallest node it is connected to.

    Each round links every node's neighbours to the smallest of them, first the larger ones, then
    the smaller ones, until the edges form stars around the roots. The rounds needed grow with the
    logarithm of a component's size; each is written to the shared folder.
    """
    edges = written(canonical(edges), "edges")
    state = fingerprint(edges)
    while state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = canonical(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(canonical(smaller.union(least.select("a", "m"))), "edges")
        before, state = state, fingerprint(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def canonical(edges: DataFrame) -> DataFrame:
    """Each edge once, the larger node first, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free hash of them."""
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.coalesce(F.sum(mixed), F.lit(0))).first())
