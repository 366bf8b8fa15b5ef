"""Connected components of a link table, computed with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.common import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``root``, one row per node that has a link to another node.

    Alternates two star contractions until nothing changes.  The first links
    every larger neighbour of a node to the smallest one around it, the second
    does the same for the smaller neighbours.  Each pass keeps at most one row
    per link, and a node with very many links is only ever aggregated to its
    minimum, never gathered.
    """
    edges = work.save(_ordered(links.select("a", "b")))
    mark = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _ordered(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        low = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(low, "b").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.a", "e.b")
        following = work.save(_ordered(small))
        now = _fingerprint(following)
        work.drop(edges)
        edges = following
        if now == mark:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        mark = now


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller node in ``a``, without loops."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
