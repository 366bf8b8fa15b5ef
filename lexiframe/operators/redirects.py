"""Redirect pages followed to the page they finally lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.session import materialize


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """Where each redirect ends: ``title``, ``target`` and ``hops``.

    ``redirects`` has one row per redirect, with ``title`` and
    ``redirect_title``.  ``target`` is the first title on the way that is no
    redirect, ``hops`` the redirects followed.  Both are NULL if the way never
    ends because it returns to a title it has passed.

    Every pass joins the ways found so far with themselves, which doubles their
    length, so a chain of n redirects takes about log2(n) passes.  A chain has
    shorter chains as its tail; once a pass ends no further way, all that are
    left are loops.
    """
    ways = redirects.select("title", F.col("redirect_title").alias("target"), F.lit(1).alias("hops"))
    left = None
    while True:
        onward = ways.select(F.col("title").alias("target"), F.col("target").alias("next"), F.col("hops").alias("more"))
        ways = materialize(ways.drop("is_open").join(onward, "target", "left").select(
            "title", F.coalesce("next", "target").alias("target"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), F.col("next").isNotNull().alias("is_open")))
        still_open = ways.where("is_open").count()
        if still_open in (0, left):
            return ways.select("title", *(F.when(~F.col("is_open"), F.col(c)).alias(c) for c in ("target", "hops")))
        left = still_open
