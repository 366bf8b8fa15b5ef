"""How important pages are by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.session import materialize

DAMPING = 0.85
PRECISION = 5e-5  # largest relative change of a rank in the last pass; ranks are then within 0.1 %


def link_ranks(tokens: DataFrame, links: DataFrame) -> DataFrame:
    """``token``, ``links_in`` and ``rank`` of every token; the ranks sum to 1.

    ``tokens`` has distinct ``token``; ``links`` has distinct ``source`` and
    ``target``, both tokens.  A reader follows a random link with a probability
    of ``DAMPING``, else goes to any token.  From a token without links, they
    always go to any token.

    Each pass passes all ranks on along the links.  Links to one token are
    summed before the shuffle, however many there are; a token with very many
    links of its own relies on Spark's splitting of skewed joins.
    """
    count = lambda end, name: links.groupBy(F.col(end).alias("token")).agg(F.count("*").alias(name))
    n = tokens.count()
    ranks = materialize(tokens.join(count("target", "links_in"), "token", "left").join(count("source", "links_out"), "token", "left")
                        .na.fill(0).withColumn("rank", F.lit(1.0 / max(n, 1))))
    fixed = ["token", "links_in", "links_out"]
    while n:
        idle = ranks.where("links_out = 0").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        shares = ranks.where("links_out > 0").select(F.col("token").alias("source"), (F.col("rank") / F.col("links_out")).alias("share"))
        passed = (links.join(shares, "source")
                  .groupBy(F.col("target").alias("token")).agg(F.sum("share").alias("passed")))
        rank = (1 - DAMPING + DAMPING * idle) / n + DAMPING * F.coalesce("passed", F.lit(0.0))
        following = materialize(ranks.join(passed, "token", "left").select(*fixed, rank.alias("rank"), F.abs(rank / F.col("rank") - 1).alias("change")))
        change = following.agg(F.max("change")).first()[0]
        ranks = following.drop("change")
        if change <= PRECISION:
            break
    return ranks.select("token", "links_in", "rank")
