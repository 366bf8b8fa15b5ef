"""Mixing sources to target weights by weighted sampling without replacement.

Every source has a target in words.  A source whose target exceeds its size is
first taken whole, as often as it fits; the rest of the target is a weighted
sample.  Each document draws the key -ln(u) / w from its own hash u and its
quality weight w (Efraimidis and Spirakis), and the documents with the
smallest keys whose sizes add up to the rest are taken.  Because the key is a
function of the document alone, the whole choice of a source comes down to a
few numbers, and applying them needs no shuffle of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiframe.llm.common import Workspace, free_name

WORD = r"[^\x20\x09-\x0D]+"
_STEPS = 1000  # key buckets per unit of ln(key)


def quality_weight(text: Column) -> Column:
    """Between 0.01 and 1: the squared share of letters in the text's visible characters."""
    visible = F.length(F.regexp_replace(text, r"\s+", ""))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.greatest(F.coalesce(F.pow(letters / F.nullif(visible, F.lit(0)), F.lit(2.0)), F.lit(0.01)), F.lit(0.01))


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight so that no part exceeds ``most`` times its size.

    What a full part cannot take is shared again among the others.
    """
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        unit = total / sum(weights[i] for i in free)
        full = {i for i in free if weights[i] * unit > most * sizes[i]}
        for i in full or free:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        total -= sum(targets[i] for i in full)
        free = free - full if full else set()
    return targets


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total: float = 1.5,
                most: float = 2.0, seed: int = 0, quality: Column | None = None) -> DataFrame:
    """Add to every row of ``docs`` how often a mix of its sources takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Sources in code-point
    order, NULL last, get the ``weights`` in turn and share ``total`` times the
    words of all documents, but at most ``most`` times their own.  The result
    keeps the columns of ``docs`` and adds one struct column ``mix`` with
    ``size`` (words of the text; 0 for NULL), ``source_size``, ``target`` and
    ``copies``.  Every source ends within half a document of its target, mostly
    much closer, as the last place goes to the document that fits it best.

    ``quality`` is the weight of a document within its source, above 0; without
    it, texts made of letters count more than others.

    A rerun takes the same documents.  Rows that repeat both id and text have
    the same key and are taken or left together.  The plan holds one row per
    source on the way, in the driver and in every executor; documents are never
    shuffled by source.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "mixing")
    text = docs["text"]
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], text), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    drawn = docs.withColumn("mix", F.struct(size.alias("size"), (-F.log(u) / (quality_weight(text) if quality is None else quality)).alias("key")))
    rows = work.save(drawn.select("source", "mix.size", "mix.key"))

    sizes = sorted(((r["source"], r["size"]) for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                   key=lambda r: (r[0] is None, (r[0] or "").encode()))
    words = [n for _, n in sizes]
    targets = share_targets(words, [weights[i % len(weights)] for i in range(len(sizes))], total * sum(words), most)
    plan = spark.createDataFrame(
        [(s, n, t, int(t // n) if n else 0, float(t % n) if n else 0.0) for (s, n), t in zip(sizes, targets)],
        T.StructType.fromDDL("source string, source_size long, target double, epochs int, rest double"))

    cuts = _cuts(rows, plan, work)
    own = free_name(drawn, "plan")
    p = plan.join(cuts, plan["source"].eqNullSafe(cuts["source"]), "left").drop(cuts["source"]).select(F.struct("*").alias(own))
    chosen = F.coalesce((F.col("mix.key") <= F.col(f"{own}.last")) | (F.col("mix.key") == F.col(f"{own}.extra")), F.lit(False))
    return drawn.join(F.broadcast(p), drawn["source"].eqNullSafe(F.col(f"{own}.source")), "left").withColumn("mix", F.struct(
        F.col("mix.size").alias("size"), F.col(f"{own}.source_size").alias("source_size"), F.col(f"{own}.target").alias("target"),
        (F.col(f"{own}.epochs") + chosen.cast("int")).alias("copies"))).drop(own)


def _cuts(rows: DataFrame, plan: DataFrame, work: Workspace) -> DataFrame:
    """Per source, the last key of the sample and the key of the document that fills the gap.

    Key buckets are summed first, so only the documents of the bucket in which
    a source's budget ends are ever sorted.
    """
    need = F.broadcast(plan.select(F.col("source").alias("s"), "rest"))
    keyed = rows.withColumn("bucket", F.floor(F.log("key") * _STEPS))
    upto = Window.partitionBy("source").orderBy("bucket")
    sums = (keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
            .withColumn("before", F.sum("words").over(upto) - F.col("words")))
    ends = (sums.join(need, F.col("source").eqNullSafe(F.col("s")))
            .where("before <= rest").groupBy("s", "rest").agg(F.max(F.struct("bucket", "before")).alias("end")))
    inside = (keyed.join(F.broadcast(ends), F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("end.bucket")))
              .withColumn("upto", F.col("end.before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))))
    # Without a document of the last bucket, the sample ends with the bucket before it.
    last = work.save(inside.groupBy("s", "rest").agg(
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("key"))),
                   F.max(F.exp(F.col("end.bucket") / _STEPS)) * (1 - 1e-12)).alias("last"),
        F.greatest(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("upto"))), F.max("end.before")).alias("words")))
    gap = F.col("rest") - F.col("words")
    extra = (rows.join(F.broadcast(last), F.col("source").eqNullSafe(F.col("s")) & (F.col("key") > F.col("last")))
             .where(F.abs(F.col("size") - gap) < gap)
             .groupBy(F.col("s").alias("s2")).agg(F.min(F.struct(F.abs(F.col("size") - gap), F.col("key"))).alias("best")))
    return last.join(extra, F.col("s").eqNullSafe(F.col("s2")), "left").select(
        F.col("s").alias("source"), "last", F.col("best.key").alias("extra"))
