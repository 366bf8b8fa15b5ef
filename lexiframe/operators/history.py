"""Every state of keyed rows over successive versions, kept as changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_changes(old: DataFrame, new: DataFrame, keys: list) -> DataFrame:
    """Rows of ``new`` that are new or differ from ``old``, and keys that left, marked by ``gone``.

    Both sides have the same columns, and ``keys`` are unique in each.  Values
    are compared exactly, NULLs as equal and arrays in order.
    """
    values = [c for c in new.columns if c not in keys]
    sides = old.withColumn("side", F.lit(1)).unionByName(new.withColumn("side", F.lit(2)))
    pairs = sides.groupBy(*keys).agg(*[F.max(F.when(F.col("side") == side, F.struct(*values))).alias(name) for side, name in ((1, "old"), (2, "new"))])
    return (pairs.where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*keys, F.col("new").isNull().alias("gone"), *[F.col("new")[c].alias(c) for c in values]))


def successive_changes(rows: DataFrame, keys: list) -> DataFrame:
    """What :func:`row_changes` finds from version to version, for many versions at once.

    Each of ``rows`` holds from ``version`` on, up to the version ``until``, which has
    a new row for the key or none; NULL means that it still holds.  The result
    has the ``version`` of each change.
    """
    values = [c for c in rows.columns if c not in (*keys, "version", "until")]
    in_order = Window.partitionBy(*keys).orderBy("version")
    row = F.struct(*values)
    same = F.lag("until").over(in_order).eqNullSafe(F.col("version")) & F.lag(row).over(in_order).eqNullSafe(row)
    left = F.col("until").isNotNull() & ~F.lead("version").over(in_order).eqNullSafe(F.col("until"))
    changes = rows.withColumn("gone", F.array_compact(F.array(F.when(~same, False), F.when(left, True)))).withColumn("gone", F.explode("gone"))
    return changes.select(*keys, "gone", F.when(F.col("gone"), F.col("until")).otherwise(F.col("version")).alias("version"),
                          *[F.when(~F.col("gone"), F.col(c)).alias(c) for c in values])


def stretches(changes: DataFrame, keys: list, latest: str) -> DataFrame:
    """One row per unbroken stretch of versions that hold equal values: ``first_version`` to ``last_version``.

    ``changes`` are rows of :func:`row_changes` with the ``version`` that made
    the change and the one ``before`` it.  A stretch ends before the next change
    of its key, or at ``latest``.  A key has at most one change per version, so
    no window grows with the data.
    """
    following = F.lead("before").over(Window.partitionBy(*keys).orderBy("version"))
    values = [c for c in changes.columns if c not in (*keys, "gone", "version", "before")]
    return (changes.withColumn("last_version", F.coalesce(following, F.lit(latest))).where("not gone")
            .select(*keys, F.col("version").alias("first_version"), "last_version", *values))
