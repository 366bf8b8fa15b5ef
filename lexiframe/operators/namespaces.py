"""Namespace of a page title, from the per-edition namespace names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.operators.joins import broadcast_if_small

# Upper bound on namespace-name rows for broadcasting (a few dozen per wiki).
NAMESPACES_MAX_ROWS = 100_000


def namespace_prefixes(namespaces: DataFrame) -> DataFrame:
    """(edition, prefix, ns_id): every non-empty local or canonical name plus ':'."""
    names = namespaces.select(
        "edition", "ns_id", F.explode(F.array("name", "canonical")).alias("n"))
    return (names.where(F.col("n").isNotNull() & (F.col("n") != ""))
            .select("edition", F.concat("n", F.lit(":")).alias("prefix"), "ns_id")
            .distinct())


def with_title_namespace(pages: DataFrame, namespaces: DataFrame,
                         title_col: str = "title") -> DataFrame:
    """Add ``title_ns``: the namespace its title prefix names, 0 if none.

    Each title yields its candidate prefixes (the text up to each ':'), which
    are looked up with an equi-join against the small broadcast name table;
    the longest matching prefix wins.  The grouping afterwards is on the
    page key, which the input is usually already partitioned by.
    """
    cols = pages.columns
    t = F.col(title_col)
    parts = F.split(t, ":", -1)
    cands = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda k: F.concat(F.array_join(F.slice(parts, 1, k), ":"), F.lit(":")))
    cands = F.when(F.size(parts) > 1, cands).otherwise(F.array().cast("array<string>"))
    prefixes = broadcast_if_small(namespace_prefixes(namespaces), NAMESPACES_MAX_ROWS)
    exploded = pages.select(*cols, F.explode_outer(cands).alias("prefix"))
    matched = exploded.join(prefixes, ["edition", "prefix"], "left")
    best = F.max_by("ns_id", F.when(F.col("ns_id").isNotNull(), F.length("prefix")))
    return (matched.groupBy(*cols).agg(best.alias("title_ns"))
            .withColumn("title_ns", F.coalesce("title_ns", F.lit(0)).cast("int")))
