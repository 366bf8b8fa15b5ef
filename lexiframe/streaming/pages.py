"""Current revision per page over a revision stream, as Spark streaming state.

A streaming aggregation keeps each page's current revision with the columns
that a job needs.  A row replaces the current revision only when its
``(rev_ts, rev_id)`` is greater, or when it is an earlier dump's delivery of
the same revision; so repeated and late older rows change nothing, and the
result does not depend on how rows are cut into batches or in which order
the batches come.

Each Arrow batch is first reduced to one row per page, so a page with a long
edit history sends few rows to the shuffle.  From there on no page costs a call
into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival() -> "F.Column":
    """When the micro-batch of a row began: the same for all its rows, later for every later batch."""
    return F.unix_micros(F.current_timestamp())


def order_columns(df: DataFrame) -> DataFrame:
    """Add fixed-width order keys: ``ts`` (rev_ts), and ``first`` (earlier dump sorts higher).

    The time is written out as it stands; formatting it would move it into the
    session's zone, where an hour can be missing.
    """
    time = F.col("rev_ts").cast("string")
    whole = F.when(F.contains(time, F.lit(".")), time).otherwise(F.concat(time, F.lit(".")))
    return (df.withColumn("ts", F.rpad(whole, 26, "0"))
              .withColumn("first", F.translate("dump_version", "0123456789", "9876543210")))


def best_per_page(batches):
    """Keep, in each Arrow batch, only the best row of every page.

    A stateless map-side combine before the shuffle into the state step: a
    page with a long edit history then sends one row per batch, not one per
    revision.  Order is (rev_ts, rev_id, earliest dump), as in the state step.
    """
    for pdf in batches:
        if pdf.empty:
            continue
        pdf = pdf.sort_values(["edition", "page_id", "ts", "rev_id", "first"],
                              ascending=[True, True, False, False, False], kind="stable")
        yield pdf.drop_duplicates(["edition", "page_id"], keep="first")


def track_current(rows: DataFrame, *fields: str) -> DataFrame:
    """``edition``, ``page_id`` and ``fields`` of every page whose current revision a micro-batch changes.

    ``rows`` have the columns of ``order_columns``.  To be written in update mode.
    """
    small = rows.select("edition", "page_id", "ts", "rev_id", "first", *fields)
    # Of equal deliveries the one that came first stays, so that a repeat is no change.
    current = F.max(F.struct("ts", "rev_id", "first", (-F.col("arrived")).alias("since"), *fields))
    return (small.mapInPandas(best_per_page, small.schema).withColumn("arrived", arrival())
            .groupBy("edition", "page_id").agg(current.alias("current"), F.max("arrived").alias("latest"))
            .where(F.col("current.since") == -F.col("latest"))
            .select("edition", "page_id", *[F.col("current")[f].alias(f) for f in fields]))
