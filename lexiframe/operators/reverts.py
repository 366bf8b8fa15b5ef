"""Revisions that a later edit undid by bringing back an earlier text.

An edit that brings back a text spans all revisions since that text was last
there.  For every revision, the first edit that spans it is wanted.  One page can
hold a large part of all revisions, so the revisions in page order are cut into
blocks of similar size, whatever their pages.  A span ends in the block, starts in
it, or covers it whole.  The first two kinds are at most as many as the block has
rows; of the third, only the first span counts.
"""

from __future__ import annotations

import sys
from itertools import groupby

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiframe.session import materialize

# The function below travels with the query, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE = ["edition", "page_id"]
BLOCK_ROWS = 250_000
UNDONE = "edition string, page_id long, rev_id long, undone_by long, restored long"


def first_spans(links: list, later: list) -> list:
    """For each place of a list, the first edit after it that brings back a text from before it.

    ``links[k]`` is None or (start, edit): ``edit``, at place k, brings back the
    text of place ``start``, which is -1 if it lies before the list.  ``later``
    has such pairs for edits after the list, in order.
    """
    open_spans, found = [], [None] * len(links)

    def add(span):
        # An earlier edit that reaches as far back makes a later one needless.
        while open_spans and open_spans[-1][0] >= span[0]:
            open_spans.pop()
        open_spans.append(span)

    for span in reversed(later):
        add(span)
    for k in range(len(links) - 1, -1, -1):
        while open_spans and open_spans[-1][0] >= k:
            open_spans.pop()
        if open_spans:
            found[k] = open_spans[-1][1]
        if links[k] is not None:
            add(links[k])
    return found


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    """The undone revisions of one block; each row has its links to the same text before and after it."""
    out = []
    in_order = rows.sort_values(["edition", "page_id", "at", "rev_id"]).itertuples(index=False)
    for (edition, page), own in groupby(in_order, key=lambda r: (r.edition, r.page_id)):
        own = list(own)
        ids, block, whole = [r.rev_id for r in own], own[0].block, own[0].whole
        place = {rev: k for k, rev in enumerate(ids)}
        links, later = [None] * len(ids), []
        for k, (rev, earlier, next_) in enumerate((r.rev_id, r.earlier, r.next) for r in own):
            if earlier is not None:
                links[k] = (place[earlier["rev_id"]] if earlier["block"] == block else -1, (rev, earlier["rev_id"]))
            if next_ is not None and next_["block"] != block:
                later.append((next_["at"], next_["rev_id"], k, rev))
        if whole is not None:
            later.append((whole["at"], whole["rev_id"], -1, whole["restored"]))
        later = [(start, (rev, restored)) for _, rev, start, restored in sorted(later)]
        out += [(edition, page, rev, *edit) for rev, edit in zip(ids, first_spans(links, later)) if edit]
    return pd.DataFrame(out, columns=["edition", "page_id", "rev_id", "undone_by", "restored"])


def _linked(placed: DataFrame) -> DataFrame:
    """``placed`` with ``earlier`` and ``next``: the neighbouring revisions of the page with the same text.

    Neighbours are found within blocks first, then between the ends of each
    text in each block, so a text that comes back very often is never in one task.
    """
    text = [*PAGE, "text_hash"]
    me = F.struct("at", "rev_id", "block")
    within = Window.partitionBy(*text, "block").orderBy("at", "rev_id")
    across = Window.partitionBy(*text).orderBy("block")
    filled = placed.where("text_hash is not null")
    ends = (filled.groupBy(*text, "block").agg(F.min(me).alias("first"), F.max(me).alias("last"))
            .select(*text, "block", F.lag("last").over(across).alias("last_before"), F.lead("first").over(across).alias("first_after"))
            .where("last_before is not null or first_after is not null"))
    near = filled.select("*", F.lag(me).over(within).alias("a"), F.lead(me).over(within).alias("b")).join(ends, [*text, "block"], "left")
    linked = near.select(*placed.columns, F.coalesce("a", "last_before").alias("earlier"), F.coalesce("b", "first_after").alias("next"))
    empty = F.lit(None).cast(linked.schema["earlier"].dataType)
    return linked.unionByName(placed.where("text_hash is null").select("*", empty.alias("earlier"), empty.alias("next")))


def _whole_blocks(linked: DataFrame) -> DataFrame:
    """For blocks that one span covers whole, the first such edit: ``page``, ``block`` and ``whole``.

    Only pages of three or more blocks have any.  Spans are reduced to one per
    pair of blocks first, so the rows depend on the number of blocks alone.
    """
    edit = F.struct("at", "rev_id", F.col("earlier.rev_id").alias("restored"))
    spans = (linked.where("block - earlier.block > 1").groupBy(*PAGE, F.col("earlier.block").alias("start"), F.col("block").alias("end"))
             .agg(F.min(edit).alias("edit")))
    return (spans.select(*PAGE, F.explode(F.sequence(F.col("start") + 1, F.col("end") - 1)).alias("block"), "edit")
            .groupBy(*PAGE, "block").agg(F.min("edit").alias("whole")))


def undone_revisions(revisions: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``edition``, ``page_id``, ``rev_id``, ``undone_by`` and ``restored`` of every revision that was undone.

    ``revisions`` has one row per (edition, rev_id), with ``page_id``, ``rev_ts``
    and ``text_hash``, which is NULL for texts that can't be brought back.  A
    page's revisions are in order of time, then id.
    """
    rows = materialize(revisions.select(*PAGE, F.col("rev_ts").alias("at"), "rev_id", "text_hash"))
    blocks = rows.count() // block_rows + 1
    # Stored, since the bounds of the blocks must not change between the steps below.
    placed = materialize(rows.repartitionByRange(blocks, *PAGE, "at", "rev_id").withColumn("block", F.spark_partition_id()))
    linked = materialize(_linked(placed))
    return (linked.drop("text_hash").join(_whole_blocks(linked), [*PAGE, "block"], "left")
            .groupBy("block").applyInPandas(_block, UNDONE))
