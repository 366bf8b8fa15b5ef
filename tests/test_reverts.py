"""Undone revisions against a plain walk over each page."""

import random

import pytest

from lexiframe.operators.reverts import undone_revisions
from lexiframe.plans.revision_checks import reverted_revisions, revision_dedup
from tests.conftest import data_dir


def plain_undone(rows):
    """Rows (edition, page_id, rev_id, undone_by, restored) of (edition, page_id, rev_ts, rev_id, text)."""
    pages, out = {}, {}
    for edition, page, at, rev, text in sorted(rows, key=lambda r: r[:4]):
        history = pages.setdefault((edition, page), [])
        same = [k for k, (_, earlier) in enumerate(history) if text and earlier == text]
        for undone, _ in history[same[-1] + 1:] if same else []:
            out.setdefault((edition, undone), (edition, page, undone, rev, history[same[-1]][0]))
        history.append((rev, text))
    return sorted(out.values())


@pytest.mark.parametrize("block_rows", [7, 60, 10_000])
def test_equals_a_plain_walk(spark, block_rows):
    """One page holds half of all revisions and spans many small blocks."""
    rng = random.Random(block_rows)
    rows = [("en", rng.choice([1, 1, 1, 2, 3, 4]), rng.randrange(150), rev, rng.choice([None, *"aab", *map(str, range(60))])) for rev in range(400)]
    rows += [("es", page, at, rev, text) for page, at, rev, text in [(1, 5, 0, "x"), (1, 5, 1, "y"), (1, 5, 2, "x"), (1, 6, 3, "x"), (2, 1, 4, "x")]]
    # Nested: every text comes back in reverse order.
    rows += [("zh", 1, at, at, str(min(at, 99 - at))) for at in range(100)]
    frame = spark.createDataFrame(rows, "edition string, page_id long, rev_ts long, rev_id long, text_hash string")
    assert sorted(tuple(r) for r in undone_revisions(frame, block_rows).collect()) == plain_undone(rows)


def test_no_revisions(spark):
    frame = spark.createDataFrame([], "edition string, page_id long, rev_ts long, rev_id long, text_hash string")
    assert undone_revisions(frame).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_table(spark, scale):
    tables = data_dir(scale)
    rows = [tuple(r) for r in revision_dedup(spark, tables).select("edition", "page_id", "rev_ts", "rev_id", "text").collect()]
    got = sorted(tuple(r) for r in reverted_revisions(spark, tables).collect())
    assert got and got == plain_undone(rows)
