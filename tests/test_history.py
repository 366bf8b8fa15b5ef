"""The history of the cleaned entries gives every version back."""

import pytest
from pyspark.sql import functions as F

from lexiframe.operators.history import row_changes, stretches, successive_changes
from lexiframe.plans import entries, jobs
from lexiframe.streaming import store
from tests.conftest import data_dir


def test_stretches_of_small_rows(spark):
    """A row stays, changes, leaves, and comes back with its old values."""
    versions = {"1": {1: ["a"], 2: ["b"], 3: None}, "2": {1: ["a"], 2: ["c"], 3: None}, "3": {1: ["a"], 3: None}, "4": {1: ["a"], 2: ["c"]}}
    schema, changes, old, before = "id int, v array<string>", None, [], None
    for version, rows in versions.items():
        new = list(rows.items())
        found = row_changes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema), ["id"]).select(
            "*", F.lit(version).alias("version"), F.lit(before).cast("string").alias("before"))
        changes = found if changes is None else changes.unionByName(found)
        old, before = new, version
    got = {(r.id, r.first_version, r.last_version, tuple(r.v or ())) for r in stretches(changes, ["id"], "4").collect()}
    assert got == {(1, "1", "4", ("a",)), (2, "1", "1", ("b",)), (2, "2", "2", ("c",)), (2, "4", "4", ("c",)), (3, "1", "3", ())}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_version_can_be_read_back(spark, scale):
    tables = data_dir(scale)
    history = entries.wiki_entries_history(spark, tables).cache()
    rows = history.collect()
    assert len({(r.page_id, r.heading, r.first_version) for r in rows}) == len(rows)
    versions = sorted({r.first_version for r in rows} | {r.last_version for r in rows})
    assert len(versions) > 2
    by_key = {}
    for version in versions:
        want = entries.wiki_clean_snapshot(spark, tables, version)
        held = history.where((F.col("first_version") <= version) & (F.col("last_version") >= version)).select(want.columns)
        assert sorted(map(str, held.collect())) == sorted(map(str, want.collect())), version
    # Neighbouring stretches of an entry differ.
    for r in sorted(rows, key=lambda r: (r.page_id, r.heading, r.first_version)):
        last = by_key.get((r.page_id, r.heading))
        if last and versions.index(last.last_version) + 1 == versions.index(r.first_version):
            assert tuple(last)[4:] != tuple(r)[4:]
        by_key[r.page_id, r.heading] = r


def test_versions_are_added_once_and_in_order(spark, scratch):
    tables = data_dir("sf0.001")
    assert jobs.wiki_history_add(spark, tables, scratch, "20260301")
    assert not jobs.wiki_history_add(spark, tables, scratch, "20260301")
    with pytest.raises(ValueError, match="before"):
        jobs.wiki_history_add(spark, tables, scratch, "20250301")


def test_changes_of_many_versions_at_once(spark):
    """A row stays, changes, leaves, comes back with its old values, and has only NULLs."""
    rows = spark.createDataFrame(
        [(1, "1", "3", "a"), (1, "3", None, "a"), (2, "1", "2", "b"), (2, "2", "3", "c"), (2, "4", None, "c"), (3, "1", "2", None), (3, "2", "4", None)],
        "id int, version string, until string, v string")
    got = {tuple(r) for r in successive_changes(rows, ["id"]).collect()}
    assert got == {(1, False, "1", "a"), (2, False, "1", "b"), (2, False, "2", "c"), (2, True, "3", None), (2, False, "4", "c"),
                   (3, False, "1", None), (3, True, "4", None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_of_many_versions_reads_the_revisions_once(spark, scratch, scale, monkeypatch):
    """The same history as version by version, also where revisions come late, repeatedly or without text."""
    plans, commit = [], store.commit

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return commit(df, *args)

    monkeypatch.setattr(store, "commit", noted)
    tables, versions = data_dir(scale), ["20250301", "20250601", "20251201", "20260301"]
    schema = entries.wiki_clean_snapshot(spark, tables).schema
    assert jobs.wiki_history_start(spark, tables, f"{scratch}/once", versions)
    assert [p.count("Relation [") for p in plans] == [1]
    assert not jobs.wiki_history_start(spark, tables, f"{scratch}/once", versions)
    for version in versions:
        jobs.wiki_history_add(spark, tables, f"{scratch}/each", version)
    once, each = (sorted(map(str, jobs.read_wiki_history(spark, f"{scratch}/{t}", schema).collect())) for t in ("once", "each"))
    assert once == each
