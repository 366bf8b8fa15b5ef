"""Streaming jobs end at the batch results, over several batches and a restart."""

import os

import pyarrow.parquet as pq
import pytest

from lexiframe.plans.catalog import QUERIES
from lexiframe.streaming import jobs as S
from tests.compare import norm
from tests.conftest import data_dir


def split_table(src_dir, name, dest, parts):
    """Cut a table into ``parts`` files in storage order, as arriving files."""
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"{name}-{i:05d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def rows(df, cols=None):
    return sorted(map(norm, (df.select(*cols) if cols else df).collect()))


@pytest.fixture(scope="module")
def arriving(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("arriving"))
    split_table(data_dir("sf0.01"), "page_revisions", d, 4)
    split_table(data_dir("sf0.01"), "cedict_lines", d, 3)
    return d


def test_heading_counts_stream(spark, arriving, scratch):
    got = S.heading_counts_stream(spark, arriving, out=scratch)
    want = QUERIES["heading_counts_by_edition"](spark, data_dir("sf0.01"))
    assert rows(got) == rows(want)


def test_template_counts_stream(spark, arriving, scratch):
    got = S.template_counts_stream(spark, arriving, out=scratch, files_per_batch=2)
    want = QUERIES["template_counts_by_edition"](spark, data_dir("sf0.01"))
    assert rows(got) == rows(want, ["edition", "name", "count"])


def test_wiki_clean_stream(spark, arriving, scratch):
    got = S.wiki_clean_stream(spark, arriving, out=scratch)
    want = QUERIES["wiki_clean_snapshot"](spark, data_dir("sf0.01"))
    assert rows(got) == rows(want)


def test_revision_dedup_stream(spark, arriving, scratch):
    got = S.revision_dedup_stream(spark, arriving, out=scratch)
    want = QUERIES["revision_dedup"](spark, data_dir("sf0.01"))
    assert rows(got) == rows(want)


def test_cedict_clean_stream(spark, arriving, scratch):
    got = S.cedict_clean_stream(spark, arriving, out=scratch)
    want = QUERIES["cedict_clean_backfill"](spark, data_dir("sf0.01"))
    assert rows(got.drop("file_name", "line_no")) == rows(want)
    assert got.select("file_name", "line_no").distinct().count() == got.count()


def test_restart_resumes_without_double_counting(spark, tmp_path, scratch):
    src = data_dir("odd")
    arriving = str(tmp_path)
    paths = split_table(src, "page_revisions", arriving, 4)
    held = [p + ".later" for p in paths[2:]]
    for p, h in zip(paths[2:], held):
        os.rename(p, h)
    S.heading_counts_stream(spark, arriving, out=scratch)
    for p, h in zip(paths[2:], held):
        os.rename(h, p)
    got = S.heading_counts_stream(spark, arriving, out=scratch)
    want = QUERIES["heading_counts_by_edition"](spark, src)
    assert rows(got) == rows(want)
    # Running again with nothing new changes nothing.
    again = S.heading_counts_stream(spark, arriving, out=scratch)
    assert rows(again) == rows(want)


def reverse_arrival(paths):
    """Make the files arrive newest first."""
    n = len(paths)
    for i, p in enumerate(paths):
        os.utime(p, (1_800_000_000 + n - i, 1_800_000_000 + n - i))


@pytest.mark.parametrize("job,reference", [
    (S.heading_counts_stream, "heading_counts_by_edition"),
    (S.wiki_clean_stream, "wiki_clean_snapshot"),
])
def test_page_state_does_not_depend_on_batch_order(spark, tmp_path, scratch, job, reference):
    src = data_dir("odd")
    arriving = str(tmp_path)
    reverse_arrival(split_table(src, "page_revisions", arriving, 5))
    got = job(spark, arriving, out=scratch)
    want = QUERIES[reference](spark, src)
    assert rows(got) == rows(want)


def test_hot_page_is_combined_before_the_state_step(spark):
    from lexiframe.streaming.pages import best_per_page
    # A made-up edit war: 5,000 revisions of one page, plus one other page.
    rows = [("w", 1, f"2020{i:016d}", i, "8", ["2\tNoun"]) for i in range(5000)]
    rows.append(("w", 2, "20200000000000000001", 1, "8", []))
    df = spark.createDataFrame(
        rows, "edition string, page_id long, ts string, rev_id long, first string, items array<string>"
    ).repartition(4)
    reduced = df.mapInPandas(best_per_page, df.schema).collect()
    hot = [r for r in reduced if r.page_id == 1]
    assert len(hot) <= 4
    assert max(r.rev_id for r in hot) == 4999
    assert len([r for r in reduced if r.page_id == 2]) == 1


def test_old_versions_of_this_run_are_removed(spark, arriving, scratch):
    from lexiframe.streaming import store
    S.heading_counts_stream(spark, arriving, out=scratch, files_per_batch=1)
    # Four batches were committed; only the newest two remain.
    assert len(store.complete_versions(spark, os.path.join(scratch, "counts"))) == 2


def test_entries_stream_restart(spark, tmp_path, scratch):
    src = data_dir("odd")
    arriving = str(tmp_path)
    paths = split_table(src, "page_revisions", arriving, 4)
    held = [p + ".later" for p in paths[1:]]
    for p, h in zip(paths[1:], held):
        os.rename(p, h)
    S.wiki_clean_stream(spark, arriving, out=scratch)
    for p, h in zip(paths[1:], held):
        os.rename(h, p)
    got = S.wiki_clean_stream(spark, arriving, out=scratch)
    assert rows(got) == rows(QUERIES["wiki_clean_snapshot"](spark, src))


def test_copies_are_combined_before_the_dedup_state_step(spark):
    from lexiframe.streaming.jobs import _first_delivery_per_batch
    # Made-up deliveries: one revision copied 3,000 times across two dumps.
    rows = [("w", 7, "20260601" if i % 2 else "20260301") for i in range(3000)]
    rows.append(("w", 8, "20260601"))
    df = spark.createDataFrame(rows, "edition string, rev_id long, dump_version string").repartition(3)
    schema = "edition string, rev_id long, dump_version string, n long"
    out = df.mapInPandas(_first_delivery_per_batch, schema).collect()
    hot = [r for r in out if r.rev_id == 7]
    assert len(hot) <= 3 and sum(r.n for r in hot) == 3000
    assert min(r.dump_version for r in hot) == "20260301"


def test_streams_read_tables_stored_as_folders(spark, scratch):
    from lexiframe.plans.wiki_reports import heading_counts_by_edition
    stored = spark.read.parquet(os.path.join(data_dir("sf0.001"), "page_revisions.parquet"))
    stored.repartition(3).write.parquet(os.path.join(scratch, "page_revisions.parquet"))
    want = sorted(map(tuple, heading_counts_by_edition(spark, scratch).collect()))
    assert want and sorted(map(tuple, S.heading_counts_stream(spark, scratch).collect())) == want


def test_order_key_ignores_the_session_time_zone(spark):
    from lexiframe.streaming.pages import order_columns
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # 02:30 does not exist there on this day
        rows = spark.sql("""select '20250301' dump_version, timestamp_ntz '2025-03-09 02:30:00' rev_ts
                            union all select '20250301', timestamp_ntz '2025-03-09 03:10:00.25'""")
        assert [r.ts for r in order_columns(rows).orderBy("rev_ts").collect()] == [
            "2025-03-09 02:30:00.000000", "2025-03-09 03:10:00.250000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("job", [S.revision_dedup_stream, S.heading_counts_stream, S.template_counts_stream, S.wiki_clean_stream])
def test_no_key_costs_a_call_into_python(spark, arriving, scratch, monkeypatch, capsys, job):
    ran, run = [], S._run
    monkeypatch.setattr(S, "_run", lambda *a: ran.append(run(*a)))
    job(spark, arriving, out=scratch)
    ran[0].explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "FlatMapGroups" not in plan


def test_later_deliveries_are_only_counted(spark, tmp_path, scratch):
    src = str(tmp_path / "ordered")
    os.mkdir(src)
    revisions = pq.read_table(os.path.join(data_dir("odd"), "page_revisions.parquet"))
    pq.write_table(revisions.sort_by("dump_version"), os.path.join(src, "page_revisions.parquet"))
    paths = split_table(src, "page_revisions", str(tmp_path), 3)
    os.rename(paths[2], paths[2] + ".later")
    S.revision_dedup_stream(spark, str(tmp_path), out=scratch, files_per_batch=1)
    os.rename(paths[2] + ".later", paths[2])
    got = S.revision_dedup_stream(spark, str(tmp_path), out=scratch, files_per_batch=1)
    want = QUERIES["revision_dedup"](spark, src)
    assert rows(got) == rows(want)


def test_entries_stream_updates_its_state_once(spark, arriving, scratch, monkeypatch):
    ran, run = [], S._run
    monkeypatch.setattr(S, "_run", lambda *a: ran.append(run(*a)))
    S.wiki_clean_stream(spark, arriving, out=scratch)
    pages = pq.read_table(os.path.join(data_dir("sf0.01"), "page_revisions.parquet"), filters=[("edition", "=", "simplewiktionary")])
    state = [p["stateOperators"][0]["numRowsUpdated"] for p in ran[0].recentProgress if p["numInputRows"]]
    assert state == [len(set(pages["page_id"].to_pylist()))]
