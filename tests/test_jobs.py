"""Jobs write whole outputs once and read back to the query results."""

import os

import pytest
from pyspark.sql import functions as F

from lexiframe.operators.entries import ENTRY_COLUMNS
from lexiframe.plans import dumps, jobs
from lexiframe.plans.cedict import cedict_clean_job
from tests.compare import norm
from tests.conftest import data_dir

V = "20260601"


def write_raw_dump(spark, scratch, edition, version):
    """Render the line table's files of one dump as raw XML files under a root."""
    lines = (spark.read.parquet(os.path.join(data_dir("sf0.01"), "dump_xml_lines.parquet"))
             .where(F.col("file_name").startswith(f"{edition}-{version}-")).collect())
    files = {}
    for r in lines:
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    raw = os.path.join(scratch, edition, version, "raw")
    os.makedirs(raw)
    for name, ls in files.items():
        with open(os.path.join(raw, name), "w", encoding="utf-8") as f:
            f.write("\n".join(l for _, l in sorted(ls)) + "\n")
    return scratch


def test_wiki_clean_job_round_trip(spark, scratch):
    root = write_raw_dump(spark, scratch, "simplewiktionary", V)
    assert jobs.wiki_clean(spark, root, "simplewiktionary", V)
    schema = dumps.wiki_clean_job(spark, data_dir("sf0.01"), V).schema
    out = spark.read.schema(schema).json(jobs.stage_path(root, "simplewiktionary", V, "clean"))
    want = dumps.wiki_clean_job(spark, data_dir("sf0.01"), V)
    assert sorted(map(norm, out.select(*ENTRY_COLUMNS).collect())) == \
        sorted(map(norm, want.collect()))
    # A complete output is never overwritten.
    assert jobs.wiki_clean(spark, root, "simplewiktionary", V) is False


def test_heading_report_files(spark, scratch):
    root = write_raw_dump(spark, scratch, "enwiktionary", V)
    written = jobs.wiki_heading_report(spark, root, "enwiktionary", V)
    assert written == ["level_one", "level_two", "level_three", "level_four"]
    want = dumps.wiki_heading_report_job(spark, data_dir("sf0.01"), "enwiktionary", V).collect()
    base = jobs.stage_path(root, "enwiktionary", V, "analysis") + "/headings"
    for level, name in jobs.LEVEL_NAMES.items():
        path = f"{base}/{name}"
        parts = [p for p in os.listdir(path) if p.startswith("part-")]
        assert len(parts) == 1
        got = (spark.read.schema("heading string, count bigint").option("multiLine", "true")
               .csv(path).collect())
        exp = sorted(((r.heading, r["count"]) for r in want if r.level == level),
                     key=lambda x: (x[1], x[0]))
        assert [tuple(r) for r in got] == exp


def test_template_report_order(spark, scratch):
    root = write_raw_dump(spark, scratch, "simplewiktionary", V)
    assert jobs.wiki_template_report(spark, root, "simplewiktionary", V)
    path = jobs.stage_path(root, "simplewiktionary", V, "analysis") + "/templates"
    got = spark.read.schema("name string, count bigint, example string").csv(path).collect()
    counts = [r["count"] for r in got]
    assert counts == sorted(counts, reverse=True) and len(got) > 0


def test_long_template_report_is_several_files_in_order(spark, scratch):
    counts = spark.range(200_000).select(F.concat(F.lit("name "), "id").alias("name"), (F.col("id") % 1000).alias("count"), F.lit("|x").alias("example"))
    assert jobs.write_template_report(counts, scratch, "w", V)
    folder = jobs.stage_path(scratch, "w", V, "analysis") + "/templates"
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    rows = []
    for name in files:
        with open(os.path.join(folder, name)) as f:
            rows += [line.split(",") for line in f]
    assert len(files) > 1 and len(rows) == 200_000
    assert rows == sorted(rows, key=lambda r: (-int(r[1]), r[0]))


def test_cedict_clean_job(spark, scratch):
    r = "20260105"
    rows = (spark.read.parquet(os.path.join(data_dir("sf0.01"), "cedict_lines.parquet"))
            .where(F.col("file_name").startswith(f"cedict_ts-{r}.")).orderBy("file_name", "line_no")
            .collect())
    raw = os.path.join(scratch, "cedict", r, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "cedict_ts.u8"), "w", encoding="utf-8", newline="") as f:
        f.write("".join(x.line + "\n" for x in rows))
    assert jobs.cedict_clean(spark, scratch, "cedict", r)
    want = cedict_clean_job(spark, data_dir("sf0.01"), r)
    got = spark.read.schema(want.schema).json(jobs.stage_path(scratch, "cedict", r, "clean"))
    # A byte-order mark before the header's '#' makes the line no comment.
    assert sum(1 for x in rows if x.line.startswith("\ufeff#")) == 1
    assert sorted(map(norm, got.collect())) == sorted(map(norm, want.collect()))


def test_backfill_skips_complete_versions(spark, scratch):
    done = jobs.wiki_clean_backfill(spark, data_dir("sf0.01"), scratch)
    assert [v for (v,) in done] == ["20260301", "20260601"]
    assert jobs.wiki_clean_backfill(spark, data_dir("sf0.01"), scratch) == []
    pairs = jobs.heading_report_backfill(spark, data_dir("sf0.01"), scratch)
    assert len(pairs) == 10
    assert jobs.heading_report_backfill(spark, data_dir("sf0.01"), scratch) == []


def test_launch_check_refuses_partial_dump(spark):
    with pytest.raises(RuntimeError):
        jobs.launch_check(spark, data_dir("sf0.01"), "dawiktionary", V)
    jobs.launch_check(spark, data_dir("sf0.01"), "simplewiktionary", V)


def test_dump_ingest_writes_pages_and_quarantine(spark, scratch):
    out = os.path.join(scratch, "ingest")
    assert jobs.dump_ingest(spark, data_dir("sf0.01"), out) == {"pages": True, "quarantine": True}
    pages = spark.read.parquet(os.path.join(out, "pages"))
    want = dumps.wiki_dump_ingest(spark, data_dir("sf0.01"))
    assert pages.count() == want.count()
    assert set(pages.columns) == set(want.columns)
    bad = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(map(tuple, bad.collect())) == \
        sorted(map(tuple, dumps.wiki_dump_quarantine(spark, data_dir("sf0.01")).collect()))


def test_revisions_checked_split(spark, scratch):
    out = os.path.join(scratch, "revs")
    jobs.revisions_checked(spark, data_dir("odd"), out)
    good = spark.read.parquet(os.path.join(out, "good")).count()
    failed = spark.read.parquet(os.path.join(out, "failed")).count()
    total = spark.read.parquet(os.path.join(data_dir("odd"), "page_revisions.parquet")).count()
    assert good + failed == total and failed > 0


def test_cedict_quarantine_written_apart(spark, scratch):
    r = jobs.cedict_clean_with_quarantine(spark, data_dir("sf0.01"), scratch, "20260502")
    assert r == {"clean": True, "quarantine": True}
    q = spark.read.parquet(jobs.stage_path(scratch, "cedict", "20260502", "quarantine"))
    assert q.count() > 0


def test_cedict_upsert_matches_declarative_query(spark, scratch):
    from lexiframe.plans.cedict import cedict_entries_upsert
    from lexiframe.streaming import store
    table = os.path.join(scratch, "cedict_table")
    assert jobs.cedict_upsert(spark, data_dir("odd"), table) == ["20250915", "20260105", "20260502"]
    assert jobs.cedict_upsert(spark, data_dir("odd"), table) == []
    want = cedict_entries_upsert(spark, data_dir("odd"))
    got = store.read_latest(spark, table, want.schema)
    assert sorted(map(norm, got.collect())) == sorted(map(norm, want.collect()))


def test_wiki_entries_merge_equals_newest_snapshot(spark, scratch):
    from lexiframe.plans.entries import wiki_clean_snapshot
    from lexiframe.streaming import store
    table = os.path.join(scratch, "wiki_table")
    versions = ["20250901", "20260301", "20260601"]
    assert jobs.wiki_entries_merge(spark, data_dir("sf0.01"), table, versions) == versions
    assert jobs.wiki_entries_merge(spark, data_dir("sf0.01"), table, versions) == []
    want = wiki_clean_snapshot(spark, data_dir("sf0.01"), "20260601")
    got = jobs.read_wiki_entries(spark, table, want.schema)
    assert sorted(map(norm, got.collect())) == sorted(map(norm, want.collect()))
    # Later versions hold only the pages that changed, not the whole table.
    first = spark.read.parquet(store.version_path(table, 20250901)).count()
    last = spark.read.parquet(store.version_path(table, 20260601)).count()
    assert 0 < last < first / 5


def test_wiki_clean_snapshot_job(spark, scratch):
    from lexiframe.plans.entries import wiki_clean_snapshot
    assert jobs.wiki_clean_snapshot_job(spark, data_dir("odd"), scratch, V)
    want = wiki_clean_snapshot(spark, data_dir("odd"), V)
    got = spark.read.schema(want.schema).json(jobs.stage_path(scratch, "simplewiktionary", V, "clean"))
    assert sorted(map(norm, got.collect())) == sorted(map(norm, want.collect()))
    assert jobs.wiki_clean_snapshot_job(spark, data_dir("odd"), scratch, V) is False


def test_snapshot_tables_partitioned_by_edition(spark, scratch):
    from lexiframe.plans.common import snapshot
    assert jobs.snapshot_tables(spark, data_dir("sf0.01"), scratch, V)
    path = os.path.join(scratch, "snapshots", V)
    parts = sorted(p for p in os.listdir(path) if p.startswith("edition="))
    assert parts == [f"edition={e}" for e in sorted(
        ["simplewiktionary", "enwiktionary", "eswiktionary", "dawiktionary", "zhwiktionary"])]
    got = spark.read.parquet(path)
    assert got.count() == snapshot(spark, data_dir("sf0.01"), V).count()


def test_definitions_publish(spark, scratch):
    from lexiframe.plans.entries import definitions_union
    assert jobs.definitions_publish(spark, data_dir("sf0.01"), scratch, V)
    want = definitions_union(spark, data_dir("sf0.01"))
    got = spark.read.schema(want.schema).json(jobs.stage_path(scratch, "definitions", V, "clean"))
    assert sorted(map(norm, got.collect())) == sorted(map(norm, want.collect()))


def test_template_and_dictionary_backfills(spark, scratch):
    pairs = jobs.template_report_backfill(spark, data_dir("sf0.01"), scratch)
    assert len(pairs) == 10
    assert jobs.template_report_backfill(spark, data_dir("sf0.01"), scratch) == []
    releases = jobs.cedict_clean_backfill(spark, data_dir("sf0.01"), scratch)
    assert [r for (r,) in releases] == ["20250915", "20260105", "20260502"]
    from lexiframe.plans.cedict import cedict_clean_job
    want = cedict_clean_job(spark, data_dir("sf0.01"), "20260105")
    got = spark.read.schema(want.schema).json(jobs.stage_path(scratch, "cedict", "20260105", "clean"))
    assert sorted(map(norm, got.collect())) == sorted(map(norm, want.collect()))


def test_wiki_entries_merge_one_version_per_call(spark, scratch):
    from lexiframe.plans.entries import wiki_clean_snapshot
    # Made-up page that has an entry in one dump and none in the next.
    rows = [("20260301", 1, "==Noun==\n# a thing\n"), ("20260601", 2, "gone")]
    spark.createDataFrame(rows, "dump_version string, rev_id long, text string").selectExpr(
        "rev_id", "1L page_id", "'simplewiktionary' edition", "dump_version", "0 ns", "'word' title",
        "timestamp_ntz '2026-01-01 00:00:00' + make_interval(0, 0, 0, int(rev_id)) rev_ts", "text",
        "1L text_bytes", "'' sha1").write.parquet(os.path.join(scratch, "page_revisions.parquet"))
    table = os.path.join(scratch, "table")
    schema = wiki_clean_snapshot(spark, scratch, "20260301").schema
    assert jobs.wiki_entries_merge(spark, scratch, table, ["20260301"]) == ["20260301"]
    assert jobs.read_wiki_entries(spark, table, schema).count() == 1
    assert jobs.wiki_entries_merge(spark, scratch, table, ["20260601"]) == ["20260601"]
    assert jobs.read_wiki_entries(spark, table, schema).count() == 0


def test_cut_off_page_is_set_aside(spark, scratch):
    # Made-up dump whose second page ends after its revision.
    page = "<page><title>a</title><ns>0</ns><id>1</id><revision><id>5</id><text>==Noun==\n# x\n</text></revision>"
    raw = os.path.join(scratch, "w", "1", "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "w-20260301-pages.xml"), "w") as f:
        f.write(f"<mediawiki><siteinfo/>\n{page}</page>\n{page}")
    assert jobs.wiki_clean(spark, scratch, "w", "1")
    assert spark.read.json(os.path.join(scratch, "w", "1", "clean")).count() == 1
    assert [r.reason for r in spark.read.parquet(os.path.join(scratch, "w", "1", "quarantine")).collect()] == ["truncated"]


def test_launch_needs_files(spark):
    with pytest.raises(RuntimeError, match="no dump files"):
        jobs.launch_check(spark, data_dir("sf0.001"), "simplewiktionary", "19990101")
