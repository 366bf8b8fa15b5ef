"""Physical plan checks: no Python in batch queries, no shuffle where none is needed."""

import re

import pytest

from lexiframe.plans import jobs
from lexiframe.plans.catalog import QUERIES
from tests.conftest import data_dir
from tests.test_jobs import V, write_raw_dump

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")
STREAMS = {n for n in QUERIES if n.endswith("_stream")}
WRITERS = {"entries_json_sink", "report_csv_sink"}
# These need stacks or a shortest path, which functions of Spark lack.
PARSERS = {"wiki_template_tree", "zhwiki_text_words", "reverted_revisions"}


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - STREAMS - WRITERS - PARSERS))
def test_batch_queries_run_no_python(spark, name):
    p = plan(QUERIES[name](spark, data_dir("sf0.001")))
    assert not any(node in p for node in PYTHON_NODES)


@pytest.fixture(scope="module")
def raw_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("raw"))
    return write_raw_dump(spark, root, "simplewiktionary", V)


def test_wiki_clean_job_has_no_shuffle(spark, raw_root):
    p = plan(jobs.wiki_clean_entries(spark, raw_root, "simplewiktionary", V))
    assert "Exchange" not in p
    assert p.count("from_xml") == 1


def test_cedict_clean_job_has_no_shuffle(spark, tmp_path):
    raw = tmp_path / "cedict" / "20260502" / "raw"
    raw.mkdir(parents=True)
    (raw / "cedict_ts.u8").write_text("燈 灯 [deng1] /lamp/\n", encoding="utf-8")
    p = plan(jobs.cedict_clean_entries(spark, str(tmp_path), "cedict", "20260502"))
    assert "Exchange" not in p


def test_heading_report_reads_the_dump_once(spark, raw_root):
    p = plan(jobs.heading_report_counts(spark, raw_root, "simplewiktionary", V))
    assert p.count("FileScan text") == 1
    # One partial and one final aggregation around a single shuffle.
    assert p.count("Exchange") == 1


def test_entries_shuffle_only_for_the_current_revision(spark):
    p = plan(QUERIES["wiki_clean_snapshot"](spark, data_dir("sf0.001")))
    assert p.count("Exchange") == 1
    # The edition filter reaches the Parquet scan, below the aggregation.
    assert re.search(r"FileScan parquet .*DataFilters: .*\(edition#\d+ = simplewiktionary\)", p)


def test_top_arguments_limit_runs_before_the_shuffle(spark):
    p = plan(QUERIES["template_top_arguments"](spark, data_dir("sf0.001")))
    partial = p.index("WindowGroupLimit")
    assert "Partial" in p and "Final" in p
    # The partial limit sits below (after, in the printed tree) the exchange that feeds the window.
    assert re.search(r"Exchange hashpartitioning\(edition#\d+, name#\d+", p)
    assert p.rindex("WindowGroupLimit") > p.index("Exchange hashpartitioning(edition") > partial
