"""Outputs that appear together, and the job that publishes every source."""

import os

import pytest

from lexiframe.plans import cedict, dumps, jobs
from lexiframe.sources.published import publish, published, read_published
from tests.conftest import data_dir


def test_outputs_appear_together(spark, scratch):
    folder = f"{scratch}/en/1"
    broken = spark.sql("select raise_error('stop') as a")
    with pytest.raises(Exception, match="stop"):
        publish(spark, folder, {"a": spark.range(3), "b": broken})
    assert published(spark, folder) is None
    with pytest.raises(FileNotFoundError):
        read_published(spark, folder, "a", "id long")

    done = publish(spark, folder, {"a": spark.range(5), "b": spark.range(0)})
    assert {name: o["records"] for name, o in done.items()} == {"a": 5, "b": 0}
    assert read_published(spark, folder, "a", "id long").count() == 5
    assert read_published(spark, folder, "b", "id long").count() == 0
    # A second run changes nothing.
    assert publish(spark, folder, {"a": spark.range(9)}) == done


def test_every_source_is_published_once(spark, scratch):
    tables = data_dir("sf0.001")
    rows = jobs.dictionary_publish(spark, tables, scratch)
    files = {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names}
    assert jobs.dictionary_publish(spark, tables, scratch) == rows
    assert {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names} == files

    usable = {}
    for r in dumps.dump_file_inventory(spark, tables).collect():
        usable.setdefault((r.edition, r.version), []).append(r.usable)
    newest = {}
    for (edition, version), flags in sorted(usable.items()):
        if all(flags):
            newest[edition] = version
    assert {s: v for s, v, _, _ in rows if s != "cedict"} == newest
    for source, version, output, records in rows:
        if source == "cedict":
            want = cedict.cedict_clean_job(spark, tables, version)
        elif output == "clean":
            want = dumps.wiki_clean_job(spark, tables, version)
        elif output == "headings":
            want = dumps.wiki_heading_report_job(spark, tables, source, version)
        else:
            want = dumps.wiki_template_report_job(spark, tables, source, version)
        assert records == want.count(), (source, output)
        stored = read_published(spark, f"{scratch}/{source}/{version}", output, want.schema)
        assert sorted(map(str, stored.collect())) == sorted(map(str, want.collect())), (source, output)
