"""Chinese texts cut into words, against trying every cut and against the tables read in plain Python."""

import random
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lexiframe.operators import segmentation
from lexiframe.plans.cedict import zhwiki_text_words
from tests.conftest import data_dir


def every_cut(run):
    if not run:
        return [[]]
    return [[run[:i], *rest] for i in range(1, len(run) + 1) for rest in every_cut(run[i:])]


def test_best_of_all_cuts():
    draw = random.Random(2)
    for _ in range(300):
        words = {"".join(draw.choices("甲乙丙丁", k=draw.randint(1, 4))) for _ in range(draw.randint(0, 12))}
        run = "".join(draw.choices("甲乙丙丁", k=draw.randint(1, 9)))
        cuts = [c for c in every_cut(run) if all(len(p) == 1 or p in words for p in c)]
        want = min(cuts, key=lambda c: (len(c), sum(p not in words for p in c), [-len(p) for p in c]))
        assert segmentation.best_cut(run, words, 4) == want


@pytest.mark.parametrize("limit", [0, 500_000])
def test_positions_and_readings(spark, monkeypatch, limit):
    monkeypatch.setattr(segmentation, "BROADCAST_WORDS", limit)
    texts = spark.createDataFrame([(1, "a\U0001F600甲乙，丙 𠀀"), (2, None), (3, ""), (4, "甲乙"), (5, "甲乙"), (6, "abc")], "text_id long, text string")
    words = spark.createDataFrame([("甲乙", ["jia yi"]), ("𠀀", ["a", "b"]), ("乙，丙", ["x"])], "word string, readings array<string>")
    got = sorted(tuple(r) for r in segmentation.text_words(texts, words).collect())
    assert got == [(1, 3, "甲乙", ["jia yi"]), (1, 6, "丙", []), (1, 8, "𠀀", ["a", "b"]), (4, 1, "甲乙", ["jia yi"]), (5, 1, "甲乙", ["jia yi"])]
    assert segmentation.text_words(texts, words.where("false")).count() == 8


def test_substrings_overlap_within_runs(spark):
    texts = spark.createDataFrame([("甲乙甲乙𠀀x丙\n丁",), ("",), (None,), ("abc",)], "text string")
    got = [r[0] and sorted(r[0]) for r in texts.select(segmentation.substrings("text", [1, 2, 4])).collect()]
    assert got == [sorted(["甲", "乙", "𠀀", "丙", "丁", "甲乙", "乙甲", "乙𠀀", "甲乙甲乙", "乙甲乙𠀀"]), [], None, []]


def test_only_texts_are_shuffled_by_id(spark):
    """The words found in a text, which are far more data, are grouped where they are found."""
    texts = spark.createDataFrame([(1, "甲乙")], "text_id long, text string")
    words = spark.createDataFrame([("甲乙", ["jia yi"])], "word string, readings array<string>")
    plan = segmentation.text_words(texts, words)._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(text_id" in line]
    assert len(shuffles) == 2 and all("REPARTITION_BY_COL" in line for line in shuffles)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_texts_of_the_tables(spark, scale):
    readings = defaultdict(set)
    for table in ("cedict_lines", "common_cedict_lines"):
        for r in pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist():
            m = re.search(r"([^ ]+)[ \t\n\x0b\f\r]([^ ]+) \[(.*)\] /(.*)/", r["line"].removesuffix("\r"))
            if r["file_name"].startswith("cedict_ts-20260502.") and m and not r["line"].startswith("#"):
                readings[m[1]].add(m[3])
                readings[m[2]].add(m[3])
    longest, want = max(map(len, readings)), set()
    for r in pq.read_table(f"{data_dir(scale)}/zhwiki_texts.parquet").to_pylist():
        for run in segmentation.RUN.finditer(r["text"] or ""):
            at = run.start() + 1
            for word in segmentation.best_cut(run.group(), readings.keys(), longest):
                want.add((r["text_id"], at, word, tuple(sorted(readings.get(word, ())))))
                at += len(word)
    got = [(*r[:3], tuple(r[3])) for r in zhwiki_text_words(spark, data_dir(scale)).collect()]
    assert len(got) == len(want) and set(got) == want
