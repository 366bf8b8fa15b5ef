"""Queries without oracle SQL: estimates against exact counts, brute-force checks."""

import re

import pytest
from pyspark.sql import functions as F

from lexiframe.operators.outline import heading_outline, template_sections
from lexiframe.plans.catalog import QUERIES
from tests.compare import norm
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_distinct_headings_estimate(spark, tables):
    est = {(r.edition, r.level): r for r in QUERIES["distinct_headings_approx"](spark, tables).collect()}
    exact = {(r.edition, r.level): r for r in QUERIES["heading_level_summary"](spark, tables).collect()}
    assert est.keys() == exact.keys()
    for k, r in exact.items():
        assert est[k].occurrences == r.occurrences
        assert est[k].approx_distinct >= 1
        assert abs(est[k].approx_distinct - r.distinct_headings) <= round(0.05 * r.distinct_headings)


def test_distinct_templates_estimate(spark, tables):
    calls = QUERIES["wiki_template_instances"](spark, tables)
    exact = {r.edition: r for r in calls.groupBy("edition").agg(
        F.count("*").alias("calls"), F.count_distinct("name").alias("names"),
        F.count_distinct("page_id").alias("pages")).collect()}
    est = {r.edition: r for r in QUERIES["distinct_templates_approx"](spark, tables).collect()}
    assert est.keys() == exact.keys()
    for e, r in exact.items():
        assert est[e].calls == r.calls
        for a, b in ((est[e].approx_names, r.names), (est[e].approx_pages, r.pages)):
            assert a >= 1 and abs(a - b) <= round(0.05 * b)


def test_heavy_hitters_bounds(spark, tables):
    h = QUERIES["wiki_page_headings"](spark, tables).where("level = 2")
    counts = {(r.edition, r.heading): r["count"] for r in h.groupBy("edition", "heading").count().collect()}
    n = {}
    for (e, _), c in counts.items():
        n[e] = n.get(e, 0) + c
    got = {(r.edition, r.heading): r.est_count for r in QUERIES["heading_heavy_hitters_approx"](spark, tables).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n[k[0]]:
            assert k in got
        if c < 0.005 * n[k[0]]:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * n[k[0]]


def test_size_quantiles_within_rank_error(spark, tables):
    snap = QUERIES["current_pages_snapshot"](spark, tables)
    from lexiframe.functions.wikitext import content_title
    sizes = {}
    for r in snap.where(content_title("title") & F.col("text").isNotNull()).select(
            "edition", F.octet_length("text").alias("s")).collect():
        sizes.setdefault(r.edition, []).append(r.s)
    for r in QUERIES["page_size_quantiles_approx"](spark, tables).collect():
        xs = sorted(sizes[r.edition])
        n = len(xs)
        assert r.pages == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            # The value's rank range must meet q*n +- 0.01*n.
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_wiki_entries_upsert_reads_a_stored_table(spark, tables):
    files = QUERIES["wiki_entries_upsert"](spark, tables).inputFiles()
    assert {f.rsplit("/", 2)[-2] for f in files} == {"v000020260301", "v000020260601"}


def test_wiki_entries_upsert_equals_new_snapshot(spark, tables):
    merged = QUERIES["wiki_entries_upsert"](spark, tables)
    fresh = QUERIES["wiki_clean_snapshot"](spark, tables)
    assert sorted(map(norm, merged.collect())) == sorted(map(norm, fresh.collect()))


def brute_outline(text):
    """Straightforward per-line walk with a stack, to check the array version."""
    lines = text.replace("\r\n", "\n").split("\n")
    heads = []
    for i, l in enumerate(lines):
        m = re.match(r"^(={1,6})\s*(.*?)\s*\1\s*$", l)
        if m:
            heads.append((i + 1, len(m.group(1)), m.group(2)))
    out, stack = [], []
    for k, (ln, lvl, name) in enumerate(heads):
        while stack and stack[-1][1] >= lvl:
            stack.pop()
        parent = stack[-1][0] if stack else None
        end = heads[k + 1][0] if k + 1 < len(heads) else len(lines) + 1
        path = [s[2] for s in stack] + [name]
        out.append((k + 1, ln, lvl, name, parent, len(stack), tuple(path),
                    "\n".join(lines[ln:end - 1])))
        stack.append((k + 1, lvl, name))
    return out


def test_heading_outline_against_brute_force(spark):
    # Made-up page texts with nesting, skipped levels, CRLF and unbalanced lines.
    texts = [
        "intro\n== A ==\na\n=== A1 ===\nx\n==== A1a ====\ny\n=== A2 ===\n== B ==\nb\n",
        "=== deep first ===\nq\n= top =\n== mid ==\r\nm\r\n=== Note ==\nz",
        "no headings",
        "",
        "==Noun==\n# s\n====Usage====\n{{q}}\n==Verb==",
    ]
    pages = spark.createDataFrame(list(enumerate(texts)), "page_id long, text string")
    got = {}
    for r in heading_outline(pages, ["page_id"]).collect():
        got.setdefault(r.page_id, []).append(
            (r.section_no, r.line_no, r.level, r.heading, r.parent_no, r.depth, tuple(r.path), r.body))
    for pid, t in enumerate(texts):
        assert sorted(got.get(pid, [])) == brute_outline(t)


def test_template_sections(spark):
    # A made-up page in the template-marked section style.
    text = ("{{-sprog-|da}}\n{{-udtale-}}\n*{{IPA|/ab/|sprog=da}}\n{{-subst-|da}}\n{{køn|fk}}\n"
            "# one.\n#: ''ex''\n{{-syn-}}\n*[[x]]\n{{-verb-|da}}\n# two: three\n# four\n")
    pages = spark.createDataFrame([(1, "ord", text)], "page_id long, token string, text string")
    rows = sorted(template_sections(pages, ["page_id"]).collect(), key=lambda r: r.heading)
    assert [(r.heading, r.tag) for r in rows] == [("subst", "Noun"), ("verb", "Verb")]
    noun, verb = rows
    assert noun.ipa == "ab" and noun.subdefinitions == ["one."] and noun.examples == ["''ex''"]
    assert noun.pronunciation == ["\n*{{IPA|/ab/|sprog=da}}\n"] and noun.synonyms == ["\n*[[x]]\n"]
    assert verb.subdefinitions == ["four"]


def test_gloss_links_on_built_rows(spark):
    from lexiframe.plans.entries import _fold
    glosses = spark.createDataFrame([("lamp", "燈"), (" Lamp ", "燈"), ("LÄMP", "燈"), ("torch", "炬")],
                                    "gloss string, traditional string")
    tokens = spark.createDataFrame([(1, "lamp"), (2, "Torch "), (3, "lämp")], "page_id long, token string")
    j = (glosses.withColumn("k", _fold(F.col("gloss")))
         .join(tokens.withColumn("k", _fold(F.col("token"))), "k"))
    got = sorted((r.gloss, r.page_id) for r in j.collect())
    # Only ASCII letters fold; U+00C4 does not match U+00E4.
    assert got == [(" Lamp ", 1), ("lamp", 1), ("torch", 2)]


def test_danish_entries_use_the_newest_usable_dump(spark):
    rows = QUERIES["dawiki_template_sections"](spark, data_dir("sf0.01")).collect()
    # The newest Danish dump is partial and cut off, so the one before it is used.
    assert rows and {r.version for r in rows} == {"20260301"}
    assert all(r.tag for r in rows)


def test_heading_nesting_counts_against_outline(spark):
    tables = data_dir("sf0.01")
    got = {(r.edition, r.parent_heading, r.level, r.heading): (r.occurrences, r.pages)
           for r in QUERIES["heading_nesting_counts"](spark, tables).collect()}
    want = {}
    pages = {}
    for r in QUERIES["wiki_heading_outline"](spark, tables).collect():
        k = (r.edition, r.path[-2] if len(r.path) > 1 else "", r.level, r.heading)
        want[k] = want.get(k, 0) + 1
        pages.setdefault(k, set()).add(r.page_id)
    assert got == {k: (n, len(pages[k])) for k, n in want.items()}


def test_danish_snapshot_entries_have_known_tags(spark):
    rows = QUERIES["dawiki_entries_snapshot"](spark, data_dir("odd")).collect()
    assert rows and {r.tag for r in rows} <= {"Noun", "Verb", "Adjective", "Adverb", "Pronoun",
                                              "Conjunction", "Adposition", "Particle",
                                              "Determiner", "Other", "Affix"}
    assert len({(r.page_id, r.heading) for r in rows}) <= len(rows)
