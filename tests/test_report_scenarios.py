"""Report rules on small pages: what counts as a heading or a template call, and how often.

All pages are made up for these tests.
"""

import pytest

from lexiframe.operators import wiki


def pages(spark, *texts):
    return spark.createDataFrame([(i, f"word{i}", t) for i, t in enumerate(texts)], "page_id long, token string, text string")


def headings(spark, level, *texts):
    found = wiki.page_headings(pages(spark, *texts), ["page_id"], levels=(level,))
    return {r.heading: r["count"] for r in wiki.heading_counts(found).collect()}


def templates(spark, *texts):
    calls = wiki.template_instances(pages(spark, *texts), ["page_id"])
    return {r.name: (r["count"], r.example) for r in wiki.template_counts(calls).collect()}


@pytest.mark.parametrize("text, want", [
    ("", {}),
    ("no calls { here }", {}),
    ("{{stub}}", {"stub": (1, "")}),
    ("{{q|b}} {{q|a}} {{q}}", {"q": (3, "")}),  # the smallest argument string is the example
    ("{{q|b}}{{q|a|c}}", {"q": (2, "|a|c")}),
    ("{{ q |x}}", {" q ": (1, "|x")}),  # names are not trimmed
    ("{{open|x", {}),
])
def test_template_calls(spark, text, want):
    assert templates(spark, text) == want


def test_templates_add_up_over_pages(spark):
    assert templates(spark, "{{m|2}}\n{{n}}", "{{m|1}}", "") == {"m": (2, "|1"), "n": (1, "")}


@pytest.mark.parametrize("level, want", [(1, {"Top": 1}), (2, {"Use": 3, "use": 1}), (3, {"Old forms": 1}), (4, {})])
def test_headings_by_level(spark, level, want):
    # Occurrences count, not pages; case matters and surrounding spaces don't.
    assert headings(spark, level, "=Top=\n==Use==\n== Use ==\n===Old forms===", "==use==\ntext\n==Use==\nx ==Not at a line start==") == want
