"""Random wikitext checked against a direct Python reading of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lexiframe.functions import wikitext as W
from lexiframe.operators import cedict as C

# Made-up building blocks: headings of any level and balance, templates,
# sense and example lines, links with '#', blank lines and CRLF endings.
PIECES = st.sampled_from([
    "== Noun ==", "==Verb==", "=== Synonyms ===", "==== Usage notes ====", "= English =",
    "=== Note ==", "== Proper noun ==", "== noun ==", "==NOUN==", "== a=b ==", " == x ==",
    "{{IPA|/ab/}}", "{{IPA|en|/cd/}}", "{{a|b|c}}", "{{q|{{w|x}}}}", "{{ sp }}", "{{{1}}}", "{{open|",
    "# sense", "# has: colon", "## deep", "#: example", "#:tight", "#* quote", "* [[a#b]]",
    "text", "", "\t==Tab==", "== Verb 2 ==", "== 名词 ==",
])
TEXTS = st.lists(PIECES, max_size=12).flatmap(
    lambda ps: st.sampled_from(["\n", "\r\n"]).map(lambda nl: nl.join(ps))).flatmap(
    lambda t: st.sampled_from(["", "\n"]).map(lambda end: t + end))


def py_headings(text, level):
    pat = re.compile(r"^={%d}([^=]+)={%d}" % (level, level), re.M)
    return [m.group(1).strip(" ") for m in pat.finditer(text)]


def py_templates(text):
    pat = re.compile(r"\{\{([^|}]+)((?:\|[^}]*)?)\}\}")
    return [(i + 1, m.group(1), m.group(2)) for i, m in enumerate(pat.finditer(text))]


def py_section(text, name, level):
    pat = re.compile(r"={%d} *%s *={%d}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?:\r\n|\n)?\Z)"
                     % (level, re.escape(name), level), re.I | re.S)
    m = pat.search(text)
    return m.group(1) if m else ""


def run(spark, texts, *exprs):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return df.select(*[e.alias(f"c{i}") for i, e in enumerate(exprs)]).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_rules_match_brute_force(spark, texts):
    rows = run(spark, texts,
               W.headings("text", 2), W.headings("text", 3), W.template_calls("text"),
               W.section_body("text", "noun", 2), W.section_body("text", "synonyms", 3),
               W.senses("text"), W.examples("text"), W.ipa("text"))
    for t, r in zip(texts, rows):
        assert r.c0 == py_headings(t, 2)
        assert r.c1 == py_headings(t, 3)
        assert [tuple(x) for x in r.c2] == py_templates(t)
        assert r.c3 == py_section(t, "noun", 2)
        assert r.c4 == py_section(t, "synonyms", 3)
        assert r.c5 == re.findall(r"# *([^\n:]*)\n", t)
        assert r.c6 == re.findall(r"#: *([^\n]*)", t)
        m = re.search(r"\{\{IPA\|/([^/]+)/\}\}", t)
        assert r.c7 == (m.group(1) if m else "")


LINE_PIECES = st.sampled_from(["A", "B", "燈", "灯", " ", "\t", "[", "]", "/", "p1", "x", "#", "　"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(LINE_PIECES, max_size=14).map("".join), min_size=1, max_size=10))
def test_dictionary_lines_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "n int, line string")
    got = {r.n: r for r in C.clean_lines(df, keep=["n"]).collect()}
    pat = re.compile(r"([^ ]+)[ \t\n\x0b\f\r]([^ ]+) \[(.*)\] /(.*)/")
    for i, line in enumerate(lines):
        if line.startswith("#"):
            assert i not in got
            continue
        m = pat.search(line)
        fields = m.groups() if m else ("", "", "", "")
        r = got[i]
        assert (r.traditional, r.simplified, r.pinyin) == fields[:3]
        assert r.subdefinitions == fields[3].split("/")
