"""Hand-derived cases of the wikitext and dictionary-line rules."""

import pytest

from lexiframe.functions import wikitext as W
from lexiframe.operators import cedict as C

# Hand-written cases; all texts and dictionary lines are made up for the tests.
HEADING_CASES = [
    ("one level only", 2, "= A =\n== B ==\n=== C ===\n==D==", ["B", "D"]),
    ("unbalanced", 2, "=== A ==\n== B ===\n", ["B"]),
    ("must start a line", 2, " == A ==", []),
    ("no = in a name", 2, "== a=b ==", []),
    ("name spans lines", 2, "== A\nB ==", ["A\nB"]),
    ("only spaces trimmed", 2, "==\tA  ==", ["\tA  "]),
]

SECTION_CASES = [
    ("first only, any case", 2, "noun", "==NOUN==\na\n== Noun ==\nb", "\na\n"),
    ("two-word heading does not end it", 2, "noun", "== Noun ==\na\n== Verb 2 ==\nb",
     "\na\n== Verb 2 ==\nb"),
    ("non-ASCII heading does not end it", 2, "noun", "== Noun ==\na\n== 动词 ==\nb",
     "\na\n== 动词 ==\nb"),
    ("leftover =, swallows sibling", 2, "note", "=== Note ===\na\n=== Usage ===\nb",
     "=\na\n=== Usage ===\nb"),
    ("true level 3", 3, "note", "=== Note ===\na\n== Verb ==\nb", "\na\n"),
    ("final newline left out", 2, "noun", "== Noun ==\n# a\n", "\n# a"),
    ("final CRLF left out", 2, "noun", "== Noun ==\r\n# a\r\n", "\r\n# a"),
    ("whole name must match", 2, "noun", "== Proper noun ==\na", ""),
    ("NULL text", 2, "noun", None, None),
    ("name taken literally", 2, "related words/phrases",
     "== Related words/phrases ==\nx", "\nx"),
    ("pipe ends it", 2, "noun", "== Noun ==\na\n== Verb ==|b", "\na\n"),
]

TEMPLATE_CASES = [
    ("leading pipe kept", "{{a|b|c}} {{d}}", [(1, "a", "|b|c"), (2, "d", "")]),
    ("nested call lost", "{{a|{{b|c}}}}", [(1, "a", "|{{b|c")]),
    ("untrimmed name, parameter syntax", "{{ a }} {{{1}}}", [(1, " a ", ""), (2, "{1", "")]),
    ("unclosed", "{{a|b", []),
    ("empty text", "", []),
]

CEDICT_CASES = [
    ("two glosses", "燈 灯 [deng1] /lamp/light/", ("燈", "灯", "deng1", ["lamp", "light"])),
    ("brackets in a gloss", "書 书 [shu1] /book/CL:本[ben3]/",
     ("書", "书", "shu1", ["book", "CL:本[ben3]"])),
    ("greedy pinyin", "A B [p] /x [q] /y/", ("A", "B", "p] /x [q", ["y"])),
    ("empty gloss kept", "A B [p] /x//y/", ("A", "B", "p", ["x", "", "y"])),
    ("malformed line kept", "broken", ("", "", "", [""])),
    ("tab separator", "A\tB [p] /x/", ("A", "B", "p", ["x"])),
    ("blank line", "", ("", "", "", [""])),
]


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "text string")
    return df.select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("why,level,text,out", HEADING_CASES, ids=[c[0] for c in HEADING_CASES])
def test_headings(spark, why, level, text, out):
    assert one(spark, text, W.headings("text", level)) == out


@pytest.mark.parametrize("why,level,name,text,out", SECTION_CASES, ids=[c[0] for c in SECTION_CASES])
def test_section_body(spark, why, level, name, text, out):
    assert one(spark, text, W.section_body("text", name, level)) == out


@pytest.mark.parametrize("why,text,out", TEMPLATE_CASES, ids=[c[0] for c in TEMPLATE_CASES])
def test_template_calls(spark, why, text, out):
    got = one(spark, text, W.template_calls("text"))
    assert [tuple(r) for r in got] == out


def test_ipa(spark):
    assert one(spark, "{{IPA|/a/}} {{IPA|/b/}}", W.ipa("text")) == "a"
    assert one(spark, "{{IPA|en|/a/}} {{IPA|/b/|lang=da}}", W.ipa("text")) == ""
    assert one(spark, "{{ipa|/a/}}", W.ipa("text")) == ""


def test_senses_and_examples(spark):
    assert one(spark, "# a\n#: ex\n# b: c\n# d", W.senses("text")) == ["a"]
    assert one(spark, "## a\n* [[b#c]]\n", W.senses("text")) == ["# a", "c]]"]
    assert one(spark, "# a\n#: b: c\n#:d", W.examples("text")) == ["b: c", "d"]


def test_extract_all_empty_matches(spark):
    # An empty match advances one character; a non-participating group gives ''.
    assert one(spark, "ab", W.extract_all("text", "(x)?", 1)) == ["", "", ""]
    assert one(spark, None, W.extract_all("text", "(a)", 1)) is None


def test_content_title(spark):
    df = spark.createDataFrame(
        [("Talk:x",), ("Help talk:x",), ("template:x",), ("Template:x",), (None,), ("word",)],
        "title string")
    kept = [r.title for r in df.where(W.content_title("title")).collect()]
    assert sorted(kept) == ["Help talk:x", "template:x", "word"]


@pytest.mark.parametrize("why,line,out", CEDICT_CASES, ids=[c[0] for c in CEDICT_CASES])
def test_cedict_line(spark, why, line, out):
    df = spark.createDataFrame([(line,)], "line string")
    r = C.clean_lines(df).first()
    assert (r.traditional, r.simplified, r.pinyin, r.subdefinitions) == out
    assert r.token == r.traditional


def test_cedict_comments_and_crlf(spark):
    df = spark.createDataFrame(
        [("# c",), ("﻿# header",), ("A B [p] /x/\r",), ("A B [p] /x/\r\r",)], "line string")
    rows = C.clean_lines(df.select(C.strip_line_end("line").alias("line"))).collect()
    # The byte-order mark makes the header no comment; it is kept as a malformed line.
    assert [r.subdefinitions for r in rows] == [[""], ["x"], ["x"]]
    assert rows[2].pinyin == "p"
