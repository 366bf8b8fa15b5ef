"""Readable entries, graded examples, sections, links and template trees against plain versions."""

import random
import re

import pytest
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.operators import sections, spelling, templates
from lexiframe.plans import entries as entry_queries
from tests.conftest import data_dir

HEADING = re.compile(r"^(={1,6})([^=\n]+)\1")


def plain(text):
    """The plain text of one line, by repeated replacement."""
    for pattern, new in ((r"\{\{[^{}]*\}\}", ""), (r"\[\[(?:[^\[\]]*\|)?([^\[\]|]*)\]\]", r"\1")):
        before = None
        while before != text:
            before, text = text, re.sub(pattern, new, text)
    text = re.sub("'{2,}", "", text)
    return re.sub("[\t-\r \xa0]+", " ", text).strip(" ")


@pytest.mark.parametrize("text, want", [
    ("a {{x|{{y}}|z}} b", "a b"), ("{{{a}}{b}}c", "c"), ("{{{1}}}", "{}"), ("{{open [[a|b]] '''c'''", "{{open b c"),
    ("[[a|[[b|c]]]] d", "c d"), ("[[a#b|c|d]]'s", "d's"), ("[[]]x{{}}", "x"), ("  \t\xa0 ", ""), ("{{" * 40 + "x" + "}}" * 40 + "y", "y"),
    ("[[File:a.png|thumb|a [[dog]]]]", "a dog"), ("''it'' isn't", "it isn't"),
])
def test_plain_text(spark, text, want):
    assert plain(text) == want
    assert spark.createDataFrame([(text,)], "t string").select(W.plain_text("t")).first()[0] == want


def test_plain_text_of_random_markup(spark):
    draw = random.Random(4)
    texts = ["".join(draw.choices(["{", "{{", "}}", "}", "[[", "]]", "[", "]", "|", "a", "b ", "''", "'", "\xa0", "\t"], k=draw.randint(0, 30))) for _ in range(2000)]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", W.plain_text("t").alias("p")).collect()
    assert [(r.t, r.p) for r in got] == [(t, plain(t)) for t in texts]


def entries(spark, definitions):
    return spark.createDataFrame([(i, "noun", "dog", "Noun", "", d) for i, d in enumerate(definitions)],
                                 "page_id long, heading string, token string, tag string, ipa string, definition string")


PAGE = "#lead\n== English ==\n===Noun=== [[x]]\n# one \r\n#: no\n#*no\n##two\n====Synonyms====\n* [[a|b]], [[c#d]] [[ e ]]\n[[User:x]] [[#top]] [[f\ng]]\n== x ===\n===Verb===\n#\n====Deep====\n;1: uno\n;: no\n# three"


def test_sections_carry_their_language(spark):
    pages = spark.createDataFrame([("f", 1, "enwiktionary", "t", PAGE), ("f", 2, "eswiktionary", "t", PAGE), ("f", 3, "enwiktionary", "t", "===A===\n#x"),
                                   ("f", 4, "enwiktionary", "t", None)], "file_name string, page_id long, edition string, title string, text string")
    got = {(r.page_id, r.section): (r.language, r.heading, r.senses) for r in sections.section_entries(pages).collect()}
    assert got == {(1, 2): ("English", "Noun", ["one", "two"]), (1, 6): ("x", "Deep", ["three"]), (2, 6): ("x", "Deep", ["uno"]), (3, 1): ("", "A", ["x"])}


def test_linked_words_of_relation_sections(spark):
    pages = spark.createDataFrame([("t", PAGE), ("t", PAGE), ("u", "=SEE ALSO=\n[[a]][[a]]"), ("v", None)], "token string, text string")
    assert sorted(map(tuple, sections.word_relations(pages).collect())) == [
        ("t", "synonyms", "a"), ("t", "synonyms", "c"), ("t", "synonyms", "e"), ("u", "related", "a")]


@pytest.mark.parametrize("text, want", [
    ("{{a}}", [(1, None, 1, "a", [])]),
    ("{{a|b|c=d=e|}}", [(1, None, 1, "a", [(None, "b"), ("c", "d=e"), (None, "")])]),
    ("{{q|{{w|x=1}}|k={{z}}}}", [(1, None, 1, "q", [(None, "{{w|x=1}}"), ("k", "{{z}}")]), (2, 1, 2, "w", [("x", "1")]), (3, 1, 2, "z", [])]),
    ("{{a|[[b|c=d]]|[[e{{f}}|g]]}}", [(1, None, 1, "a", [(None, "[[b|c=d]]"), (None, "[[e{{f}}"), (None, "g]]")]), (2, 1, 2, "f", [])]),
    ("{{tl|x {{b}} }", [(1, None, 1, "b", [])]),
    ("{{{1}}} }} {{}} {{|x}}", [(1, None, 1, "{1", [])]),
    ("{{a|{{|x=y}}|{{=}}}}", [(1, None, 1, "a", [(None, "{{"), ("x", "y}}"), (None, "{{=}}")]), (2, 1, 2, "=", [])]),
    ("{{a=b|c}}", [(1, None, 1, "a=b", [(None, "c")])]),
])
def test_template_calls(text, want):
    got = [(c["call"], c["parent"], c["depth"], c["name"], [(a["name"], a["value"]) for a in c["arguments"]]) for c in templates.nested_calls(text)]
    assert got == want


def test_template_tree_gives_flat_calls_like_the_flat_rule(spark):
    pages = spark.createDataFrame([(1, "{{a|b}} {{c}}\n{{d|e=f|g}}"), (2, None), (3, "{{")], "id long, text string")
    tree = templates.template_tree(pages, ["id"]).select("id", "call", "name", F.size("arguments").alias("n")).collect()
    assert sorted(map(tuple, tree)) == [(1, 1, "a", 1), (1, 2, "c", 0), (1, 3, "d", 2)]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_neighbours_equal_all_pairs(spark):
    draw = random.Random(6)
    words = sorted({"".join(draw.choices("abé漢\U0001F600", k=draw.randint(1, 7))) for _ in range(150)} | {"", "A", " a", "ab", "ba"})
    got = {tuple(r) for r in spelling.spelling_neighbours(spark.createDataFrame([(w,) for w in words], "title string")).collect()}
    assert got == {(a, b, d) for a in words for b in words if a != b and (d := distance(a, b)) <= 2}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_readable_entries_of_the_tables(spark, scale):
    want = []
    for r in entry_queries.wiki_clean_snapshot(spark, data_dir(scale)).select("page_id", "heading", "token", "tag", "ipa", "definition").collect():
        texts = {":": [], "": []}
        for line in r.definition.split("\n"):
            if HEADING.match(line):
                break
            if m := re.match(r"#+(:|(?![:*#]))(.*)", line, re.S):
                texts[m[1]].append(plain(m[2]))
        want.append((*r[:5], *([t for t in texts[k] if t] for k in ("", ":"))))
    got = [tuple(r) for r in entry_queries.wiki_readable_entries_job(spark, data_dir(scale)).collect()]
    assert sorted(got) == sorted(want) and any(r[6] for r in want)
