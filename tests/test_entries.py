"""Whole-entry cleaning of a page with two parts of speech."""

from lexiframe.operators.entries import ENTRY_COLUMNS, clean_entries
from lexiframe.vocab import SECTION_GROUPS

# A dictionary page made up for the test, with two parts of speech.
LAMP = ("=== Pronunciation ===\n* {{IPA|/læmp/}}\n\n== Noun ==\n# A source of [[light]].\n"
        "#: ''Turn on the lamp.''\n# A bulb.\n\n=== Synonyms ===\n* [[lantern]]\n\n"
        "== Verb ==\n# To hit.\n\n=== See also ===\n* [[torch]]")

SHARED = {"ipa": "læmp", "pronunciation": ["=\n* {{IPA|/læmp/}}\n\n"],
          "synonyms": ["=\n* [[lantern]]\n\n"], "related": ["=\n* [[torch]]"]}
EXPECTED = [
    dict(token="lamp", tag="Noun",
         definition="\n# A source of [[light]].\n#: ''Turn on the lamp.''\n# A bulb.\n\n"
                    "=== Synonyms ===\n* [[lantern]]\n\n",
         subdefinitions=["A source of [[light]].", "A bulb."],
         examples=["''Turn on the lamp.''"], **SHARED),
    dict(token="lamp", tag="Verb", definition="\n# To hit.\n\n=== See also ===\n* [[torch]]",
         subdefinitions=["To hit."], examples=[], **SHARED),
]


def test_lamp_page(spark):
    pages = spark.createDataFrame([(1, "lamp", LAMP)], "id bigint, token string, text string")
    out = clean_entries(pages)
    assert tuple(out.columns) == ENTRY_COLUMNS
    got = sorted((r.asDict() for r in out.collect()), key=lambda r: r["tag"])
    for row, exp in zip(got, EXPECTED):
        for g in SECTION_GROUPS:
            exp.setdefault(g, [])
        assert row == exp
    assert len(got) == 2


def test_pages_without_sections_and_null_text(spark):
    # Made-up pages: NULL text, no headings, a blank-only body and an empty one.
    pages = spark.createDataFrame(
        [(1, "a", None), (2, "b", "no headings"), (3, "c", "== Noun ==\n \n== Verb ==\n")],
        "id bigint, token string, text string")
    rows = clean_entries(pages, keys=["id"], with_heading=True).collect()
    # A whitespace-only body is kept; an empty one is not.
    assert [(r.id, r.heading, r.definition) for r in rows] == [(3, "noun", "\n \n")]


def test_alias_order_and_abbreviation(spark):
    # A made-up page with an abbreviation section and three related-word aliases.
    text = ("== Abbreviation ==\n# x\n\n=== Related terms ===\nb\n=== See also ===\nc\n"
            "=== Related ===\na\n")
    pages = spark.createDataFrame([(1, "t", text)], "id bigint, token string, text string")
    rows = clean_entries(pages).collect()
    assert [r.tag for r in rows] == ["Noun"]
    r = rows[0]
    # Abbreviation is both a part of speech and an other-spelling alias.
    assert len(r.otherSpellings) == 1
    # Group elements follow the alias vocabulary order: related, related terms, see also.
    assert r.related == ["=\na", "=\nb\n=== See also ===\nc\n=== Related ===\na",
                         "=\nc\n=== Related ===\na"]
