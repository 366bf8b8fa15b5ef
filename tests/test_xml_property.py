"""Page text survives escaping into a dump and parsing back, exactly."""

from xml.sax.saxutils import escape

from hypothesis import given, settings
from hypothesis import strategies as st

from lexiframe.sources import xml_dump as X

ALPHABET = st.sampled_from(list("ab =#:*|{}[]/<>&\"'\t\n") + ["\r", "\r\n", "é", "词"])
TEXTS = st.lists(ALPHABET, max_size=40).map("".join)


def encode(text):
    # XML parsers turn a literal CR into LF, so dumps write it as a reference.
    return escape(text, {'"': "&quot;"}).replace("\r", "&#13;")


def dump_lines(texts):
    """Lines of a made-up dump holding one page per text."""
    parts = ["<mediawiki>", "  <siteinfo><sitename>Sample</sitename></siteinfo>"]
    for i, t in enumerate(texts):
        parts.append(f'  <page>\n    <title>w{i}</title><ns>0</ns><id>{i}</id>\n'
                     f'    <revision><id>{i}</id><text bytes="1" xml:space="preserve">'
                     f'{encode(t)}</text></revision>\n  </page>')
    parts.append("</mediawiki>")
    return "\n".join(parts).split("\n")


@settings(max_examples=20, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_text_round_trip(spark, texts):
    rows = [("d-20260101-x.xml", i + 1, line) for i, line in enumerate(dump_lines(texts))]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    pages = X.read_pages(X.page_elements_from_lines(lines, block_lines=5))
    got = {r.page_id: r.text for r in pages.collect()}
    # An empty text element reads as NULL; every other text comes back exactly.
    assert got == {i: (t if t != "" else None) for i, t in enumerate(texts)}


LINE_KINDS = st.sampled_from(["  <page>", "    <title>t</title>", "    text line", "  </page>",
                              "", "</mediawiki>"])


def brute_elements(lines):
    """Sequential split: an element runs from a '<page>' line to before the next one."""
    out, current = {}, None
    for no, line in enumerate(lines, start=1):
        if "<page>" in line:
            current = no
            out[current] = []
        if current is not None:
            out[current].append(line)
    return {k: ("</page>" in "\n".join(v)) for k, v in out.items()}


@settings(max_examples=25, deadline=None)
@given(st.lists(LINE_KINDS, max_size=40), st.integers(min_value=1, max_value=7))
def test_elements_match_sequential_split(spark, kinds, block):
    rows = [("f", i + 1, line) for i, line in enumerate(kinds)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.first_line: r.complete for r in X.page_elements_from_lines(df, block).collect()}
    assert got == brute_elements(kinds)
