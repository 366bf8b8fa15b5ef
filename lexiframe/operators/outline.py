"""Pages as trees of headed sections, and pages whose sections are template-marked.

Both work inside one page with Spark's array functions, so they are narrow:
no shuffle, and a page is never split across rows before its sections are
known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.vocab import DANISH_PART_OF_SPEECH_MARKERS, DANISH_SECTION_MARKERS, SECTION_GROUPS

# A heading line: a run of '=' (1 to 6), a name, the same run, optional blanks.
HEADING_LINE = r"^(={1,6})\s*(.*?)\s*\1\s*$"


def heading_outline(pages: DataFrame, keys: list, text_col: str = "text") -> DataFrame:
    """One row per heading line of a page, as a node of the page's section tree.

    Unlike the flat section bodies of the cleaning rules, a heading line is a
    line with the same run of ``=`` on both sides; its level is the run
    length, its parent the nearest earlier heading of a lower level, and its
    body the lines up to the next heading of any level.  Columns: ``keys``,
    ``section_no`` (1-based), ``line_no`` (1-based line of the heading),
    ``level``, ``heading``, ``parent_no`` (NULL at the top), ``depth``,
    ``path`` (headings from the root down to this one) and ``body``.
    A CR before a line end is taken as part of the line end.
    """
    lines = F.split(F.regexp_replace(F.col(text_col), r"\r\n", "\n"), "\n", -1)
    numbered = F.transform(lines, lambda l, i: F.struct(
        (i + 1).alias("line_no"), l.alias("line")))
    heads = F.filter(numbered, lambda x: x["line"].rlike(HEADING_LINE))
    heads = F.transform(heads, lambda h, i: F.struct(
        (i + 1).alias("section_no"), h["line_no"].alias("line_no"),
        F.length(F.regexp_extract(h["line"], HEADING_LINE, 1)).alias("level"),
        F.regexp_extract(h["line"], HEADING_LINE, 2).alias("heading")))
    staged = pages.select(*keys, lines.alias("_lines"), heads.alias("_heads"))

    # One pass over the headings that carries the open ones: a heading closes
    # all that are not above it, and those left are its ancestors.
    chains = F.aggregate(
        "_heads", F.struct(F.slice("_heads", 1, 0).alias("open"), F.array(F.slice("_heads", 1, 0)).alias("seen")),
        lambda acc, h: F.struct(
            F.array_append(F.filter(acc["open"], lambda a: a["level"] < h["level"]), h).alias("open"),
            F.array_append(acc["seen"], F.filter(acc["open"], lambda a: a["level"] < h["level"])).alias("seen")),
        lambda acc: F.slice(acc["seen"], 2, F.size("_heads")))

    def body(h):
        following = F.try_element_at(F.col("_heads"), h["section_no"] + 1)
        end = F.coalesce(following["line_no"], F.size(F.col("_lines")) + 1)
        return F.array_join(F.slice(F.col("_lines"), h["line_no"] + 1, end - h["line_no"] - 1), "\n")

    with_anc = staged.select(*keys, "_lines", "_heads", F.arrays_zip(F.col("_heads").alias("h"), chains.alias("anc")).alias("_n"))
    nodes = F.transform(F.col("_n"), lambda n: F.struct(
        n["h"]["section_no"].alias("section_no"), n["h"]["line_no"].alias("line_no"),
        n["h"]["level"].alias("level"), n["h"]["heading"].alias("heading"),
        F.try_element_at(n["anc"], F.lit(-1))["section_no"].alias("parent_no"),
        F.size(n["anc"]).alias("depth"),
        F.concat(F.transform(n["anc"], lambda a: a["heading"]),
                 F.array(n["h"]["heading"])).alias("path"),
        body(n["h"]).alias("body")))
    return with_anc.select(*keys, F.inline(nodes))


MARKER = r"\{\{-([^|}]+)-(?:\|[^}]*)?\}\}"
DANISH_IPA = r"\{\{IPA\|/([^/]+)/"


def template_sections(pages: DataFrame, keys: list, text_col: str = "text",
                      pos_markers: dict = DANISH_PART_OF_SPEECH_MARKERS,
                      group_markers: dict = DANISH_SECTION_MARKERS) -> DataFrame:
    """Entries of pages whose sections open with marker templates such as ``{{-subst-|da}}``.

    A section runs from its marker to the next marker or the end of the page.
    Each part-of-speech section gives one entry (``heading`` is the marker
    name) with the senses and examples of its body, the page's first IPA
    transcription (also with a language argument), and the nine group arrays
    filled from the optional sections the markers name.
    """
    t = F.col(text_col)
    names = W.extract_all(t, MARKER, 1)
    bodies = F.slice(F.split(t, MARKER, -1), 2, 1 << 30)
    sections = F.arrays_zip(names.alias("name"), bodies.alias("body"))
    pos_map = F.create_map(*[x for kv in pos_markers.items() for x in map(F.lit, kv)])
    def group_bodies(g):
        marks = [m for m, gg in group_markers.items() if gg == g]
        if not marks:
            return F.array().cast("array<string>")
        return F.transform(F.filter(F.col("_s"), lambda s: s["name"].isin(marks)),
                           lambda s: s["body"])

    groups = {g: group_bodies(g) for g in SECTION_GROUPS}
    staged = pages.select(*keys, F.col("token"), sections.alias("_s"),
                          F.regexp_extract(t, DANISH_IPA, 1).alias("ipa"))
    staged = staged.select(*keys, "token", "ipa", *[c.alias(g) for g, c in groups.items()],
                           F.filter("_s", lambda s: s["name"].isin(list(pos_markers)))
                           .alias("_pos"))
    exploded = staged.select(*keys, "token", "ipa", *SECTION_GROUPS, F.inline("_pos"))
    return exploded.select(
        *keys, F.col("name").alias("heading"), "token",
        F.try_element_at(pos_map, F.col("name")).alias("tag"),
        F.col("body").alias("definition"), "ipa",
        W.senses("body").alias("subdefinitions"), W.examples("body").alias("examples"),
        *SECTION_GROUPS)
