"""Cleaning of Simple English dictionary wiki pages into entries.

One entry per page and part-of-speech section whose level-2 body is neither
'' nor NULL.  Page-wide fields (the IPA transcription and the nine optional
section groups) are computed once per page, before the page is split, so the
number of whole-page regular-expression searches per page is fixed (one per
vocabulary heading plus one) whatever the number of entries it yields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.vocab import PART_OF_SPEECH_TAGS, SECTION_GROUPS, aliases_of

ENTRY_COLUMNS = (
    "token", "tag", "definition", "ipa", "subdefinitions", "examples",
    *SECTION_GROUPS,
)


FOLDED = "_folded"


def section_groups(text_col: str, level: int = 2) -> dict:
    """The nine group columns: non-empty bodies of the group's aliases, in order.

    Expects the page text case-folded once in column ``FOLDED``.
    """
    def group(g):
        bodies = ", ".join(W.section_body_sql(text_col, a, level, FOLDED) for a in aliases_of(g))
        return F.expr(f"filter(array({bodies}), b -> b != '')")
    return {g: group(g) for g in SECTION_GROUPS}


def pos_sections(text_col: str, pos_tags: dict) -> "F.Column":
    """Array of ``struct(heading, tag, definition)`` for non-empty POS bodies.

    Expects the page text case-folded once in column ``FOLDED``.
    """
    items = ", ".join(
        f"named_struct('heading', {W._raw(h)}, 'tag', {W._raw(t)}, "
        f"'definition', {W.section_body_sql(text_col, h, 2, FOLDED)})"
        for h, t in pos_tags.items())
    return F.expr(f"filter(array({items}), "
                  f"s -> s.definition IS NOT NULL AND s.definition != '')")


def clean_entries(pages: DataFrame, keys: list = (), token_col: str = "token",
                  text_col: str = "text", pos_tags: dict = PART_OF_SPEECH_TAGS,
                  with_heading: bool = False) -> DataFrame:
    """Cleaned dictionary entries of ``pages``.

    Output: ``keys``, optionally ``heading`` (lower-case vocabulary form), then
    token, tag, definition, ipa, subdefinitions, examples and the nine group
    arrays.  Documented behaviour kept on purpose: a level-3 section also
    opens a level-2 search and its body then starts with '=', deeper headings
    stay inside a body, a sense containing a colon or on the last line of the
    page is lost, and examples are not linked to their senses.
    """
    keys = list(keys)
    groups = section_groups(text_col)
    pages = pages.withColumn(FOLDED, F.lower(F.col(text_col)))
    per_page = pages.select(
        *keys,
        F.col(token_col).alias("token"),
        W.ipa(text_col).alias("ipa"),
        *[c.alias(g) for g, c in groups.items()],
        pos_sections(text_col, pos_tags).alias("pos"),
    )
    staged = per_page.select(*keys, "token", "ipa", *SECTION_GROUPS, F.inline("pos"))
    head = ["heading"] if with_heading else []
    return staged.select(
        *keys, *head, "token", "tag", "definition", "ipa",
        W.senses("definition").alias("subdefinitions"),
        W.examples("definition").alias("examples"),
        *SECTION_GROUPS,
    )
