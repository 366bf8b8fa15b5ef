"""Entries and word links from the headed sections of a page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.vocab import NAMESPACE_PREFIXES, SECTION_ALIASES

SECTION_ENTRY = ("file_name string, page_id bigint, section int, edition string, token string, "
                 "language string, heading string, senses array<string>")
SPANISH_SENSE_LINE = r"(?dm)^;[0-9]+:([^\n]*)"
RELATIONS = ("antonyms", "homonyms", "homophones", "otherSpellings", "related", "synonyms")
LINK = r"\[\[([^\[\]\n]*)\]\]"


def section_entries(pages: DataFrame) -> DataFrame:
    """One row per section of level 3 or deeper that has a sense.

    ``pages`` has ``file_name``, ``page_id``, ``edition``, ``title`` and ``text``.
    ``language`` is the name of the last level-2 heading before the section,
    or '' without one.  Senses start with ``#``, in the Spanish edition with
    ``;``, a number and a colon.
    """
    sections = pages.select("file_name", "page_id", "edition", F.col("title").alias("token"), W.headed_sections("text").alias("s"))
    # One pass over the headings carries the language from one to the next.
    languages = F.aggregate("s", F.array(F.lit("")), lambda seen, s: F.array_append(
        seen, F.when(s["level"] == 2, s["heading"]).otherwise(F.element_at(seen, -1))))
    rows = (sections.withColumn("languages", languages).select("*", F.inline("s")).where("level >= 3")
            .withColumn("language", F.element_at("languages", F.col("section") + 1)))
    lines = F.when(F.col("edition") == "eswiktionary", W.extract_all("body", SPANISH_SENSE_LINE)).otherwise(
        W.extract_all("body", W.SENSE_LINE))
    senses = F.filter(F.transform(lines, lambda t: F.trim(t, F.lit(" \t\r"))), lambda t: t != "")
    return rows.withColumn("senses", senses).where("size(senses) > 0").select(*(c.split()[0] for c in SECTION_ENTRY.split(", ")))


def word_relations(pages: DataFrame) -> DataFrame:
    """Distinct ``token``, ``relation`` and ``word``: the words linked in a page's relation sections.

    ``pages`` has ``token`` and ``text``.  A section belongs to a relation if its
    name, with A-Z in lower case, is one of the relation's headings.
    """
    relation_of = F.create_map(*[F.lit(x) for alias, group in SECTION_ALIASES.items() if group in RELATIONS for x in (alias, group)])
    name = F.translate("heading", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sections = (pages.where(F.col("text").contains("[[")).select("token", F.inline(W.headed_sections("text")))
                .withColumn("relation", F.try_element_at(relation_of, name)).where("relation is not null"))
    return sections.select("token", "relation", F.explode(linked_words("body")).alias("word")).distinct()


def linked_words(text) -> F.Column:
    """The words that links name, without label and anchor; none with a namespace prefix."""
    words = F.transform(W.extract_all(text, LINK), lambda t: F.trim(F.regexp_extract(t, r"^[^|#]*", 0), F.lit(" ")))
    return F.filter(words, lambda w: (w != "") & W.content_title(w, NAMESPACE_PREFIXES))
