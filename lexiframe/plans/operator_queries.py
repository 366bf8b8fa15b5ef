"""One query per building block, each run over the input tables.

These expose the individual operators (scans, filters, extractors,
aggregations, sinks and the four classic jobs) on real inputs so each can be
checked and timed on its own.  Wiki operators read the current pages of all
editions, or of simplewiktionary where they need its vocabulary; scans read
the newest simplewiktionary dump.  Dictionary operators read the newest release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.operators import cedict as C
from lexiframe.operators import wiki
from lexiframe.operators.entries import pos_sections, section_groups, FOLDED
from lexiframe.plans import cedict as cq
from lexiframe.plans import dumps
from lexiframe.plans.common import LATEST_VERSION, content_snapshot
from lexiframe.session import scratch_path
from lexiframe.sources import sinks
from lexiframe.sources import xml_dump as X
from lexiframe.sources.tables import read_table
from lexiframe.vocab import PART_OF_SPEECH_TAGS, SECTION_GROUPS

EDITION = "simplewiktionary"
# Section names for the wide extraction: the most common optional sections.
WIDE_SECTIONS = ("pronunciation", "synonyms", "antonyms", "related terms", "see also", "usage notes")


def _pages(spark, tables_dir, edition=None):
    return (content_snapshot(spark, tables_dir, LATEST_VERSION, edition, ("title", "text"))
            .select("edition", "page_id", F.col("title").alias("token"), "text"))


def _newest_dump(spark, tables_dir):
    """The newest version among the simplewiktionary dump files."""
    return dumps.dump_lines(spark, tables_dir, EDITION).agg(F.max(X.version_of("file_name"))).first()[0]


def _newest_release(spark, tables_dir):
    """The newest release among the dictionary files."""
    return read_table(spark, tables_dir, "cedict_lines").agg(F.max(C.release_of("file_name"))).first()[0]


def wiki_dump_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable page element of the newest simplewiktionary dump, parsed."""
    elements = X.page_elements_from_lines(dumps.dump_lines(spark, tables_dir, EDITION, _newest_dump(spark, tables_dir)))
    return X.read_pages(elements).select("file_name", "first_line", "page_id", "ns", "title",
                                         "rev_id", "text")


def wiki_page_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump pages flattened to ``id``, ``token`` (the title) and ``text``."""
    p = wiki_dump_scan(spark, tables_dir)
    return p.select(F.col("page_id").alias("id"), F.col("title").alias("token"), "text")


def wiki_content_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened dump pages whose title has no namespace prefix."""
    return wiki.content_pages(wiki_page_project(spark, tables_dir), "token")


def dictionary_line_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the newest dictionary release as ``entry``."""
    return cq.release_lines(spark, tables_dir, _newest_release(spark, tables_dir)).select(F.col("line").alias("entry"))


def dictionary_drop_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the newest release without those starting with '#'."""
    return C.drop_comments(dictionary_line_scan(spark, tables_dir), "entry")


def cedict_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-comment lines split into traditional, simplified, pinyin and the gloss string."""
    p = C.parse_fields(dictionary_drop_comments(spark, tables_dir), "entry")
    return p.select("entry", "traditional", "simplified", "pinyin",
                    F.col("traditional").alias("token"), "glosses")


def cedict_glosses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gloss string of each non-comment line split into ``subdefinitions``."""
    return cedict_fields(spark, tables_dir).select(
        "entry", C.split_glosses("glosses").alias("subdefinitions"))


def wiki_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-2 headings of current pages, one row per occurrence, trimmed of spaces."""
    return wiki.page_headings(_pages(spark, tables_dir), ["edition", "page_id"], levels=(2,)).select(
        "edition", "page_id", "ordinal", "heading")


def wiki_section(spark: SparkSession, tables_dir: str, name: str = "noun",
                 level: int = 2) -> DataFrame:
    """Body of the first level-2 ``noun`` section of every current page."""
    p = _pages(spark, tables_dir)
    return p.select("edition", "page_id", W.section_body("text", name, level).alias(name.lower()))


def wiki_sections_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One column per common optional section, each holding that section's body."""
    p = _pages(spark, tables_dir).withColumn(FOLDED, F.lower("text"))
    return p.select("edition", "page_id", *[W.section_body("text", n, 2, FOLDED).alias(n)
                                 for n in WIDE_SECTIONS])


def wiki_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every template call of current pages: page, position, name and raw arguments."""
    return wiki.template_instances(_pages(spark, tables_dir), ["edition", "page_id"])


def wiki_pos_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages unpivoted to one row per non-empty part-of-speech section, with its tag."""
    p = _pages(spark, tables_dir, EDITION).withColumn(FOLDED, F.lower("text"))
    return (p.select("page_id", "token", pos_sections("text", PART_OF_SPEECH_TAGS).alias("s"))
            .select("page_id", "token", F.inline("s")))


def wiki_pos_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct level-2 heading of current pages with its tag ('Unknown' if unmapped)."""
    h = wiki_headings(spark, tables_dir).where(F.col("edition") == EDITION).select("heading").distinct()
    tags = F.create_map(*[F.lit(x) for kv in PART_OF_SPEECH_TAGS.items() for x in kv])
    return h.select("heading", F.coalesce(F.try_element_at(tags, F.lower("heading")),
                                          F.lit("Unknown")).alias("tag"))


def wiki_ipa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first IPA transcription of every current page ('' if none)."""
    return _pages(spark, tables_dir).select("edition", "page_id", "token", W.ipa("text").alias("ipa"))


def wiki_senses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The senses of each part-of-speech section of current pages."""
    s = wiki_pos_split(spark, tables_dir)
    return s.select("page_id", "heading", W.senses("definition").alias("subdefinitions"))


def wiki_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage examples of each part-of-speech section of current pages."""
    s = wiki_pos_split(spark, tables_dir)
    return s.select("page_id", "heading", W.examples("definition").alias("examples"))


def wiki_section_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine optional section groups of every current page."""
    p = _pages(spark, tables_dir, EDITION).withColumn(FOLDED, F.lower("text"))
    groups = section_groups("text")
    return p.select("page_id", *[groups[g].alias(g) for g in SECTION_GROUPS])


def wiki_heading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-2 heading occurrences per edition, ordered by count ascending then heading."""
    h = wiki.page_headings(_pages(spark, tables_dir), ["edition"], levels=(2,))
    return wiki.heading_counts(h, ["edition"]).orderBy("count", "heading", "edition")


def wiki_template_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template calls per edition and name with the smallest argument string, most used first."""
    return wiki.template_counts(wiki_templates(spark, tables_dir), ["edition"]).orderBy(F.desc("count"), "name", "edition")


def entries_json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned dump entries written as JSON Lines and read back with their schema."""
    entries = dumps.wiki_clean_job(spark, tables_dir, _newest_dump(spark, tables_dir))
    path = scratch_path(spark, "entries-json")
    sinks.write_json_lines(entries, path)
    return spark.read.schema(entries.schema).json(path)


def report_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level-2 heading report written as one headerless CSV file and read back in order."""
    path = scratch_path(spark, "report-csv")
    sinks.write_report_csv(wiki_heading_counts(spark, tables_dir), path,
                           [F.col("count"), F.col("heading"), F.col("edition")])
    return (spark.read.schema("edition string, heading string, count bigint").option("multiLine", "true")
            .csv(path))


def wiki_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned entries of the newest simplewiktionary dump."""
    return dumps.wiki_clean_job(spark, tables_dir, _newest_dump(spark, tables_dir))


def cedict_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned entries of the newest dictionary release."""
    return cq.cedict_clean_job(spark, tables_dir, _newest_release(spark, tables_dir))


def wiki_heading_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heading report of the newest simplewiktionary dump, in report order per level."""
    return dumps.wiki_heading_report_job(spark, tables_dir, EDITION, _newest_dump(spark, tables_dir)).orderBy("level", "count", "heading")


def wiki_template_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Template report of the newest simplewiktionary dump, in report order."""
    return dumps.wiki_template_report_job(spark, tables_dir, EDITION, _newest_dump(spark, tables_dir)).orderBy(F.desc("count"), "name")
