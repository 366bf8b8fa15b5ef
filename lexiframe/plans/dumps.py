"""Jobs over XML dump files, given as the line table ``dump_xml_lines``.

Dump files are rebuilt into page elements (see
:mod:`lexiframe.sources.xml_dump`), parsed once with a declared schema, and
only well-formed, complete pages go on; the others are reported by
:func:`wiki_dump_quarantine`.  File filters are written on ``file_name`` so
that they reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.operators import wiki
from lexiframe.operators.entries import clean_entries
from lexiframe.operators.joins import broadcast_if_small
from lexiframe.operators.link_rank import link_ranks
from lexiframe.operators.redirects import follow_redirects
from lexiframe.operators.revisions import MANIFEST_MAX_ROWS
from lexiframe.plans.common import LATEST_VERSION
from lexiframe.operators.sections import SECTION_ENTRY, linked_words, word_relations
from lexiframe.operators.spelling import spelling_neighbours
from lexiframe.session import materialize, scratch_path
from lexiframe.sources import xml_dump as X
from lexiframe.sources.tables import read_table

DEFAULT_EDITION = "simplewiktionary"


def dump_lines(spark: SparkSession, tables_dir: str, edition: str | None = None,
               version: str | None = None, table: str = "dump_xml_lines") -> DataFrame:
    """Lines of the dump files, optionally of one edition and version."""
    lines = read_table(spark, tables_dir, table)
    if edition is not None and version is not None:
        lines = lines.where(F.col("file_name").startswith(f"{edition}-{version}-"))
    elif edition is not None:
        lines = lines.where(F.col("file_name").startswith(f"{edition}-"))
    return lines


def parsed_elements(spark: SparkSession, tables_dir: str, edition: str | None = None,
                    version: str | None = None) -> DataFrame:
    """Every page element of the selected files, parsed, with ``problem``."""
    elements = X.page_elements_from_lines(dump_lines(spark, tables_dir, edition, version))
    return X.parse_page_elements(elements)


def dump_pages(spark: SparkSession, tables_dir: str, edition: str | None = None,
               version: str | None = None) -> DataFrame:
    """Readable pages of the selected files with ``edition`` and ``version``."""
    return readable(parsed_elements(spark, tables_dir, edition, version))


def kept_pages(spark: SparkSession, tables_dir: str, edition: str | None = None,
               version: str | None = None) -> DataFrame:
    """Readable pages with a content title."""
    return wiki.content_pages(dump_pages(spark, tables_dir, edition, version))


INGEST_FIELDS = ["edition", "version", "ns", "title", "redirect_title", "rev_id", "rev_ts",
                 "text", "text_bytes", "sha1"]


def last_copies(pages: DataFrame) -> DataFrame:
    """One row per (file_name, page_id): the copy that starts last in its file.

    Copies of a page id are few (a page written twice in a row), so the
    aggregation's groups are small.
    """
    last = pages.groupBy("file_name", "page_id").agg(
        F.max_by(F.struct(*INGEST_FIELDS), "first_line").alias("p"))
    return last.select("file_name", *[F.col("p")[c].alias(c) for c in INGEST_FIELDS[:2]],
                       "page_id", *[F.col("p")[c].alias(c) for c in INGEST_FIELDS[2:]])


def readable(parsed: DataFrame) -> DataFrame:
    """Readable parsed elements with ``edition`` and ``version`` from the file name."""
    return parsed.where(F.col("problem").isNull()).select(
        "file_name", X.edition_of("file_name").alias("edition"),
        X.version_of("file_name").alias("version"), "first_line", "page_id", "ns", "title",
        "redirect_title", "rev_id", "rev_ts", "text", "text_bytes", "sha1")


def wiki_dump_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page table of every dump file; the last complete copy of a page id counts."""
    return last_copies(dump_pages(spark, tables_dir))


def wiki_dump_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page elements that cannot be read: malformed XML or cut off."""
    p = parsed_elements(spark, tables_dir)
    return (p.where(F.col("problem").isNotNull())
            .select("file_name", "first_line", F.col("problem").alias("reason")))


def wiki_clean_job(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """Cleaned entries of one simplewiktionary dump version (a page twice gives rows twice)."""
    pages = kept_pages(spark, tables_dir, "simplewiktionary", version)
    return clean_entries(pages.select(F.col("title").alias("token"), "text"))


def wiki_clean_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned entries of every simplewiktionary dump version, with the version."""
    pages = kept_pages(spark, tables_dir, "simplewiktionary")
    return clean_entries(pages.select("version", F.col("title").alias("token"), "text"),
                         keys=["version"])


def wiki_heading_report_job(spark: SparkSession, tables_dir: str,
                            edition: str = DEFAULT_EDITION,
                            version: str = LATEST_VERSION) -> DataFrame:
    """Heading occurrences at levels 1-4 in one edition's dump version."""
    pages = kept_pages(spark, tables_dir, edition, version)
    return wiki.heading_counts(wiki.page_headings(pages, []), ["level"])


def wiki_template_report_job(spark: SparkSession, tables_dir: str,
                             edition: str = DEFAULT_EDITION,
                             version: str = LATEST_VERSION) -> DataFrame:
    """Template calls in one edition's dump version, with the smallest argument string."""
    pages = kept_pages(spark, tables_dir, edition, version)
    return wiki.template_counts(wiki.template_instances(pages, []))


def heading_report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heading report of every (edition, version) in one scan."""
    pages = kept_pages(spark, tables_dir)
    return wiki.heading_counts(wiki.page_headings(pages, ["edition", "version"]),
                               ["edition", "version", "level"])


def template_report_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The template report of every (edition, version) in one scan."""
    pages = kept_pages(spark, tables_dir)
    return wiki.template_counts(wiki.template_instances(pages, ["edition", "version"]),
                                ["edition", "version"])


def dump_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: page elements, complete pages, cut-off flag and manifest status."""
    lines = dump_lines(spark, tables_dir)
    files = lines.groupBy("file_name").agg(
        F.count(F.when(F.instr("line", "<page>") > 0, 1)).alias("page_elements"),
        F.count(F.when(F.instr("line", "</page>") > 0, 1)).alias("complete_pages"),
        F.max_by("line", "line_no").alias("last_line"))
    manifest = broadcast_if_small(
        read_table(spark, tables_dir, "dump_manifest").select(
            F.col("source").alias("edition"), "version", "status"),
        MANIFEST_MAX_ROWS)
    inv = (files.withColumn("edition", X.edition_of("file_name"))
           .withColumn("version", X.version_of("file_name"))
           .withColumn("truncated", F.trim(F.col("last_line")) != "</mediawiki>")
           .join(manifest, ["edition", "version"], "left"))
    return inv.select("file_name", "edition", "version", "page_elements", "complete_pages",
                      "truncated", "status",
                      (F.coalesce(F.col("status") == "done", F.lit(False)) & ~F.col("truncated"))
                      .alias("usable"))


def newest_usable_version(spark: SparkSession, tables_dir: str, edition: str) -> DataFrame:
    """One row: the newest version of ``edition`` whose dump files are all usable.

    Usable means the manifest marks the dump done and no file of it is cut
    off (see :func:`dump_file_inventory`).
    """
    inv = dump_file_inventory(spark, tables_dir).where(F.col("edition") == edition)
    per_version = inv.groupBy("version").agg(F.bool_and("usable").alias("ok"))
    return per_version.where("ok").agg(F.max("version").alias("version"))


def newest_usable_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``edition`` and its newest ``version`` whose dump files are all usable, for editions that have one."""
    return (dump_file_inventory(spark, tables_dir).groupBy("edition", "version").agg(F.bool_and("usable").alias("ok"))
            .where("ok").groupBy("edition").agg(F.max("version").alias("version")))


def chosen_pages(spark: SparkSession, tables_dir: str, versions: dict) -> DataFrame:
    """Readable pages with a content title of one dump version for each edition in ``versions``."""
    chosen = reduce(or_, (F.col("file_name").startswith(f"{e}-{v}-") for e, v in versions.items()))
    elements = X.page_elements_from_lines(dump_lines(spark, tables_dir).where(chosen))
    return wiki.content_pages(readable(X.parse_page_elements(elements)))


def dictionary_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was published: entries and reports of every source's newest complete version, with their row counts."""
    from lexiframe.plans import jobs
    rows = jobs.dictionary_publish(spark, tables_dir, scratch_path(spark, "published"))
    return spark.createDataFrame(rows, "source string, version string, output string, records long")


def dawiki_template_sections(spark: SparkSession, tables_dir: str,
                             version: str | None = None) -> DataFrame:
    """Entries of Danish dump pages, whose sections are marked by templates.

    Reads the readable Danish pages of one dump version (by default the
    newest usable one, so a partial or cut-off dump is never used) and splits
    each page at its section markers.
    """
    from lexiframe.operators.outline import template_sections
    if version is None:  # known before any page is rebuilt, so only its files are read
        version = newest_usable_version(spark, tables_dir, "dawiktionary").first()["version"]
    # Without a usable version no file name matches.
    pages = kept_pages(spark, tables_dir, "dawiktionary", version or "")
    return template_sections(pages.withColumnRenamed("title", "token"), ["version", "page_id"])


def dictionary_titles(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """``title``, ``redirect_title`` and ``text`` of the page that counts for each title of a dump version.

    Reads both tables of simplewiktionary dump files.  Of pages that share a
    title the latest revision counts.
    """
    lines = dump_lines(spark, tables_dir, DEFAULT_EDITION, version).unionByName(
        dump_lines(spark, tables_dir, DEFAULT_EDITION, version, "redirect_xml_lines"))
    pages = last_copies(readable(X.parse_page_elements(X.page_elements_from_lines(lines))))
    return materialize(
        pages.where(F.col("title").isNotNull()).groupBy("title")
        .agg(F.max_by(F.struct("redirect_title", "text"), F.struct("rev_id", "page_id")).alias("p"))
        .select("title", "p.redirect_title", "p.text"))


def simplewiktionary_redirect_targets(spark: SparkSession, tables_dir: str,
                                      version: str = LATEST_VERSION) -> DataFrame:
    """Every redirect page of a dump version with the page it leads to and that page's entries.

    ``status`` is 'entry' if the target gives entries, 'page' if it gives
    none, 'missing' if no page has that title, and 'loop' if the way never ends.
    Of pages that share a title the latest revision counts.
    """
    titles = dictionary_titles(spark, tables_dir, version)
    ways = follow_redirects(titles.where(F.col("redirect_title").isNotNull()))
    reached = (titles.where(F.col("redirect_title").isNull())
               .join(ways.select(F.col("target").alias("title")).distinct(), "title", "left_semi"))
    entries = (clean_entries(wiki.content_pages(reached).select(F.col("title").alias("token"), "text"))
               .groupBy(F.col("token").alias("target")).agg(F.count("*").alias("n")))
    found = ways.join(reached.select(F.col("title").alias("target"), F.lit(True).alias("exists")), "target", "left")
    status = (F.when(F.col("target").isNull(), "loop").when(F.col("exists").isNull(), "missing")
              .when(F.col("n") > 0, "entry").otherwise("page"))
    return found.join(entries, "target", "left").select(
        "title", "target", "hops", F.coalesce("n", F.lit(0)).cast("long").alias("entries"), status.alias("status"))


def word_targets(named: DataFrame, titles: DataFrame) -> DataFrame:
    """``word`` and the title it leads to, for each distinct word of ``named``.

    Words that are redirects lead where these end, or to NULL if they never
    end.  Each word is resolved once, however many pages name it.
    """
    ways = follow_redirects(titles.where(F.col("redirect_title").isNotNull())).select(
        F.col("title").alias("word"), F.col("target").alias("end"), F.lit(True).alias("redirects"))
    return (named.select("word").distinct().join(ways, "word", "left")
            .select("word", F.when(F.col("redirects"), F.col("end")).otherwise(F.col("word")).alias("target")))


def wiki_word_relations_job(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """The thesaurus: which word names which others as synonyms, antonyms and the like.

    ``target`` is the entry that a named word leads to, through redirects if
    need be, or NULL if there is none.
    """
    titles = dictionary_titles(spark, tables_dir, version)
    pages = wiki.content_pages(titles.where(F.col("redirect_title").isNull())).select(F.col("title").alias("token"), "text")
    named = materialize(word_relations(pages))
    ends = word_targets(named, titles)
    reached = pages.join(ends.select(F.col("target").alias("token")).distinct(), "token", "left_semi")
    entries = clean_entries(reached).select(F.col("token").alias("target")).distinct()
    return named.join(ends.join(entries, "target"), "word", "left").select("token", "relation", "word", "target")


FOREIGN_EDITIONS = ("enwiktionary", "eswiktionary", "zhwiktionary")


def edition_elements(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION,
                     editions=FOREIGN_EDITIONS) -> DataFrame:
    """Every page element of one dump version of several editions, parsed, with ``problem``."""
    own = reduce(or_, (F.col("file_name").startswith(f"{e}-{version}-") for e in editions))
    return X.parse_page_elements(X.page_elements_from_lines(dump_lines(spark, tables_dir).where(own)))


def wiki_editions_clean_job(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """Entries of the English, Spanish and Chinese dumps, one per language and section with senses.

    Runs the job that writes them as JSON Lines, and reads its outputs.
    """
    from lexiframe.plans import jobs
    root = scratch_path(spark, "editions")
    jobs.editions_clean(spark, tables_dir, root, version)
    paths = [jobs.stage_path(root, e, version, "clean") for e in FOREIGN_EDITIONS]
    return spark.read.schema(SECTION_ENTRY).json(paths).select(*(c.split()[0] for c in SECTION_ENTRY.split(", ")))


def headword_spelling_neighbours(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """All pairs of headwords that are at most two edits apart, to answer misspelt lookups."""
    return spelling_neighbours(wiki.content_pages(dictionary_titles(spark, tables_dir, version)).select("title"))


def page_link_rank(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """Headwords ranked by the links of other pages that lead to them, also through redirects."""
    titles = dictionary_titles(spark, tables_dir, version)
    pages = wiki.content_pages(titles.where(F.col("redirect_title").isNull())).select(F.col("title").alias("token"), "text")
    named = materialize(pages.select(F.col("token").alias("source"), F.explode(linked_words("text")).alias("word")).distinct())
    links = (named.join(word_targets(named, titles), "word").where("source <> target").select("source", "target").distinct()
             .join(pages.select(F.col("token").alias("target")), "target", "left_semi"))
    return link_ranks(pages.select("token"), materialize(links))
