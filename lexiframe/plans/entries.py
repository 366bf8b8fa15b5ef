"""Cleaned Simple English dictionary entries and the reports built on them.

Entries come from the current simplewiktionary content pages of a dump
version: one per page and part-of-speech section, keyed by
``(page_id, heading)``.  Reports over entries are narrow explodes or small
aggregations; comparisons between versions clean only the pages whose
current revision changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.operators import revisions as R
from lexiframe.operators import wiki
from lexiframe.operators.entries import ENTRY_COLUMNS, clean_entries
from lexiframe.operators.reading import graded_examples
from lexiframe.operators.sense_search import best_senses
from lexiframe.plans.common import LATEST_RELEASE, LATEST_VERSION, PREVIOUS_VERSION, content_snapshot, revisions
from lexiframe.session import scratch_path
from lexiframe.vocab import PART_OF_SPEECH_TAGS, SECTION_ALIASES, SECTION_GROUPS

EDITION = "simplewiktionary"


def entries_of_pages(pages: DataFrame, keys: tuple = ("page_id",)) -> DataFrame:
    """Keyed entries of pages with ``keys``, ``title`` and ``text``."""
    return clean_entries(pages.withColumnRenamed("title", "token"), keys=keys,
                         with_heading=True)


def wiki_clean_snapshot(spark: SparkSession, tables_dir: str,
                        version: str = LATEST_VERSION) -> DataFrame:
    """Entries of the current simplewiktionary content pages, keyed by page and heading."""
    pages = content_snapshot(spark, tables_dir, version, EDITION, ("title", "text"))
    return entries_of_pages(pages.select("page_id", "title", "text"))


def pos_tag_counts(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """Entries, pages and distinct tokens per part-of-speech tag."""
    e = wiki_clean_snapshot(spark, tables_dir, version)
    return e.groupBy("tag").agg(F.count(F.lit(1)).alias("entries"),
                                F.count_distinct("page_id").alias("pages"),
                                F.count_distinct("token").alias("tokens"))


def pos_heading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries (one per page) under each part-of-speech heading."""
    e = wiki_clean_snapshot(spark, tables_dir)
    return e.groupBy("heading", "tag").agg(F.count(F.lit(1)).alias("pages"))


def entry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag, how many entries carry an IPA, senses, examples and synonyms."""
    e = wiki_clean_snapshot(spark, tables_dir)
    r = e.groupBy("tag").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("ipa") != "", 1)).alias("with_ipa"),
        F.count(F.when(F.size("subdefinitions") > 0, 1)).alias("with_senses"),
        F.count(F.when(F.size("examples") > 0, 1)).alias("with_examples"),
        F.count(F.when(F.size("synonyms") > 0, 1)).alias("with_synonyms"))
    return r.withColumn(
        "no_sense_share",
        ((F.col("entries") - F.col("with_senses")) / F.col("entries")).cast("double"))


def pages_without_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content pages that give no entry, with their level-2 heading count.

    A page gives no entry exactly when none of its part-of-speech bodies is
    non-empty, so this is a per-page test; no join with the entries is needed.
    """
    pages = (content_snapshot(spark, tables_dir, LATEST_VERSION, EDITION, ("title", "text"))
             .withColumn("_folded", F.lower("text")))
    bodies = ", ".join(W.section_body_sql("text", h, 2, "_folded") for h in PART_OF_SPEECH_TAGS)
    any_entry = F.expr(f"exists(array({bodies}), b -> b IS NOT NULL AND b != '')")
    return (pages.where(~F.coalesce(any_entry, F.lit(False)))
            .select("page_id", "title", F.col("text").isNull().alias("text_is_null"),
                    F.coalesce(F.size(W.extract_all("text", W.heading_pattern(2))),
                               F.lit(0)).cast("int").alias("level2_headings")))


def duplicate_token_tag_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with more than one entry of the same tag."""
    e = wiki_clean_snapshot(spark, tables_dir)
    g = e.groupBy("token", "tag").agg(
        F.count(F.lit(1)).alias("entries"),
        F.array_sort(F.collect_set("heading")).alias("headings"),
        F.count_distinct("page_id").alias("pages"))
    return g.where(F.col("entries") > 1)


def _unmapped(spark, tables_dir, level: int) -> DataFrame:
    pages = content_snapshot(spark, tables_dir, LATEST_VERSION, EDITION, ("title", "text"))
    h = wiki.page_headings(pages, ["page_id"], levels=(level,))
    known = sorted(set(PART_OF_SPEECH_TAGS) | set(SECTION_ALIASES))
    folded = F.translate("heading", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    h = h.where(~folded.isin(known))
    return h.groupBy("heading").agg(F.count(F.lit(1)).alias("occurrences"),
                                    F.count_distinct("page_id").alias("pages"))


def unmapped_pos_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-2 headings that no part-of-speech heading or section alias covers."""
    return _unmapped(spark, tables_dir, 2)


def unmapped_section_headings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-3 headings that no section alias or part-of-speech heading covers."""
    return _unmapped(spark, tables_dir, 3)


def ipa_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First IPA transcription of each current content page that has one."""
    pages = content_snapshot(spark, tables_dir, LATEST_VERSION, EDITION, ("title", "text"))
    return (pages.select("page_id", F.col("title").alias("token"), W.ipa("text").alias("ipa"))
            .where(F.col("ipa") != ""))


def sense_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sense of every entry, with its 1-based position."""
    e = wiki_clean_snapshot(spark, tables_dir)
    return e.select("page_id", "heading", "token", "tag",
                    F.posexplode("subdefinitions").alias("pos", "sense")).select(
        "page_id", "heading", (F.col("pos") + 1).cast("int").alias("ordinal"),
        "token", "tag", "sense")


def example_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usage example of every entry, with its 1-based position."""
    e = wiki_clean_snapshot(spark, tables_dir)
    return e.select("page_id", "heading", "token", "tag",
                    F.posexplode("examples").alias("pos", "example")).select(
        "page_id", "heading", (F.col("pos") + 1).cast("int").alias("ordinal"),
        "token", "tag", "example")


def section_group_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages carrying each optional section group, and the bodies they hold.

    Group arrays are page-wide, so one entry per page is enough; all nine
    groups are reported, also those no page carries.
    """
    e = wiki_clean_snapshot(spark, tables_dir)
    per_page = e.groupBy("page_id").agg(*[F.max(F.size(g)).alias(g) for g in SECTION_GROUPS])
    sums = per_page.agg(*[
        F.struct(F.count(F.when(F.col(g) > 0, 1)).alias("pages"),
                 F.coalesce(F.sum(g), F.lit(0)).cast("bigint").alias("bodies")).alias(g)
        for g in SECTION_GROUPS])
    rows = F.array(*[F.struct(F.lit(g).alias("group_name"), F.col(g)["pages"].alias("pages"),
                              F.col(g)["bodies"].alias("bodies")) for g in SECTION_GROUPS])
    return sums.select(F.inline(rows))


def sense_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose sense list length differs from the section's sense-line count."""
    e = wiki_clean_snapshot(spark, tables_dir)
    lines = F.split("definition", "\n", -1)
    sense_lines = F.size(F.filter(
        lines, lambda l: l.startswith("#") & ~F.substring(l, 2, 1).isin(":", "*")))
    r = e.select("page_id", "heading", "token", sense_lines.cast("int").alias("sense_lines"),
                 F.size("subdefinitions").cast("int").alias("senses"))
    return (r.where(F.col("sense_lines") != F.col("senses"))
            .withColumn("lost", F.col("sense_lines") - F.col("senses")))


def _paired_pages(spark, tables_dir, v1, v2) -> DataFrame:
    """Each simplewiktionary page's current revision in v1 and v2, and whether they differ."""
    revs = revisions(spark, tables_dir).where(F.col("edition") == EDITION)
    pair = R.current_pages_pair(revs, v1, v2, ("rev_id", "rev_ts", "title", "text"))
    return pair.withColumn("changed", ~F.col("c1")["rev_id"].eqNullSafe(F.col("c2")["rev_id"]))


def changed_pages(spark: SparkSession, tables_dir: str, v1: str, v2: str) -> DataFrame:
    """Title and text in ``v2`` of the pages that are new or have another current revision than in ``v1``."""
    return _paired_pages(spark, tables_dir, v1, v2).where("changed").select("page_id", "c2.title", "c2.text")


def entries_version_diff(spark: SparkSession, tables_dir: str, v1: str = PREVIOUS_VERSION,
                         v2: str = LATEST_VERSION) -> DataFrame:
    """Entries added, removed or changed between two dump versions.

    Pages whose current revision is the same in both versions give equal
    entries, so only pages with a different current revision are cleaned.
    Both texts of a changed page are cleaned in one pass, and old and new
    entries are paired by one aggregation on (page_id, heading) rather than
    a join of two separately computed sides.
    """
    changed = _paired_pages(spark, tables_dir, v1, v2).where("changed")
    both = changed.select("page_id", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(c)["title"].alias("title"),
                 F.col(c)["text"].alias("text"))
        for side, c in ((1, "c1"), (2, "c2"))])))
    both = both.where(W.content_title("title"))
    e = clean_entries(both.withColumnRenamed("title", "token"), keys=["page_id", "side"],
                      with_heading=True)
    row = F.struct(*ENTRY_COLUMNS)
    paired = e.groupBy("page_id", "heading").agg(
        F.max(F.when(F.col("side") == 1, row)).alias("o"),
        F.max(F.when(F.col("side") == 2, row)).alias("n"))
    change = (F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed")
              .when(F.col("o") != F.col("n"), "changed"))
    return (paired.withColumn("change", change).where(F.col("change").isNotNull())
            .select("page_id", "heading", "change",
                    F.coalesce(F.col("n")["token"], F.col("o")["token"]).alias("token"),
                    F.coalesce(F.col("n")["tag"], F.col("o")["tag"]).alias("tag"),
                    F.col("o")["definition"].alias("old_definition"),
                    F.col("n")["definition"].alias("new_definition")))


def wiki_entries_upsert(spark: SparkSession, tables_dir: str, v1: str = PREVIOUS_VERSION,
                        v2: str = LATEST_VERSION) -> DataFrame:
    """The stored entries table of ``v1`` after merging the pages that changed by ``v2``.

    Pages whose current revision differs (or that are new) lose their old
    entries and get the entries of their new text; unchanged pages keep their
    rows.  The table is a new one in the shared checkpoint folder.
    """
    from lexiframe.plans import jobs
    table = scratch_path(spark, "wiki-entries")
    jobs.wiki_entries_merge(spark, tables_dir, table, [v1, v2])
    return jobs.read_wiki_entries(spark, table, wiki_clean_snapshot(spark, tables_dir, v2).schema)


def wiki_entries_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state of the cleaned entries since the first dump, with the versions that hold it.

    Stores the history of all versions but the newest in one pass over the
    revisions, then extends it by the newest, as a new dump would.
    """
    from lexiframe.plans import jobs
    table = scratch_path(spark, "wiki-history")
    versions = revisions(spark, tables_dir).where(F.col("edition") == EDITION).select("dump_version").distinct()
    *earlier, newest = sorted(r[0] for r in versions.collect()) or [None]
    if earlier:
        jobs.wiki_history_start(spark, tables_dir, table, earlier)
    if newest is not None:
        jobs.wiki_history_add(spark, tables_dir, table, newest)
    return jobs.read_wiki_history(spark, table, wiki_clean_snapshot(spark, tables_dir).schema)


def definitions_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One lookup table of definitions from the wiki entries and the dictionary release."""
    from lexiframe.plans.cedict import matched_entries
    from lexiframe.operators.cedict import split_glosses
    wiki_rows = wiki_clean_snapshot(spark, tables_dir).select(
        F.lit("simplewiktionary").alias("source"), "token", "tag",
        F.col("ipa").alias("reading"), F.col("subdefinitions").alias("senses"))
    dict_rows = matched_entries(spark, tables_dir, "20260502").select(
        F.lit("cedict").alias("source"), F.col("traditional").alias("token"),
        F.lit(None).cast("string").alias("tag"), F.col("pinyin").alias("reading"),
        split_glosses("glosses").alias("senses"))
    return wiki_rows.unionByName(dict_rows)


def _fold(c) -> "F.Column":
    """U+0020 trimmed at both ends and ASCII letters lower-cased."""
    return F.translate(F.trim(c, F.lit(" ")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def cedict_wiki_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dictionary glosses linked to wiki entries whose token is the same English word.

    An equi-join on the folded form; a very common word is split across tasks
    by adaptive skew-join handling rather than gathered in one.
    """
    from lexiframe.plans.cedict import cedict_gloss_index
    glosses = cedict_gloss_index(spark, tables_dir).withColumn("k", _fold(F.col("gloss")))
    tokens = (wiki_clean_snapshot(spark, tables_dir).select("page_id", "token").distinct()
              .withColumn("k", _fold(F.col("token"))))
    return (glosses.join(tokens, "k")
            .select("traditional", "simplified", "pinyin", "gloss", "page_id", "token"))


def dawiki_entries_snapshot(spark: SparkSession, tables_dir: str,
                            version: str = LATEST_VERSION) -> DataFrame:
    """Entries of the current Danish content pages, whose sections are marked by templates.

    The revision-feed counterpart of the Danish dump cleaning: the current
    revision of every dawiktionary content page as of ``version``, split at
    its section-marker templates.
    """
    from lexiframe.operators.outline import template_sections
    pages = content_snapshot(spark, tables_dir, version, "dawiktionary", ("title", "text"))
    return template_sections(pages.select("page_id", F.col("title").alias("token"), "text"),
                             ["page_id"])


READABLE = ("page_id bigint, heading string, token string, tag string, ipa string, "
            "senses array<string>, examples array<string>")


def wiki_readable_entries_job(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """Current entries with senses and examples as plain text, written as JSON Lines and read back."""
    from lexiframe.plans import jobs
    path = jobs.readable_entries(spark, tables_dir, scratch_path(spark, "readable"), version)
    return spark.read.schema(READABLE).json(path)


def graded_examples_job(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """Every readable example with the rank of its rarest word besides the headword.

    Writes the word frequency list on the way.
    """
    from lexiframe.plans import jobs
    root = scratch_path(spark, "graded")
    readable = spark.read.schema(READABLE).json(jobs.readable_entries(spark, tables_dir, root, version))
    return graded_examples(readable, spark.read.parquet(jobs.word_frequencies(readable, root, version)))


def sense_ranked_search(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION,
                        release: str = LATEST_RELEASE) -> DataFrame:
    """For every meaning in the Chinese dictionary, the ten senses of the English entries that fit it best."""
    from lexiframe.plans.cedict import cedict_learner_entries_job
    meanings = cedict_learner_entries_job(spark, tables_dir, release).select(F.explode("meanings").alias("query"))
    readable = wiki_readable_entries_job(spark, tables_dir, version)
    senses = readable.select("page_id", "heading", F.posexplode("senses").alias("pos", "sense")).select(
        "page_id", "heading", (F.col("pos") + 1).cast("int").alias("ordinal"), "sense")
    return best_senses(meanings, senses)
