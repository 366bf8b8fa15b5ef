"""Reports over the current pages of every edition, built from the revision feed.

Each query rebuilds the snapshot it needs from ``page_revisions`` (one
aggregation per page, see :mod:`lexiframe.operators.revisions`) and then
works page by page; the only other shuffles are the final report
aggregations, all with map-side partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.operators import revisions as R
from lexiframe.operators import wiki
from lexiframe.operators.templates import template_tree
from lexiframe.plans.common import (LATEST_VERSION, PREVIOUS_VERSION, content_snapshot,
                                    revisions, snapshot)

PAGE_KEY = ["edition", "page_id"]


def current_pages_snapshot(spark: SparkSession, tables_dir: str,
                           version: str = LATEST_VERSION) -> DataFrame:
    """The current revision of every page as of one dump version."""
    return snapshot(spark, tables_dir, version)


def wiki_page_headings(spark: SparkSession, tables_dir: str,
                       version: str = LATEST_VERSION) -> DataFrame:
    """Every heading (levels 1-4) of every current content page, with its position."""
    pages = content_snapshot(spark, tables_dir, version, fields=("title", "text"))
    return wiki.page_headings(pages, PAGE_KEY)


def wiki_template_instances(spark: SparkSession, tables_dir: str,
                            version: str = LATEST_VERSION) -> DataFrame:
    """Every template call of every current content page, with its position."""
    pages = content_snapshot(spark, tables_dir, version, fields=("title", "text"))
    return wiki.template_instances(pages, PAGE_KEY)


def heading_counts_by_edition(spark: SparkSession, tables_dir: str,
                              version: str = LATEST_VERSION) -> DataFrame:
    """Heading occurrences per edition, level and exact heading string."""
    return wiki.heading_counts(wiki_page_headings(spark, tables_dir, version),
                               ["edition", "level"])


def heading_page_counts(spark: SparkSession, tables_dir: str,
                        version: str = LATEST_VERSION) -> DataFrame:
    """Pages using each heading at least once, and its occurrences."""
    h = wiki_page_headings(spark, tables_dir, version)
    per_page = h.groupBy("edition", "level", "heading", "page_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("edition", "level", "heading").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n").alias("occurrences"))


def heading_level_summary(spark: SparkSession, tables_dir: str,
                          version: str = LATEST_VERSION) -> DataFrame:
    """Per edition and level: occurrences, distinct headings and pages."""
    h = wiki_page_headings(spark, tables_dir, version)
    return h.groupBy("edition", "level").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("heading").alias("distinct_headings"),
        F.count_distinct("page_id").alias("pages"))


def heading_counts_version_delta(spark: SparkSession, tables_dir: str,
                                 v1: str = PREVIOUS_VERSION,
                                 v2: str = LATEST_VERSION) -> DataFrame:
    """Change in heading counts between two dump versions.

    Both snapshots come from one aggregation of the feed; the headings of
    both are counted in one more aggregation, without a join.
    """
    pair = R.current_pages_pair(revisions(spark, tables_dir), v1, v2, ("rev_id", "rev_ts", "title", "text"))
    texts = pair.select("edition", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(c)["title"].alias("title"), F.col(c)["text"].alias("text"))
        for side, c in (("v1", "c1"), ("v2", "c2"))])))
    both = wiki.page_headings(texts.where(W.content_title("title")), ["edition", "side"])
    counts = both.groupBy("edition", "level", "heading").agg(
        F.count(F.when(F.col("side") == "v1", 1)).alias("count_v1"),
        F.count(F.when(F.col("side") == "v2", 1)).alias("count_v2"))
    return (counts.where(F.col("count_v1") != F.col("count_v2"))
            .withColumn("delta", F.col("count_v2") - F.col("count_v1")))


def template_counts_by_edition(spark: SparkSession, tables_dir: str,
                               version: str = LATEST_VERSION) -> DataFrame:
    """Template calls per edition and exact name, with the smallest argument string."""
    return wiki.template_counts(wiki_template_instances(spark, tables_dir, version), ["edition"])


def template_page_counts(spark: SparkSession, tables_dir: str,
                         version: str = LATEST_VERSION) -> DataFrame:
    """Pages calling each template, and its calls."""
    t = wiki_template_instances(spark, tables_dir, version)
    per_page = t.groupBy("edition", "name", "page_id").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("edition", "name").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n").alias("calls"))


def template_top_arguments(spark: SparkSession, tables_dir: str,
                           version: str = LATEST_VERSION, k: int = 3) -> DataFrame:
    """The ``k`` most frequent raw argument strings of each template.

    The rank filter lets Spark keep only the best ``k`` rows per template in
    each task before the shuffle (window group limit), so a template with
    very many distinct argument strings never lands whole in one task.
    """
    t = wiki_template_instances(spark, tables_dir, version)
    calls = t.groupBy("edition", "name", "arguments").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("edition", "name").orderBy(F.desc("calls"), F.asc("arguments"))
    return (calls.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("edition", "name", "rank", "arguments", "calls"))


def distinct_headings_approx(spark: SparkSession, tables_dir: str,
                             version: str = LATEST_VERSION, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct headings per edition and level (HyperLogLog++)."""
    h = wiki_page_headings(spark, tables_dir, version)
    return h.groupBy("edition", "level").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.approx_count_distinct("heading", rsd).alias("approx_distinct"))


def distinct_templates_approx(spark: SparkSession, tables_dir: str,
                              version: str = LATEST_VERSION, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct template names and calling pages per edition."""
    t = wiki_template_instances(spark, tables_dir, version)
    return t.groupBy("edition").agg(
        F.count(F.lit(1)).alias("calls"),
        F.approx_count_distinct("name", rsd).alias("approx_names"),
        F.approx_count_distinct("page_id", rsd).alias("approx_pages"))


def heading_heavy_hitters_approx(spark: SparkSession, tables_dir: str,
                                 version: str = LATEST_VERSION,
                                 support: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Level-2 headings that make up at least ``support`` of an edition's headings.

    One frequent-items sketch per edition tracks up to ``tracked`` headings, so
    memory doesn't grow with the number of distinct headings.  A count is off by
    less than 4 / ``tracked`` of the edition's headings.
    """
    h = wiki_page_headings(spark, tables_dir, version).where(F.col("level") == 2)
    most = math.ceil(2 / support)  # more headings than can reach the support
    top = h.groupBy("edition").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(heading, {most}, {tracked})").alias("top"))
    return (top.select("edition", "n", F.inline("top").alias("heading", "est_count"))
            .where(F.col("est_count") >= F.lit(support) * F.col("n"))
            .select("edition", "heading", "est_count"))


def _page_sizes(spark: SparkSession, tables_dir: str, version: str) -> DataFrame:
    """Title and UTF-8 size of every current page; texts are measured in the scan and not shuffled."""
    sized = revisions(spark, tables_dir).withColumn("size", W.utf8_length("text"))
    return R.current_pages(sized, version, ("title", "size"))


def page_size_quantiles_approx(spark: SparkSession, tables_dir: str,
                               version: str = LATEST_VERSION,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile UTF-8 sizes of content pages."""
    p = _page_sizes(spark, tables_dir, version).where(W.content_title("title") & F.col("size").isNotNull())
    q = p.groupBy("edition").agg(
        F.count(F.lit(1)).alias("pages"),
        F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("edition", "pages",
                    *[F.col("q")[i].cast("bigint").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))])


def page_size_stats(spark: SparkSession, tables_dir: str,
                    version: str = LATEST_VERSION) -> DataFrame:
    """Pages, content pages, NULL texts and text sizes per edition."""
    p = _page_sizes(spark, tables_dir, version).select(
        "edition", W.content_title("title").alias("content"), F.col("size").isNull().alias("null_text"), "size")
    return p.groupBy("edition").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(F.col("content"), 1)).alias("content_pages"),
        F.count(F.when(F.col("null_text"), 1)).alias("null_text"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.max("size").alias("max_bytes"))


def text_extract_all(spark: SparkSession, tables_dir: str,
                     pattern: str = r"\[\[([^\]|#]+)", group: int = 1,
                     version: str = LATEST_VERSION) -> DataFrame:
    """Group ``group`` of every match of ``pattern`` in each current page's text."""
    p = snapshot(spark, tables_dir, version, ("text",))
    return p.select("edition", "page_id", W.extract_all("text", pattern, group).alias("matches"))


def wiki_section_extract(spark: SparkSession, tables_dir: str, name: str = "synonyms",
                         level: int = 3, version: str = LATEST_VERSION) -> DataFrame:
    """Body of one named section at one level for every current page."""
    p = snapshot(spark, tables_dir, version, ("text",))
    return p.select("edition", "page_id", W.section_body("text", name, level).alias("body"))


def page_changes_between_versions(spark: SparkSession, tables_dir: str,
                                  v1: str = PREVIOUS_VERSION,
                                  v2: str = LATEST_VERSION) -> DataFrame:
    """Pages added or given a new current revision between two dump versions."""
    pair = R.current_pages_pair(revisions(spark, tables_dir), v1, v2, ("rev_id", "rev_ts", "title"))
    old, new = F.col("c1")["rev_id"], F.col("c2")["rev_id"]
    return (pair.where(F.col("c2").isNotNull() & ~old.eqNullSafe(new))
            .select("edition", "page_id", F.col("c2")["title"].alias("title"),
                    F.when(F.col("c1").isNull(), "added").otherwise("changed").alias("change"),
                    old.alias("old_rev_id"), new.alias("new_rev_id")))


def wiki_heading_outline(spark: SparkSession, tables_dir: str,
                         version: str = LATEST_VERSION) -> DataFrame:
    """Each current content page split into a tree of nested headed sections."""
    from lexiframe.operators.outline import heading_outline
    pages = content_snapshot(spark, tables_dir, version, fields=("title", "text"))
    return heading_outline(pages, PAGE_KEY)


# An IPA template call and its argument string.
IPA_CALL = r"\{\{IPA\|([^{}]*)\}\}"


def ipa_transcriptions(spark: SparkSession, tables_dir: str,
                       version: str = LATEST_VERSION) -> DataFrame:
    """Every IPA template call of current content pages, with language and transcription.

    Unlike the entry field, which keeps only a page's first ``{{IPA|/…/}}``
    without arguments, this lists every call: ``language`` is a leading
    positional argument (``{{IPA|en|/…/}}``) or a ``lang=``/``sprog=`` argument,
    else ''; ``transcription`` is the first ``/…/`` or ``[…]`` value without
    its delimiters, else ''.
    """
    pages = content_snapshot(spark, tables_dir, version, fields=("title", "text"))
    calls = pages.select(*PAGE_KEY, F.posexplode(W.extract_all("text", IPA_CALL, 1))
                         .alias("pos", "arguments"))
    args = F.col("arguments")
    language = F.coalesce(
        F.nullif(F.regexp_extract(args, r"^([A-Za-z-]+)\|", 1), F.lit("")),
        F.nullif(F.regexp_extract(args, r"(?:^|\|)(?:lang|sprog)=([^|]*)", 1), F.lit("")),
        F.lit(""))
    transcription = F.regexp_extract(args, r"(?:^|\|)[/\[]([^/\]|]+)[/\]]", 1)
    return calls.select(*PAGE_KEY, (F.col("pos") + 1).cast("int").alias("ordinal"),
                        language.alias("language"), transcription.alias("transcription"),
                        "arguments")


def heading_nesting_counts(spark: SparkSession, tables_dir: str,
                           version: str = LATEST_VERSION) -> DataFrame:
    """How often each heading appears directly under each parent heading, per edition.

    Built from the heading outline of current content pages: one row per
    (edition, parent heading, level, heading) with occurrences and pages.
    Top-level headings have parent ''.  Used to map the part-of-speech and
    section headings of editions that nest them differently.
    """
    nodes = wiki_heading_outline(spark, tables_dir, version)
    parent = F.coalesce(F.try_element_at("path", F.lit(-2)), F.lit(""))
    per_page = nodes.groupBy("edition", parent.alias("parent_heading"), "level", "heading",
                             "page_id").agg(F.count(F.lit(1)).alias("n"))
    return per_page.groupBy("edition", "parent_heading", "level", "heading").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("pages"))


def wiki_template_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every template call of current content pages, with its arguments and the call around it."""
    pages = content_snapshot(spark, tables_dir, fields=("title", "text"))
    return template_tree(pages, ["edition", "page_id"])
