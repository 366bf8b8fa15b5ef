"""Operators over wiki pages: namespace filter, headings, sections, templates.

Pages are any DataFrame with a ``text`` column (and usually ``title`` or
``token`` and a page key).  Every operator is narrow except the two report
aggregations, which use Spark's partial (map-side) aggregation so that a
heading or template used on a large share of pages is combined before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.vocab import NAMESPACE_PREFIXES


def content_pages(pages: DataFrame, title_col: str = "title",
                  prefixes=NAMESPACE_PREFIXES) -> DataFrame:
    """Keep pages whose title is non-NULL and starts with no namespace prefix."""
    return pages.where(W.content_title(title_col, prefixes))


def page_headings(pages: DataFrame, keys: list, levels=W.HEADING_LEVELS,
                  text_col: str = "text") -> DataFrame:
    """One row per heading: ``keys``, ``level``, ``ordinal``, ``heading``.

    Every level is extracted in the same pass over a page and emitted by one
    generator.  ``ordinal`` is the 1-based position among the page's headings
    of that level; the name is trimmed of U+0020 only.  NULL text gives no rows.
    """
    def tagged(lvl):
        return F.transform(W.headings(text_col, lvl), lambda h, i: F.struct(
            F.lit(lvl).cast("int").alias("level"),
            (i + 1).cast("int").alias("ordinal"),
            h.alias("heading")))

    per_level = [tagged(lvl) for lvl in levels]
    return pages.select(*keys, F.inline(F.flatten(F.array(*per_level))))


def template_instances(pages: DataFrame, keys: list, text_col: str = "text") -> DataFrame:
    """One row per template call: ``keys``, ``ordinal``, ``name``, ``arguments``."""
    return pages.select(*keys, F.inline(W.template_calls(text_col)))


def sections_wide(pages: DataFrame, names, level: int = 2, text_col: str = "text") -> DataFrame:
    """Add one column per section name (lower-cased) holding that section's body."""
    return pages.withColumns(
        {n.lower(): W.section_body(text_col, n, level) for n in names})


def heading_counts(headings: DataFrame, keys: list = ("level",)) -> DataFrame:
    """Occurrences (not pages) per heading and ``keys``."""
    keys = list(keys)
    return headings.groupBy(*keys, "heading").agg(F.count(F.lit(1)).alias("count"))


def template_counts(instances: DataFrame, keys: list = ()) -> DataFrame:
    """Calls per template name with the smallest argument string as example.

    ``min`` in binary (code point) order makes the example reproducible.
    """
    keys = list(keys)
    return instances.groupBy(*keys, "name").agg(
        F.count(F.lit(1)).alias("count"), F.min("arguments").alias("example"))
