"""MediaWiki XML dumps (pages-meta-current) as page tables.

A dump is one large XML document, so it is never parsed as a whole.  It is cut
into ``<page>`` elements, and each element is parsed on its own by Spark's
``from_xml`` with a declared schema (no inference pass, no type guessing).

Two inputs are supported:

* dump files on any Hadoop file system (:func:`page_elements_from_files`),
  read as text with ``<page>`` as the record separator so that every file is
  split across many tasks;
* a table of dump lines ``(file_name, line_no, line)``
  (:func:`page_elements_from_lines`), where elements are rebuilt from their
  lines without ever gathering a whole file in one task.

:func:`parse_page_elements` turns elements into typed pages and marks the
ones that cannot be read; :func:`read_pages` keeps the good ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared shape of a <page> element; only the fields the jobs use.
PAGE_XML_SCHEMA = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("ns", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("redirect", T.StructType([T.StructField("_title", T.StringType())])),
    T.StructField("revision", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("text", T.StructType([
            T.StructField("_VALUE", T.StringType()),
            T.StructField("_bytes", T.LongType()),
        ])),
        T.StructField("sha1", T.StringType()),
    ])),
    T.StructField("_corrupt_record", T.StringType()),
])

_XML_OPTIONS = {
    "rowTag": "page",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Page text must keep its surrounding blanks.
    "ignoreSurroundingSpaces": "false",
}

# Lines per block when rebuilding elements from a line table.  A block is the
# unit of one windowed pass, so it bounds the rows any task sorts at once.
DEFAULT_BLOCK_LINES = 1 << 16

_FILE_NAME = r"^([^-]*)-(\d{8})"


def edition_of(file_name) -> "F.Column":
    """Edition part of a dump file name: the text before the first '-'."""
    return F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name,
                            _FILE_NAME, 1)


def version_of(file_name) -> "F.Column":
    """Dump version of a file name: the eight digits after the first '-'."""
    return F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name,
                            _FILE_NAME, 2)


def page_elements_from_lines(lines: DataFrame,
                             block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Rebuild ``<page>`` elements from a table of dump lines.

    Input columns: ``file_name``, ``line_no`` (1-based) and ``line``.  An
    element starts at a line holding ``<page>`` and runs to the line before
    the next such line or to the end of its file.  Output, one row per
    element: ``file_name``, ``first_line``, ``complete`` (a ``</page>`` closes
    it) and ``xml`` (the element from ``<page>`` to its first ``</page>``).

    Each line finds its element start with an as-of lookup done in blocks of
    ``block_lines`` lines: a running maximum inside the block (a window over a
    bounded partition) completed by the last start of earlier blocks (a
    window over a per-block summary that is ``block_lines`` times smaller than
    the input).  No file is ever gathered in one task; the only unbounded
    group is an element, i.e. one page.
    """
    lines = (lines.select("file_name", "line_no", "line")
             .withColumn("block", F.floor(F.col("line_no") / F.lit(block_lines)))
             .withColumn("start", F.when(F.instr("line", "<page>") > 0, F.col("line_no"))))

    # One shuffle by (file, block) serves both windows: the running start
    # inside each block and the block's last start.  The per-block summary
    # derived from it is small; the line table itself is read a second time
    # for it (dump files read with page_elements_from_files need one pass).
    block = Window.partitionBy("file_name", "block")
    inside = block.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = lines.select(
        "file_name", "block", "line_no", "line",
        F.max("start").over(inside).alias("in_block"),
        F.max("start").over(block).alias("last_start"))

    before = (Window.partitionBy("file_name").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = (blocks.groupBy("file_name", "block").agg(F.max("last_start").alias("last_start"))
             .select("file_name", "block", F.max("last_start").over(before).alias("carry")))

    tagged = (blocks.join(carry, ["file_name", "block"], "left")
              .withColumn("first_line", F.coalesce(F.col("in_block"), F.col("carry")))
              .where(F.col("first_line").isNotNull()))

    grouped = tagged.groupBy("file_name", "first_line").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("ls"))
    body = F.array_join(F.transform("ls", lambda x: x["line"]), "\n")
    return (grouped
            .select("file_name", "first_line", body.alias("raw"))
            .select(
                "file_name", "first_line",
                (F.instr("raw", "</page>") > 0).alias("complete"),
                _element_xml(F.col("raw")).alias("xml")))


def _element_xml(raw) -> "F.Column":
    inner = F.substring_index(F.substring_index(raw, "</page>", 1), "<page>", -1)
    return F.concat(F.lit("<page>"), inner, F.lit("</page>"))


def page_elements_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Cut dump files under ``path`` into ``<page>`` elements.

    Reads text with ``<page>`` as the record separator, which Spark splits
    across tasks like any text file (also compressed with a splittable codec).
    Output: ``file_name``, ``position``, ``complete`` and ``xml``.
    ``position`` orders the elements of one file: the start offset of the
    split that holds an element, then its sequence number inside the split.
    A record holds what follows one ``<page>``, so a page that its file's end
    cuts off has no ``</page>`` and is not ``complete``.  Wikitext is escaped,
    so only the head of a file, before its first page, holds ``<mediawiki``.
    """
    raw = (spark.read.option("lineSep", "<page>").text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("seq"), F.col("value"))
           .where((F.instr("value", "<mediawiki") == 0) & (F.trim("value") != "")))
    return raw.select(
        "file_name",
        F.struct("block_start", "seq").alias("position"),
        (F.instr("value", "</page>") > 0).alias("complete"),
        F.concat(F.lit("<page>"), F.substring_index("value", "</page>", 1),
                 F.lit("</page>")).alias("xml"))


# Character references that a text consisting only of blanks can hold.
_BLANK_REFS = (("&#13;", "\r"), ("&#10;", "\n"), ("&#9;", "\t"), ("&#32;", " "),
               ("&#xD;", "\r"), ("&#xA;", "\n"), ("&#x9;", "\t"), ("&#x20;", " "))


def _blank_text_fix(xml) -> "F.Column":
    """Raw content of a ``<text>`` element that holds only blanks, decoded.

    The XML parser reports such a text as NULL; page text must keep it.
    """
    raw = F.regexp_extract(xml, r"(?s)<text(?:\s[^>]*[^/])?>(.*?)</text>", 1)
    decoded = raw
    for ref, ch in _BLANK_REFS:
        decoded = F.replace(decoded, F.lit(ref), F.lit(ch))
    only_blanks = decoded.rlike(r"^[ \t\r\n]+$")
    return F.when(only_blanks, decoded)


def parse_page_elements(elements: DataFrame) -> DataFrame:
    """Parse elements into typed pages and say which cannot be read.

    Keeps the element's other columns and adds ``page_id``, ``ns``,
    ``title``, ``redirect_title``, ``rev_id``, ``rev_ts`` (UTC wall-clock,
    ``timestamp_ntz``), ``text`` (entities decoded, surrounding blanks kept,
    NULL for ``<text/>``), ``text_bytes``, ``sha1`` and ``problem``:
    NULL for a readable page, ``'truncated'`` or ``'malformed'`` otherwise.

    The parse is wrapped in a generator so that Catalyst evaluates it once per
    element instead of copying it into every later predicate.
    """
    others = [c for c in elements.columns if c != "xml"]
    parsed = elements.select(
        *others, "xml",
        F.inline(F.array(F.struct(
            F.from_xml(F.col("xml"), PAGE_XML_SCHEMA, _XML_OPTIONS).alias("p")))))
    p = F.col("p")
    ts = F.regexp_replace(p["revision"]["timestamp"], r"^(.{10})T(.{8})Z$", "$1 $2")
    text = F.coalesce(p["revision"]["text"]["_VALUE"], _blank_text_fix(F.col("xml")))
    problem = (F.when(~F.col("complete"), F.lit("truncated"))
               .when(p.isNull() | p["_corrupt_record"].isNotNull(), F.lit("malformed")))
    return parsed.select(
        *others,
        p["id"].alias("page_id"),
        p["ns"].alias("ns"),
        p["title"].alias("title"),
        p["redirect"]["_title"].alias("redirect_title"),
        p["revision"]["id"].alias("rev_id"),
        ts.try_cast("timestamp_ntz").alias("rev_ts"),
        text.alias("text"),
        p["revision"]["text"]["_bytes"].alias("text_bytes"),
        p["revision"]["sha1"].alias("sha1"),
        problem.alias("problem"),
    )


def read_pages(elements: DataFrame) -> DataFrame:
    """Readable pages of ``elements``: complete and well-formed ones only."""
    return parse_page_elements(elements).where(F.col("problem").isNull()).drop("problem")
