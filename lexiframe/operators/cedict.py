"""Chinese-English dictionary lines (``TRADITIONAL SIMPLIFIED [pinyin] /gloss/…/``).

Lines are cleaned one at a time with built-in expressions, so every step here
is narrow; only the release-level reports aggregate.  The line rules, kept
stable for existing cleaned data: a ``#`` in the first column makes a
comment (a byte-order mark before it does not), blank and malformed lines are
kept as empty entries, the pinyin group is greedy, empty glosses are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The line pattern; groups are traditional, simplified, pinyin and the glosses.
LINE_PATTERN = r"([^ ]+)\s([^ ]+) \[(.*)\] /(.*)/"

ENTRY_COLUMNS = ("traditional", "simplified", "pinyin", "token", "subdefinitions")


def release_of(file_name) -> "F.Column":
    """Release of a dictionary file name: the eight digits after 'cedict_ts-'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"cedict_ts-(\d{8})", 1)


def strip_line_end(line) -> "F.Column":
    """Remove one final carriage return, which belongs to a CRLF line end."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, F.lit(r"\r\z"), F.lit(""))


def is_comment(line) -> "F.Column":
    """True when the line's first character is '#'."""
    c = F.col(line) if isinstance(line, str) else line
    return c.startswith("#")


def drop_comments(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines whose first character is not '#'."""
    return lines.where(~is_comment(line_col))


def parse_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``traditional``, ``simplified``, ``pinyin``, ``glosses`` and ``matched``.

    Fields are the groups of the first match anywhere in the line; a line
    without a match gets '' in every field and ``matched`` false.
    """
    pat = LINE_PATTERN
    line = F.col(line_col)
    return (lines
            .withColumn("traditional", F.regexp_extract(line, pat, 1))
            .withColumn("simplified", F.regexp_extract(line, pat, 2))
            .withColumn("pinyin", F.regexp_extract(line, pat, 3))
            .withColumn("glosses", F.regexp_extract(line, pat, 4))
            .withColumn("matched", F.col("traditional") != ""))


def split_glosses(glosses) -> "F.Column":
    """Split the gloss string at every '/', keeping empty pieces."""
    c = F.col(glosses) if isinstance(glosses, str) else glosses
    return F.split(c, "/", -1)


def pinyin_search_key(pinyin) -> "F.Column":
    """Pinyin in lower case, with every spelling of ü as 'ü' and without tone numbers.

    A tone number is a single digit 1 to 5 right after a letter; all else stays.
    """
    c = F.col(pinyin) if isinstance(pinyin, str) else pinyin
    c = F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZÜ", "abcdefghijklmnopqrstuvwxyzü")
    c = F.regexp_replace(c, "u[:\u0308]", "ü")
    return F.regexp_replace(c, "(?<=[a-zü])[1-5](?![0-9])", "")


def learner_entries(entries: DataFrame) -> DataFrame:
    """One record per word and reading, with its glosses sorted by what they say.

    ``entries`` are matched lines with ``file_name``, ``line_no`` and the parsed
    fields.  'CL:' glosses list measure words (``classifiers``), '[old ]variant
    of' glosses name another spelling (``variant_of``), all others are
    ``meanings``.  Each list keeps the order of the lines and holds a string once.
    Repeated glosses are reduced to their first place before they are gathered.
    """
    key = ["traditional", "simplified", "pinyin"]
    glosses = entries.select(*key, "file_name", "line_no", F.posexplode(split_glosses("glosses")).alias("pos", "gloss"))
    first = glosses.groupBy(*key, "gloss").agg(F.min(F.struct("file_name", "line_no", "pos")).alias("place"))
    ordered = first.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("place", "gloss"))).alias("g"))
    every = F.filter(F.col("g.gloss"), lambda g: g != "")
    measure = lambda g: g.startswith("CL:")
    variant = lambda g: g.rlike("^(old )?variant of ")
    pieces = F.flatten(F.transform(F.filter(every, measure), lambda g: F.split(F.substr(g, F.lit(4)), ",", -1)))
    return ordered.select(
        *key, F.filter(every, lambda g: ~measure(g) & ~variant(g)).alias("meanings"),
        F.array_distinct(F.filter(pieces, lambda p: p != "")).alias("classifiers"),
        F.array_distinct(F.transform(F.filter(every, variant), lambda g: F.regexp_replace(g, "^(old )?variant of ", "")))
        .alias("variant_of"))


def clean_lines(lines: DataFrame, keep: list = (), line_col: str = "line") -> DataFrame:
    """Cleaned entries of dictionary lines, one per non-comment line.

    Input lines are taken as read (call :func:`strip_line_end` first for raw
    CRLF text).  Output: ``keep`` columns, then traditional, simplified,
    pinyin, token (the traditional form) and subdefinitions.
    """
    parsed = parse_fields(drop_comments(lines, line_col), line_col)
    return parsed.select(
        *keep, "traditional", "simplified", "pinyin",
        F.col("traditional").alias("token"),
        split_glosses("glosses").alias("subdefinitions"))


def release_lines(cedict_lines: DataFrame) -> DataFrame:
    """Line table with ``release`` added and the CRLF carriage return removed."""
    return cedict_lines.select(
        release_of("file_name").alias("release"), "file_name", "line_no",
        strip_line_end("line").alias("line"))
