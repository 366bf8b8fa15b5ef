"""Wikitext patterns as Spark column expressions.

All matching is done by Spark's built-in ``regexp_extract`` /
``regexp_extract_all`` (Java regular expressions evaluated inside whole-stage
codegen), never by Python code.  Patterns are passed with ``lit`` so that
backslashes are not consumed by SQL string-literal parsing.

These are the cleaning rules of the dictionary entries; they keep their documented
quirks on purpose, because existing cleaned data depends on them:

* a level-L heading is exactly L ``=`` at a line start, a run without ``=``,
  then L ``=``; the end is not anchored, so ``== x ===`` is level 2;
* a section body starts after the first heading of that name (ASCII case
  ignored, opener not anchored, so ``=== Name ===`` also opens a level-2
  search and leaves a leading ``=``) and ends before the next level-2 heading
  that is one ASCII word followed by a space, ``|`` or newline, else at the
  end of the text minus one final line terminator;
* a template call runs from ``{{`` to the first ``}}``; nested calls are not
  understood;
* a sense is the text after ``#`` and optional spaces up to a newline, with no
  colon in between; an example is the text after ``#:`` to the line end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiframe.vocab import NAMESPACE_PREFIXES

HEADING_LEVELS = (1, 2, 3, 4)

TEMPLATE_PATTERN = r"\{\{([^|}]+)((?:\|[^}]*)?)\}\}"
IPA_PATTERN = r"\{\{IPA\|/([^/]+)/\}\}"
SENSE_PATTERN = r"# *([^\n:]*)\n"
EXAMPLE_PATTERN = r"#: *([^\n]*)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def heading_pattern(level: int) -> str:
    """Java regex whose group 1 is the raw name of every level-``level`` heading."""
    return r"(?m)^={%d}([^=]+)={%d}" % (level, level)


def _quote(name: str) -> str:
    return r"\Q" + name.replace(r"\E", r"\E\\E\Q") + r"\E"


def section_pattern(name: str, level: int = 2) -> str:
    """Java regex whose group 1 is the body of section ``name`` at ``level``.

    The name is matched literally (it is quoted), ignoring ASCII case.
    """
    return (
        r"(?is)={%d} *%s *={%d}(.*?)(?:== *[a-z0-9]+ *==[ |\n]|\Z)"
        % (level, _quote(name), level)
    )


def extract_all(text, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of every non-overlapping match of ``pattern``, left to right.

    NULL text gives NULL, no match gives ``[]`` and a group that took no part
    in a match gives ``''``.
    """
    return F.regexp_extract_all(_col(text), F.lit(pattern), F.lit(group))


def headings(text, level: int) -> Column:
    """Every level-``level`` heading name, trimmed of U+0020 only (case kept)."""
    return F.transform(
        extract_all(text, heading_pattern(level)), lambda h: F.trim(h, F.lit(" "))
    )


def section_body(text, name: str, level: int = 2, folded=None) -> Column:
    """Body of the first section called ``name`` at ``level`` ('' if none).

    A cheap case-folded substring test runs first so that the regular
    expression only scans pages that mention the name at all.  The guard can
    never hide a match: a match contains the name in ASCII letters, which
    ``lower`` folds the same way the pattern's ASCII case-insensitivity does.
    Pass ``folded`` (a column holding ``lower(text)``) when many sections are
    taken from one page, so the text is folded once rather than per section.
    """
    t = _col(text)
    f = F.lower(t) if folded is None else _col(folded)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(
            F.instr(f, name.lower()) > 0,
            F.regexp_extract(t, section_pattern(name, level), 1),
        )
        .otherwise(F.lit(""))
    )


def _raw(text: str) -> str:
    """A Spark SQL raw string literal (backslashes kept as written)."""
    if "'" in text:
        raise ValueError(f"cannot write {text!r} as a raw literal")
    return "r'" + text + "'"


def section_body_sql(text: str, name: str, level: int = 2, folded: str | None = None) -> str:
    """SQL text of :func:`section_body` for column names ``text`` and ``folded``.

    Used where dozens of sections are taken from one page: one SQL expression
    is cheaper to build than the same tree of Column objects, and the pattern
    travels as a raw literal, so its backslashes are kept.
    """
    t = f"`{text}`"
    f = f"`{folded}`" if folded else f"lower({t})"
    return (f"CASE WHEN {t} IS NULL THEN NULL "
            f"WHEN instr({f}, {_raw(name.lower())}) > 0 "
            f"THEN regexp_extract({t}, {_raw(section_pattern(name, level))}, 1) "
            f"ELSE '' END")


def ipa(text) -> Column:
    """First ``{{IPA|/…/}}`` transcription of the text without slashes, else ''."""
    return F.regexp_extract(_col(text), IPA_PATTERN, 1)


def senses(text) -> Column:
    """Sense lines (``# …``) of a section body, in text order."""
    return extract_all(text, SENSE_PATTERN)


def examples(text) -> Column:
    """Usage-example lines (``#: …``) of a section body, in text order."""
    return extract_all(text, EXAMPLE_PATTERN)


def template_calls(text) -> Column:
    """Array of ``struct(ordinal, name, arguments)``, one per template call.

    ``name`` runs from ``{{`` to the first ``|`` or ``}``, untrimmed;
    ``arguments`` is the rest up to ``}}`` including its leading pipe, or ''.
    """
    t = _col(text)
    zipped = F.arrays_zip(
        extract_all(t, TEMPLATE_PATTERN, 1).alias("name"),
        extract_all(t, TEMPLATE_PATTERN, 2).alias("arguments"),
    )
    return F.transform(
        zipped,
        lambda z, i: F.struct(
            (i + 1).cast("int").alias("ordinal"),
            z["name"].alias("name"),
            z["arguments"].alias("arguments"),
        ),
    )


def content_title(title, prefixes=NAMESPACE_PREFIXES) -> Column:
    """True when the title is non-NULL and starts with none of ``prefixes``.

    The test is case-sensitive and looks only at the title (not the dump's
    namespace number); localised namespace names therefore pass.
    """
    t = _col(title)
    cond = t.isNotNull()
    for p in prefixes:
        cond = cond & ~t.startswith(p)
    return cond


def utf8_length(text) -> Column:
    """Number of octets of the text encoded as UTF-8 (NULL for NULL)."""
    return F.octet_length(_col(text)).cast("bigint")


HEADING_LINE = r"^(={1,6})([^=\n]+)\1"
_NEXT_HEADING = r"(?dm)(?=^(={1,6})[^=\n]+\1)"
SENSE_LINE = r"(?dm)^#++(?![:*])([^\n]*)"
EXAMPLE_LINE = r"(?dm)^#++:([^\n]*)"
_BLANKS = r"\x09-\x0D \xA0"


def headed_sections(text) -> Column:
    """Array of ``struct(section, level, heading, body)``, one per heading line of any level.

    A heading line starts with one to six ``=``, a name without ``=`` and as
    many ``=`` again.  ``section`` counts from 1, the name loses spaces, tabs
    and carriage returns at its ends, and the body holds the lines up to the
    next heading line.  Only a line feed ends a line.
    """
    parts = F.filter(F.split(_col(text), _NEXT_HEADING, -1), lambda p: p.rlike(HEADING_LINE))
    return F.transform(parts, lambda p, i: F.struct(
        (i + 1).cast("int").alias("section"),
        F.length(F.regexp_extract(p, HEADING_LINE, 1)).alias("level"),
        F.trim(F.regexp_extract(p, HEADING_LINE, 2), F.lit(" \t\r")).alias("heading"),
        F.regexp_extract(p, r"(?s)^[^\n]*\n(.*)", 1).alias("body")))


def before_headings(text) -> Column:
    """The lines of ``text`` before its first heading line."""
    t = _col(text)
    return F.when(t.rlike(HEADING_LINE), F.lit("")).otherwise(F.split(t, _NEXT_HEADING, 2)[0])


def _until_gone(text: Column, opening: str, pattern: str, replacement: str) -> Column:
    """Replace ``pattern`` until no match is left; every match holds ``opening`` twice.

    The first pass deals with text that isn't nested, so only what it leaves
    counts for the number of passes.
    """
    once = F.regexp_replace(text, pattern, replacement)
    passes = F.floor((F.length(once) - F.length(F.replace(once, F.lit(opening), F.lit("")))) / 2).cast("int")
    return F.aggregate(F.array_repeat(F.lit(0), passes), once, lambda t, _: F.regexp_replace(t, pattern, replacement))


def plain_text(text) -> Column:
    """One line of wikitext as plain text.

    Template calls go, from the inside out; links become their label, or their
    target without one; quote marks for bold and italics go; white space
    becomes single spaces, none at the ends.
    """
    t = _until_gone(_col(text), "{", r"\{\{[^{}]*\}\}", "")
    t = _until_gone(t, "[", r"\[\[(?:[^\[\]]*\|)?([^\[\]|]*)\]\]", "$1")
    t = F.regexp_replace(t, "'{2,}", "")
    return F.trim(F.regexp_replace(t, f"[{_BLANKS}]+", " "), F.lit(" "))
