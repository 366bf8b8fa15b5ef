"""Operators over the incremental revision feed of the dictionary wikis.

The feed has one row per delivered revision: ``rev_id, page_id, edition,
dump_version, ns, title, rev_ts, text, text_bytes, sha1``.  Rows arrive in
dump order, a revision can be delivered again in a later dump, exact copies
occur, and a single page can hold a large share of all rows (an edit war), so
every per-page step below is an aggregation with map-side combining rather
than a window over the page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.operators.joins import broadcast_if_small

REVISION_FIELDS = ("rev_id", "rev_ts", "ns", "title", "text", "text_bytes", "sha1")
PAGE_KEY = ("edition", "page_id")

# Upper bound on dump-manifest rows for broadcasting it (one row per dump).
MANIFEST_MAX_ROWS = 100_000


def _earliest_first(version) -> "F.Column":
    """A key that sorts ``YYYYMMDD`` versions in reverse (digit complement)."""
    return F.translate(version, "0123456789", "9876543210")


def _latest(cond=None, fields=REVISION_FIELDS) -> "F.Column":
    """max over struct(rev_ts, rev_id, first delivery, ...): the current revision.

    Struct order compares ``rev_ts`` first, then ``rev_id``.  Rows equal in
    both are deliveries of one revision; a later delivery changes nothing, so
    the earliest dump's row wins the tie.
    """
    rest = [f for f in fields if f not in ("rev_ts", "rev_id")]
    s = F.struct("rev_ts", "rev_id", _earliest_first(F.col("dump_version")).alias("_first"), *rest)
    return F.max(s if cond is None else F.when(cond, s))


def current_pages(revisions: DataFrame, version: str, fields=REVISION_FIELDS) -> DataFrame:
    """Current revision of every page as of dump ``version``.

    Rows delivered in dumps up to ``version`` (string order) count; a page's
    current revision has the greatest ``rev_ts``, ties broken by ``rev_id``,
    so late and repeated rows change nothing.  One row per (edition,
    page_id) with ``REVISION_FIELDS``; no namespace filter.  The hot page is
    reduced to one row per task by the partial aggregation before the shuffle.
    ``fields`` limits the carried columns to those a query needs (struct
    fields inside an aggregate are not pruned by the optimizer).
    """
    fields = ("rev_id", "rev_ts", *[f for f in fields if f not in ("rev_id", "rev_ts")])
    latest = (revisions.where(F.col("dump_version") <= F.lit(version))
              .groupBy(*PAGE_KEY).agg(_latest(fields=fields).alias("c")))
    return latest.select(*PAGE_KEY, *[F.col("c")[f].alias(f) for f in fields])


def current_pages_pair(revisions: DataFrame, v1: str, v2: str, fields=REVISION_FIELDS) -> DataFrame:
    """Current revisions as of ``v1`` and as of ``v2`` in one aggregation.

    One row per page present at ``v2`` or ``v1``, with structs ``c1`` and
    ``c2`` (NULL where the page has no row yet).  Both snapshots share one
    scan and one shuffle.
    """
    r = revisions.where(F.col("dump_version") <= F.lit(max(v1, v2)))
    return r.groupBy(*PAGE_KEY).agg(
        _latest(F.col("dump_version") <= F.lit(v1), fields).alias("c1"),
        _latest(F.col("dump_version") <= F.lit(v2), fields).alias("c2"))


def current_page_changes(revisions: DataFrame, versions: list, fields=REVISION_FIELDS) -> DataFrame:
    """Every revision that became a page's current one in one of the ascending ``versions``.

    ``version`` is the first of them with this revision, and ``until`` the one
    in which another revision replaced it (NULL if none did).  Revisions are first
    reduced to one per page and version, so the windows over a page stay small.
    """
    fields = ("rev_id", "rev_ts", *[f for f in fields if f not in ("rev_id", "rev_ts")])
    since = F.get(F.filter(F.array(*[F.lit(v) for v in versions]), lambda v: v >= F.col("dump_version")), 0)
    latest = (revisions.where(F.col("dump_version") <= F.lit(versions[-1]))
              .groupBy(*PAGE_KEY, since.alias("version")).agg(_latest(fields=fields).alias("c")))
    in_order = Window.partitionBy(*PAGE_KEY).orderBy("version")
    order = F.struct("c.rev_ts", "c.rev_id")
    earlier = F.max(order).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    newer = F.col("earlier").isNull() | (
        (order > F.col("earlier")) & ~F.col("c.rev_id").eqNullSafe(F.col("earlier.rev_id")))
    return (latest.withColumn("earlier", earlier).where(newer)
            .select(*PAGE_KEY, "version", F.lead("version").over(in_order).alias("until"),
                    *[F.col("c")[f].alias(f) for f in fields]))


def content_current_pages(revisions: DataFrame, version: str, edition: str | None = None,
                          fields=REVISION_FIELDS) -> DataFrame:
    """Current pages of ``version`` with a content title (optionally one edition).

    The edition filter is on a grouping key, so Catalyst pushes it below the
    aggregation and into the Parquet scan.
    """
    r = revisions if edition is None else revisions.where(F.col("edition") == edition)
    fields = tuple(fields) if "title" in fields else (*fields, "title")
    return current_pages(r, version, fields).where(W.content_title("title"))


def dedup_revisions(revisions: DataFrame) -> DataFrame:
    """One row per (edition, rev_id) with its first delivering dump and delivery count."""
    rest = ("page_id", "ns", "title", "rev_ts", "text", "text_bytes", "sha1")
    agg = revisions.groupBy("edition", "rev_id").agg(
        F.min("dump_version").alias("first_version"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("dump_version", *rest)).alias("r"))
    return agg.select("edition", "rev_id", F.col("r")["page_id"].alias("page_id"),
                      "first_version", "deliveries",
                      *[F.col("r")[c].alias(c) for c in rest if c != "page_id"])


def manifest_windows(manifest: DataFrame) -> DataFrame:
    """Per edition and dump version: its position and the date range it closes.

    ``since`` is the previous version's date (NULL for the first), ``until``
    its own date; a revision made in ``[since, until)`` is expected in it.
    The manifest holds one row per published dump, so it is small.
    """
    m = (manifest.select(F.col("source").alias("edition"), "version").distinct()
         .withColumn("until", F.to_timestamp_ntz(F.col("version"), F.lit("yyyyMMdd"))))
    w = Window.partitionBy("edition").orderBy("version")
    return (m.withColumn("since", F.lag("until").over(w))
             .withColumn("position", F.row_number().over(w)))


def _in_window(r, e: str):
    """Join condition: the row's rev_ts lies in manifest interval ``e``."""
    return ((r("edition") == F.col(f"{e}.edition")) & (r("rev_ts") < F.col(f"{e}.until"))
            & (F.col(f"{e}.since").isNull() | (r("rev_ts") >= F.col(f"{e}.since"))))


def with_expected_version(revisions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``expected_version``: the edition's first manifest version dated after rev_ts.

    A broadcast interval join on the small manifest; rows with no such
    version get NULL.  No shuffle of the revision rows.
    """
    win = broadcast_if_small(
        manifest_windows(manifest).select("edition", F.col("version").alias("expected_version"),
                                          "since", "until"),
        MANIFEST_MAX_ROWS).alias("e")
    rows = revisions.alias("r")
    r = lambda c: F.col(f"r.{c}")
    return rows.join(win, _in_window(r, "e"), "left").select("r.*", "e.expected_version")


def late_revisions(revisions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Deliveries that came in a later dump than the first one after the revision.

    One row per distinct (edition, rev_id, dump_version) whose dump is later
    than ``expected_version``, the edition's first manifest version dated
    after ``rev_ts``; ``versions_late`` counts the edition's versions after
    the expected one up to and including the delivering dump.

    Both lookups are interval joins against the small broadcast manifest
    (each row matches exactly one interval), so the revision rows are never
    shuffled by dump version, which has few distinct values.
    """
    win = manifest_windows(manifest)
    nxt = Window.partitionBy("edition").orderBy("version")
    by_date = broadcast_if_small(
        win.select("edition", F.col("version").alias("expected_version"),
                   F.col("position").alias("expected_position"), "since", "until"),
        MANIFEST_MAX_ROWS).alias("e")
    by_version = broadcast_if_small(
        win.select("edition", F.col("version").alias("lo"),
                   F.lead("version").over(nxt).alias("hi"), F.col("position").alias("upto")),
        MANIFEST_MAX_ROWS).alias("u")
    rows = revisions.select("edition", "rev_id", "dump_version", "page_id", "rev_ts").alias("r")
    r = lambda c: F.col(f"r.{c}")
    expected = rows.join(by_date, _in_window(r, "e")).where(
        r("dump_version") > F.col("e.expected_version"))
    counted = expected.join(
        by_version,
        (r("edition") == F.col("u.edition")) & (F.col("u.lo") <= r("dump_version"))
        & (F.col("u.hi").isNull() | (r("dump_version") < F.col("u.hi"))),
    )
    out = counted.select(
        r("edition").alias("edition"), r("rev_id").alias("rev_id"),
        r("dump_version").alias("dump_version"), r("page_id").alias("page_id"),
        r("rev_ts").alias("rev_ts"), F.col("e.expected_version").alias("expected_version"),
        (F.col("u.upto") - F.col("e.expected_position")).cast("int").alias("versions_late"))
    return out.dropDuplicates(["edition", "rev_id", "dump_version"])


def byte_size_mismatches(revisions: DataFrame) -> DataFrame:
    """Deliveries whose declared ``text_bytes`` is not the UTF-8 size of the text."""
    r = revisions.select("edition", "rev_id", "dump_version", "text_bytes",
                         W.utf8_length("text").alias("actual_bytes"))
    bad = r.where(~F.col("text_bytes").eqNullSafe(F.col("actual_bytes")))
    return bad.dropDuplicates(["edition", "rev_id", "dump_version"])


def sha1_mismatches(revisions: DataFrame) -> DataFrame:
    """Deliveries whose declared ``sha1`` is not the SHA-1 of the UTF-8 text."""
    r = revisions.select("edition", "rev_id", "dump_version", "sha1",
                         F.sha1(F.encode("text", "UTF-8")).alias("actual_sha1"))
    bad = r.where(~F.col("sha1").eqNullSafe(F.col("actual_sha1")))
    return bad.dropDuplicates(["edition", "rev_id", "dump_version"])
