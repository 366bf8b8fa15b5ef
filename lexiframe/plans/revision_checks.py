"""Checks and delivery reports over the revision feed and the dump manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiframe.operators import revisions as R
from lexiframe.operators.joins import broadcast_if_small
from lexiframe.operators.reverts import undone_revisions
from lexiframe.plans.common import revisions
from lexiframe.sources.tables import read_table


def _manifest(spark, tables_dir):
    return read_table(spark, tables_dir, "dump_manifest")


def revision_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per revision with its first delivering dump and delivery count."""
    return R.dedup_revisions(revisions(spark, tables_dir))


def reverted_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions that a later edit undid by bringing back an earlier text of the page.

    Texts are compared by their SHA-256, so they are read once and never shuffled.
    """
    text = F.when(F.col("text") != "", F.sha2(F.col("text"), 256))
    delivered = revisions(spark, tables_dir).select(
        "edition", "rev_id", F.struct("dump_version", "page_id", "rev_ts", text.alias("text_hash")).alias("r"))
    first = delivered.groupBy("edition", "rev_id").agg(F.min("r").alias("r"))
    return undone_revisions(first.select("edition", "rev_id", "r.page_id", "r.rev_ts", "r.text_hash"))


def late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions delivered later than the first dump published after they were made."""
    return R.late_revisions(revisions(spark, tables_dir), _manifest(spark, tables_dir))


def dump_byte_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose declared text size is wrong."""
    return R.byte_size_mismatches(revisions(spark, tables_dir))


def dump_sha1_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose declared SHA-1 does not match the text."""
    return R.sha1_mismatches(revisions(spark, tables_dir))


def dump_version_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest complete ('done') dump or release per source."""
    m = _manifest(spark, tables_dir).where(F.col("status") == "done")
    best = m.groupBy("source").agg(F.max(F.struct("version", "published_at")).alias("b"))
    return best.select("source", F.col("b")["version"].alias("version"),
                       F.col("b")["published_at"].alias("published_at"))


def dump_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edition and dump: rows, revisions, exact repeats, re-deliveries, late rows, status.

    Each delivery row is first tagged late or not by a broadcast interval
    lookup in the manifest.  Copies are then collapsed by a partially
    aggregated count per (edition, rev_id, dump), so even a revision copied
    very many times leaves at most one row per dump; a window over each
    revision's (few) dumps finds re-deliveries, and a final partially
    aggregated count per (edition, dump) builds the report.
    """
    revs = revisions(spark, tables_dir).select("edition", "rev_id", "dump_version", "rev_ts")
    manifest = _manifest(spark, tables_dir)
    tagged = R.with_expected_version(revs, manifest).withColumn(
        "late", F.coalesce(F.col("dump_version") > F.col("expected_version"), F.lit(False)))
    per_dump = tagged.groupBy("edition", "rev_id", "dump_version").agg(
        F.count(F.lit(1)).alias("copies"), F.max("late").alias("late"))
    first = Window.partitionBy("edition", "rev_id")
    flagged = per_dump.withColumn(
        "redelivered", F.col("dump_version") > F.min("dump_version").over(first))
    report = flagged.groupBy("edition", "dump_version").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_revisions"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.count(F.when(F.col("redelivered"), 1)).alias("redelivered"),
        F.count(F.when(F.col("late"), 1)).alias("late"))
    status = broadcast_if_small(
        manifest.select(F.col("source").alias("edition"),
                        F.col("version").alias("dump_version"), "status"),
        R.MANIFEST_MAX_ROWS)
    return report.join(status, ["edition", "dump_version"], "left")
