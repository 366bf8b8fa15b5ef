"""Shared inputs of the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiframe.operators import revisions as R
from lexiframe.sources.tables import read_table

# Latest dump version and the one before it, used as defaults.
LATEST_VERSION = "20260601"
PREVIOUS_VERSION = "20260301"
# Latest dictionary release and the one before it.
LATEST_RELEASE = "20260502"
PREVIOUS_RELEASE = "20260105"


def revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision feed table."""
    return read_table(spark, tables_dir, "page_revisions")


def snapshot(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION,
             fields=R.REVISION_FIELDS) -> DataFrame:
    """All current pages as of ``version``, with the revision ``fields`` asked for."""
    return R.current_pages(revisions(spark, tables_dir), version, fields)


def content_snapshot(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION,
                     edition: str | None = None, fields=R.REVISION_FIELDS) -> DataFrame:
    """Current content pages as of ``version`` (optionally of one edition)."""
    return R.content_current_pages(revisions(spark, tables_dir), version, edition, fields)
