"""Audits of page namespaces: the dump's ns number against the title prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.operators.namespaces import with_title_namespace
from lexiframe.plans.common import LATEST_VERSION, snapshot
from lexiframe.sources.tables import read_table


def titled_pages(spark: SparkSession, tables_dir: str, version: str = LATEST_VERSION) -> DataFrame:
    """Current pages with a title, with ``title_ns`` from the namespace names."""
    pages = (snapshot(spark, tables_dir, version, ("title", "ns")).where(F.col("title").isNotNull())
             .select("edition", "page_id", "title", "ns"))
    return with_title_namespace(pages, read_table(spark, tables_dir, "wiki_namespaces"))


def ns_title_mismatch(spark: SparkSession, tables_dir: str,
                      version: str = LATEST_VERSION) -> DataFrame:
    """Current pages whose ns number is missing or disagrees with their title prefix."""
    p = titled_pages(spark, tables_dir, version)
    return (p.where(~F.col("ns").eqNullSafe(F.col("title_ns")))
            .select("edition", "page_id", "title", "ns", "title_ns"))


def namespace_page_counts(spark: SparkSession, tables_dir: str,
                          version: str = LATEST_VERSION) -> DataFrame:
    """Current pages per edition and title namespace, and how many the prefix filter keeps."""
    p = titled_pages(spark, tables_dir, version)
    return (p.groupBy("edition", F.col("title_ns").alias("ns_id")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.count(F.when(W.content_title("title"), 1)).alias("kept")))


def namespace_leak_audit(spark: SparkSession, tables_dir: str,
                         version: str = LATEST_VERSION) -> DataFrame:
    """Non-content pages that the fixed English prefix filter lets through."""
    p = titled_pages(spark, tables_dir, version)
    return (p.where((F.col("title_ns") != 0) & W.content_title("title"))
            .select("edition", "page_id", "title", "title_ns"))
