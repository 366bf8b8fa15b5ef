"""Dictionary-release queries over the raw line table ``cedict_lines``.

``cedict_lines`` holds ``(file_name, line_no, line)``; a release is the set
of shards ``cedict_ts-{release}.u8.*``.  Filters on the release are written
on ``file_name`` so that they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.operators import cedict as C
from lexiframe.operators.segmentation import text_words
from lexiframe.plans.common import LATEST_RELEASE, LATEST_VERSION, PREVIOUS_RELEASE
from lexiframe.session import scratch_path
from lexiframe.sources import sinks
from lexiframe.sources.tables import read_table


def release_lines(spark: SparkSession, tables_dir: str, release: str | None = None) -> DataFrame:
    """Lines with ``release`` and the CRLF carriage return removed."""
    raw = read_table(spark, tables_dir, "cedict_lines")
    if release is not None:
        raw = raw.where(F.col("file_name").startswith(f"cedict_ts-{release}."))
    return C.release_lines(raw)


def matched_entries(spark: SparkSession, tables_dir: str, release: str | None = None) -> DataFrame:
    """Parsed non-comment lines that match the line pattern."""
    parsed = C.parse_fields(C.drop_comments(release_lines(spark, tables_dir, release)))
    return parsed.where(F.col("matched"))


def newest_release(spark: SparkSession, tables_dir: str) -> str | None:
    """The newest release that the manifest marks done and that has lines."""
    done = read_table(spark, tables_dir, "dump_manifest").where("source = 'cedict' and status = 'done'").select(F.col("version").alias("release"))
    return release_lines(spark, tables_dir).join(done, "release", "left_semi").agg(F.max("release")).first()[0]


def cedict_clean_job(spark: SparkSession, tables_dir: str, release: str = LATEST_RELEASE) -> DataFrame:
    """Cleaned entries of one release: one per non-comment line."""
    return C.clean_lines(release_lines(spark, tables_dir, release))


def cedict_clean_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned entries of every release, with the release."""
    return C.clean_lines(release_lines(spark, tables_dir), keep=["release"])


def cedict_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-comment lines that do not match the line pattern."""
    parsed = C.parse_fields(C.drop_comments(release_lines(spark, tables_dir)))
    return parsed.where(~F.col("matched")).select("file_name", "line_no", "line")


def cedict_release_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, comments, blanks, malformed lines, entries and headwords per release.

    Counted in one pass: a partial aggregation per (release, line) first, so
    repeated lines and headwords are counted without a second scan.
    """
    lines = C.parse_fields(release_lines(spark, tables_dir))
    comment = C.is_comment("line")
    per_line = lines.groupBy("release", "line", "traditional", "simplified", "matched").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(comment, 1)).alias("comments"))
    # Every copy of a line has the same fields, so a line-level row is exact.
    stats = per_line.groupBy("release").agg(
        F.sum("n").alias("lines"),
        F.sum("comments").alias("comments"),
        F.sum(F.when(~F.col("line").startswith("#") & (F.col("line") == ""), F.col("n")))
        .alias("blank"),
        F.sum(F.when(~F.col("line").startswith("#") & ~F.col("matched"), F.col("n")))
        .alias("malformed"),
        F.sum(F.when(~F.col("line").startswith("#") & F.col("matched"), F.col("n")))
        .alias("entries"),
        F.count_distinct(F.when(~F.col("line").startswith("#") & F.col("matched"),
                                F.struct("traditional", "simplified"))).alias("headwords"),
        F.count(F.when(~F.col("line").startswith("#") & F.col("matched"), 1))
        .alias("distinct_entries"))
    zero = F.lit(0).cast("bigint")
    return stats.select(
        "release", F.col("lines").cast("bigint").alias("lines"),
        F.col("comments").cast("bigint").alias("comments"),
        F.coalesce(F.col("blank"), zero).cast("bigint").alias("blank"),
        F.coalesce(F.col("malformed"), zero).cast("bigint").alias("malformed"),
        F.coalesce(F.col("entries"), zero).cast("bigint").alias("entries"),
        F.col("headwords").cast("bigint").alias("headwords"),
        (F.coalesce(F.col("entries"), zero) - F.col("distinct_entries")).cast("bigint")
        .alias("repeated_lines"))


def cedict_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-comment, non-blank lines occurring more than once in a release."""
    lines = release_lines(spark, tables_dir)
    lines = C.drop_comments(lines).where(F.col("line") != "")
    g = lines.groupBy("release", "line").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def cedict_headword_readings(spark: SparkSession, tables_dir: str,
                             release: str = LATEST_RELEASE) -> DataFrame:
    """Distinct pinyin readings of each headword of a release."""
    e = matched_entries(spark, tables_dir, release)
    g = e.groupBy("traditional", "simplified").agg(
        F.array_sort(F.collect_set("pinyin")).alias("pinyins"),
        F.count(F.lit(1)).alias("lines"))
    return g.select("traditional", "simplified",
                    F.size("pinyins").cast("bigint").alias("readings"), "pinyins", "lines")


def cedict_gloss_index(spark: SparkSession, tables_dir: str,
                       release: str = LATEST_RELEASE) -> DataFrame:
    """Reverse index: one row per distinct (gloss, traditional, simplified, pinyin)."""
    e = matched_entries(spark, tables_dir, release)
    g = e.select(F.explode(C.split_glosses("glosses")).alias("gloss"),
                 "traditional", "simplified", "pinyin")
    return g.where(F.col("gloss") != "").distinct()


def cedict_pinyin_search_keys(spark: SparkSession, tables_dir: str,
                              release: str = LATEST_RELEASE) -> DataFrame:
    """Each word and reading of a release with a key that finds it without exact pinyin spelling."""
    e = matched_entries(spark, tables_dir, release).select("traditional", "simplified", "pinyin").distinct()
    return e.withColumn("search_key", C.pinyin_search_key("pinyin"))


def cedict_learner_entries_job(spark: SparkSession, tables_dir: str,
                               release: str = LATEST_RELEASE) -> DataFrame:
    """Records for learners, written as JSON Lines and read back.

    One per word and reading, with meanings, measure words and other spellings apart.
    """
    records = C.learner_entries(matched_entries(spark, tables_dir, release))
    path = scratch_path(spark, "learner-entries")
    sinks.write_json_lines(records, path)
    return spark.read.schema(records.schema).json(path)


def _gloss_sets(spark, tables_dir, release) -> DataFrame:
    e = matched_entries(spark, tables_dir, release)
    return e.groupBy("traditional", "simplified", "pinyin").agg(
        F.array_sort(F.collect_set("glosses")).alias("g"))


def cedict_release_diff(spark: SparkSession, tables_dir: str, r1: str = PREVIOUS_RELEASE,
                        r2: str = LATEST_RELEASE) -> DataFrame:
    """Entries added, removed or with a changed gloss set between two releases."""
    key = ["traditional", "simplified", "pinyin"]
    old = _gloss_sets(spark, tables_dir, r1).withColumnRenamed("g", "old_glosses")
    new = _gloss_sets(spark, tables_dir, r2).withColumnRenamed("g", "new_glosses")
    j = old.join(new, key, "full")
    change = (F.when(F.col("old_glosses").isNull(), "added")
              .when(F.col("new_glosses").isNull(), "removed")
              .when(F.col("old_glosses") != F.col("new_glosses"), "changed"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*key, "change", "old_glosses", "new_glosses"))


def cedict_zhwiki_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the Chinese wiki has a current content page titled by each headword.

    Titles are joined twice by equality (traditional, then simplified), each a
    plain shuffle or broadcast join chosen by Catalyst.
    """
    from lexiframe.plans.common import content_snapshot
    heads = matched_entries(spark, tables_dir, LATEST_RELEASE).select(
        "traditional", "simplified").distinct()
    titles = (content_snapshot(spark, tables_dir, LATEST_VERSION, "zhwiktionary", ("title",))
              .select("title").distinct())
    t1 = titles.select(F.col("title").alias("traditional"), F.lit(True).alias("has_traditional"))
    t2 = titles.select(F.col("title").alias("simplified"), F.lit(True).alias("has_simplified"))
    return (heads.join(t1, "traditional", "left").join(t2, "simplified", "left")
            .select("traditional", "simplified",
                    F.coalesce("has_traditional", F.lit(False)).alias("has_traditional"),
                    F.coalesce("has_simplified", F.lit(False)).alias("has_simplified")))


def release_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (release, key) present, with the glosses of its last line.

    The key is (traditional, simplified, pinyin); the last line is the one
    with the greatest (file_name, line_no) in the release.
    """
    e = matched_entries(spark, tables_dir)
    return e.groupBy("release", "traditional", "simplified", "pinyin").agg(
        F.max_by("glosses", F.struct("file_name", "line_no")).alias("glosses"))


def cedict_entries_upsert(spark: SparkSession, tables_dir: str,
                          release: str = LATEST_RELEASE) -> DataFrame:
    """The keyed dictionary table after merging every release up to ``release`` in order.

    Keys missing from a release are deleted, so a key's ``first_release`` is
    the start of its unbroken run of releases ending at ``release``.  Runs are
    found with the gaps-and-islands rule: within one key, consecutive release
    positions minus their row number are constant.  A key has at most one row
    per release, so the window groups are small.
    """
    from pyspark.sql import Window
    keys = release_keys(spark, tables_dir).where(F.col("release") <= release)
    positions = (keys.select("release").distinct()
                 .withColumn("pos", F.row_number().over(Window.orderBy("release"))))
    k = ["traditional", "simplified", "pinyin"]
    # One row per release: bounded by the number of releases, not the data.
    ranked = (keys.join(F.broadcast(positions), "release")
              .withColumn("run", F.col("pos") - F.row_number().over(
                  Window.partitionBy(*k).orderBy("pos"))))
    runs = ranked.groupBy(*k, "run").agg(
        F.min("release").alias("first_release"), F.max("release").alias("last_release"),
        F.max_by("glosses", "release").alias("glosses"))
    return (runs.where(F.col("last_release") == release)
            .select(*k, C.split_glosses("glosses").alias("subdefinitions"), "first_release"))


def zhwiki_text_words(spark: SparkSession, tables_dir: str, release: str = LATEST_RELEASE) -> DataFrame:
    """Chinese wiki texts cut into words of both dictionary tables, with the readings of each word."""
    common = C.release_lines(read_table(spark, tables_dir, "common_cedict_lines").where(
        F.col("file_name").startswith(f"cedict_ts-{release}.")))
    lines = C.parse_fields(C.drop_comments(release_lines(spark, tables_dir, release).unionByName(common))).where("matched")
    words = (lines.select(F.explode(F.array("traditional", "simplified")).alias("word"), "pinyin")
             .groupBy("word").agg(F.array_sort(F.collect_set("pinyin")).alias("readings")))
    return text_words(read_table(spark, tables_dir, "zhwiki_texts").select("text_id", "text"), words)
