"""Streaming jobs: revision rows and dictionary lines processed as they arrive.

Each job reads its table as a file stream (a folder of arriving Parquet
files; ``files_per_batch`` files per micro-batch), keeps its state in Spark's
state store under a checkpoint in the shared checkpoint folder, and commits
results per batch so that a restart resumes without lost or doubled rows.
Run with ``availableNow`` the job processes everything present and stops;
the returned DataFrame reads the committed result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiframe.functions import wikitext as W
from lexiframe.operators import cedict as C
from lexiframe.plans.entries import EDITION, entries_of_pages
from lexiframe.session import scratch_path
from lexiframe.sources import sinks
from lexiframe.streaming import pages as P
from lexiframe.streaming import store

try:
    # Ship the functions that run in Python with the job, so Python workers need not
    # have this package installed.
    from pyspark import cloudpickle as _cloudpickle
    import sys as _sys

    _cloudpickle.register_pickle_by_value(P)
    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass

COUNT_SCHEMA = "edition string, item string, count long"
ITEMS_SCHEMA = "edition string, page_id long, items array<string>, batch long"
# State holds texts, so it is kept on the executors' disks and takes a fixed share of their memory.
STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "400",
}


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream table ``name`` of ``folder``.

    The table is a folder ``{name}.parquet`` of part files or one file of that
    name.  Where neither exists, its files arrive one by one as
    ``{name}-….parquet``.
    """
    stored = f"{folder.rstrip('/')}/{name}.parquet"
    fs, path = sinks._fs(spark, stored)
    stream = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return stream.schema(spark.read.parquet(stored).schema).parquet(stored)
    files = f"{name}.parquet" if fs.exists(path) else f"{name}-*.parquet"
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{files}").schema
    return stream.schema(schema).option("pathGlobFilter", files).parquet(folder)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _run_with_state(rows: DataFrame, publish, checkpoint: str):
    """Hand the keys that each micro-batch changes to ``publish``; the session's own settings stay as they are."""
    conf = rows.sparkSession.conf
    before = {k: conf.get(k, None) for k in STATE}
    for k, v in STATE.items():
        conf.set(k, v)
    try:
        return _run(rows.writeStream.outputMode("update").foreachBatch(publish), checkpoint)
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


def _paths(spark, out, checkpoint, purpose):
    base = out or scratch_path(spark, purpose)
    return base, checkpoint or f"{base}/_checkpoint"


def _count_stream(spark, folder, items_of, out, checkpoint, files_per_batch, purpose):
    base, ckpt = _paths(spark, out, checkpoint, purpose)
    counts_base = f"{base}/counts"
    revs = P.order_columns(table_stream(spark, folder, "page_revisions", files_per_batch))
    rows = revs.withColumn(
        "items", F.when(W.content_title("title"), items_of(F.col("text")))
        .otherwise(F.array().cast("array<string>")))
    changes = P.track_current(rows, "items")
    pages_base = f"{base}/pages"
    schema, page_schema = T.DataType.fromDDL(COUNT_SCHEMA), T.DataType.fromDDL(ITEMS_SCHEMA)

    def publish(batch: DataFrame, batch_id: int):
        session = batch.sparkSession
        store.commit(batch.withColumn("batch", F.lit(batch_id).cast("long")), pages_base, batch_id)
        if batch_id in store.complete_versions(session, counts_base):
            return
        new = store.read_latest(session, pages_base, page_schema, before=batch_id + 1)
        counted = new.select("edition", F.explode("items").alias("item"), F.lit(1).alias("delta"))
        if any(i < batch_id for i in store.complete_versions(session, pages_base)):
            # What the replaced revisions of these pages had is taken off again.
            replaced = (store.read_all(session, pages_base, page_schema, before=batch_id)
                        .join(new.select("edition", "page_id"), ["edition", "page_id"], "left_semi")
                        .groupBy("edition", "page_id").agg(F.max_by("items", "batch").alias("items")))
            counted = counted.unionAll(replaced.select("edition", F.explode("items"), F.lit(-1)))
        prev = store.read_latest(session, counts_base, schema, before=batch_id)
        d = counted.groupBy("edition", "item").agg(F.sum("delta").alias("d"))
        merged = (prev.join(d, ["edition", "item"], "full")
                  .select("edition", "item",
                          (F.coalesce("count", F.lit(0)) + F.coalesce("d", F.lit(0))).alias("count"))
                  .where(F.col("count") != 0))
        store.commit(merged, counts_base, batch_id, keep=2)

    _run_with_state(changes, publish, ckpt)
    return store.read_latest(spark, counts_base, schema)


def _heading_items(text):
    def tagged(lvl):
        return F.transform(W.headings(text, lvl), lambda h: F.concat(F.lit(f"{lvl}\t"), h))

    per_level = [tagged(lvl) for lvl in W.HEADING_LEVELS]
    return F.coalesce(F.flatten(F.array(*per_level)), F.array().cast("array<string>"))


def _template_items(text):
    return F.coalesce(F.transform(W.template_calls(text), lambda c: c["name"]),
                      F.array().cast("array<string>"))


def heading_counts_stream(spark: SparkSession, folder: str, out: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Heading counts of current content pages, updated and published per micro-batch.

    A replaced revision's headings are subtracted and the new one's added, so
    the published counts always cover exactly one revision per page.
    """
    c = _count_stream(spark, folder, _heading_items, out, checkpoint, files_per_batch,
                      "heading-counts")
    return c.select("edition", F.substring("item", 1, 1).cast("int").alias("level"),
                    F.expr("substring(item, 3)").alias("heading"), "count")


def template_counts_stream(spark: SparkSession, folder: str, out: str | None = None,
                           checkpoint: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Template call counts of current content pages, updated per micro-batch."""
    c = _count_stream(spark, folder, _template_items, out, checkpoint, files_per_batch,
                      "template-counts")
    return c.select("edition", F.col("item").alias("name"), "count")


def wiki_clean_stream(spark: SparkSession, folder: str, out: str | None = None,
                      checkpoint: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """The simplewiktionary entries table, kept current as revision rows arrive.

    When a page's current revision changes, its entries are replaced by those
    of the new text (none for a namespace title).  Each page's current
    revision is kept in Spark's state store; rows are first combined per page
    in every Arrow batch, so a page with a long edit history is reduced
    before the shuffle.  Each micro-batch writes only the changed pages (their
    new entries and one marker row each) as a new version; the table is read
    by taking, per page, the rows of its newest version.  A replayed batch
    finds its version complete and writes nothing twice.
    """
    base, ckpt = _paths(spark, out, checkpoint, "wiki-clean")
    table_base, pages_base = f"{base}/entries", f"{base}/pages"
    revs = P.order_columns(table_stream(spark, folder, "page_revisions", files_per_batch)
                           .where(F.col("edition") == EDITION))
    changes = P.track_current(revs.withColumn("content", W.content_title("title")), "title", "text", "content")
    entry = entries_of_pages(spark.createDataFrame([], "page_id long, title string, text string"))
    stored_schema = T.StructType(
        list(entry.schema.fields) + [T.StructField("batch", T.LongType())])

    def publish(batch: DataFrame, batch_id: int):
        # Entries and markers both read the changed pages, so these are stored first; the state is updated once.
        store.commit(batch, pages_base, batch_id, keep=1)
        pages = store.read_latest(batch.sparkSession, pages_base, changes.schema, before=batch_id + 1)
        fresh = entries_of_pages(pages.where("content").select("page_id", "title", "text"))
        markers = pages.select("page_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                            for f in entry.schema.fields if f.name != "page_id"])
        rows = fresh.unionByName(markers).withColumn("batch", F.lit(batch_id).cast("long"))
        store.commit(rows, table_base, batch_id)

    _run_with_state(changes, publish, ckpt)
    rows = store.read_all(spark, table_base, stored_schema)
    newest = rows.groupBy("page_id").agg(F.max("batch").alias("batch"))
    return (rows.join(newest, ["page_id", "batch"]).where(F.col("heading").isNotNull())
            .select(*entry.columns))


DEDUP_EVENT = ("edition string, rev_id long, deliveries long, is_first boolean, first_version string, page_id long, ns int, "
               "title string, rev_ts timestamp_ntz, text string, text_bytes long, sha1 string")
REV_COLS = ["page_id", "ns", "title", "rev_ts", "text", "text_bytes", "sha1"]


def _first_delivery_per_batch(batches):
    """Keep, in each Arrow batch, the earliest-dump row of every revision and its row count.

    A stateless map-side combine: copies of one revision, however many,
    reach the state step as one row per Arrow batch.
    """
    for pdf in batches:
        if pdf.empty:
            continue
        pdf = pdf.sort_values(["edition", "rev_id", "dump_version"], kind="stable")
        counts = pdf.groupby(["edition", "rev_id"], sort=False).size()
        firsts = pdf.drop_duplicates(["edition", "rev_id"], keep="first").copy()
        firsts["n"] = counts.loc[list(zip(firsts["edition"], firsts["rev_id"]))].to_numpy()
        yield firsts


def revision_dedup_stream(spark: SparkSession, folder: str, out: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """One row per revision from the revision stream, with its delivery count.

    The first arriving delivery of a revision is emitted once; later ones are
    only counted.  A streaming aggregation keeps both as state.  Each batch
    appends the revisions it brings, and new totals of those seen before.
    """
    base, ckpt = _paths(spark, out, checkpoint, "revision-dedup")
    events_base = f"{base}/events"
    revs = table_stream(spark, folder, "page_revisions", files_per_batch)
    combined_schema = T.StructType(list(revs.schema.fields) + [T.StructField("n", T.LongType())])
    first = F.min(F.struct("arrived", F.col("dump_version").alias("first_version"), *REV_COLS))
    seen = (revs.mapInPandas(_first_delivery_per_batch, combined_schema).withColumn("arrived", P.arrival())
            .groupBy("edition", "rev_id")
            .agg(F.sum("n").alias("deliveries"), first.alias("first"), F.max("arrived").alias("latest")))
    is_first = F.col("first.arrived") == F.col("latest")
    events = seen.select("edition", "rev_id", "deliveries", is_first.alias("is_first"),
                         *[F.when(is_first, F.col("first")[c]).alias(c) for c in ("first_version", *REV_COLS)])

    def publish(batch: DataFrame, batch_id: int):
        store.commit(batch, events_base, batch_id)

    _run_with_state(events, publish, ckpt)
    ev = store.read_all(spark, events_base, T.DataType.fromDDL(DEDUP_EVENT))
    later = ev.where(~F.col("is_first")).groupBy("edition", "rev_id").agg(F.max("deliveries").alias("total"))
    return ev.where("is_first").join(later, ["edition", "rev_id"], "left").select(
        "edition", "rev_id", "page_id", "first_version",
        F.coalesce("total", "deliveries").alias("deliveries"), "ns", "title", "rev_ts", "text", "text_bytes", "sha1")


def cedict_clean_stream(spark: SparkSession, folder: str, out: str | None = None,
                        checkpoint: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Cleaned dictionary lines appended as they arrive, partitioned by release.

    Stateless: each line is cleaned on its own; the file sink's commit log
    makes the append exactly-once across restarts.
    """
    base, ckpt = _paths(spark, out, checkpoint, "cedict-clean")
    lines = C.release_lines(table_stream(spark, folder, "cedict_lines", files_per_batch))
    cleaned = C.clean_lines(lines, keep=["release", "file_name", "line_no"])
    _run(cleaned.writeStream.format("parquet").partitionBy("release")
         .option("path", f"{base}/entries"), ckpt)
    return spark.read.schema(cleaned.schema).parquet(f"{base}/entries").select(
        "release", "file_name", "line_no", "traditional", "simplified", "pinyin", "token",
        "subdefinitions")
