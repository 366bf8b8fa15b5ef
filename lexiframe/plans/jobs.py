"""Launchable jobs: read a versioned raw folder, write versioned outputs.

Data lives at ``{root}/{source}/{version}/{stage}/``: raw inputs under
``raw/``, cleaned entries under ``clean/`` and reports under ``analysis/``.
Every output is written whole or not at all and is never overwritten once
complete (:mod:`lexiframe.sources.sinks`), so a rerun after a stop finishes
the missing outputs and leaves finished ones alone.  The root can be any
Hadoop file system URI that the session can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.functions import wikitext as W
from lexiframe.operators import cedict as C
from lexiframe.operators import wiki
from lexiframe.operators.entries import clean_entries
from lexiframe.session import materialize, scratch_path
from lexiframe.sources import sinks
from lexiframe.sources import xml_dump as X
from lexiframe.sources.published import publish

LEVEL_NAMES = {1: "level_one", 2: "level_two", 3: "level_three", 4: "level_four"}


def stage_path(root: str, source: str, version: str, stage: str) -> str:
    """``{root}/{source}/{version}/{stage}``: where a job reads or writes."""
    return f"{root.rstrip('/')}/{source}/{version}/{stage}"


def raw_pages(spark: SparkSession, root: str, source: str, version: str) -> DataFrame:
    """Readable content pages of every dump file in the version's raw folder."""
    elements = X.page_elements_from_files(spark, stage_path(root, source, version, "raw"))
    return wiki.content_pages(X.read_pages(elements))


def write_entries(entries: DataFrame, root: str, source: str, version: str) -> bool:
    """Write cleaned entries as JSON Lines under ``clean/``."""
    return sinks.write_json_lines(entries, stage_path(root, source, version, "clean"))


def write_heading_report(counts: DataFrame, root: str, source: str, version: str) -> list:
    """Write one headerless CSV per level, ordered by count then heading.

    ``counts`` holds ``level, heading, count`` for all levels; it is
    checkpointed once so the four level files come from one scan.
    """
    return _write_heading_levels(materialize(counts), root, source, version)


def _write_heading_levels(counts: DataFrame, root: str, source: str, version: str) -> list:
    base = stage_path(root, source, version, "analysis") + "/headings"
    written = []
    for level, name in LEVEL_NAMES.items():
        one = counts.where(F.col("level") == level).select("heading", "count")
        if sinks.write_report_csv(one, f"{base}/{name}", [F.col("count"), F.col("heading")]):
            written.append(name)
    return written


def write_template_report(counts: DataFrame, root: str, source: str, version: str) -> bool:
    """Write the template report, ordered by count descending then name, as files in that order."""
    out = counts.select("name", "count", "example")
    return sinks.write_report_csv(out, stage_path(root, source, version, "analysis") + "/templates",
                                  [F.desc("count"), F.col("name")], single_file=False)


def wiki_clean_entries(spark: SparkSession, root: str, source: str, version: str) -> DataFrame:
    """Entries of a Simple English dictionary dump's raw folder (no shuffle)."""
    pages = raw_pages(spark, root, source, version)
    return clean_entries(pages.select(F.col("title").alias("token"), "text"))


def wiki_clean(spark: SparkSession, root: str, source: str, version: str) -> bool:
    """Clean a Simple English dictionary dump into entries under ``clean/``.

    Page elements that are cut off or not well-formed are set aside under
    ``quarantine/``, with their place and the reason.  Both come from one parse.
    """
    if not _pending(spark, [("clean",), ("quarantine",)], lambda stage: stage_path(root, source, version, stage)):
        return False
    parsed = materialize(X.parse_page_elements(X.page_elements_from_files(spark, stage_path(root, source, version, "raw"))))
    is_bad = F.col("problem").isNotNull()
    bad = parsed.where(is_bad).select("file_name", "position", F.col("problem").alias("reason"))
    sinks.write_once(bad, stage_path(root, source, version, "quarantine"), "parquet")
    pages = wiki.content_pages(parsed.where(~is_bad)).select(F.col("title").alias("token"), "text")
    return write_entries(clean_entries(pages), root, source, version)


def cedict_clean_entries(spark: SparkSession, root: str, source: str, version: str) -> DataFrame:
    """Entries of a dictionary release's raw text files (no shuffle).

    Lines end at LF (a CR before it is removed).  A ``#`` behind a byte-order
    mark makes no comment.  Spark drops the mark, and with it the line, so
    these lines are added again: at most one for each file.
    """
    folder = stage_path(root, source, version, "raw")
    marked = spark.createDataFrame([(line,) for line in _marked_headers(spark, folder)], "value string")
    raw = spark.read.option("lineSep", "\n").text(folder).unionByName(marked)
    lines = raw.select(C.strip_line_end("value").alias("line"))
    return C.clean_lines(lines)


def _marked_headers(spark: SparkSession, folder: str) -> list:
    """First lines that start with a byte-order mark and ``#``, of all files in ``folder``."""
    fs, path = sinks._fs(spark, folder)
    java = spark.sparkContext._jvm.java.io
    found = []
    for status in fs.listStatus(path):
        if status.isFile() and status.getPath().getName()[0] not in "._":
            reader = java.BufferedReader(java.InputStreamReader(fs.open(status.getPath()), "UTF-8"))
            found.append(reader.readLine())
            reader.close()
    return [line for line in found if line and line.startswith("\ufeff#")]


def cedict_clean(spark: SparkSession, root: str, source: str, version: str) -> bool:
    """Clean a dictionary text release into entries under ``clean/``."""
    return write_entries(cedict_clean_entries(spark, root, source, version), root, source, version)


def heading_report_counts(spark: SparkSession, root: str, source: str, version: str) -> DataFrame:
    """Heading occurrences of levels 1-4 of a dump's raw folder, from one scan."""
    pages = raw_pages(spark, root, source, version)
    return wiki.heading_counts(wiki.page_headings(pages, []), ["level"])


def wiki_heading_report(spark: SparkSession, root: str, source: str, version: str) -> list:
    """Heading frequencies of levels 1-4 under ``analysis/headings/``, from one scan."""
    return write_heading_report(heading_report_counts(spark, root, source, version),
                                root, source, version)


def wiki_template_report(spark: SparkSession, root: str, source: str, version: str) -> bool:
    """Template frequencies with an example under ``analysis/templates``."""
    pages = raw_pages(spark, root, source, version)
    counts = wiki.template_counts(wiki.template_instances(pages, []))
    return write_template_report(counts, root, source, version)


def stored_by(df: DataFrame, keys: list) -> DataFrame:
    """``df`` stored in one folder per value of ``keys``, so that a filter on them reads one folder."""
    path = scratch_path(df.sparkSession, "versions")
    df.write.partitionBy(*keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def write_per_version(df: DataFrame, keys: list, writer) -> list:
    """Write ``df`` once per distinct value of ``keys`` with ``writer(part, *values)``.

    ``df`` is stored by ``keys`` first, so every output comes from one scan and
    reads its own rows only.  The key values are few (one per dump version), so
    listing them is cheap.
    """
    df = stored_by(df, keys)
    values = [tuple(r) for r in df.select(*keys).distinct().orderBy(*keys).collect()]
    done = []
    for v in values:
        cond = F.lit(True)
        for k, x in zip(keys, v):
            cond = cond & (F.col(k) == x)
        if writer(df.where(cond).drop(*keys), *v):
            done.append(v)
    return done


def _pending(spark: SparkSession, values: list, path_of) -> list:
    return [v for v in values if not sinks.is_complete(spark, path_of(*v))]


def _dump_pairs(spark: SparkSession, tables_dir: str, edition: str | None = None) -> list:
    from lexiframe.plans.dumps import dump_lines
    names = dump_lines(spark, tables_dir, edition).select(
        X.edition_of("file_name").alias("e"), X.version_of("file_name").alias("v")).distinct()
    return sorted(tuple(r) for r in names.collect())


def wiki_clean_backfill(spark: SparkSession, tables_dir: str, root: str) -> list:
    """Clean every simplewiktionary dump version of the line table in one scan.

    Versions whose output is already complete are left out of the scan.
    """
    from lexiframe.plans.dumps import kept_pages
    source = "simplewiktionary"
    versions = [v for _, v in _dump_pairs(spark, tables_dir, source)]
    todo = [v for (v,) in _pending(spark, [(v,) for v in versions],
                                   lambda v: stage_path(root, source, v, "clean"))]
    if not todo:
        return []
    pages = kept_pages(spark, tables_dir, source).where(F.col("version").isin(todo))
    entries = clean_entries(pages.select("version", F.col("title").alias("token"), "text"),
                            keys=["version"])
    return write_per_version(entries, ["version"],
                             lambda part, v: write_entries(part, root, source, v))


def heading_report_backfill(spark: SparkSession, tables_dir: str, root: str) -> list:
    """Heading reports of every (edition, version) of the line table in one scan."""
    from lexiframe.plans.dumps import kept_pages
    pairs = _pending(spark, _dump_pairs(spark, tables_dir),
                     lambda e, v: stage_path(root, e, v, "analysis") + "/headings/level_four")
    if not pairs:
        return []
    pages = kept_pages(spark, tables_dir).where(
        F.concat_ws("-", "edition", "version").isin([f"{e}-{v}" for e, v in pairs]))
    counts = wiki.heading_counts(wiki.page_headings(pages, ["edition", "version"]),
                                 ["edition", "version", "level"])
    counts = stored_by(counts, ["edition", "version", "level"])
    done = []
    for e, v in pairs:
        part = counts.where((F.col("edition") == e) & (F.col("version") == v))
        _write_heading_levels(part.drop("edition", "version"), root, e, v)
        done.append((e, v))
    return done


def template_report_backfill(spark: SparkSession, tables_dir: str, root: str) -> list:
    """Template reports of every (edition, version) of the line table in one scan."""
    from lexiframe.plans.dumps import kept_pages
    pairs = _pending(spark, _dump_pairs(spark, tables_dir),
                     lambda e, v: stage_path(root, e, v, "analysis") + "/templates")
    if not pairs:
        return []
    pages = kept_pages(spark, tables_dir).where(
        F.concat_ws("-", "edition", "version").isin([f"{e}-{v}" for e, v in pairs]))
    counts = wiki.template_counts(wiki.template_instances(pages, ["edition", "version"]),
                                  ["edition", "version"])
    return write_per_version(counts, ["edition", "version"],
                             lambda part, e, v: write_template_report(part, root, e, v))


def cedict_clean_backfill(spark: SparkSession, tables_dir: str, root: str) -> list:
    """Clean every dictionary release of the line table, one output per release."""
    from lexiframe.plans.cedict import cedict_clean_backfill as query
    entries = query(spark, tables_dir)
    releases = sorted(r[0] for r in entries.select("release").distinct().collect())
    todo = [r for (r,) in _pending(spark, [(r,) for r in releases],
                                   lambda r: stage_path(root, "cedict", r, "clean"))]
    if not todo:
        return []
    return write_per_version(entries.where(F.col("release").isin(todo)), ["release"],
                             lambda part, r: write_entries(part, root, "cedict", r))


def snapshot_tables(spark: SparkSession, tables_dir: str, root: str, version: str) -> bool:
    """Write the current-page snapshot of ``version`` as a table partitioned by edition."""
    from lexiframe.plans.common import snapshot
    return sinks.write_once(snapshot(spark, tables_dir, version),
                            f"{root.rstrip('/')}/snapshots/{version}", "parquet",
                            partition_by=["edition"])


def definitions_publish(spark: SparkSession, tables_dir: str, root: str, version: str) -> bool:
    """Publish the shared definitions table as JSON Lines under ``definitions/{version}/clean/``."""
    from lexiframe.plans.entries import definitions_union
    return write_entries(definitions_union(spark, tables_dir), root, "definitions", version)


def launch_check(spark: SparkSession, tables_dir: str, edition: str, version: str) -> None:
    """Refuse to launch without dump files, or on files that are cut off or whose dump is not done."""
    from lexiframe.plans.dumps import dump_file_inventory
    inv = dump_file_inventory(spark, tables_dir).where(
        F.col("file_name").startswith(f"{edition}-{version}-"))
    files = inv.select("file_name", "usable").collect()
    if not files:
        raise RuntimeError(f"no dump files of {edition} {version}, refusing to launch")
    bad = [r.file_name for r in files if not r.usable]
    if bad:
        raise RuntimeError(f"not usable, refusing to launch: {', '.join(bad)}")


def dump_ingest(spark: SparkSession, tables_dir: str, out: str) -> dict:
    """Write the typed page table partitioned by edition and version, and the
    unreadable page elements beside it.

    Both come from one parse: the parsed elements are checkpointed once and
    split into ``{out}/pages`` and ``{out}/quarantine``.
    """
    from lexiframe.plans.dumps import last_copies, parsed_elements, readable
    parsed = materialize(parsed_elements(spark, tables_dir))
    pages = last_copies(readable(parsed))
    bad = parsed.where(F.col("problem").isNotNull()).select(
        "file_name", "first_line", F.col("problem").alias("reason"))
    base = out.rstrip("/")
    return {
        "pages": sinks.write_once(pages, f"{base}/pages", "parquet", partition_by=["edition", "version"]),
        "quarantine": sinks.write_once(bad, f"{base}/quarantine", "parquet"),
    }


def editions_clean(spark: SparkSession, tables_dir: str, root: str, version: str) -> list:
    """Clean the editions whose sections are headed by language, all from one parse.

    Entries go to ``clean/`` of each edition, page elements that cannot be read
    to ``quarantine/``.  Returns the editions whose entries this run wrote.
    """
    from lexiframe.plans.dumps import FOREIGN_EDITIONS, edition_elements, last_copies, readable
    from lexiframe.operators.sections import section_entries
    todo = [e for (e,) in _pending(spark, [(e,) for e in FOREIGN_EDITIONS], lambda e: stage_path(root, e, version, "clean"))]
    if not todo:
        return []
    parsed = materialize(edition_elements(spark, tables_dir, version, todo))
    bad = parsed.where(F.col("problem").isNotNull()).select(
        X.edition_of("file_name").alias("edition"), "file_name", "first_line", F.col("problem").alias("reason"))
    entries = materialize(section_entries(wiki.content_pages(last_copies(readable(parsed)).where("ns = 0"))))
    for e in todo:
        sinks.write_once(bad.where(F.col("edition") == e).drop("edition"), stage_path(root, e, version, "quarantine"), "parquet")
        write_entries(entries.where(F.col("edition") == e), root, e, version)
    return todo


def readable_entries(spark: SparkSession, tables_dir: str, root: str, version: str) -> str:
    """Write the current entries as plain text, as JSON Lines under ``readable/``; returns the folder."""
    from lexiframe.operators import reading
    from lexiframe.plans.entries import wiki_clean_snapshot
    path = stage_path(root, "simplewiktionary", version, "readable")
    sinks.write_json_lines(reading.readable_entries(wiki_clean_snapshot(spark, tables_dir, version)), path)
    return path


def word_frequencies(readable: DataFrame, root: str, version: str) -> str:
    """Write the word list of readable entries, with ranks, under ``analysis/words``; returns the folder."""
    from lexiframe.operators import reading
    path = stage_path(root, "simplewiktionary", version, "analysis") + "/words"
    sinks.write_once(reading.word_ranks(readable), path, "parquet")
    return path


def cedict_clean_with_quarantine(spark: SparkSession, tables_dir: str, root: str,
                                 release: str) -> dict:
    """Clean one release and write its unmatched lines apart under ``quarantine/``."""
    from lexiframe.plans.cedict import release_lines
    parsed = C.parse_fields(C.drop_comments(release_lines(spark, tables_dir, release)))
    entries = parsed.select("traditional", "simplified", "pinyin",
                            F.col("traditional").alias("token"),
                            C.split_glosses("glosses").alias("subdefinitions"))
    rejected = parsed.where(~F.col("matched")).select("file_name", "line_no", "line")
    return {
        "clean": write_entries(entries, root, "cedict", release),
        "quarantine": sinks.write_once(rejected, stage_path(root, "cedict", release, "quarantine"),
                                       "parquet"),
    }


def revisions_checked(spark: SparkSession, tables_dir: str, out: str) -> dict:
    """Write the revision table with rows whose declared size is wrong kept apart.

    Rows pass when ``text_bytes`` equals the UTF-8 size of the text (both
    NULL also passes); the others go to ``{out}/failed`` with the actual size.
    """
    from lexiframe.functions.wikitext import utf8_length
    from lexiframe.plans.common import revisions
    r = revisions(spark, tables_dir).withColumn("actual_bytes", utf8_length("text"))
    ok = F.col("text_bytes").eqNullSafe(F.col("actual_bytes"))
    base = out.rstrip("/")
    return {
        "good": sinks.write_once(r.where(ok).drop("actual_bytes"), f"{base}/good", "parquet",
                                 partition_by=["edition", "dump_version"]),
        "failed": sinks.write_once(r.where(~ok), f"{base}/failed", "parquet"),
    }


def cedict_upsert(spark: SparkSession, tables_dir: str, table: str) -> list:
    """Merge every dictionary release, in order, into the keyed table at ``table``.

    The table is versioned: merging release R commits ``{table}/v{R}`` from the
    previous version, so readers (taking the newest complete version) never
    see a half-merged table, and a rerun skips releases already merged.  A key
    keeps its ``first_release`` while it stays present; keys missing from R
    are deleted; glosses come from the key's last line in R.
    """
    from lexiframe.plans.cedict import release_keys
    from lexiframe.streaming import store
    schema = ("traditional string, simplified string, pinyin string, "
              "subdefinitions array<string>, first_release string")
    keys = release_keys(spark, tables_dir)
    releases = sorted(r[0] for r in keys.select("release").distinct().collect())
    done = set(store.complete_versions(spark, table))
    merged = []
    k = ["traditional", "simplified", "pinyin"]
    for r in releases:
        if int(r) in done:
            continue
        prev = store.read_latest(spark, table, schema, before=int(r))
        new = keys.where(F.col("release") == r).drop("release")
        out = (new.join(prev.select(*k, "first_release"), k, "left")
               .select(*k, C.split_glosses("glosses").alias("subdefinitions"),
                       F.coalesce("first_release", F.lit(r)).alias("first_release")))
        store.commit(out, table, int(r))
        merged.append(r)
    return merged


def wiki_entries_merge(spark: SparkSession, tables_dir: str, table: str, versions: list) -> list:
    """Bring the stored entries table through ``versions`` (ascending), writing only changes.

    The table is kept merge-on-read: version ``{table}/v{V}`` holds only the
    rows of pages whose current revision changed since the stored version before it
    (their new entries plus one marker row with a NULL heading each), the
    first version holds every page.  Unchanged pages are never rewritten; a
    page that no longer gives entries keeps just its marker.  Each version
    appears whole or not at all, and a rerun skips versions already written.
    Read the table with :func:`read_wiki_entries`.
    """
    from lexiframe.plans import entries as E
    from lexiframe.streaming import store
    done = set(store.complete_versions(spark, table))
    merged = []
    for v in versions:
        if int(v) in done:
            continue
        previous = max((x for x in done if x < int(v)), default=None)
        if previous is None:
            rows = E.wiki_clean_snapshot(spark, tables_dir, v)
            pages = rows.select("page_id").distinct()
        else:
            pages = E.changed_pages(spark, tables_dir, str(previous), v)
            rows = E.entries_of_pages(pages.where(W.content_title("title")))
        markers = pages.select("page_id", *[F.lit(None).cast(f.dataType).alias(f.name)
                                            for f in rows.schema.fields if f.name != "page_id"])
        store.commit(rows.unionByName(markers).withColumn("version", F.lit(v)), table, int(v))
        done.add(int(v))
        merged.append(v)
    return merged


def read_wiki_entries(spark: SparkSession, table: str, schema) -> DataFrame:
    """The merged entries table: per page, the rows of the newest version holding it."""
    from lexiframe.streaming import store
    from pyspark.sql.types import StringType, StructField, StructType
    full = StructType(list(schema.fields) + [StructField("version", StringType())])
    rows = store.read_all(spark, table, full)
    newest = rows.groupBy("page_id").agg(F.max("version").alias("version"))
    return (rows.join(newest, ["page_id", "version"])
            .where(F.col("heading").isNotNull()).select(*schema.fieldNames()))


def wiki_history_start(spark: SparkSession, tables_dir: str, table: str, versions: list) -> bool:
    """Store the history of the cleaned entries over ``versions`` (ascending) as a new table.

    Every revision is read once and every text that was current is cleaned once,
    whatever the number of versions.  They appear together or not at all; add later
    ones with :func:`wiki_history_add`.  Returns False if the table has a history.
    """
    from lexiframe.operators.history import successive_changes
    from lexiframe.operators.revisions import PAGE_KEY, current_page_changes
    from lexiframe.plans import entries as E
    from lexiframe.plans.common import revisions
    from lexiframe.streaming import store
    if store.complete_versions(spark, table):
        return False
    revs = revisions(spark, tables_dir).where(F.col("edition") == E.EDITION)
    pages = current_page_changes(revs, versions, ("title", "text")).where(W.content_title("title"))
    # With the edition among the keys, the entries are compared where their pages were cleaned, without a shuffle.
    changes = successive_changes(E.entries_of_pages(pages, (*PAGE_KEY, "version", "until")), [*PAGE_KEY, "heading"])
    before = F.create_map(*[F.lit(v) for pair in zip(versions, [None, *versions]) for v in pair])
    return store.commit(changes.drop("edition").withColumn("before", before[F.col("version")].cast("string")), table, int(versions[-1]))


def wiki_history_add(spark: SparkSession, tables_dir: str, table: str, version: str) -> bool:
    """Add ``version``, which must be the newest, to the stored history of the cleaned entries.

    Only pages whose current revision changed since the version before are
    cleaned, and only entries that differ are stored.  The version appears whole
    or not at all.  Returns False if the history already has it.
    """
    from lexiframe.operators.history import row_changes
    from lexiframe.plans import entries as E
    from lexiframe.streaming import store
    done = store.complete_versions(spark, table)
    if int(version) in done:
        return False
    if done and int(version) < done[-1]:
        raise ValueError(f"the history already reaches {done[-1]}; {version} can't be added before it")
    before = str(done[-1]) if done else None
    if before is None:
        new = E.wiki_clean_snapshot(spark, tables_dir, version)
        old = new.limit(0)
    else:
        pages = materialize(E.changed_pages(spark, tables_dir, before, version))  # used twice
        new = E.entries_of_pages(pages.where(W.content_title("title")))
        current = read_wiki_history(spark, table, new.schema).where(F.col("last_version") == before)
        old = current.drop("first_version", "last_version").join(pages.select("page_id"), "page_id", "left_semi")
    changes = row_changes(old, new, ["page_id", "heading"])
    return store.commit(changes.select("*", F.lit(version).alias("version"), F.lit(before).cast("string").alias("before")), table, int(version))


def read_wiki_history(spark: SparkSession, table: str, schema) -> DataFrame:
    """The stored history: one row per entry and stretch of versions; ``schema`` is that of the entries."""
    from lexiframe.operators.history import stretches
    from lexiframe.streaming import store
    from pyspark.sql.types import StructType
    full = StructType(list(schema.fields)).add("gone", "boolean").add("version", "string").add("before", "string")
    done = store.complete_versions(spark, table)
    return stretches(store.read_all(spark, table, full), ["page_id", "heading"], str(done[-1]) if done else "")


def wiki_clean_snapshot_job(spark: SparkSession, tables_dir: str, root: str,
                            version: str) -> bool:
    """Write the keyed entries of the current simplewiktionary pages of ``version``
    as JSON Lines under ``{root}/simplewiktionary/{version}/clean/``."""
    from lexiframe.plans.entries import wiki_clean_snapshot
    return write_entries(wiki_clean_snapshot(spark, tables_dir, version), root,
                         "simplewiktionary", version)


def dump_ingest_files(spark: SparkSession, path: str, out: str) -> dict:
    """Ingest raw dump files into the typed page table and a quarantine, like :func:`dump_ingest`.

    Files are split across tasks on ``</page>``; the last readable copy of a
    page id in a file (by position in the file) counts.  A page cut off by the
    end of its file is quarantined as truncated.
    """
    from lexiframe.plans.dumps import INGEST_FIELDS
    parsed = materialize(X.parse_page_elements(X.page_elements_from_files(spark, path)))
    good = parsed.where(F.col("problem").isNull()).select(
        "file_name", "position", X.edition_of("file_name").alias("edition"),
        X.version_of("file_name").alias("version"), "page_id", "ns", "title",
        "redirect_title", "rev_id", "rev_ts", "text", "text_bytes", "sha1")
    last = good.groupBy("file_name", "page_id").agg(
        F.max_by(F.struct(*INGEST_FIELDS), "position").alias("p"))
    pages = last.select("file_name", "page_id", *[F.col("p")[c].alias(c) for c in INGEST_FIELDS])
    bad = parsed.where(F.col("problem").isNotNull()).select(
        "file_name", F.col("position"), F.col("problem").alias("reason"))
    base = out.rstrip("/")
    return {
        "pages": sinks.write_once(pages, f"{base}/pages", "parquet",
                                  partition_by=["edition", "version"]),
        "quarantine": sinks.write_once(bad, f"{base}/quarantine", "parquet"),
    }


def dictionary_publish(spark: SparkSession, tables_dir: str, root: str) -> list:
    """Publish entries and reports of every source's newest complete version.

    The outputs of a version appear together under ``{root}/{source}/{version}/``
    (:mod:`lexiframe.sources.published`); versions published before are left as
    they are.  All dumps are parsed once.  Returns (source, version, output, records).
    """
    from lexiframe.plans.cedict import cedict_clean_job, newest_release
    from lexiframe.plans.dumps import chosen_pages, newest_usable_versions
    from lexiframe.sources.published import published
    versions = {r["edition"]: r["version"] for r in newest_usable_versions(spark, tables_dir).collect()}
    todo = {e: v for e, v in versions.items() if published(spark, f"{root.rstrip('/')}/{e}/{v}") is None}
    if todo:
        pages = materialize(chosen_pages(spark, tables_dir, todo))
        headings = materialize(wiki.heading_counts(wiki.page_headings(pages, ["edition"]), ["edition", "level"]))
        templates = materialize(wiki.template_counts(wiki.template_instances(pages, ["edition"]), ["edition"]))
    for e, v in todo.items():
        own = F.col("edition") == e
        outputs = {"headings": headings.where(own).drop("edition"), "templates": templates.where(own).drop("edition")}
        if e == "simplewiktionary":
            outputs["clean"] = clean_entries(pages.where(own).select(F.col("title").alias("token"), "text"))
        publish(spark, f"{root.rstrip('/')}/{e}/{v}", outputs)
    release = newest_release(spark, tables_dir)
    if release is not None:
        publish(spark, f"{root.rstrip('/')}/cedict/{release}", {"clean": cedict_clean_job(spark, tables_dir, release)})
        versions["cedict"] = release
    return [(source, version, name, output["records"]) for source, version in sorted(versions.items())
            for name, output in sorted(published(spark, f"{root.rstrip('/')}/{source}/{version}").items())]
