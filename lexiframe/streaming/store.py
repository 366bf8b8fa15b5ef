"""Versioned result tables written by streaming micro-batches.

Each micro-batch commits the whole new state of a small result (heading or
template counts) or a batch's events as ``{base}/v{batch_id}``, through the
once-only writer.  A replayed batch after a restart finds its version
complete and writes nothing, so results are neither lost nor doubled; readers
take the highest complete version and never see a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiframe.sources import sinks

PREFIX = "v"


def version_path(base: str, batch_id: int) -> str:
    """Folder of version ``batch_id`` under ``base``."""
    return f"{base.rstrip('/')}/{PREFIX}{batch_id:012d}"


def complete_versions(spark: SparkSession, base: str) -> list:
    """Batch ids with a complete version under ``base``, ascending."""
    fs, p = sinks._fs(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX) and name[1:].isdigit():
            if sinks.is_complete(spark, st.getPath().toString()):
                out.append(int(name[1:]))
    return sorted(out)


def read_latest(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    """The highest complete version (below ``before`` if given), or an empty table."""
    ids = [i for i in complete_versions(spark, base) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(base, ids[-1]))


def read_all(spark: SparkSession, base: str, schema, before: int | None = None) -> DataFrame:
    """Union of every complete version, below ``before`` if given (for append-only event logs)."""
    ids = [i for i in complete_versions(spark, base) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[version_path(base, i) for i in ids])


# Versions written by this process, per table: the only ones it may remove.
_WRITTEN: dict = {}


def commit(df: DataFrame, base: str, batch_id: int, keep: int | None = None) -> bool:
    """Write ``df`` as version ``batch_id`` unless that version is already complete.

    With ``keep``, versions older than the newest ``keep`` are removed, but
    only those this process wrote itself; the previous version stays for
    readers that are still on it.
    """
    wrote = sinks.write_once(df, version_path(base, batch_id), "parquet")
    if wrote:
        mine = _WRITTEN.setdefault(base.rstrip("/"), [])
        mine.append(batch_id)
        if keep is not None and len(mine) > keep:
            fs, _ = sinks._fs(df.sparkSession, base)
            jvm = df.sparkSession.sparkContext._jvm
            for old in mine[:-keep]:
                fs.delete(jvm.org.apache.hadoop.fs.Path(version_path(base, old)), True)
            del mine[:-keep]
    return wrote
