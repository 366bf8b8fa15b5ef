"""Job outputs that appear whole or not at all.

A job writes into a new staging folder beside its target and renames it into
place once Spark has committed every file.  So a complete earlier output is
never overwritten, a stopped run never leaves a half-written target, and a
rerun after a stop produces the one complete output.  Staging folders of a
stopped run are left for the operator; only folders made by the current run
are ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed output (its ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_once(df: DataFrame, path: str, fmt: str, options: dict | None = None,
               partition_by: list | None = None) -> bool:
    """Write ``df`` to ``path`` unless a complete output is already there.

    Returns True when this call wrote the output, False when it was already
    complete.  Formats and options are Spark's; JSON Lines and headerless
    CSV are what the cleaning and report jobs use.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    if path_exists(spark, path):
        if is_complete(spark, path):
            return False
        raise RuntimeError(f"{path} exists but holds no complete output")
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    w = df.write.format(fmt).options(**(options or {}))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    # Renaming into a folder that another run has finished meanwhile fails or
    # puts the staging folder inside it; either way, the other run was first.
    if not fs.exists(dst) and fs.rename(src, dst):
        inside = _fs(spark, f"{path}/{src.getName()}")[1]
        if not fs.exists(inside):
            return True
        src = inside
    fs.delete(src, True)
    if is_complete(spark, path):
        return False
    raise RuntimeError(f"could not move the output into {path}")


def write_json_lines(df: DataFrame, path: str) -> bool:
    """Entries as JSON Lines (NULL fields omitted, as Spark writes them)."""
    return write_once(df, path, "json")


def write_report_csv(df: DataFrame, path: str, order_by: list, single_file: bool = True) -> bool:
    """A report as headerless CSV, globally ordered by ``order_by``.

    With ``single_file``, one task sorts and writes the report, which suits
    small aggregates.  Otherwise the files are in order by their names.
    """
    out = df.repartition(1).sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
    return write_once(out, path, "csv", {"header": "false", "escape": '"',
                                         "ignoreLeadingWhiteSpace": "false",
                                         "ignoreTrailingWhiteSpace": "false"})
