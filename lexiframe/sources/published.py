"""Several outputs that appear together, on object stores too.

Each run writes its outputs into a new folder of its own.  They become visible
when one small file, ``_published.json``, takes its place beside that folder and
names them.  Moving one file is a single step on every file system, whereas
moving a folder on an object store copies its files one by one.  A stopped run
leaves a folder that nothing names; a rerun writes a new one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from lexiframe.sources.sinks import _fs

POINTER = "_published.json"


def published(spark: SparkSession, folder: str) -> dict | None:
    """The outputs of ``folder`` by name, each with ``path``, ``format`` and ``records``; None before they appear."""
    fs, pointer = _fs(spark, f"{folder.rstrip('/')}/{POINTER}")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_published(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """One published output; its path is resolved once, so the reader stays on one complete set."""
    outputs = published(spark, folder)
    if outputs is None or name not in outputs:
        raise FileNotFoundError(f"{folder} has no published output {name!r}")
    return spark.read.schema(schema).format(outputs[name]["format"]).load(f"{folder.rstrip('/')}/{outputs[name]['path']}")


def publish(spark: SparkSession, folder: str, outputs: dict) -> dict:
    """Write ``outputs`` (DataFrames by name) under ``folder`` as JSON Lines and make them visible together.

    Returns what :func:`published` does.  Outputs that are already published
    stay as they are.  If two runs finish at once, the first one's count.
    """
    done = published(spark, folder)
    if done is not None:
        return done
    folder, run = folder.rstrip("/"), f"run-{uuid.uuid4().hex}"
    named = {}
    for name, rows in outputs.items():
        path = f"{run}/{name}"
        rows.write.json(f"{folder}/{path}")
        named[name] = {"path": path, "format": "json", "records": spark.read.text(f"{folder}/{path}").count()}
    fs, draft = _fs(spark, f"{folder}/{run}/{POINTER}")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(named).encode()))
    stream.close()
    pointer = _fs(spark, f"{folder}/{POINTER}")[1]
    if not fs.exists(pointer):
        fs.rename(draft, pointer)
    return published(spark, folder)
