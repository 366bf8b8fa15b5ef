"""Session helpers: a tuned local session for tests and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "lexiframe", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Get or create a session with the settings the jobs assume.

    On a cluster, pass ``master=None`` and let spark-submit decide; the
    settings here only fix what the jobs' semantics depend on (UTC wall-clock
    times) and turn on adaptive execution, which re-plans shuffles at run time
    (partition coalescing, skew splitting, broadcast of small sides).  When
    the session already exists, ``getOrCreate`` keeps its settings.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Cleaning does a lot of regex work per byte, so even a small shuffle
        # output should stay spread over all cores; with large inputs the
        # advisory partition size decides and this has no effect.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state put their files under it, so
    on a cluster it must be storage every executor can reach, and a missing
    setting is an error.  Only a local-mode session, where the one machine is
    the whole cluster, gets a fresh local folder when the setting is unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root and sc.getCheckpointDir():
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="lexiframe-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where several outputs are written from one scan: the second write
    reads the checkpoint instead of scanning the input again, also after an
    executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
