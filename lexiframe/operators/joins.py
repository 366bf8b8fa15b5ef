"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    Used for dimension tables (namespace names, the dump manifest) whose size
    is bounded by the number of wikis or dumps, not by the data.  The check
    reads at most ``max_rows + 1`` rows.  A larger side is returned unchanged,
    so the join falls back to a shuffle join (which adaptive execution may
    still turn into a broadcast from runtime statistics).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
