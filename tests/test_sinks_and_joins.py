"""Once-only writes and the checked broadcast."""

import os

import pytest

from lexiframe.operators.joins import broadcast_if_small
from lexiframe.sources import sinks


def test_write_once_never_overwrites(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    path = os.path.join(scratch, "out")
    assert sinks.write_once(df, path, "parquet")
    assert sinks.is_complete(spark, path)
    assert not sinks.write_once(spark.createDataFrame([(2, "b")], "k int, v string"), path, "parquet")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(1, "a")]
    # No staging folder is left behind.
    assert [p for p in os.listdir(scratch) if "_staging-" in p] == []


def test_write_once_refuses_an_incomplete_target(spark, scratch):
    path = os.path.join(scratch, "half")
    os.makedirs(path)
    with open(os.path.join(path, "part-00000.json"), "w") as f:
        f.write("{}\n")
    with pytest.raises(RuntimeError):
        sinks.write_once(spark.createDataFrame([(1,)], "k int"), path, "json")


def test_broadcast_only_under_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.createDataFrame([(i, str(i)) for i in range(5)], "k long, v string")

        def plan(side):
            return big.join(side, "k")._jdf.queryExecution().executedPlan().toString()

        assert "BroadcastHashJoin" in plan(broadcast_if_small(small, 10))
        assert "BroadcastHashJoin" not in plan(broadcast_if_small(small, 4))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
