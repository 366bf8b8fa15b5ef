"""Each query with oracle SQL gives the same rows as DuckDB on the same tables."""

import pytest

from lexiframe.plans.catalog import QUERIES
from tests.compare import SQL_DIR, diff, duck, oracle_rows, spark_rows
from tests.conftest import data_dir

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    d = data_dir(request.param)
    return d, duck(d)


@pytest.mark.parametrize("name", NAMES)
def test_matches_oracle(spark, scale, name):
    tables_dir, con = scale
    cols_o, want = oracle_rows(con, name)
    cols_s, got = spark_rows(QUERIES[name](spark, tables_dir))
    assert cols_s == cols_o
    only_spark, only_oracle = diff(got, want)
    assert got == want, f"spark-only {only_spark}\noracle-only {only_oracle}"
