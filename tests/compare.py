"""Order-free comparison of Spark results with DuckDB results."""

import datetime
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("page_revisions", "dump_xml_lines", "cedict_lines", "wiki_namespaces", "dump_manifest")
SQL_DIR = Path(__file__).resolve().parent.parent / "lexiframe" / "plans"


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def oracle_rows(con, name: str):
    rel = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in rel.description]
    return cols, Counter(norm(r) for r in rel.fetchall())


def spark_rows(df):
    return df.columns, Counter(norm(tuple(r)) for r in df.collect())


def diff(a: Counter, b: Counter, n: int = 3):
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return only_a, only_b
