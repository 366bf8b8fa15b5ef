"""The library and its tests stand alone."""

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent


def imported_modules(path):
    tree = ast.parse(path.read_text(encoding="utf-8"))
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_no_imports_of_outside_entry_points():
    files = list((ROOT / "lexiframe").rglob("*.py")) + list((ROOT / "tests").rglob("*.py"))
    for f in files:
        for m in imported_modules(f):
            assert not m.startswith("_checks") and "spark_entry" not in m, (f, m)


def test_reference_sql_files_name_queries():
    from lexiframe.plans.catalog import QUERIES
    names = {p.stem for p in (ROOT / "lexiframe" / "plans").glob("*.sql")}
    assert names <= set(QUERIES)
