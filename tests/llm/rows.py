"""Rows that the tests of corpus operators share."""

import re

DOCS = "doc_id long, text string, source string, lang string, n_chars long, ids string, score string, key string"
ODD_TEXTS = [None, "", " \n\t", "one", "one two", "é 漢字 \U0001F600", "a\x0bb\x0cc d", "word " * 3000, "x" * 5000, "same text here", "same text here"]


def table(spark, texts):
    """Texts with ids, a NULL id, a repeated row, and extra columns whose names operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, None, None, "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, texts[-1], None, None, None, "x", "x", "x")], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
