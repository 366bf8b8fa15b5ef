"""Queries over whole tables against plain Python that reads the same rows."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from lexiframe.llm import queries
from tests.conftest import data_dir
from tests.llm.test_fill_in_middle import plain_version
from tests.llm.test_ranked_search import every_document
from tests.llm.test_token_files import whole_texts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def documents(request):
    rows = pq.read_table(f"{data_dir(request.param)}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return data_dir(request.param), sorted((r["doc_id"], r["text"]) for r in rows)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_middle_filling(spark, documents):
    tables_dir, docs = documents
    want = []
    for i, text in docs:
        *columns, output = plain_version(i, text or "")
        want.append((i, *columns, sha256(output), sha256(text or "")))
    assert sorted(tuple(r) for r in queries.middle_filling(spark, tables_dir).collect()) == want


def test_stored_token_ids(spark, documents):
    tables_dir, docs = documents
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER), encoding="utf-8") as f:
        encode = whole_texts(f.read())
    want, start = [], 0
    for i, text in docs:
        ids = np.array([*encode(text), 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in queries.stored_token_ids(spark, tables_dir).collect()) == want


def test_best_documents(spark, documents):
    tables_dir, docs = documents
    asked = [(r["item_id"], r["text"]) for r in pq.read_table(f"{tables_dir}/benchmark.parquet").to_pylist()]
    got = sorted(tuple(r) for r in queries.best_documents(spark, tables_dir).collect())
    assert got == sorted(set(every_document(docs, asked, 10)))
