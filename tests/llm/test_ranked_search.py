"""Ranked search against scoring every document, and what it leaves packed."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lexiframe.llm import ranked_search
from tests.llm.rows import ODD_TEXTS, table

TERM = re.compile(ranked_search.TERM)


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def every_document(docs, queries, k):
    """(item_id, rank, doc_id, score) by the formula, document by document."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n, total = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scored = []
        for (i, c), size in zip(counts, sizes):
            m = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        scored.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(scored[:k], 1)]
    return out


@pytest.fixture()
def small_shards(monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", 60)
    monkeypatch.setattr(ranked_search, "SHARD_WORDS", 4000)
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    monkeypatch.setattr(ranked_search, "GROUP", 7)


def test_equals_scoring_every_document(spark, small_shards):
    draw = random.Random(21)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "漢字", "The", "x²"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = ODD_TEXTS + ["-".join(draw.choices(vocabulary, weights, k=draw.randint(1, 80))) for _ in range(400)] + ["w1 w2 w250"] * 30
    asked = [(i, " ".join(draw.choices(vocabulary, k=draw.randint(1, 12)))) for i in range(40)]
    asked += [(100, None), (101, ""), (102, "nowhere"), (103, "W1, w1; W2"), (104, "same text here")]
    docs = [(i, t) for i, t in enumerate(texts)] + [(len(texts) - 1, texts[-1]), (None, texts[-1])]
    index = ranked_search.index_documents(table(spark, texts))
    queries = spark.createDataFrame([*asked, asked[0]], "item_id long, text string")
    for k in (1, 10):
        got = sorted(tuple(r) for r in ranked_search.search(index, queries, k).collect())
        assert got == sorted(every_document(docs, asked, k))


def test_blocks_without_a_chance_stay_packed():
    lengths = np.full(4096, 50)
    rate = lambda w: lambda tf, length: w * tf
    step = lambda docs, tf: ranked_search._pack(np.stack([np.diff(docs, prepend=0), tf], 1).ravel())[0].tobytes()

    def make(docs, tf, weight):
        blocks = [(docs[i:i + 64], tf[i:i + 64]) for i in range(0, len(docs), 64)]
        return ranked_search.TermList([d[-1] for d, _ in blocks], [t.max() for _, t in blocks], [50] * len(blocks),
                                      [step(d, t) for d, t in blocks], lengths, rate(weight))

    rare = make(np.array([5, 700, 3000]), np.array([3, 2, 1]), 1000)
    common = make(np.arange(4096), np.ones(4096, int), 1)
    docs, scores = ranked_search.best_documents([common, rare], 4096, 2)
    assert (docs.tolist(), scores.tolist()) == ([5, 700], [3001, 2001])
    assert common.unpacked == 2  # of 64


@pytest.mark.parametrize("numbers", [[], [0], [127, 128, 1 << 40, 0, 5], list(range(1000))])
def test_packed_numbers(numbers):
    data, ends = ranked_search._pack(np.array(numbers, dtype=np.int64))
    assert len(ends) == len(numbers) and (not numbers or ranked_search._unpack(data.tobytes()).tolist() == numbers)


def test_empty_tables(spark):
    docs, queries = table(spark, ["x"]), spark.createDataFrame([(1, "x")], "item_id long, text string")
    search = lambda d, q: ranked_search.search(ranked_search.index_documents(d), q).count()
    assert (search(docs.where("false"), queries), search(docs, queries.where("false")), search(table(spark, [None]), queries)) == (0, 0, 0)
