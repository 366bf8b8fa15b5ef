"""Ranked search for words, by an index with score bounds (Block-Max MaxScore).

Documents are indexed in shards of bounded size, where they are read.  In each
shard a term has one list of documents, cut into packed blocks.  A block also
keeps its highest frequency and its shortest document, from which follows the
best score that it can hold.

A search sorts its lists by their best possible scores.  Once the lists that
are left cannot bring a new document among the ``k`` best, only documents found
by then stay in the race.  The best possible scores of the blocks that they fall
in rule most of these out before any block is unpacked.  Every shard returns its
``k`` best documents, and these are merged.

The score of a document is a sum over the distinct terms of the query, in whole
numbers: ``w * (10**9 * tf // (1000 * tf + 8 * m))``.  ``w`` grows with the rarity of the
term, ``tf`` is its frequency in the document and ``m`` grows with the length of the
document, so the terms of long documents count less.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiframe.llm.common import Workspace, small
from lexiframe.operators.joins import broadcast_if_small

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHARD_DOCS = 1 << 14
SHARD_WORDS = 1 << 21
BLOCK = 128  # documents of a list that are packed together
GROUP = 1024  # queries that one task answers together
BROADCAST_ROWS = 500_000  # of (term, weight, queries)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lower-cases A-Z and turns every byte that is not part of a term into a blank.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
_LISTS = ("shard long, term string, n_docs long, n_terms long, doc_ids array<long>, lengths array<long>, "
          "last array<int>, top_tf array<long>, least_length array<long>, packed array<binary>")


def index_documents(docs: DataFrame) -> DataFrame:
    """The inverted index of ``docs`` (``doc_id``, ``text``), to be stored and searched.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII;
    A-Z count as a-z.  One row per term and shard, and for the empty term one row
    with the ids and lengths of the shard's documents.  Rows that repeat an id
    are documents of their own, and so are rows without an id.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_indexer, _LISTS)


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  Equal
    scores are ranked by ``doc_id``, documents without an id last.  Only scores
    above 0 count, so a query can have fewer than ``k`` rows, and one without
    terms or with a NULL text has none.  Rows that repeat both id and terms are
    one query.

    ``index`` comes from a stored ``index_documents``, as it is read several
    times.  Two numbers about the whole index pass through the driver.
    """
    work = Workspace(index.sparkSession, "search")
    terms = F.array_distinct(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(TERM), F.lit(0)))
    asked = work.save(queries.select("item_id", terms.alias("terms")).where("size(terms) > 0").distinct()
                      .withColumn("q", F.monotonically_increasing_id()))
    groups = math.ceil(asked.count() / GROUP)
    # The empty term brings the documents of a shard to every group of queries.
    wanted = (asked.select("q", F.pmod("q", F.lit(max(1, groups))).alias("part"), F.explode(F.concat(F.array(F.lit("")), "terms")).alias("term"))
              .groupBy("part", "term").agg(F.collect_list("q").alias("queries")))

    totals = index.where("term = ''").agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    named = broadcast_if_small(wanted.select("term").distinct(), BROADCAST_ROWS)
    weight = F.floor(1000 * F.log((2.0 * totals[0] + 2) / (2 * F.sum("n_docs") + 1))).cast("long")
    weights = index.select("term", "n_docs").join(named, "term").groupBy("term").agg(weight.alias("weight"))
    weighted = work.save(wanted.join(weights, "term"))

    lists = index.join(broadcast_if_small(weighted, BROADCAST_ROWS), "term").drop("n_docs", "n_terms")
    best = lists.groupBy("shard", "part").applyInArrow(_searcher(k, *totals), "q long, doc_id long, score long")
    order = Window.partitionBy("q").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    result = work.save(found.join(asked.select("q", "item_id"), "q").select("item_id", "rank", "doc_id", "score"))
    work.drop(asked, weighted)
    return result


def _indexer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    ids: list = []
    numbers: defaultdict = defaultdict()  # every new term gets the next number
    numbers.default_factory = numbers.__len__
    texts: list[np.ndarray] = []
    size = 0
    for b in small(batches):
        for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
            found = (text.as_py() or "").encode().translate(_FOLD).split()
            if ids and (len(ids) == SHARD_DOCS or size + len(found) > SHARD_WORDS):
                yield from small([_shard(shard, ids, texts, list(numbers))])
                shard, ids, texts, size = shard + 1, [], [], 0
                numbers.clear()
            ids.append(doc_id)
            texts.append(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
            size += len(found)
    if ids:
        yield from small([_shard(shard, ids, texts, list(numbers))])


def _shard(shard: int, ids: list, texts: list[np.ndarray], terms: list[bytes]) -> pa.RecordBatch:
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i]))
    lengths = np.array([len(texts[i]) for i in order])
    place = np.repeat(np.arange(len(ids)), lengths)
    pairs, tf = np.unique(np.concatenate([texts[i] for i in order]) * len(ids) + place, return_counts=True)
    term, doc = np.divmod(pairs, len(ids))

    first = np.searchsorted(term, np.arange(len(terms) + 1))  # where the list of each term starts
    starts = np.flatnonzero((np.arange(len(term)) - first[term]) % BLOCK == 0)  # where each block starts
    ends = np.append(starts, len(term))[1:]
    step = np.diff(doc, prepend=0)
    step[starts] = doc[starts]
    data, ends_at = _pack(np.stack([step, tf], axis=1).ravel())
    edges = np.append(0, ends_at[2 * ends - 1])
    blocks = pa.array(np.append(0, np.searchsorted(starts, first)), pa.int32())  # none for the empty term
    per_block = lambda values, kind: pa.ListArray.from_arrays(blocks, pa.array(values, kind))
    best = lambda ufunc, values: ufunc.reduceat(values, starts) if len(starts) else values[:0]
    binary = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])

    only_first = lambda values: pa.array([values, *[None] * len(terms)], pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [pa.repeat(shard, len(terms) + 1), pa.array([b"", *terms], pa.binary()).cast(pa.string()),
         pa.array(np.append(np.count_nonzero(lengths), np.diff(first))),
         pa.array(np.append(lengths.sum(), np.bincount(term, tf, len(terms)).astype(np.int64))),
         only_first([ids[i] for i in order]), only_first(lengths),
         per_block(doc[ends - 1], pa.int32()), per_block(best(np.maximum, tf), pa.int64()),
         per_block(best(np.minimum, lengths[doc]), pa.int64()), pa.ListArray.from_arrays(blocks, binary)],
        [c.split()[0] for c in _LISTS.split(", ")])


def _pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in seven bits a byte, the highest bit set in all but their last bytes; and where each ends."""
    width = np.ones(len(numbers), np.int64)
    for bits in range(7, 63, 7):
        width += numbers >> bits > 0
    ends = np.cumsum(width)
    out = np.zeros(width.sum(), np.uint8)
    for i in range(width.max(initial=0)):
        has = width > i
        out[(ends - width)[has] + i] = (numbers[has] >> 7 * i & 127) | ((width[has] > i + 1) << 7)
    return out, ends


def _unpack(data: bytes) -> np.ndarray:
    b = np.frombuffer(data, np.uint8)
    ends = np.flatnonzero(b < 128)
    starts = np.append(0, ends[:-1] + 1)
    place = np.arange(len(b)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((b & 127).astype(np.int64) << 7 * place, starts)


class TermList:
    """One term's documents in a shard; ``rate`` gives scores from frequencies and document lengths."""

    def __init__(self, last: list, top_tf: list, least_length: list, packed: list, lengths: np.ndarray, rate: Callable):
        self._last = np.array(last)
        self._packed, self._lengths, self._rate = packed, lengths, rate
        self._bounds = rate(np.array(top_tf), np.array(least_length))
        self._whole: tuple | None = None
        self.bound = self._bounds.max()
        self.unpacked = 0  # blocks, for tests

    def scores(self) -> tuple[np.ndarray, np.ndarray]:
        """All documents of the list and what the term adds to their scores."""
        if self._whole is None:
            self._whole = self._read(np.arange(len(self._last)))
        return self._whole

    def bounds(self, docs: np.ndarray) -> np.ndarray:
        """The most that the term can add to each of ``docs``."""
        return np.append(self._bounds, 0)[np.searchsorted(self._last, docs)]

    def scores_of(self, docs: np.ndarray) -> np.ndarray:
        """What the term adds to each of ``docs``, from the blocks that they fall in."""
        blocks = np.unique(np.searchsorted(self._last, docs))
        found, scores = self._whole or self._read(blocks[blocks < len(self._last)])
        if not len(found):
            return np.zeros(len(docs), np.int64)
        at = np.minimum(np.searchsorted(found, docs), len(found) - 1)
        return np.where(found[at] == docs, scores[at], 0)

    def _read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.unpacked += len(blocks)
        parts = [_unpack(self._packed[i]).reshape(-1, 2) for i in blocks]
        if not parts:
            return blocks, blocks
        docs = np.concatenate([np.cumsum(p[:, 0]) for p in parts])
        return docs, self._rate(np.concatenate([p[:, 1] for p in parts]), self._lengths[docs])


def best_documents(lists: list[TermList], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of a shard's documents and their scores; earlier documents win ties."""
    lists = sorted(lists, key=lambda x: -x.bound)
    left = np.append(np.cumsum([x.bound for x in lists][::-1])[::-1], 0)  # the most that lists from here on can add
    score = np.zeros(n_docs, np.int64)
    least = 0  # the k-th best score so far
    kth = lambda values: np.partition(values, -k)[-k] if len(values) >= k else 0
    essential = 0
    while essential < len(lists) and left[essential] >= least:
        docs, added = lists[essential].scores()
        score[docs] += added
        least = kth(score)
        essential += 1
    docs = np.flatnonzero(score)
    for i in range(essential, len(lists)):
        docs = docs[score[docs] + lists[i].bounds(docs) + left[i + 1] >= least]
        score[docs] += lists[i].scores_of(docs)
        least = max(least, kth(score[docs]))
    docs = docs[np.lexsort((docs, -score[docs]))[:k]]
    return docs, score[docs]


def _searcher(k: int, n_docs: int, n_terms: int):
    def rate(weight: int) -> Callable:
        def scores(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
            m = 10 + 90 * length * n_docs // n_terms
            return weight * (10**9 * tf // (1000 * tf + 8 * m))
        return scores

    def answer(shard: pa.Table) -> pa.Table:
        lists: defaultdict = defaultdict(list)
        rows = shard.to_pylist()
        documents = next(r for r in rows if r["term"] == "")
        lengths = np.array(documents["lengths"])
        for r in rows:
            if r["term"]:
                found = TermList(r["last"], r["top_tf"], r["least_length"], r["packed"], lengths, rate(r["weight"]))
                for q in r["queries"]:
                    lists[q].append(found)
        out: tuple[list, list, list] = ([], [], [])
        for q, its in lists.items():
            for doc, score in zip(*best_documents(its, len(lengths), k)):
                for column, x in zip(out, (q, documents["doc_ids"][doc], int(score))):
                    column.append(x)
        return pa.table([pa.array(c, pa.int64()) for c in out], ["q", "doc_id", "score"])
    return answer
