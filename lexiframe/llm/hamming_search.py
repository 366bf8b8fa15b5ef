"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into segments, each with its own inverted index.  Two codes
that differ in fewer than ``m * (r + 1)`` bits differ in at most ``r`` bits of
one of their ``m`` segments.  So the search looks up all segment values within
radius 0, then 1, and so on, one segment after the other, and a query is done
once its k-th distance is within what these lookups have covered.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiframe.llm.common import Workspace, small

BITS = 64
BLOCK = 1 << 18  # entries that one task indexes at once, on average


def binary_codes(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """``vec_id`` and ``code``: the signs of 64 random projections of ``embedding``.

    Rows with a NULL or empty vector, or a NULL in it, have no direction and are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = np.left_shift(np.uint64(1), np.arange(BITS, dtype=np.uint64))
        for b in small(batches):
            codes = []
            for v in b["embedding"]:
                x = v.values.to_numpy(zero_copy_only=False)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(seed).normal(size=(BITS, len(x)))
                codes.append(((planes[len(x)] @ x > 0) * weights).sum(dtype=np.uint64))
            yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(np.array(codes, dtype=np.uint64).view(np.int64))], ["vec_id", "code"])

    known = vectors.where("size(embedding) > 0 and not exists(embedding, x -> x is null)").select("vec_id", "embedding")
    return known.mapInArrow(encode, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, code long")


class SegmentIndex:
    """One inverted index per segment over an array of codes; earlier codes win ties."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._flips: dict[tuple[int, int], np.ndarray] = {}
        parts = max(2, round(BITS / max(math.log2(len(codes)), 8)))  # about one code for each segment value
        edges = [BITS * i // parts for i in range(parts + 1)]
        self._segments = []
        for low, high in zip(edges, edges[1:]):
            values = _segment(codes, low, high)
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << (high - low)) + 1))
            self._segments.append((low, high, order, starts))

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` codes nearest to ``query`` and their distances, by distance and place."""
        best = np.array([], dtype=np.int64)
        distance = best
        widest = max(high - low for low, high, _, _ in self._segments)
        for radius in range(widest + 1):
            for i, (low, high, order, starts) in enumerate(self._segments):
                values = _segment(query, low, high) ^ self._flipped(high - low, radius)
                first, size = starts[values], starts[values + 1] - starts[values]
                # Places in ``order`` of all entries of the lists looked up, one list after the other.
                places = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
                best = np.union1d(best, order[places])
                distance = np.bitwise_count(self._codes[best] ^ query).astype(np.int64)
                nearest = np.lexsort((best, distance))[:k]
                best, distance = best[nearest], distance[nearest]
                # A code not found yet differs in radius + 1 bits of segments 0 to i and in radius bits of the others.
                if len(best) == k and distance[-1] <= len(self._segments) * radius + i:
                    return self._codes[best], distance
        return self._codes[best], distance

    def _flipped(self, width: int, radius: int) -> np.ndarray:
        """All segment values with ``radius`` bits set."""
        if (width, radius) not in self._flips:
            self._flips[width, radius] = np.array(
                [sum(1 << b for b in bits) for bits in combinations(range(width), radius)], dtype=np.int64)
        return self._flips[width, radius]


def _segment(codes, low: int, high: int):
    return ((codes >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)).astype(np.int64)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``codes`` nearest to each row of ``queries``.

    Both have ``vec_id`` and ``code``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``distance`` (bits that differ); ties go to the smaller id,
    and a query that is in ``codes`` finds itself.  With fewer than ``k`` rows,
    all are returned.  Rows without id or code are left out; repeated rows
    count once.

    Equal codes are one entry that keeps its ``k`` smallest ids, and equal
    queries are searched once, so a code that very many rows share costs no more
    than any other.  Entries are dealt to blocks of bounded size by a hash of
    their code.  Every block answers every query with its own ``k`` nearest
    entries, so only these are shuffled, never the candidates.
    """
    spark = codes.sparkSession
    work = Workspace(spark, "hamming")
    by_code = Window.partitionBy("code").orderBy("vec_id")
    entries = work.save(
        codes.dropna().distinct().withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= k)
        .groupBy("code").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    asked = queries.dropna().distinct().select(F.col("vec_id").alias("query_id"), F.col("code").alias("q"))

    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(entries.count() / BLOCK))
    indexed = entries.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"),
                             "code", F.col("ids")[0].alias("first"))
    asking = asked.select("q").distinct().select(
        F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"), F.lit(True).alias("asks"),
        F.col("q").alias("code"), F.lit(None).alias("first"))
    dealt = indexed.unionByName(asking).repartition(blocks, "block").sortWithinPartitions("block", "asks", "first")
    found = dealt.select("block", "asks", "code").mapInArrow(_search(k), "q long, code long, distance int")

    # An entry stands for at least one row, so the k nearest entries are enough.
    order = Window.partitionBy("q").orderBy("distance", "vec_id")
    nearest = found.join(entries, "code").withColumn("vec_id", F.col("ids")[0]).withColumn(
        "place", F.row_number().over(order)).where(F.col("place") <= k)
    answers = (nearest.select("q", "distance", F.explode("ids").alias("vec_id"))
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return asked.join(answers, "q").select("query_id", "rank", "vec_id", "distance")


def _search(k: int):
    """Answer the queries of each block from its entries, which come first."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, entries, index = None, [], None
        for b in small(batches):
            block, asks = (b[c].to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            codes = b["code"].to_numpy().view(np.uint64)
            changes = np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(codes)]):
                if not asks[start]:
                    if block[start] != current:
                        current, entries, index = block[start], [], None
                    entries.append(codes[start:end])
                elif block[start] == current:  # else the block has no entries
                    index = index or SegmentIndex(np.concatenate(entries))
                    for q in codes[start:end]:
                        near, distance = index.nearest(q, k)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(near), q).view(np.int64)), pa.array(near.view(np.int64)),
                             pa.array(distance, pa.int32())], ["q", "code", "distance"])
    return search
