"""A quality classifier over document statistics.

Random Fourier features turn ridge regression into regression with a Gaussian
kernel.  Each partition adds up its share of the normal equations, Spark sums
these, and the driver solves one small system.  Scores are then calibrated by
isotonic regression on labelled rows that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiframe.llm.common import Workspace, small, with_field

FEATURES = 128  # random Fourier features
_BINS = 2000  # score bins of the calibration, between -0.5 and 1.5

# Character kinds told apart by the statistics; all other characters count as letters.
_UPPER, _DIGIT, _SPACE, _BREAK, _STOP, _SHOUT, _BAR, _SYMBOL, _LOWER = range(9)
_KINDS = np.full(0x250, _LOWER, dtype=np.int8)
for _kind, _chars in ((_DIGIT, "0123456789"), (_SPACE, " \t\r\v\f"), (_BREAK, "\n"), (_STOP, ".,;:?'\"()-"), (_SHOUT, "!"),
                      (_BAR, "|"), (_SYMBOL, "#*$%&<>{}[]\\^~=+/_@`")):
    _KINDS[[ord(c) for c in _chars]] = _kind
_KINDS[[i for i in range(0x250) if chr(i).isupper()]] = _UPPER


class Model(NamedTuple):
    """All numbers that scoring needs; a few kilobytes whatever the corpus."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    at: np.ndarray  # calibration: raw scores ...
    level: np.ndarray  # ... and the share of good documents there


def statistics(text: str | None) -> list[float]:
    """What the classifier sees of a text, all of it taken from the whole text."""
    text = text or ""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    kinds = np.bincount(_KINDS[np.minimum(points, len(_KINDS) - 1)], minlength=9)
    words = text.split()
    n, visible = max(len(words), 1), max(len(text) - kinds[_SPACE] - kinds[_BREAK], 1)
    lines = [x for x in text.split("\n") if x]
    return [np.log1p(len(words)), min(visible / n, 40.0), len(set(words)) / n ** 0.8, sum(map(eq, words, words[1:])) / n,
            kinds[_UPPER] / visible, kinds[_DIGIT] / visible, kinds[_STOP] / visible, kinds[_SHOUT] / n, kinds[_BAR] / n,
            kinds[_SYMBOL] / n, 1 - len(set(lines)) / max(len(lines), 1), min(kinds[_BREAK] / n, 1.0)]


def fit(docs: DataFrame, labels: DataFrame, width: float = 3.0, ridge: float = 1e-4, seed: int = 0) -> Model:
    """Learn ``labels.quality`` (0 or 1) from the texts of ``docs`` with the same ``doc_id``.

    Every labelled document is used: four of five to fit, the fifth to
    calibrate, told apart by a hash of the id.  Rows without id or label are
    passed over.  Without any labelled document, every text scores 1.
    ``width`` is the kernel's, in standard deviations of the statistics.
    """
    work = Workspace(docs.sparkSession, "quality")
    stats = docs.select("doc_id", "text").mapInArrow(_measure, T.StructType([
        docs.schema["doc_id"], T.StructField("x", T.ArrayType(T.DoubleType()))]))
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("y"))
    rows = work.save(stats.join(known, "doc_id").select(
        "x", "y", (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("calibrates")))
    width_x = len(statistics(""))
    moments = rows.agg(F.count("*"), *(f(F.col("x")[i]) for i in range(width_x) for f in (F.avg, F.stddev_pop))).first()
    draw = np.random.default_rng(seed)
    frequencies = draw.normal(size=(width_x, FEATURES)) / width
    phases = draw.uniform(0, 2 * np.pi, FEATURES)
    if not moments[0]:
        return Model(np.zeros(width_x), np.ones(width_x), frequencies, phases, np.zeros(FEATURES + 1), np.array([0.0]), np.array([1.0]))
    blank = Model(np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-6), frequencies, phases,
                  np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.0]))

    sums = rows.where(~F.col("calibrates")).mapInArrow(_normal_equations(blank), "i int, j int, v double")
    system = np.zeros((FEATURES + 1, FEATURES + 2))
    for i, j, v in sums.groupBy("i", "j").agg(F.sum("v")).collect():
        system[i, j] = v
    a = np.triu(system[:, :-1]) + np.triu(system[:, :-1], 1).T
    weights = np.linalg.solve(a + ridge * max(a[0, 0], 1) * np.eye(len(a)), system[:, -1])

    raw = rows.where("calibrates").mapInArrow(_raw_scores(blank._replace(weights=weights)), "bin int, y double")
    bins = sorted(raw.groupBy("bin").agg(F.count("*"), F.sum("y")).collect())
    work.drop(rows)
    at, level = isotonic([b / _BINS * 2 - 0.5 for b, _, _ in bins], [n for _, n, _ in bins], [s for _, _, s in bins])
    return blank._replace(weights=weights, at=at, level=level)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the calibrated chance that a document is good.

    Only ``text`` is looked at.  NULL and empty texts score like any text
    without words.  All columns are kept; a ``score`` column is replaced.
    """
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            x = np.array([statistics(t.as_py()) for t in b["text"]]).reshape(b.num_rows, -1)
            s = np.interp(_expand(x, model) @ model.weights, model.at, model.level) if b.num_rows else np.array([])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(s, pa.float64())], [*b.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(apply, with_field(docs, "score", T.DoubleType()))


def isotonic(at: list[float], counts: list[int], sums: list[float]) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing means of neighbouring bins (pool adjacent violators)."""
    if not at:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    pools: list[list[float]] = []
    for n, s in zip(counts, sums):
        pools.append([n, s, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last)]
    return np.array(at), np.repeat([s / n for n, s, _ in pools], [int(k) for _, _, k in pools])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in small(batches):
        x = [statistics(t.as_py()) for t in b["text"]]
        yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(x, pa.list_(pa.float64()))], ["doc_id", "x"])


def _expand(x: np.ndarray, m: Model) -> np.ndarray:
    """A constant and the random Fourier features of standardised statistics."""
    z = np.clip((x - m.mean) / m.scale, -8, 8)
    return np.hstack([np.ones((len(x), 1)), np.sqrt(2 / FEATURES) * np.cos(z @ m.frequencies + m.phases)])


def _normal_equations(m: Model):
    """One partition's sums: the upper triangle of Z'Z, and Z'y as a last column."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for b in small(batches):
            if b.num_rows:
                z = _expand(np.array(b["x"].to_pylist()), m)
                total += z.T @ np.column_stack([z, b["y"].to_numpy()])
        if total.any():
            i, j = np.triu_indices(FEATURES + 1, m=FEATURES + 2)
            last = np.arange(1, FEATURES + 1)  # rows of Z'y; row 0's is in the triangle
            keep = j < FEATURES + 1
            i, j = np.concatenate([i[keep], [0], last]), np.concatenate([j[keep], [FEATURES + 1] * (FEATURES + 1)])
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])], ["i", "j", "v"])
    return add


def _raw_scores(m: Model):
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            if b.num_rows:
                raw = _expand(np.array(b["x"].to_pylist()), m) @ m.weights
                bins = np.round((np.clip(raw, -0.5, 1.5) + 0.5) / 2 * _BINS)
                yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int32)), b["y"]], ["bin", "y"])
    return apply
