"""Quality rules for documents, with line frequencies taken over the whole corpus.

A line that many documents of one host share is boilerplate.  Such lines are
removed, and a document that has little else is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.common import Workspace, small

SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a window that counts as repeated
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def line_key(line: str) -> int:
    """Hash of a line without regard to case, digits and spacing."""
    plain = " ".join(line.lower().translate(_DIGITS).split())
    return xxhash.xxh3_64_intdigest(plain.encode()) - (1 << 63)


_DIGITS = str.maketrans("123456789", "0" * 9)


def judge_documents(docs: DataFrame, max_documents: int = 10, min_left: float = 0.3,
                    min_words: int = 20, max_repeated: int = 30) -> DataFrame:
    """Measure every text of ``docs`` and decide which documents to keep.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host; NULL counts
    as ''); other columns are ignored.  Returns one row per row: ``doc_id``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``min_words`` words, or over
    ``max_repeated`` % of them in repeated windows), ``removed_words`` (in lines
    that more than ``max_documents`` documents of the host share), ``kept``
    (base passed and at least ``min_left`` of the words left) and ``text``
    without those lines.

    Copies of one document must not turn its own prose into boilerplate, so
    rows with the same text count as one document.  An edited copy counts as
    another one: nothing tells it from a page that adds a few words to what its
    host puts on every page.  NULL and empty texts have no words and fail.
    """
    work = Workspace(docs.sparkSession, "line-quality")
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, host string, text_key long, "
              + ", ".join(f"{c} long" for c in _COUNTS) + ", lines array<struct<line: long, words: long>>, keys array<long>, text string")
    rows = work.save(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text").mapInArrow(_measure, schema))
    lines = rows.select("doc_id", "text_key", "host", F.explode("lines").alias("l")).select("*", "l.line", "l.words").drop("l")
    common = (lines.select("host", "line", "text_key").distinct().groupBy("host", "line").agg(F.count("*").alias("n"))
              .where(F.col("n") > max_documents).drop("n"))
    removed = (lines.join(common, ["host", "line"]).select("doc_id", "text_key", "line", "words").distinct()
               .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("t")).agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    gone = F.coalesce("removed_words", F.lit(0).cast("long"))
    shared = lambda i: F.coalesce(F.array_contains("removed", F.get("keys", i)), F.lit(False))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: ~shared(i)), "\n")
    return rows.join(removed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("t")), "left").select(
        "doc_id", *_COUNTS, failed.alias("base_failed"), gone.alias("removed_words"),
        (~failed & (F.col("n_words") - gone >= min_left * F.col("n_words"))).alias("kept"), left.alias("text"))


def repeated_words(words: list[int]) -> int:
    """Words that lie in a window of ``WINDOW`` words found more than once in the text."""
    if len(words) <= WINDOW:
        return 0
    windows = np.lib.stride_tricks.sliding_window_view(np.array(words, dtype=np.int64), WINDOW)
    # A linear hash finds the few windows worth comparing word by word.
    with np.errstate(over="ignore"):
        factors = np.cumprod(np.full(WINDOW, 0x9E3779B97F4A7C15, dtype=np.uint64))
        h = (windows.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64)
    _, place, count = np.unique(h, return_inverse=True, return_counts=True)
    maybe = np.flatnonzero(count[place] > 1)
    if not len(maybe):
        return 0
    _, place, count = np.unique(windows[maybe], axis=0, return_inverse=True, return_counts=True)
    starts = maybe[count[place.ravel()] > 1]
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    line_type = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
    for b in small(batches):
        out = [_measure_text(t.as_py() or "") for t in b["text"]]
        columns = [pa.array([r[i] for r in out], pa.int64()) for i in range(1 + len(_COUNTS))]
        yield pa.RecordBatch.from_arrays(
            [b["doc_id"], b["host"], *columns, pa.array([r[-2] for r in out], line_type),
             pa.array([r[-1] for r in out], pa.list_(pa.int64())), b["text"]],
            ["doc_id", "host", "text_key", *_COUNTS, "lines", "keys", "text"])


def _measure_text(text: str) -> tuple:
    raw = text.encode()
    words = raw.split()  # bytes.split cuts at space and the ASCII controls 9 to 13 only
    ids: dict[bytes, int] = {}
    numbered = [ids.setdefault(w, len(ids)) for w in words]
    seen, lines, keys, repeated = set(), {}, [], 0
    for line in text.split("\n"):
        if n := len(line.encode().split()):
            repeated += line in seen
            seen.add(line)
            key = line_key(line)
            lines[key] = lines.get(key, 0) + n
        keys.append(key if n else None)
    blank = sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r")))
    return (xxhash.xxh3_64_intdigest(raw) - (1 << 63), len(words), len(text) - blank, sum(map(text.count, SYMBOLS)), repeated, repeated_words(numbered),
            [{"line": k, "words": n} for k, n in lines.items()], keys)
