"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lexiframe.session import scratch_path
from lexiframe.sources.tables import read_table

_WORD_CACHE_SIZE = 200_000
_ROWS = 512


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus table: ``doc_id``, ``text`` and descriptive columns."""
    return read_table(spark, tables_dir, "documents")


def with_field(df: DataFrame, name: str, kind: T.DataType = T.BinaryType()) -> T.StructType:
    """The schema of ``df`` with one more column at its end."""
    return T.StructType([*df.schema, T.StructField(name, kind)])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front if ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few hundred, so that a task holds few results at once."""
    for b in batches:
        for start in range(0, b.num_rows, _ROWS):
            yield b.slice(start, _ROWS)


class Workspace:
    """Intermediate tables of one run, kept in the shared checkpoint folder.

    ``save`` writes a table there and reads it back, which cuts its lineage in
    a way that survives lost executors.  ``drop`` removes tables that this
    workspace wrote and nothing else.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self._spark, self._purpose)
        df.write.parquet(path)
        out = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for t in tables:
            path = self._paths.pop(id(t))
            p = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _mix(h: np.ndarray) -> np.ndarray:
    """Finaliser of a 64-bit hash: spreads every input bit over the output."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Turns texts into sets of word shingles; remembers the hashes of recent words.

    Words are runs of characters other than space and the ASCII controls 9 to
    13; A-Z count as a-z.  ``bytes.split`` and ``bytes.lower`` follow exactly
    these rules on UTF-8.
    """

    def __init__(self, width: int):
        self._width = width
        self._known: dict[bytes, int] = {}

    def words(self, text: str | None) -> np.ndarray:
        """64-bit hashes of the words of ``text`` in order."""
        known = self._known
        if len(known) > _WORD_CACHE_SIZE:
            known.clear()
        out = []
        for w in (text or "").encode("utf-8").lower().split():
            h = known.get(w)
            if h is None:
                h = known[w] = xxhash.xxh3_64_intdigest(w)
            out.append(h)
        return np.array(out, dtype=np.uint64)

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of the shingles of ``text``.

        A text with fewer words than a shingle is one shingle; a text without
        words has none.
        """
        words = self.words(text)
        if not len(words):
            return words
        width = min(self._width, len(words))
        n = len(words) - width + 1
        h = np.full(n, width, dtype=np.uint64)
        for i in range(width):
            h = _mix(h * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n])
        return np.unique(h)
