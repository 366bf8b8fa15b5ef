"""Chinese text, which has no spaces, cut into dictionary words."""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.operators.joins import broadcast_if_small
from lexiframe.session import materialize

# The functions below travel with the query, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = re.compile("[㐀-鿿\U00020000-\U0003ffff]+")
CHARACTER = r"[\x{3400}-\x{9FFF}\x{20000}-\x{3FFFF}]"  # the same characters for Spark
BROADCAST_WORDS = 500_000
_PIECES = pa.list_(pa.struct([("position", pa.int32()), ("word", pa.string())]))


def substrings(text: str, lengths: list) -> "F.Column":
    """All distinct texts of these ``lengths`` in the runs of Chinese characters of column ``text``."""
    # A look-ahead uses up no characters, so the matches overlap.
    found = [F.regexp_extract_all(text, F.lit(f"(?=({CHARACTER}{{{n}}}))"), F.lit(1)) for n in lengths]
    return F.array_distinct(F.concat(*found))


def best_cut(run: str, words: set[str], longest: int) -> list[str]:
    """The cut of ``run`` into words and single characters with the fewest pieces.

    Among these, the one with the fewest pieces that are no words counts, then
    the one whose first piece is longest, then its second, and so on.
    """
    # From the end, the cost of the best cut from each place on and the size of its first piece.
    best = [(0, 0, 0)] * (len(run) + 1)
    for i in range(len(run) - 1, -1, -1):
        options = []
        for size in range(1, min(longest, len(run) - i) + 1):
            known = run[i:i + size] in words
            if known or size == 1:
                pieces, unknown, _ = best[i + size]
                options.append((pieces + 1, unknown + (not known), -size))
        best[i] = min(options)
    cut, i = [], 0
    while i < len(run):
        size = -best[i][2]
        cut.append(run[i:i + size])
        i += size
    return cut


def text_words(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Every piece of every text: ``text_id``, ``position`` (from 1), ``word`` and ``readings``.

    ``texts`` has distinct ``text_id``, and ``text``; ``words`` has distinct
    ``word``, and ``readings``, which are [] for characters that are no words.
    Each text first gets the dictionary words that occur in it, by a join, so no
    task needs the whole dictionary unless it is small enough to broadcast.  In that
    case only the texts are shuffled, and what is found in a text stays in its task.
    """
    words = materialize(words.where(F.col("word").rlike(rf"^{CHARACTER}+\z")))  # others stand in no run
    lengths = sorted(words.agg(F.collect_set(F.length("word"))).first()[0]) or [1]
    cut = F.arrow_udf(_cutter(lengths[-1]), "array<struct<position:int,word:string>>")
    words = broadcast_if_small(words, BROADCAST_WORDS)
    texts = texts.repartition("text_id")
    # Only built-in functions up to the grouping: Spark doesn't know how rows are partitioned after a Python function.
    found = (texts.select("text_id", F.explode(substrings("text", lengths)).alias("word")).join(words, "word")
             .groupBy("text_id").agg(F.collect_list("word").alias("known"))
             .hint("merge"))  # grows with the texts, so it is never broadcast
    nothing = F.array().cast("array<string>")
    pieces = texts.where("text is not null").join(found, "text_id", "left").select(
        "text_id", F.inline(cut("text", F.coalesce("known", nothing))))
    return pieces.join(words, "word", "left").select("text_id", "position", "word", F.coalesce("readings", nothing).alias("readings"))


def _cutter(longest: int):
    def cut(texts: pa.Array, words: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, words):
            known, pieces = set(own.as_py()), []
            for run in RUN.finditer(text.as_py()):
                at = run.start() + 1
                for word in best_cut(run.group(), known, longest):
                    pieces.append({"position": at, "word": word})
                    at += len(word)
            out.append(pieces)
        return pa.array(out, _PIECES)
    return cut
