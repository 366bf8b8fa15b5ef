"""Byte-level BPE encoding of whole texts, and decoding.

Short texts are encoded as they are.  A long text is cut into overlapping
chunks that are split into pre-tokens in parallel.  Two scans of the same text
that share one pre-token boundary agree from there on, so neighbouring chunks
are stitched at the first boundary both have found.  The pieces between these
stitches are encoded in parallel and their ids joined in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.common import free_name, small, with_field

# How the vocabulary's texts are split into pre-tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> bytes:
    """The content of a rank file (lines of base64 token and rank), from any store."""
    fs, name = pyarrow.fs.FileSystem.from_uri(path)
    with fs.open_input_stream(name) as f:
        return f.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs},
                             special_tokens={})


@cache
def _char_ranges(char_class: str) -> str:
    """Character ranges of a class as the encoder's own Unicode tables have them."""
    bytes_only = tiktoken.Encoding("bytes", pat_str=char_class, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    points = np.array([ord(c) for c in bytes_only.decode(bytes_only.encode_ordinary(every))])
    runs = np.split(points, np.flatnonzero(np.diff(points) > 1) + 1)
    return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs)


def _split_pattern() -> str:
    """``SPLIT`` with its classes spelt out, so that both libraries split alike."""
    letters, numbers = _char_ranges(r"\p{L}"), _char_ranges(r"\p{N}")
    return (SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{letters}{numbers}]")
            .replace(r"\p{L}", f"[{letters}]").replace(r"\p{N}", f"[{numbers}]"))


def encode_texts(docs: DataFrame, ranks: bytes, chunk: int = 1 << 15, overlap: int = 1 << 11) -> DataFrame:
    """Add ``ids``: the token ids of ``text`` as little-endian unsigned 32-bit integers.

    All columns of ``docs`` are kept; an ``ids`` column is replaced.  NULL and
    empty texts give no ids.  ``chunk`` and ``overlap`` (characters) only decide
    how work is spread; the ids are those of encoding each text in one go.
    Equal long texts are encoded once.
    """
    docs = docs.drop("ids")
    length = F.coalesce(F.length("text"), F.lit(0))
    short = docs.where(length <= chunk)
    encoded = short.mapInArrow(_encoder(ranks), with_field(docs, "ids"))

    own = free_name(docs, "key")
    long_docs = docs.where(length > chunk).withColumn(own, F.sha2("text", 256))
    texts = long_docs.groupBy(F.col(own).alias("_key")).agg(F.first("text").alias("text"))
    part = F.col("part")
    scans = (texts.select("_key", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk))).alias("part"))
             .select("_key", "part", F.substring("text", (part * chunk + 1).cast("int"), F.lit(chunk + overlap)).alias("text"))
             .repartition("_key", "part")
             .mapInArrow(_splitter(_split_pattern(), chunk, overlap), "_key string, part long, head array<long>, tail array<long>"))
    cuts = scans.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("part", "head", "tail"))).alias("scans"))
    # A stitch is the first boundary that the scans on both sides have found.
    met = F.expr("transform(sequence(2, size(scans)), i -> array_min(array_intersect(scans[i-2].tail, scans[i-1].head)))")
    # Where two scans never meet, later ones prove nothing: the rest is one piece.
    sound = F.expr("if(exists(met, x -> x is null), slice(met, 1, int(array_position(transform(met, x -> x is null), true)) - 1), met)")
    pieces = (texts.join(cuts, "_key").withColumn("met", F.when(F.size("scans") > 1, met).otherwise(F.expr("array()")))
              .withColumn("at", F.concat(F.array(F.lit(0).cast("long")), sound, F.array(F.length("text").cast("long"))))
              .select("_key", "text", "at", F.explode(F.sequence(F.lit(1), F.size("at") - 1)).alias("k"))
              .select("_key", "k", F.expr("substring(text, int(at[k-1]) + 1, int(at[k] - at[k-1]))").alias("text"))
              .repartition("_key", "k")
              .mapInArrow(_encoder(ranks), "_key string, k int, text string, ids binary"))
    joined = pieces.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("k", F.hex("ids").alias("h")))).alias("p")).select(
        "_key", F.unhex(F.array_join(F.transform("p", lambda x: x["h"]), "")).alias("ids"))
    return encoded.unionByName(long_docs.join(joined.withColumnRenamed("_key", own), own).drop(own))


def decode_ids(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``: the bytes that ``ids`` stand for, joined in order."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (line.split() for line in ranks.splitlines() if line)
        token = {int(r): base64.b64decode(t) for t, r in pairs}
        for b in small(batches):
            texts = [b"".join(map(token.__getitem__, np.frombuffer(i.as_py(), dtype="<u4").tolist())) for i in b["ids"]]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.binary())], [*b.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, with_field(encoded, "decoded"))


def _encoder(ranks: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for b in small(batches):
            ids = [np.array(bpe.encode_ordinary(t.as_py() or ""), dtype="<u4").tobytes() for t in b["text"]]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(ids, pa.binary())], [*b.schema.names, "ids"])
    return encode


def _splitter(pattern: str, chunk: int, overlap: int):
    """Pre-token boundaries that a chunk shares with its neighbours, as text positions.

    Boundaries after white space are left out, as the split of white space
    depends on what follows it.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern)
        for b in small(batches):
            heads, tails = [], []
            for part, text in zip(b["part"].to_pylist(), b["text"].to_pylist()):
                ends = [m.end() for m in find.finditer(text)][:-1]  # the last one may be cut off
                ends = [e for e in ends if not text[e - 1].isspace()]
                heads.append([part * chunk + e for e in ends if e < overlap])
                tails.append([part * chunk + e for e in ends if e > chunk])
            yield pa.RecordBatch.from_arrays(
                [b["_key"], b["part"], pa.array(heads, pa.list_(pa.int64())), pa.array(tails, pa.list_(pa.int64()))],
                ["_key", "part", "head", "tail"])
    return split
