"""Token ids in files of independent Zstandard frames.

Every document is one frame, so a reader decompresses only what it is asked
for.  Behind the frames follow

* a skippable frame with the ``doc_id`` of each frame (64 bits, little-endian).
  Documents without an id come first and have no entry here;
* the seek table of the public seekable format: per frame its compressed size,
  its size and a checksum (the low half of XXH64), then the number of frames.

Any Zstandard program reads the whole file as one run of little-endian unsigned
32-bit ids.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiframe.llm.common import Workspace, small

NAMES, TABLE, FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_CHECKSUMS = 1 << 7  # flag in the footer: entries have checksums
_FILES = "part int, place int, path string, n_docs long, n_tokens long"
_FRAMES = "path string, doc_id long, start long, n_tokens long, at long, packed long, checksum long"
_READ = 8 << 20
_CACHE = 1 << 19  # words, and as many pre-tokens
# A blank between two visible characters starts a pre-token, whatever stands around it.
_CUT = re.compile(r"(?<=\S)(?= \S)")
# The letters and digits below U+0250, where all Unicode versions agree on them.
_LETTERS, _DIGITS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
_LATIN_WORD = re.compile(f"[{_LETTERS}]+")
_LATIN_TEXT = re.compile("[\n -~\u00a1-\u00ac\u00ae-\u024f]*")  # without control characters
_PRETOKEN = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^\s{_LETTERS}{_DIGITS}]+|\s+(?!\S)|\s+")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, file_bytes: int = 128 << 20) -> DataFrame:
    """Encode every text and write the ids to ``folder`` in ascending ``doc_id`` order.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is the JSON of a byte-level BPE tokenizer.  Every document,
    also a NULL or empty text, ends with ``end_id``.  Rows without an id come
    first; rows that repeat an id follow each other in the order of their
    texts' hashes.

    Returns the list of files in order: ``part``, ``place``, ``path``,
    ``n_docs``, ``n_tokens``.  Only listed files count; a task that is run
    again leaves an unlisted file behind.  ``folder`` is in a store that all
    executors reach.  A file ends after the document that fills ``file_bytes``.
    """
    work = Workspace(docs.sparkSession, "token-files")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("h"))
    ordered = rows.repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h").select("doc_id", "text")
    return work.save(ordered.mapInArrow(_writer(folder.rstrip("/"), tokenizer, end_id, file_bytes), _FILES))


def list_frames(files: DataFrame) -> DataFrame:
    """Where every document is, read from the ends of the files.

    Returns ``path``, ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens``, ``at`` and ``packed`` (its frame's place and size) and
    ``checksum``.  Choose rows of it to read single documents.

    Files are numbered in one window, which holds one row per file.
    """
    earlier = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("first"))
    # These rows are tiny, but each stands for a whole file: keep them apart.
    return placed.repartition(max(1, files.count())).mapInArrow(_directory, _FRAMES)


def read_frames(frames: DataFrame) -> DataFrame:
    """Decompress the documents that ``frames`` lists, and no others.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers).  A frame that does not match its checksum is an
    error that names the file.
    """
    return frames.mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def word_encoder(tokenizer: str) -> Callable[[str], bytes]:
    """Encode texts with the tokenizers library, but every distinct word only once.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer that splits texts by
    its standard pattern.  Texts are cut where a pre-token starts in any case,
    so the ids are those of the whole text.  Special tokens in a text are
    ordinary text.
    """
    import tokenizers

    whole = tokenizers.Tokenizer.from_str(tokenizer)
    whole.encode_special_tokens = True
    known = _Words(whole)

    def encode(text: str) -> bytes:
        for cache in (known, known.pieces):
            if len(cache) > _CACHE:
                cache.clear()
        first, *words = text.split(" ")
        try:
            return b"".join([known.encode(first), *map(known.__getitem__, words)])
        except _Inseparable:
            return b"".join(map(known.encode, _CUT.split(text)))
    return encode


class _Inseparable(Exception):
    """The blank before a word may not start a pre-token."""


class _Pieces(dict):
    """The ids of pre-tokens; encodes each when it is first asked for.

    They come from the model itself, which is several times faster than the whole tokenizer.
    """

    def __init__(self, model):
        self._model = model

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(piece)
        return ids

    def encode(self, piece: str) -> bytes:
        return _pack([t.id for t in self._model.tokenize(_as_symbols(piece))])


class _Words(dict):
    """The ids of words with a blank before them; encodes each when it is first asked for.

    Words with a mark or line end in them are put together from their pre-tokens,
    so a new word costs no more than what is new in it.
    """

    def __init__(self, tokenizer):
        self._tokenizer, self.pieces = tokenizer, _Pieces(tokenizer.model)

    def __missing__(self, word: str) -> bytes:
        if _LATIN_WORD.fullmatch(word):
            ids = self.pieces.encode(" " + word)
        elif not word or word[0].isspace() or word[-1].isspace():
            raise _Inseparable
        else:
            ids = self.encode(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _LATIN_TEXT.fullmatch(text):
            return b"".join([self[p[1:]] if p[0] == " " and p[1:].isalpha() else self.pieces[p] for p in _PRETOKEN.findall(text)])
        return _pack(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _as_symbols(piece: str) -> str:
    """Printable text and line ends in the characters that stand for their bytes in the vocabulary."""
    if piece.isascii():
        return piece.replace(" ", _SYMBOLS[0x20]).replace("\n", _SYMBOLS[0x0A])
    return piece.encode().decode("latin-1").translate(_SYMBOLS)


def _symbols() -> dict[int, str]:
    """Visible bytes stand for themselves, the others are numbered from 256 on."""
    hidden = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


_SYMBOLS = _symbols()


def _writer(folder: str, tokenizer: str, end_id: int, file_bytes: int):
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, pack = word_encoder(tokenizer), zstandard.ZstdCompressor()
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        documents = ((doc_id.as_py(), encode(text.as_py()) + end) for b in small(batches) for doc_id, text in zip(b["doc_id"], b["text"]))
        place, following = 0, next(documents, None)
        while following:
            name, names, table, written = f"{uuid.uuid4().hex}.zst", [], [], 0
            with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
                while following and written < file_bytes:
                    doc_id, ids = following
                    frame = pack.compress(ids)
                    out.write(frame)
                    written += len(frame)
                    table.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
                    if doc_id is not None:
                        names.append(doc_id)
                    following = next(documents, None)
                out.write(_tail(names, table))
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "place": pa.array([place], pa.int32()),
                 "path": [f"{folder}/{name}"], "n_docs": [len(table)], "n_tokens": [sum(size for _, size, _ in table) // 4]})
            place += 1
    return write


def _tail(names: list[int], table: list[tuple[int, int, int]]) -> bytes:
    """The frame of document ids and the seek table, which lists that frame as an empty one."""
    ids = np.array(names, "<i8").tobytes()
    named = struct.pack("<II", NAMES, len(ids)) + ids
    entries = np.array([*table, (len(named), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)], _ENTRY)
    body = entries.tobytes() + struct.pack("<IBI", len(entries), _CHECKSUMS, FOOTER)
    return named + struct.pack("<II", TABLE, len(body)) + body


def _directory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for path, first in zip(b["path"].to_pylist(), b["first"].to_pylist()):
            fs, name = pyarrow.fs.FileSystem.from_uri(path)
            with fs.open_input_file(name) as f:
                size = f.size()
                count, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
                if magic != FOOTER:
                    raise ValueError(f"{path} has no seek table")
                length = count * _ENTRY.itemsize
                table = np.frombuffer(f.read_at(length, size - 9 - length), _ENTRY)
                begin = size - 9 - length - 8 - int(table[-1]["packed"]) + 8
                names = np.frombuffer(f.read_at(int(table[-1]["packed"]) - 8, begin), "<i8")
            table = table[:-1]
            tokens, packed = table["size"].astype(np.int64) // 4, table["packed"].astype(np.int64)
            doc_ids = pa.concat_arrays([pa.nulls(len(table) - len(names), pa.int64()), pa.array(names)])
            yield from small([pa.RecordBatch.from_arrays(
                [pa.repeat(path, len(table)), doc_ids, pa.array(first + np.cumsum(tokens) - tokens), pa.array(tokens),
                 pa.array(np.cumsum(packed) - packed), pa.array(packed), pa.array(table["checksum"].astype(np.int64))],
                ["path", "doc_id", "start", "n_tokens", "at", "packed", "checksum"])])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack, opened, f = zstandard.ZstdDecompressor(), None, None
    for b in small(batches):
        rows = list(zip(*(b[c].to_pylist() for c in ("path", "at", "packed", "checksum"))))
        found, begin, data = [], 0, b""
        for i, (path, at, packed, checksum) in enumerate(rows):
            if path != opened:
                if f:
                    f.close()
                fs, name = pyarrow.fs.FileSystem.from_uri(path)
                f, opened, data = fs.open_input_file(name), path, b""
            if not begin <= at <= at + packed <= begin + len(data):
                end = at + packed  # read this frame and those right behind it at once
                for other, start, size, _ in rows[i + 1:]:
                    if other != path or start != end or end - at > _READ:
                        break
                    end += size
                begin, data = at, f.read_at(end - at, at)
            ids = unpack.decompress(data[at - begin:at - begin + packed])
            if xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
                raise ValueError(f"damaged frame at byte {at} of {path}")
            found.append(ids)
        yield pa.RecordBatch.from_arrays([b["doc_id"], b["start"], b["n_tokens"], pa.array(found, pa.binary())],
                                         ["doc_id", "start", "n_tokens", "ids"])
    if f:
        f.close()
