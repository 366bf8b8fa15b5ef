"""Token counts that follow edits without encoding whole texts again.

The text of a document is kept in segments, cut where a visible character is
followed by white space.  No pre-token crosses such a place, so the tokens of a
text are those of its segments.  A segment tree holds the sums of characters
and tokens.  An edit finds its segments by descending the tree, encodes these
and the neighbours its edges touch, and updates the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lexiframe.llm.byte_bpe import encoding
from lexiframe.llm.common import small, with_field

SEGMENT = 512  # characters a segment has before the next cut is taken
_CUT = re.compile(r"\S(?=[ \t\r\n])")


def segments(text: str) -> list[str]:
    """``text`` cut into pieces of about ``SEGMENT`` characters that can be encoded one by one."""
    out, start = [], 0
    while start < len(text):
        m = _CUT.search(text, start + SEGMENT)
        end = m.end() if m else len(text)
        out.append(text[start:end])
        start = end
    return out


class TokenTree:
    """Segments of one text with the sums of their characters and tokens.

    ``encoded`` counts the characters that have been encoded so far.  With the
    ``kept`` segments of an earlier tree of this text, nothing is encoded at first.
    """

    def __init__(self, text: str, count: Callable[[str], int], kept: list[tuple[int, int]] | None = None):
        self._count, self.encoded = count, 0
        if kept and sum(n for n, _ in kept) == len(text):
            ends = list(accumulate(n for n, _ in kept))
            self._build([text[end - n:end] for end, (n, _) in zip(ends, kept)], kept)
        else:
            self._build(segments(text))

    def _leaf(self, text: str) -> tuple[int, int]:
        self.encoded += len(text)
        return len(text), self._count(text) if text else 0

    def _build(self, texts: list[str], leaves: list[tuple[int, int]] | None = None) -> None:
        size = 1 << max(len(texts) - 1, 0).bit_length()
        self._texts = texts + [""] * (size - len(texts))
        leaves = leaves or [self._leaf(t) for t in texts]
        self._sums = [(0, 0)] * size + leaves + [(0, 0)] * (size - len(leaves))
        for i in range(size - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        (a, b), (c, d) = self._sums[2 * i], self._sums[2 * i + 1]
        self._sums[i] = a + c, b + d

    @property
    def tokens(self) -> int:
        return self._sums[1][1]

    @property
    def text(self) -> str:
        return "".join(self._texts)

    @property
    def segments(self) -> list[tuple[int, int]]:
        """Characters and tokens of each segment, to build the tree again."""
        return [leaf for leaf in self._sums[len(self._texts):] if leaf[0]]

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at`` (the last one with text at the end), and its start."""
        i, start, at = 1, 0, min(at, self._sums[1][0] - 1)
        while i < len(self._texts):
            i *= 2
            if at - start >= self._sums[i][0]:
                start += self._sums[i][0]
                i += 1
        return i - len(self._texts), start

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace characters ``start`` to ``end`` (exclusive) by ``new``."""
        if not self._sums[1][0]:
            self._build(segments(new))
            return
        # One character more on either side: an edit at a cut may undo it.
        first, begin = self._find(max(start - 1, 0))
        last, _ = self._find(end + 1)
        old = "".join(self._texts[first:last + 1])
        changed = old[:start - begin] + new + old[end - begin:]
        # The last segment takes all of the text, the others stay empty.
        for i in range(first, last + 1):
            self._texts[i] = changed if i == last else ""
            self._sums[len(self._texts) + i] = self._leaf(self._texts[i])
        low, high = (first + len(self._texts)) // 2, (last + len(self._texts)) // 2
        while low:
            for i in range(low, high + 1):
                self._add_up(i)
            low, high = low // 2, high // 2


def masking_edits(docs: DataFrame, masks: dict[str, str]) -> DataFrame:
    """Add ``edits`` that replace every match of a pattern in ``text`` by its mask.

    ``masks`` maps patterns to masks; where several match at one place, the
    first counts.  An ``edits`` column is replaced.
    """
    pattern, new = "|".join(f"({p})" for p in masks), list(masks.values())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        any_mask = re.compile(pattern)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("new", pa.string())]))
        for b in small(batches):
            found = [[{"start": m.start(), "end": m.end(), "new": new[m.lastindex - 1]} for m in any_mask.finditer(t.as_py() or "")]
                     for t in b["text"]]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, kind)], [*b.schema.names, "edits"])

    docs = docs.drop("edits")
    edits = T.ArrayType(T.StructType.fromDDL("start int, end int, new string"))
    return docs.mapInArrow(find, with_field(docs, "edits", edits))


def count_edited(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Count the tokens of every text before and after its ``edits``.

    ``docs`` needs ``text`` and ``edits``, an array of ``(start, end, new)`` in
    code points of the original text, in order and without overlap.  Adds
    ``n_tokens``, ``n_tokens_edited``, ``n_chars_encoded`` (characters encoded
    for the edits alone) and ``edited`` (the new text), replacing columns of
    these names.  NULL texts count as empty, NULL edits as none.

    ``segments`` keeps the tree of the new text, as characters and tokens of each
    segment.  Store it, and pass ``edited`` as ``text`` together with it the next
    time: then only what the next edits touch is encoded.  Segments that don't
    add up to the text are ignored.
    """
    added = {"n_tokens": T.LongType(), "n_tokens_edited": T.LongType(), "n_chars_encoded": T.LongType(), "edited": T.StringType(),
             "segments": T.ArrayType(T.StructType.fromDDL("chars int, tokens int"))}
    kinds = [pa.int64()] * 3 + [pa.string(), pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))]
    has_trees = docs.schema["segments"].dataType == added["segments"] if "segments" in docs.columns else False
    kept = [c for c in docs.columns if c not in added]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        length = lambda text: len(bpe.encode_ordinary(text))
        for b in small(batches):
            rows = []
            trees = b["segments"].to_pylist() if has_trees else [None] * b.num_rows
            for text, edits, segments in zip(b["text"], b["edits"], trees):
                tree = TokenTree(text.as_py() or "", length, [(s["chars"], s["tokens"]) for s in segments or []])
                before, encoded = tree.tokens, tree.encoded
                for e in reversed(edits.as_py() or []):  # from the end, so that positions stay true
                    tree.replace(e["start"], e["end"], e["new"])
                rows.append((before, tree.tokens, tree.encoded - encoded, tree.text,
                             [{"chars": c, "tokens": t} for c, t in tree.segments]))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*(b[c] for c in kept), *columns], [*kept, *added])

    schema = T.StructType([*docs.select(kept).schema, *(T.StructField(n, t) for n, t in added.items())])
    return docs.mapInArrow(count, schema)
