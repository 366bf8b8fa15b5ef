"""Fill-in-the-middle training texts, rearranged with Arrow's compute functions.

A text is split into units: words of ASCII letters and single other characters.
Two cuts between units part it into prefix, middle and suffix, which are put in
another order behind markers, so that a model learns to write the middle from
what stands around it.

All texts of a batch are handled at once.  Their units form one list array;
flattened, every unit knows its text and its place in it.  The place decides
which part a unit belongs to.  Each part is then filtered out, rebuilt as lists
and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FORMS = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
_UNIT = r"[A-Za-z]+|[^A-Za-z][\x80-\xBF]*"  # on UTF-8 bytes
_END = b"\xff"  # ends a unit; no UTF-8 text holds this byte
_BYTES = 4 << 20  # text handled at once


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Add the struct column ``fim`` with the rearranged text of every row.

    ``docs`` needs ``doc_id`` and ``text``.  ``fim`` holds ``n`` (units of the
    text), ``form``, ``prefix_chars`` and ``middle_chars`` (NULL for ``plain``)
    and ``output``.  A column of that name is replaced; all others stay.

    ``plain`` % of the texts stay as they are, also empty ones and those that
    contain a marker, which could not be taken apart again.  Of the others,
    ``suffix_first`` % have the form ``spm`` (suffix, prefix, middle), the rest
    ``psm``.  NULL texts count as empty.

    Cuts and form depend on ``seed`` and ``doc_id`` only, so a rerun gives the
    same rows; rows that repeat an id are cut by the same draws.  Rows without
    an id draw by their text.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    name = F.coalesce(docs["doc_id"].cast("string"), F.xxhash64(text).cast("string"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), name), 256)
    first, second, kind, order = (F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    form = (F.when((text == "") | text.rlike("<[PSM]>") | (kind % 100 >= 100 - plain), "plain")
            .when(order % 100 < suffix_first, "spm").otherwise("psm"))
    arrange = F.arrow_udf(_arrange, FORMS)
    return docs.withColumn("fim", arrange(text, first, second, form))


def restored(output: Column, form: Column) -> Column:
    """The original text of an ``output`` of the given ``form``."""
    part = lambda i: F.element_at(F.split(output, "<[PSM]>"), i)
    return (F.when(form == "psm", F.concat(part(2), part(4), part(3)))
            .when(form == "spm", F.concat(part(3), part(4), part(2))).otherwise(output))


def _arrange(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    parts = [_arrange_slice(*(c.slice(start, size) for c in (text, first, second, form))) for start, size in _slices(text)]
    return pa.concat_arrays(parts) if parts else _arrange_slice(text, first, second, form)


def _slices(text: pa.Array) -> Iterator[tuple[int, int]]:
    """``(start, size)`` of runs of rows with at most ``_BYTES`` of text, or one longer text."""
    start = total = 0
    for i, n in enumerate(pc.binary_length(text).to_pylist()):
        if i > start and total + n > _BYTES:
            yield start, i - start
            start, total = i, 0
        total += n
    if len(text) > start:
        yield start, len(text) - start


def _arrange_slice(text: pa.Array, first: pa.Array, second: pa.Array, form: pa.Array) -> pa.Array:
    raw = pa.large_binary()
    ended = pc.replace_substring_regex(text.cast(raw), pattern=_UNIT, replacement=b"\\0" + _END)
    units = pc.split_pattern(ended, _END)  # the end of the last unit leaves an empty piece behind it
    n = pc.subtract(pc.list_value_length(units).cast(pa.int64()), 1)
    first, second = _modulo(first, pc.add(n, 1)), _modulo(second, pc.add(n, 1))
    cut, end = pc.min_element_wise(first, second), pc.max_element_wise(first, second)

    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    starts = pc.subtract(_running_total(pc.add(n, 1)), pc.add(n, 1))
    ordinal = pc.subtract(_running_total(pa.repeat(1, len(flat))), pc.add(pc.take(starts, parent), 1))
    before_cut, before_end = pc.less(ordinal, pc.take(cut, parent)), pc.less(ordinal, pc.take(end, parent))

    def part(role: pa.Array, sizes: pa.Array) -> pa.Array:
        offsets = pa.concat_arrays([pa.array([0], pa.int64()), _running_total(sizes)])
        lists = pa.LargeListArray.from_arrays(offsets, pc.filter(flat, role))
        return pc.binary_join(lists, pa.scalar(b"", raw)).cast(pa.large_string())

    prefix = part(before_cut, cut)
    middle = part(pc.and_not(before_end, before_cut), pc.subtract(end, cut))
    suffix = part(pc.invert(before_end), pc.subtract(pc.add(n, 1), end))
    join = lambda *pieces: pc.binary_join_element_wise(*(pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in (*pieces, "")))
    plain = pc.equal(form, "plain")
    output = pc.if_else(plain, text.cast(pa.large_string()), pc.if_else(
        pc.equal(form, "psm"), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle), join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)))
    chars = lambda piece: pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(piece).cast(pa.int64()))
    return pa.StructArray.from_arrays(
        [n, form, chars(prefix), chars(middle), output.cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])


def _running_total(numbers: pa.Array) -> pa.Array:
    return pc.cumulative_sum(numbers.cast(pa.int64()))


def _modulo(a: pa.Array, b: pa.Array) -> pa.Array:
    return pc.subtract(a, pc.multiply(pc.divide(a, b), b))
