"""Template calls with their arguments and the calls that they stand in."""

from __future__ import annotations

import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parser travels with the query, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALLS = "array<struct<call:int,parent:int,depth:int,name:string,arguments:array<struct<name:string,value:string>>>>"
_ARGUMENTS = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
_CALLS = pa.list_(pa.struct([("call", pa.int32()), ("parent", pa.int32()), ("depth", pa.int32()), ("name", pa.string()), ("arguments", _ARGUMENTS)]))
# A link without brackets or braces in it is skipped as a whole: its '|' and '=' separate nothing.
_MARK = re.compile(r"\{\{|\}\}|\[\[[^\[\]{}]*\]\]|[|=]")


class _Open:
    """A ``{{`` on the way through a text."""

    def __init__(self, start: int, around: _Open | None):
        self.start, self.around = start, around
        self.marks: list[int] = []  # places of '|' and '=' that are its own
        self.call: dict | None = None  # set once it is closed and has a name


def nested_calls(text: str) -> list[dict]:
    """Every template call of ``text``, in the order in which they open.

    ``{{`` opens a call and ``}}`` closes the last one still open.  A call that is
    never closed or has no name is plain text, so what stands in it belongs to
    the call around it.
    """
    opened, inner = [], None
    for m in _MARK.finditer(text):
        mark = m.group()
        if mark == "{{":
            inner = _Open(m.end(), inner)
            opened.append(inner)
        elif inner and mark in "|=":
            inner.marks.append(m.start())
        elif inner and mark == "}}":
            name, *arguments = _parts(text, inner, m.start())
            if name["value"]:
                inner.call = {"name": name["value"], "arguments": arguments}
            elif inner.around:
                inner.around.marks += inner.marks
            inner = inner.around

    calls: list[dict] = []
    nearest: dict[_Open | None, dict] = {None: {"call": None, "depth": 0}}  # the innermost call at or around each place
    for o in opened:
        around = nearest[o.around]
        nearest[o] = around
        if o.call:
            nearest[o] = {"call": len(calls) + 1, "parent": around["call"], "depth": around["depth"] + 1, **o.call}
            calls.append(nearest[o])
    return calls


def _parts(text: str, call: _Open, end: int) -> list[dict]:
    """What the call's own '|' separate; the first '=' of a part, but for the first part, ends its name."""
    parts, start, name = [], call.start, None
    for i in [*call.marks, end]:
        if i == end or text[i] == "|":
            parts.append({"name": name, "value": text[start:i]})
            start, name = i + 1, None
        elif parts and name is None:
            start, name = i + 1, text[start:i]
    return parts


def template_tree(pages: DataFrame, keys: list, text_col: str = "text") -> DataFrame:
    """One row per template call: ``keys``, ``call``, ``parent``, ``depth``, ``name``, ``arguments``.

    Matching brackets takes a stack, which built-in functions don't have, so
    pages that contain a call pass through a Python function.
    """
    parse = F.arrow_udf(_parse, CALLS)
    return pages.where(F.col(text_col).contains("{{")).select(*keys, F.inline(parse(text_col)))


def _parse(texts: pa.Array) -> pa.Array:
    return pa.array([nested_calls(t.as_py()) for t in texts], _CALLS)
