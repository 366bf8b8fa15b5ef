"""Finding secrets in texts: known forms, and strings that look random.

Known forms are found by pattern.  For other long tokens the encoding is
inferred from their characters, and three tests ask whether the token could be
random in it: chi-squared uniformity over the alphabet, the number of runs, and
the correlation of neighbouring characters.

How often ordinary writing passes these tests depends on its length, and is
measured instead of assumed, on decoys: strings of the texts without blanks and
long tokens.  Each text is cut into decoys from end to end, once for every length,
also for lengths that few tokens have.  For each class of lengths, the tokens reported are those above the
lowest score at which ordinary writing explains at most ``max_false`` of them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiframe.llm.common import Workspace, small, with_field

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")  # one of them is in every match
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_PADDING = r"(?:={1,6}(?![A-Za-z0-9+/_=-]))?"  # elsewhere, "=" stands between a name and its value
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}" + _PADDING)
_PARTS = [re.compile(r"[A-Za-z0-9" + signs + "]{16,}" + _PADDING) for signs in ("+/", "_-")]
_BLANKS = bytes(c for c in range(256) if not re.match(r"[A-Za-z0-9+/_-]", chr(c)))  # has all bytes of other than ASCII characters
_ALPHABETS = ("0123456789", "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
              "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")
_GROUPS = 8  # of neighbouring characters, so that each is expected often enough; no alphabet has fewer characters
_CODES = [np.array([max(a.find(chr(c)), 0) for c in range(256)]) for a in _ALPHABETS]
_GROUP_OF = [codes * _GROUPS // len(a) for codes, a in zip(_CODES, _ALPHABETS)]
_SHARES = [np.bincount(np.arange(len(a)) * _GROUPS // len(a)) / len(a) for a in _ALPHABETS]  # of the groups in random tokens
_CENTRED = [codes - (len(a) - 1) / 2 for codes, a in zip(_CODES, _ALPHABETS)]
_FITS = np.array([sum((chr(c) in a) << i for i, a in enumerate(_ALPHABETS)) for c in range(256)], np.uint8)  # a bit for each alphabet with the character
_WORST = -40.0  # scores are log10 of a p-value, cut here
_STEP = 0.1  # width of a score bin
_DECOYS = {8: 16, 9: 23, 10: 32, 11: 46, 12: 64}  # least length of each class; the last has all longer tokens too
_AT_ONCE = 1 << 18  # characters of decoys


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of known forms: leftmost matches per kind, long enough ones only."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def randomness(token: str) -> float:
    """log10 of the combined p-value of the tests that ``token`` is random in its encoding.

    About -2 to 0 for random strings, far below for words and numbers in order.
    """
    token = token.rstrip("=")
    if len(token) < 2 or not token.isascii():
        return _WORST
    return float(_randomness(np.frombuffer(token.encode(), np.uint8)[None])[0])


def _randomness(tokens: np.ndarray) -> np.ndarray:
    """``randomness`` of tokens of one length, a row of ASCII codes each."""
    places = np.array(tokens.T, np.intp, order="C")  # few long rows are summed faster than many short ones
    fits = np.bitwise_and.reduce(_FITS[places], axis=0)
    first = fits & -fits  # of the alphabets that have all characters
    out = np.full(len(tokens), _WORST)
    for bit in np.unique(first[first > 0]):
        at = np.flatnonzero(first == bit)
        out[at] = _score(places[:, at], int(bit).bit_length() - 1)
    return out


def _erfc(x: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, x), float, len(x))


def _score(places: np.ndarray, alphabet: int) -> np.ndarray:
    """``randomness`` of tokens in one alphabet; a row has the characters at one place of every token."""
    (n, tokens), size = places.shape, len(_ALPHABETS[alphabet])
    counts = np.bincount((_GROUP_OF[alphabet][places] + _GROUPS * np.arange(tokens)).ravel(), minlength=tokens * _GROUPS).reshape(tokens, _GROUPS)
    expected = _SHARES[alphabet] * n
    uniform = _chi_tail(((counts - expected) ** 2 / expected).sum(axis=1), _GROUPS - 1)
    centred = _CENTRED[alphabet][places]
    high = centred > 0
    changes = (high[1:] != high[:-1]).sum(axis=0)
    many = _erfc(np.abs(np.arange(n) - (n - 1) / 2) / math.sqrt((n - 1) / 4) / math.sqrt(2))[changes]  # once for each possible number
    r = (centred[1:] * centred[:-1]).mean(axis=0) / ((size * size - 1) / 12)
    serial = _erfc(np.abs(r) * math.sqrt(n - 1) / math.sqrt(2))
    # Fisher's method: -2 times the sum of logs is chi-squared with six degrees of freedom.
    half = -sum(np.log(np.maximum(p, 1e-300)) for p in (uniform, many, serial))
    return np.maximum(_WORST, (-half + np.log(1 + half + half * half / 2)) / math.log(10))


def _chi_tail(x: np.ndarray, df: int) -> np.ndarray:
    """Upper tail of the chi-squared distribution (Wilson and Hilferty's normal form)."""
    z = ((x / df) ** (1 / 3) - (1 - 2 / (9 * df))) / math.sqrt(2 / (9 * df))
    return _erfc(z / math.sqrt(2)) / 2


def scan_secrets(docs: DataFrame, max_false: float = 0.05) -> DataFrame:
    """Add ``secrets``: all spans found in ``text``, by start, then kind in the order of ``KINDS``.

    A span is ``(start, end, kind)`` in code points, end exclusive.  Tokens that
    overlap a known form are not tested.  All columns and rows are kept; a
    ``secrets`` column is replaced.  NULL and empty texts have no span.

    A run of token characters that no encoding has together, such as a URL's path,
    is tested in parts; these can overlap.

    Each text is scanned once, and the scored tokens are kept until the scores
    of all documents are summed.  Only these sums, a few thousand numbers at
    most, reach the driver.
    """
    work = Workspace(docs.sparkSession, "secrets")
    docs = docs.drop("secrets")
    spans = T.ArrayType(T.StructType.fromDDL("start int, end int, kind string, length int, score int, n long"))
    rows = work.save(docs.mapInArrow(_scan, with_field(docs, "secrets", spans)))
    scored = rows.select(F.explode(F.filter("secrets", lambda s: s["score"].isNotNull())).alias("t")).select("t.*")
    sums = scored.groupBy("length", "score").agg(F.count_if(F.col("kind") == "random"), F.coalesce(F.sum("n"), F.lit(0))).collect()
    least = F.create_map(*[F.lit(x) for pair in thresholds(sums, max_false).items() for x in pair]) if sums else None
    keep = lambda s: s["score"].isNull() | ((s["kind"] == "random") & (s["score"] >= least[s["length"]]) if sums else F.lit(False))
    return rows.withColumn("secrets", F.transform(F.filter("secrets", keep), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))


def thresholds(sums: list, max_false: float) -> dict[int, int]:
    """Per length class, the lowest score bin from which on at most ``max_false`` of the tokens are ordinary writing.

    ``sums`` has rows ``(class, bin, tokens, decoys)``.  The share of decoys from
    a bin on, times all tokens of the class, is how many ordinary tokens to
    expect there.  One decoy more than seen is assumed, so a few texts prove nothing.
    """
    out = {}
    for length in {r[0] for r in sums}:
        rows = sorted((r for r in sums if r[0] == length), key=lambda r: -r[1])
        all_tokens, all_decoys = sum(r[2] for r in rows), sum(r[3] for r in rows)
        tokens, decoys, out[length] = 0, 1, 1
        for _, b, n, d in rows:
            tokens, decoys = tokens + n, decoys + d
            if all_tokens * decoys <= max_false * tokens * (all_decoys + 1):
                out[length] = b
    return out


def redact(text: str, spans: list, mask: str = "[secret]") -> str:
    """``text`` with every span replaced; overlapping spans become one."""
    out, done = [], 0
    for start, end, *_ in sorted(spans):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; texts without one, and all other columns, stay as they are."""
    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            texts = [redact(t.as_py(), [(x["start"], x["end"]) for x in s.as_py()], mask) if len(s) else t.as_py()
                     for t, s in zip(b["text"], b["secrets"])]
            columns = {n: pa.array(texts, pa.string()) if n == "text" else b[n] for n in b.schema.names if n != "secrets"}
            yield pa.RecordBatch.from_pydict(columns)

    found = scan_secrets(docs)
    return found.mapInArrow(replace, found.drop("secrets").schema)


_FIELDS = ("start", "end", "kind", "length", "score", "n")


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"kind": pa.string(), "n": pa.int64()}
    kind = pa.list_(pa.struct([(n, kinds.get(n, pa.int32())) for n in _FIELDS]))
    for b in small(batches):
        texts = [t.as_py() or "" for t in b["text"]]
        found = [_scan_text(t) for t in texts]
        if found:  # only the sums over all texts count, so one row takes the decoys of the batch
            found[0] += [(None, None, "decoy", *d) for d in decoys(texts)]
        found = [[dict(zip(_FIELDS, s)) for s in spans] for spans in found]
        yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, kind)], [*b.schema.names, "secrets"])


def _scan_text(text: str) -> list[tuple]:
    known = known_spans(text)
    out = [(s, e, k, None, None, None) for s, e, k in known]
    for s, e in _tokens(text):
        if not any(a < e and s < b for a, b, _ in known):
            out.append((s, e, "random", min(int(math.log2(e - s) * 2), max(_DECOYS)), _bin(randomness(text[s:e])), None))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def decoys(texts: list[str]) -> Iterator[tuple[int, int, int]]:
    """``(class, bin, number)`` of the decoys that the ordinary writing of ``texts`` gives."""
    plain = [_TOKEN.sub(" ", t).encode().translate(None, _BLANKS) for t in texts]
    for length, n in _DECOYS.items():
        cut = np.frombuffer(b"".join(p[:len(p) // n * n] for p in plain), np.uint8).reshape(-1, n)
        step = _AT_ONCE // n
        bins = [np.floor(_randomness(cut[i:i + step]) / _STEP).astype(int) for i in range(0, len(cut), step)]
        if bins:
            yield from ((length, int(b), int(c)) for b, c in zip(*np.unique(np.concatenate(bins), return_counts=True)))


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    """Where long tokens are; a run that fits no alphabet gives its parts that fit one."""
    for m in _TOKEN.finditer(text):
        if ("+" in m[0] or "/" in m[0]) and ("-" in m[0] or "_" in m[0]):
            yield from sorted({(m.start() + p.start(), m.start() + p.end()) for part in _PARTS for p in part.finditer(m[0])})
        else:
            yield m.span()


def _bin(score: float) -> int:
    return math.floor(score / _STEP)
