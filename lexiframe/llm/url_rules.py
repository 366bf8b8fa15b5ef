"""URL filtering by given rules and by rules mined from labelled pages.

Given rules (host and path) decide first.  For the rest, combinations of URL
tokens that go with blocked pages are grown token by token.  Rules that are
frequent and certain enough are kept and matched through an inverted index.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiframe.llm.common import Workspace, small


class MinedRule(NamedTuple):
    tokens: frozenset
    confidence: float
    support: float


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL, without query and fragment."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    m = re.match(r"([^/?#]*)([^?#]*)", rest)
    return m[1].encode().lower().decode(), m[2]


def url_tokens(url: str | None) -> set[str]:
    """What describes a URL: its parts, and every word of its path and parameters.

    Numbers in them count as one digit.
    """
    host, path = host_and_path(url)
    if not host:
        return set()
    labels, parts = host.split("."), [p for p in path.split("/") if p]
    query = (url or "").partition("#")[0].partition("?")[2]
    found = {"host": host, "domain": ".".join(labels[-2:]), "ending": labels[-1], "first": labels[0] if len(labels) > 2 else "",
             "directory": parts[0] if parts else "", "second": parts[1] if len(parts) > 1 else "",
             "file": parts[-1].rpartition(".")[2] if parts and "." in parts[-1] else "", "depth": str(min(len(parts), 9)),
             "scheme": (url or "").partition("://")[0].lower()}
    named = [*found.items(), *(("parameter", p.partition("=")[0]) for p in query.split("&")),
             *(("word", w.lower()) for w in re.findall(r"[^\W_]+", f"{path} {query}"))]
    return {f"{k}={re.sub('[0-9]+', '0', v)}" for k, v in named if v}


def mine_rules(labelled: DataFrame, min_support: float = 0.001, min_pages: int = 20,
               min_confidence: float = 0.5) -> list[MinedRule]:
    """Mine token combinations whose pages are blocked, from rows ``(url, blocked)``.

    A combination is kept if at least ``min_support`` of all labelled pages
    (and at least ``min_pages`` of them) have it and are blocked, if at least
    ``min_confidence`` of the pages that have it are blocked, and if no part of
    it is as certain.  No labelled page gives no rule.

    All tokens of a URL take part.  Combinations grow by one token in every
    pass over the distinct token sets.  One in which some token rules out no
    page that is not blocked is left out with all that contain it: without
    that token each of them is as certain.  So tokens that always come together,
    such as a host and its domain, do not multiply the combinations.
    """
    labelled = labelled.select("url", F.coalesce("blocked", F.lit(False)).alias("blocked"))
    pages = labelled.count()
    least = max(min_support * pages, min_pages)
    if least > pages:
        return []

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            yield pa.RecordBatch.from_arrays([pa.array([list(url_tokens(u)) for u in b["url"].to_pylist()], pa.list_(pa.string())), b["blocked"]],
                                             ["tokens", "blocked"])

    counted = [F.count("*").alias("n"), F.count_if("blocked").alias("bad")]
    single = (labelled.mapInArrow(tokens, "tokens array<string>, blocked boolean").select("blocked", F.explode("tokens").alias("token"))
              .groupBy("token").agg(*counted).where(F.col("bad") >= least).orderBy("bad", "token").collect())
    numbers = {r["token"]: i for i, r in enumerate(single)}

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            rows = [sorted(numbers[t] for t in url_tokens(u) if t in numbers) for u in b["url"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), b["blocked"]], ["tokens", "blocked"])

    work = Workspace(labelled.sparkSession, "url-rules")
    saved = work.save(labelled.mapInArrow(numbered, "tokens array<int>, blocked boolean").groupBy("tokens").agg(*counted))
    # These rows are small, but each may hold many combinations: share them out.
    baskets = saved.repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    level = {(i,): (r["n"], r["bad"]) for i, r in enumerate(single)}
    spared: dict[tuple, int] = {}  # pages that have a combination and are not blocked
    found = []
    while level:
        spared |= {c: n - bad for c, (n, bad) in level.items()}
        found += [MinedRule(frozenset(single[i]["token"] for i in c), bad / n, bad / pages)
                  for c, (n, bad) in level.items() if bad / n >= min_confidence]
        grown = (baskets.mapInArrow(_grow(spared, len(next(iter(level))) + 1), "tokens array<int>, n long, bad long")
                 .groupBy("tokens").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).where(F.col("bad") >= least).collect())
        level = {tuple(r["tokens"]): (r["n"], r["bad"]) for r in grown}
        level = {c: (n, bad) for c, (n, bad) in level.items() if all(n - bad < spared[part] for part in _parts(c))}
    work.drop(saved)
    kept: list[MinedRule] = []
    by_token: dict[str, list[MinedRule]] = defaultdict(list)
    for rule in sorted(found, key=lambda r: (len(r.tokens), sorted(r.tokens))):
        if not any(k.tokens <= rule.tokens and k.confidence >= rule.confidence for t in rule.tokens for k in by_token[t]):
            kept.append(rule)
            by_token[min(rule.tokens)].append(rule)
    return kept


def _parts(combination: tuple) -> Iterator[tuple]:
    """The combination without each of its tokens in turn."""
    return (combination[:i] + combination[i + 1:] for i in range(len(combination)))


def _grow(known: Mapping[tuple, int], size: int):
    """Count the combinations of ``size`` tokens whose parts are all known."""
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            counts = defaultdict(lambda: [0, 0])
            for tokens, n, bad in zip(*(b[c].to_pylist() for c in ("tokens", "n", "bad"))):
                held = [(t,) for t in tokens]
                for _ in range(size - 1):
                    held = [(*c, t) for c in held if c in known for t in tokens if t > c[-1]]
                for c in held:
                    if all(part in known for part in _parts(c)):
                        counts[c][0] += n
                        counts[c][1] += bad
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.list_(pa.int32())), *(pa.array([v[i] for v in counts.values()], pa.int64()) for i in (0, 1))],
                ["tokens", "n", "bad"])
    return grow


def judge_urls(pages: DataFrame, given: Sequence[tuple[str, str, str]], mined: Sequence[MinedRule]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined`` to every row with a ``url``.

    ``given`` holds ``(verdict, host, path)``.  Such a rule fits its host and
    all subdomains if the URL's path starts with the rule's; the longest wins
    and ``rule`` names it.  Where none fits, ``rule`` is NULL and the page is
    blocked if all tokens of a mined rule are in its URL; ``mined`` names the
    most certain such rule.  A NULL or malformed URL has an empty host and path
    and is allowed.  Columns of ``pages`` with these names are replaced.
    """
    by_host = defaultdict(list)
    for verdict, host, path in given:
        by_host[host].append((len(host + path), host + path, path, verdict))
    # Each mined rule is listed under one token only; a URL that fits has it.
    index = defaultdict(list)
    for r in mined:
        index[min(r.tokens)].append((r.confidence, r.support, " & ".join(sorted(r.tokens)), r.tokens))
    index, by_host = dict(index), dict(by_host)

    def judge(url: str | None) -> tuple:
        host, path = host_and_path(url)
        labels = host.split(".")
        fits = [r for i in range(len(labels)) for r in by_host.get(".".join(labels[i:]), ()) if path.startswith(r[2])] if host else []
        if fits:
            _, rule, _, verdict = max(fits)
            return host, path, rule, verdict, None
        tokens = url_tokens(url)
        best = max((r[:3] for t in tokens for r in index.get(t, ()) if r[3] <= tokens), default=None)
        return host, path, None, "block" if best else "allow", best and best[2]

    added = ["host", "path", "rule", "verdict", "mined"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in small(batches):
            rows = [judge(u) for u in b["url"].to_pylist()]
            columns = [pa.array([r[i] for r in rows], pa.string()) for i in range(len(added))]
            yield pa.RecordBatch.from_arrays([*b.columns, *columns], [*b.schema.names, *added])

    pages = pages.drop(*added)
    return pages.mapInArrow(apply, T.StructType([*pages.schema, *(T.StructField(a, T.StringType()) for a in added)]))
