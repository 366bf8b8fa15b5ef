"""Near-duplicate documents by bottom-k sketches.

One hash function orders all shingles.  The sketch of a document is its
``SKETCH`` smallest shingle hashes, so two documents with Jaccard similarity s
share about a fraction s of their sketches, and one hash function serves for
every document.

1. Documents with equal shingle sets form one class; only classes are compared.
2. Inverted lists of retained hashes give the classes that may be similar.  The
   lists are keyed by two neighbouring hashes of a sketch, which unrelated texts
   rarely share.  A similar pair has at least ``_least_runs`` of these in common,
   so a class need not be listed under its most frequent ones (prefix filtering).
   The longer the sketch, the more of these are left out, and with them the
   passages that many otherwise different texts share.
3. Every list names its oldest class as pivot.  Sketches of members are compared
   with the pivot's first; only members unlike their pivot are compared with all
   members of the list, in blocks of bounded size.
4. What survives this estimate is decided on full shingle sets, again with the
   pivot first.  Members that are in one group by then, through this pivot or
   another, are not compared with each other: only those outside the list's
   largest group are compared with the rest of the list.
5. Links between classes are joined into connected components.

Only these bounds can miss a pair: one at exactly the threshold falls below them
with a probability of at most ``MISS`` (one in a million) each.  More similar
pairs are safer still, and sets no larger than a sketch are never missed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.common import Shingler, Workspace, small
from lexiframe.llm.components import connected_components

SKETCH = 64
MISS = 1e-6
BLOCK = 256  # full sets on either side of one block
SKETCH_BLOCK = 1024  # sketches on either side; they are short, and larger blocks repeat fewer of them
_COLUMNS = 1 << 15  # hashes compared at once inside a block


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets have at least ``percent`` % in common.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` reachable over links), ``kept`` (the row has that
    id) and ``text_hash`` (``xxhash64`` of the text, to join rows without id).

    Texts with fewer than ``width`` words are one shingle.  NULL texts and texts
    without words have no shingle and are linked with nothing, so they are kept.
    A row without ``doc_id`` is grouped by its text like any other, but
    represents a group only if no row of it has an id.  Rows that repeat an id
    belong to their own text's group; copies of a kept row are kept too.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    source = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    rows = work.save(source.mapInArrow(_sketcher(width), "doc_id long, text_hash long, key binary, n long, sketch array<long>"))
    # Rows with an id come before rows without one, which go by their text.
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", "text_hash").alias("id"))
    classes = work.save(rows.where("n > 0").groupBy("key").agg(
        F.min(name).alias("first"),
        F.any_value("n").alias("n"), F.any_value("sketch").alias("hashes")))

    member = work.save(_pivot_members(classes, percent))
    pivots = member.select("g", F.col("g").alias("key")).distinct()
    sketches = classes.select("key", "n", "hashes")

    near = work.save(_compare(pivots, member, sketches, percent, full=False).where("key <> g"))
    far = member.join(near, ["g", "key"], "left_anti")
    hopeful = work.save(near.unionByName(_compare(far, member, sketches, percent, full=False)).distinct())

    wanted = (hopeful.select("key").unionByName(hopeful.select(F.col("g").alias("key"))).distinct()
              .join(classes.select("key", F.col("first.id").alias("id")), "key"))
    sets = work.save(source.withColumn("id", F.coalesce("doc_id", "text_hash")).join(wanted, "id").select("key", "text").mapInArrow(
        _full_sets(width), "key binary, n long, hashes array<long>").dropDuplicates(["key"]))
    stars = _compare(pivots, hopeful, sets, percent, full=True).select("a", "b")
    joined = work.save(connected_components(stars, work).select("node", "root"))

    placed = work.save(hopeful.join(joined.withColumnRenamed("node", "key"), "key", "left")
                       .select("g", "key", F.coalesce("root", "key").alias("root")))
    home = (placed.groupBy("g", "root").agg(F.count("*").alias("n"))
            .groupBy("g").agg(F.max(F.struct("n", "root"))["root"].alias("home")))
    rest = placed.join(home, "g").where("root <> home").select("g", "key")
    others = _compare(rest, hopeful, sets, percent, full=True)
    groups = connected_components(joined.select(F.col("root").alias("a"), F.col("node").alias("b"))
                                  .unionByName(others.select("a", "b")), work)

    labelled = classes.select("key", "first").join(
        groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    names = work.save(labelled.join(labelled.groupBy("root").agg(F.min("first").alias("head")), "root").select("key", "head"))
    head = F.when(F.col("n") > 0, F.col("head")).otherwise(name)
    result = work.save(rows.join(names, "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(~head["unnamed"], head["id"]).alias("component_id"),
        (name == head).alias("kept"), "text_hash"))
    work.drop(rows, classes, member, near, hopeful, sets, joined, placed, names)
    return result


def _least_overlap(n: int, percent: int) -> int:
    """Retained hashes that a class of ``n`` shingles shares with any similar class."""
    s = percent / 100
    if n <= SKETCH:  # its sketch is its whole set; the other's may lack the largest hashes
        return max(1, math.ceil(s * n - 1e-9) - max(0, math.floor(n / s + 1e-9) - SKETCH))
    tail, t = 0.0, 0
    while True:
        tail += math.comb(SKETCH, t) * s ** t * (1 - s) ** (SKETCH - t)
        if tail > MISS:
            return max(1, t)
        t += 1


def _least_runs(n: int, percent: int) -> int:
    """Neighbouring hashes in the sketch of a class of ``n`` shingles that any similar class has too."""
    s = percent / 100
    if n <= SKETCH:  # k common hashes and f others leave at least k - f - 1 common neighbours
        return max(1, math.ceil((2 * s - 1) * n - 1 - 1e-9) - max(0, math.floor(n / s + 1e-9) - SKETCH))
    # Chances of each number of neighbours so far, by whether the last hash is common.
    other, common = np.zeros(SKETCH), np.zeros(SKETCH)
    other[0], common[0] = 1 - s, s
    for _ in range(SKETCH - 1):
        other, common = (other + common) * (1 - s), other * s + np.roll(common, 1) * s
    return max(1, int(np.searchsorted(np.cumsum(other + common), MISS)))


def _sketcher(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(width)
        for batch in small(batches):
            keys, sizes, kept = [], [], []
            for text in batch["text"]:
                s = shingles(text.as_py())
                keys.append(hashlib.md5(s.tobytes()).digest())
                sizes.append(len(s))
                kept.append(s[:SKETCH].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), _lists(kept)],
                ["doc_id", "text_hash", "key", "n", "sketch"])
    return sketch


def _full_sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingler(width)
        for batch in small(batches):
            found = []
            for key, text in zip(batch["key"], batch["text"]):
                s = shingles(text.as_py())
                # Rows may share an id; only the text that made the class counts.
                if hashlib.md5(s.tobytes()).digest() == key.as_py():
                    found.append((key.as_py(), s.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in found], pa.binary()), pa.array([len(s) for _, s in found], pa.int64()),
                 _lists([s for _, s in found])], ["key", "n", "hashes"])
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.array([], dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))


def _pivot_members(classes: DataFrame, percent: int) -> DataFrame:
    """Rows ``(g, key)``: class ``key`` shares an inverted list with its pivot ``g``."""
    need = F.element_at(F.array(*[F.lit(_least_runs(n, percent)) for n in range(1, SKETCH + 2)]),
                        F.least("n", F.lit(SKETCH + 1)).cast("int"))
    runs = F.expr("transform(slice(hashes, 2, size(hashes)), (h, i) -> xxhash64(hashes[i], h))")
    posting = classes.select("key", need.alias("need"), F.explode(runs).alias("v"))
    shared = posting.groupBy("v").agg(F.count("*").alias("df")).where("df > 1")
    # Neighbours found in one class only are the rarest of all and need no list.
    rare = (posting.join(shared, "v").groupBy("key", "need")
            .agg(F.sort_array(F.collect_list(F.struct("df", "v"))).alias("vs"))
            .withColumn("take", F.size("vs") - F.col("need") + 1).where("take > 0")
            .join(classes.select("key", "first"), "key")
            .select("key", "first", F.explode(F.slice("vs", F.lit(1), F.col("take"))).alias("e"))
            .select("key", "first", F.col("e.v").alias("v")))
    heads = (rare.groupBy("v").agg(F.min(F.struct("first", "key")).alias("p"), F.count("*").alias("n"))
             .where("n > 1").select("v", F.col("p.key").alias("g")))
    return rare.join(heads, "v").where("key <> g").select("g", "key").distinct()


def _compare(left: DataFrame, right: DataFrame, payload: DataFrame, percent: int, full: bool) -> DataFrame:
    """Compare ``left`` with ``right`` members of each ``g`` in blocks of bounded size.

    With sketches, returns the ``(g, key)`` that may have a partner.  With
    full sets, returns links ``(g, a, b)``: enough of them to connect all
    classes that are similar in a block, not every pair.
    """
    block = BLOCK if full else SKETCH_BLOCK

    def sized(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy("g").agg(F.ceil(F.count("*") / block).cast("int").alias(name))

    shape = sized(left, "nl").join(sized(right, "nr"), "g")
    spread = lambda n: F.pmod(F.xxhash64("key", F.lit(7)), F.col(n)).cast("int")
    lefts = left.select("g", "key").join(shape, "g").select(
        "g", "key", F.lit(True).alias("is_left"), spread("nl").alias("i"), F.explode(F.sequence(F.lit(0), F.col("nr") - 1)).alias("j"))
    rights = right.select("g", "key").join(shape, "g").select(
        "g", "key", F.lit(False).alias("is_left"), F.explode(F.sequence(F.lit(0), F.col("nl") - 1)).alias("i"), spread("nr").alias("j"))
    cells = (lefts.unionByName(rights).join(payload, "key")
             .select("g", "i", "j", "is_left", "key", "n", "hashes")
             .repartition("g", "i", "j").sortWithinPartitions("g", "i", "j"))
    if full:
        return cells.mapInArrow(_linker(percent), "g binary, a binary, b binary")
    return cells.mapInArrow(_estimator(percent), "g binary, key binary").distinct()


def _blocks(batches: Iterator[pa.RecordBatch]):
    """Yield ``(g, left, right)`` per block; a side is a list of ``(key, n, hashes)``."""
    def rows():
        for b in batches:
            h = b["hashes"]
            at, values = h.offsets.to_numpy(), h.values.to_numpy(zero_copy_only=False).view(np.uint64)
            cols = [b[c].to_pylist() for c in ("g", "i", "j", "is_left", "key", "n")]
            for r, (g, i, j, is_left, key, n) in enumerate(zip(*cols)):
                yield (g, i, j), is_left, (key, n, values[at[r]:at[r + 1]].copy())

    for (g, _, _), block in groupby(rows(), key=lambda r: r[0]):
        sides: tuple[list, list] = ([], [])
        for _, is_left, item in block:
            sides[not is_left].append(item)
        if sides[0] and sides[1]:
            yield g, *sides


def _shared(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many hashes each left set has in common with each right set."""
    out = np.zeros((len(left), len(right)), dtype=np.float32)
    if len(left) == len(right) == 1:
        out[0, 0] = len(np.intersect1d(left[0], right[0], assume_unique=True))
        return out
    common = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(common), _COLUMNS):
        part = common[start:start + _COLUMNS]
        out += _incidence(left, part) @ _incidence(right, part).T
    return out


def _incidence(sets: list[np.ndarray], columns: np.ndarray) -> np.ndarray:
    m = np.zeros((len(sets), len(columns)), dtype=np.float32)
    for row, s in zip(m, sets):
        at = np.minimum(np.searchsorted(columns, s), len(columns) - 1)
        row[at[columns[at] == s]] = 1
    return m


def _candidates(left: list, right: list, percent: int) -> np.ndarray:
    """Pairs that sizes and retained hashes allow to be similar."""
    need = np.array([0] + [_least_overlap(n, percent) for n in range(1, SKETCH + 2)])
    nl, nr = (np.array([n for _, n, _ in side]) for side in (left, right))
    small, big = np.minimum.outer(nl, nr), np.maximum.outer(nl, nr)
    ok = 100 * small >= percent * big
    for r, (key, _, _) in enumerate(left):
        for c in np.flatnonzero(ok[r]):
            ok[r, c] = right[c][0] != key
    if ok.any():
        least = np.maximum.outer(need[np.minimum(nl, SKETCH + 1)], need[np.minimum(nr, SKETCH + 1)])
        ok &= _shared([h[:SKETCH] for _, _, h in left], [h[:SKETCH] for _, _, h in right]) >= least
    return ok


def _estimator(percent: int):
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gs, keys = [], []
        for g, left, right in _blocks(batches):
            ok = _candidates(left, right, percent)
            found = {left[r][0] for r in np.flatnonzero(ok.any(axis=1))} | {right[c][0] for c in np.flatnonzero(ok.any(axis=0))}
            gs += [g] * len(found)
            keys += sorted(found)
            if len(gs) > 10_000:
                yield _binaries(g=gs, key=keys)
                gs, keys = [], []
        yield _binaries(g=gs, key=keys)
    return estimate


def _linker(percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: tuple[list, list, list] = ([], [], [])
        for g, left, right in _blocks(batches):
            ok = _candidates(left, right, percent)
            rs, cs = np.flatnonzero(ok.any(axis=1)), np.flatnonzero(ok.any(axis=0))
            if not len(rs):
                continue
            both = _shared([left[r][2] for r in rs], [right[c][2] for c in cs]).astype(np.int64)
            union = np.add.outer([left[r][1] for r in rs], [right[c][1] for c in cs]) - both
            similar = ok[np.ix_(rs, cs)] & (100 * both >= percent * union)
            for a, b in _forest((left[rs[r]][0], right[cs[c]][0]) for r, c in np.argwhere(similar)):
                for column, x in zip(out, (g, a, b)):
                    column.append(x)
            if len(out[0]) > 10_000:
                yield _binaries(g=out[0], a=out[1], b=out[2])
                out = ([], [], [])
        yield _binaries(g=out[0], a=out[1], b=out[2])
    return link


def _forest(pairs) -> Iterator[tuple]:
    """The pairs that join two groups not yet connected by earlier ones."""
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[ra] = rb
            yield a, b


def _binaries(**columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in columns.values()], list(columns))
