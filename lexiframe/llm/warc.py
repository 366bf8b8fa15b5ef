"""WARC archives of web pages: a writer and a reader that splits archives.

Every record is a gzip member of its own, so an archive can be read from any
member on.  The reader hands out byte ranges.  A task looks for gzip magic in
its range, accepts a place only if it decodes to a WARC header, and reads the
records that start inside the range, the last one beyond its end if need be.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiframe.llm.common import Workspace
from lexiframe.operators.joins import broadcast_if_small

MAGIC = b"\x1f\x8b\x08"
RANGES_PER_TASK = 4
MAX_BROADCAST = 1_000_000  # contents that more than one page has
_READ = 1 << 18
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 100) -> DataFrame:
    """Write one record per row of ``pages`` and return the list of archives.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are not
    archived.  Pages with equal content of at least ``min_bytes`` bytes are
    stored once: the one with the smallest ``page_id`` is the response, the
    others are revisits that name it.  NULL html counts as empty, a NULL url is
    left out, and a page without an id is a revisit if a page with an id has the
    same content, else a response.  Rows that repeat the smallest id are all
    responses.

    ``folder`` is in a store that all executors reach.  Only archives in the
    returned table (``path``, ``bytes``) count; a task that is run again leaves
    an unlisted file behind.
    """
    work = Workspace(pages.sparkSession, "archives")
    body = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", body.alias("body")).withColumn("digest", F.sha2("body", 256))
    first = work.save(rows.where(F.octet_length("body") >= min_bytes).groupBy("digest")
                      .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    typed = rows.join(broadcast_if_small(first, MAX_BROADCAST), "digest", "left").select(
        "page_id", "url", "body", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"))
    archives = work.save(typed.mapInArrow(_writer(folder), "path string, bytes long"))
    work.drop(first)
    return archives


def read_archives(archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read the records of ``archives`` (``path``, ``bytes``), split into byte ranges.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload``.  For a revisit,
    length and digest are those it declares and the payload is NULL.
    """
    ranges = archives.where("bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    # These rows are tiny, but each stands for megabytes: without a number they would end up in one task.
    tasks = math.ceil(ranges.count() / RANGES_PER_TASK)
    return ranges.repartition(max(1, tasks)).mapInArrow(_reader(split_bytes), _RECORD)


def _record(page_id, url, body: bytes, digest: str, refers_to) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(body)
    block = http if refers_to is not None else http + body
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
            for b in batches:
                for row in zip(*(b[c] for c in ("page_id", "url", "body", "digest", "refers_to"))):
                    pack = zlib.compressobj(wbits=31)
                    member = pack.compress(_record(*(x.as_py() for x in row))) + pack.flush()
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "bytes": [size]})
    return write


def _members(f, start: int, end: int) -> Iterator[bytes]:
    """Decoded gzip members of WARC records that start in ``[start, end)``."""
    f.seek(start)
    data, at = b"", start  # data begins at file position `at`
    while at < end:
        found = data.find(MAGIC)
        if found < 0:
            keep = min(len(data), len(MAGIC) - 1)  # magic may lie across two reads
            at, data = at + len(data) - keep, data[len(data) - keep:]
            more = f.read(_READ)
            if not more:
                return
            data += more
            continue
        at, data = at + found, data[found:]
        if at >= end:
            return
        unpack, out, used = zlib.decompressobj(wbits=31), [], data
        try:
            while True:
                out.append(unpack.decompress(used))
                if len(out) == 1 and not out[0].startswith(b"WARC/"[:len(out[0])]):
                    raise zlib.error("no WARC header")
                if unpack.eof:
                    break
                used = f.read(_READ)
                if not used:
                    raise zlib.error("cut off")
                data += used
            record = b"".join(out)
            if not record.startswith(b"WARC/"):
                raise zlib.error("no WARC header")
        except zlib.error:
            at, data = at + 1, data[1:]
            continue
        yield record
        rest = unpack.unused_data
        at, data = at + len(data) - len(rest), rest


def _reader(split_bytes: int):
    def parse(record: bytes) -> tuple:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, body = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
        number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix("urn:page:")) else None
        kind = fields["WARC-Type"]
        declared = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, number("WARC-Refers-To"), declared,
                fields["WARC-Payload-Digest"].removeprefix("sha256:"), body if kind == "response" else None)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)
        for b in batches:
            for path, start in zip(b["path"].to_pylist(), b["start"].to_pylist()):
                fs, name = pyarrow.fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with fs.open_input_file(name) as f:
                    for record in _members(f, start, start + split_bytes):
                        rows.append(parse(record))
                        size += len(record)
                        if size > 16 << 20:
                            yield pack(rows)
                            rows, size = [], 0
                yield pack(rows)
    return read
