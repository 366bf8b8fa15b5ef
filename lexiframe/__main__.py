"""Command line: run a job, a backfill, a stream or a query.

    python -m lexiframe job wiki_clean --root R --source simplewiktionary --version V
    python -m lexiframe backfill wiki_clean --tables DIR --root R
    python -m lexiframe stream heading_counts --folder ARRIVING --out OUT
    python -m lexiframe publish --tables DIR --root R
    python -m lexiframe query heading_counts_by_edition --tables DIR --out PATH
"""

from __future__ import annotations

import argparse

from lexiframe.plans import jobs
from lexiframe.plans.catalog import QUERIES
from lexiframe.session import build_session
from lexiframe.sources import sinks
from lexiframe.streaming import jobs as streams

JOBS = {
    "wiki_clean": jobs.wiki_clean,
    "cedict_clean": jobs.cedict_clean,
    "wiki_heading_report": jobs.wiki_heading_report,
    "wiki_template_report": jobs.wiki_template_report,
}

BACKFILLS = {
    "wiki_clean": jobs.wiki_clean_backfill,
    "cedict_clean": jobs.cedict_clean_backfill,
    "heading_report": jobs.heading_report_backfill,
    "template_report": jobs.template_report_backfill,
}

STREAMS = {
    "heading_counts": streams.heading_counts_stream,
    "template_counts": streams.template_counts_stream,
    "wiki_clean": streams.wiki_clean_stream,
    "revision_dedup": streams.revision_dedup_stream,
    "cedict_clean": streams.cedict_clean_stream,
}


def main(argv=None):
    """Parse the command line and run the job, backfill, stream or query it names."""
    p = argparse.ArgumentParser(prog="lexiframe")
    sub = p.add_subparsers(dest="cmd", required=True)
    j = sub.add_parser("job")
    j.add_argument("name", choices=sorted(JOBS))
    j.add_argument("--root", required=True)
    j.add_argument("--source", required=True)
    j.add_argument("--version", required=True)
    b = sub.add_parser("backfill")
    b.add_argument("name", choices=sorted(BACKFILLS))
    b.add_argument("--tables", required=True)
    b.add_argument("--root", required=True)
    s = sub.add_parser("stream")
    s.add_argument("name", choices=sorted(STREAMS))
    s.add_argument("--folder", required=True)
    s.add_argument("--out", required=True)
    s.add_argument("--files-per-batch", type=int, default=1)
    u = sub.add_parser("publish")
    u.add_argument("--tables", required=True)
    u.add_argument("--root", required=True)
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(QUERIES))
    q.add_argument("--tables", required=True)
    q.add_argument("--out", required=True)
    q.add_argument("--format", default="parquet")
    a = p.parse_args(argv)
    spark = build_session("lexiframe")
    if a.cmd == "job":
        print(JOBS[a.name](spark, a.root, a.source, a.version))
    elif a.cmd == "backfill":
        print(BACKFILLS[a.name](spark, a.tables, a.root))
    elif a.cmd == "stream":
        result = STREAMS[a.name](spark, a.folder, out=a.out, files_per_batch=a.files_per_batch)
        print(result.count())
    elif a.cmd == "publish":
        print(jobs.dictionary_publish(spark, a.tables, a.root))
    else:
        print(sinks.write_once(QUERIES[a.name](spark, a.tables), a.out, a.format))


if __name__ == "__main__":
    main()
