"""Command line: the extractor, producer, consumer, query tool and store compaction.

Run with ``spark-submit -m``-style launchers or ``python -m tallyline``; the
Spark session comes from the launcher's configuration.

    python -m tallyline extract  --pages PAGES [--pages-format parquet|json] --out CSV_DIR
    python -m tallyline publish  --extract CSV_DIR --topic TOPIC_DIR
    python -m tallyline consume  --topic TOPIC_DIR --store STORE_DIR [--base TABLE]
                                 --checkpoint DIR [--rejects DIR] [--every "30 seconds"]
    python -m tallyline query    --store STORE_DIR [--base TABLE] --threshold N [--save LOG_DIR]
    python -m tallyline compact  --store STORE_DIR [--base TABLE] --out TABLE
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tallyline.plans.extract_jobs import extract_crawl_to_csv, read_extract
from tallyline.plans.report_jobs import run_threshold_query
from tallyline.plans.snapshot_jobs import publish_latest_snapshot
from tallyline.sources.pages_json import read_pages_json
from tallyline.sources.store import compact_store, read_store, store_at
from tallyline.sources.topic import topic_stream
from tallyline.streaming.consumer import run_consumer, start_consumer


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tallyline", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    e = sub.add_parser("extract", help="saved API pages to a CSV extract")
    e.add_argument("--pages", required=True)
    e.add_argument("--pages-format", choices=("parquet", "json"), default="parquet")
    e.add_argument("--out", required=True)
    e.add_argument("--max-pages", type=int, default=40)

    pub = sub.add_parser("publish", help="latest region-level snapshot of an extract to the topic")
    pub.add_argument("--extract", required=True)
    pub.add_argument("--topic", required=True)

    for name, text in (("consume", "topic to the keyed store"), ("query", "threshold report over the store"),
                       ("compact", "write the store with all its batch writes as one new table")):
        s = sub.add_parser(name, help=text)
        s.add_argument("--store", required=True)
        s.add_argument("--base", default=None, help="table the store's writes apply to")
        if name == "compact":
            s.add_argument("--out", required=True, help="the new table, a base for a later store")
        if name == "consume":
            s.add_argument("--topic", required=True)
            s.add_argument("--checkpoint", required=True)
            s.add_argument("--rejects", default=None)
            s.add_argument("--every", default=None, help="keep running with this trigger interval")
            s.add_argument("--max-files-per-trigger", type=int, default=None)
        elif name == "query":
            s.add_argument("--threshold", required=True)
            s.add_argument("--save", default=None, help="saved-query log to append to")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyline-{args.command}").getOrCreate()

    if args.command == "extract":
        reader = read_pages_json if args.pages_format == "json" else (lambda s, p: s.read.parquet(p))
        result = extract_crawl_to_csv(reader(spark, args.pages), args.out, args.max_pages)
        print(f"{result.rows} records written" if result.written else "no records kept; nothing written")
    elif args.command == "publish":
        count = publish_latest_snapshot(read_extract(spark, args.extract, text_counts=True), args.topic)
        print(f"{count} messages published")
    elif args.command == "consume":
        store = store_at(args.store, base=args.base)
        stream = topic_stream(spark, args.topic, args.max_files_per_trigger)
        if args.every:
            start_consumer(stream, store, args.checkpoint, args.rejects, available_now=False,
                           processing_time=args.every).awaitTermination()
        else:
            run_consumer(stream, store, args.checkpoint, args.rejects)
    elif args.command == "query":
        try:
            threshold = int(args.threshold)
        except ValueError:
            print(f"threshold must be an integer, got {args.threshold!r}", file=sys.stderr)
            return 2
        run = run_threshold_query(read_store(spark, store_at(args.store, base=args.base)), threshold,
                                  log_dir=args.save)
        if args.save:
            print(f"{run.saved} saved-query record(s) appended")
    else:
        compact_store(spark, store_at(args.store, base=args.base), args.out)
        print(f"store written to {args.out}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
