"""Run one job from the command line.

    python -m tubewatch list
    python -m tubewatch run channel_summary hdfs:///tracking --show 20
    python -m tubewatch run video_growth hdfs:///tracking --output hdfs:///reports/video_growth
    python -m tubewatch track hdfs:///landing/responses hdfs:///landing/files hdfs:///watchlist.parquet hdfs:///tracker

``base`` is the folder holding the tracking tables.  Jobs that write
intermediate tables use ``spark.checkpoint.dir`` of the session.  ``track`` keeps
running: it publishes what lands, and keeps the history and summary up to date.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tubewatch.plans import crawl_jobs, history_reports, stream_jobs, topic_jobs
from tubewatch.session import build_session
from tubewatch.sources.topic import Topic
from tubewatch.streaming.tracker import Tracker


def jobs() -> dict:
    """Every public ``(spark, base)`` job of the plan modules, by name."""
    found = {}
    for module in (history_reports, topic_jobs, crawl_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"] and all(
                    p.default is not inspect.Parameter.empty for p in
                    list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tubewatch")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base")
    run.add_argument("--output", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    track = sub.add_parser("track", help="follow landed responses and snapshot files")
    track.add_argument("responses", help="folder of landed API responses (Parquet)")
    track.add_argument("files", help="folder of snapshot files")
    track.add_argument("watchlist", help="table of channel names (Parquet)")
    track.add_argument("root", help="folder for all the tracker keeps")
    track.add_argument("--kafka", help="bootstrap servers; without them the topic is a folder under root")
    track.add_argument("--pause", type=float, default=10, help="seconds between rounds")
    track.add_argument("--rounds", type=int, help="stop after so many rounds")
    args = parser.parse_args(argv)
    if args.command == "track":
        spark = build_session()
        topic = Topic.kafka(args.kafka) if args.kafka else Topic.files(f"{args.root}/topic")
        Tracker(spark, args.responses, spark.read.parquet(args.watchlist), args.files, topic, args.root) \
            .run(args.pause, args.rounds)
        return 0
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            print(f"{name}: {(table[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    spark = build_session()
    result = table[args.job](spark, args.base)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
