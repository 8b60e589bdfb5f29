"""Command line: ``python -m streamrelay`` (or ``spark-submit -m``-style launchers).

  list                         the packaged jobs
  run JOB FOLDER [--out PATH]  run one job over a folder of tables; write Parquet or show rows
  relay ...                    run the relay continuously between two topics (Kafka or folders)
"""

from __future__ import annotations

import argparse
import os
import sys

from streamrelay.session import build_session


def _topic(args, side: str):
    from streamrelay.sources.topics import TopicSpec

    servers = getattr(args, f"{side}_servers")
    name = getattr(args, f"{side}_topic")
    if servers:
        return TopicSpec(name=name, transport="kafka", bootstrap_servers=servers)
    path = getattr(args, f"{side}_path")
    if side == "source" and os.path.isfile(path):
        # A single archive file is streamed from its folder through a name filter.
        return TopicSpec(name=name, path=os.path.dirname(path), file_glob=os.path.basename(path))
    return TopicSpec(name=name, path=path)


def main(argv: list[str] | None = None, spark=None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="streamrelay")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("folder")
    run.add_argument("--out", help="write the result here as Parquet instead of showing it")
    run.add_argument("--rows", type=int, default=20)
    rel = sub.add_parser("relay")
    rel.add_argument("--source-topic", required=True)
    rel.add_argument("--source-servers")
    rel.add_argument("--source-path")
    rel.add_argument("--sink-topic", required=True)
    rel.add_argument("--sink-servers")
    rel.add_argument("--sink-path")
    rel.add_argument("--checkpoint", required=True)
    rel.add_argument("--bounded", action="store_true", help="keep at most 100 characters after the prefix")
    rel.add_argument("--once", action="store_true", help="process what is there now, then stop")
    rel.add_argument("--interval", default="10 seconds", help="time between micro-batches, each a checkpoint")
    rel.add_argument("--group", help="consumer group: start at its positions and publish new ones after each batch")
    rel.add_argument("--offsets", help="table (a folder) of the groups' positions; needed with --group")
    rel.add_argument("--partitions", type=int, help="partitions of a Kafka source topic; needed there with --group")
    args = parser.parse_args(argv)
    if args.command == "relay" and args.group:
        if not args.offsets:
            parser.error("--group needs --offsets")
        if args.source_servers and not args.partitions:
            parser.error("--group on a Kafka source needs --partitions")

    from streamrelay.plans.registry import jobs

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0

    spark = spark or build_session()
    if args.command == "run":
        table = jobs()
        if args.job not in table:
            parser.error(f"unknown job {args.job}; see 'list'")
        result = table[args.job](spark, args.folder)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
        return 0

    from streamrelay.operators.relay import RELAY_SELECT, RELAY_SELECT_BOUNDED
    from streamrelay.sources.topics import topic_source
    from streamrelay.streaming.relay import group_source, relay_and_commit, sql_insert_select
    from streamrelay.streaming.runner import DRAIN

    select = RELAY_SELECT_BOUNDED if args.bounded else RELAY_SELECT
    trigger = DRAIN if args.once else {"processingTime": args.interval}
    source, sink = _topic(args, "source"), _topic(args, "sink")
    if args.group:
        stream = group_source(spark, source, args.offsets, args.group, args.checkpoint, args.partitions)
        query = relay_and_commit(
            spark, stream, source.name, sink, args.offsets, args.group, args.checkpoint, select, trigger=trigger
        )
    else:
        query = sql_insert_select(
            spark, topic_source(spark, source), sink, args.checkpoint, select, trigger=trigger, query_name="relay"
        )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
