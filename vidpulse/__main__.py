"""Command line for the lake jobs, for schedulers and ``spark-submit``.

    python -m vidpulse ingest --lake ROOT --topic-format kafka \\
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=video_popularity
    python -m vidpulse refresh-all --lake ROOT
    python -m vidpulse refresh-silver --lake ROOT [--since 2025-06-20T00:00:00]
    python -m vidpulse refresh-gold --lake ROOT
    python -m vidpulse backfill --lake ROOT --bodies PATH [--bodies-format text]
    python -m vidpulse compact --lake ROOT

Every command takes ``--format delta`` where the lake's tables are Delta tables.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster,
memory and ``spark.checkpoint.dir`` settings come from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys


def _options(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vidpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="stream topic records into Bronze")
    p.add_argument("--lake", required=True)
    p.add_argument("--topic-format", default="kafka", choices=["kafka", "parquet", "text"])
    p.add_argument("--topic-path")
    p.add_argument("--option", action="append", help="source option key=value (Kafka settings)")
    p.add_argument("--start", default="latest", help="Kafka starting offsets of a fresh stream")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    p.add_argument("--partition-by-date", action="store_true")

    for name in ("refresh-all", "refresh-gold"):
        q = sub.add_parser(name)
        q.add_argument("--lake", required=True)
    q = sub.add_parser("refresh-silver")
    q.add_argument("--lake", required=True)
    q.add_argument("--since", help="only Bronze batches after this time (UTC unless an offset is given)")

    q = sub.add_parser("backfill", help="append landed response bodies to Bronze")
    q.add_argument("--lake", required=True)
    q.add_argument("--bodies", required=True)
    q.add_argument("--bodies-format", default="parquet", choices=["parquet", "text"])

    q = sub.add_parser("compact", help="copy the small files of the topic stream into large ones")
    q.add_argument("--lake", required=True)

    for command in sub.choices.values():
        command.add_argument("--format", default="parquet", choices=["parquet", "delta"], help="format of the lake's tables")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from vidpulse.plans import jobs
    from vidpulse.plans.lake import Lake
    from vidpulse.sources.bronze import compact_bronze
    from vidpulse.sources.messages import TopicSource
    from vidpulse.sources.responses import read_bodies
    from vidpulse.streaming import ingest

    spark = SparkSession.builder.appName(f"vidpulse {args.command}").getOrCreate()
    lake = Lake(args.lake, fmt=args.format)
    result: object = None
    if args.command == "ingest":
        source = TopicSource(
            fmt=args.topic_format, path=args.topic_path, options=_options(args.option), start=args.start
        )
        trigger = {"availableNow": True} if args.available_now else None
        query = ingest.ingest_bronze(
            spark, source, lake.bronze, lake.checkpoint("bronze"), trigger, lake.fmt, args.partition_by_date
        )
        query.awaitTermination()
    elif args.command == "refresh-all":
        result = jobs.refresh_all(spark, lake.bronze, lake)
    elif args.command == "refresh-gold":
        result = jobs.refresh_gold(spark, lake)
    elif args.command == "refresh-silver":
        if args.since:
            since = dt.datetime.fromisoformat(args.since)
            if since.tzinfo is None:
                since = since.replace(tzinfo=dt.timezone.utc)
            state = lake.state("silver_since")
            result = str(jobs.refresh_silver_since(spark, lake.bronze, lake.silver, state, since, fmt=lake.fmt))
        else:
            jobs.refresh_silver(spark, lake.bronze, lake.silver, fmt=lake.fmt)
    elif args.command == "backfill":
        bodies = read_bodies(spark, args.bodies, args.bodies_format)
        jobs.backfill_bronze_from_bodies(spark, bodies, lake.bronze, lake.fmt)
    elif args.command == "compact":
        result = str(compact_bronze(spark, lake.bronze, fmt=lake.fmt))
    if result is not None:
        print(json.dumps(result))
    return 0


if __name__ == "__main__":
    sys.exit(main())
