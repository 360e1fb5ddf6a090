"""Command-line entry points for the applications, for ``spark-submit`` or ``python -m roadlens``.

    ingest   --csv FILE --out DIR --rejected DIR
    reports  (--tables DIR | --csv FILE) [--city-a C] [--city-b C] [--more-than N] [--year-from T --year-to T]
             [--from T --to T]
    replay   (--lines FILE | --tables DIR) --mode T|W|A --out DIR | --kafka SERVERS
    monitor  (--tables DIR | --kafka SERVERS) [--topic T] [--city C] --checkpoint DIR --out DIR [--once]
    train    (--tables DIR | --csv FILE) --model DIR
    score    (--tables DIR | --kafka SERVERS) [--topic T] --model DIR --checkpoint DIR --out DIR [--once]

With ``--csv`` the raw event file is ingested first; lines that are no event go
to ``--rejected``, by default a fresh folder under the checkpoint root.

Streams run with a 30-second micro-batch trigger until stopped, or once over
everything available with ``--once``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadlens.schema import TOPIC_TRAFFIC, TOPIC_WEATHER
from roadlens.sources.tables import table_path


def _event_input(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of event tables")
    source.add_argument("--csv", help="raw event file")
    parser.add_argument("--rejected", help="where lines of the raw file that are no event go")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roadlens", description="Traffic and weather event analytics on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    i = sub.add_parser("ingest", help="typed events from the raw event file")
    i.add_argument("--csv", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--rejected", required=True)

    r = sub.add_parser("reports", help="the four traffic reports")
    _event_input(r)
    r.add_argument("--city-a")
    r.add_argument("--city-b")
    r.add_argument("--more-than", type=int, default=500)
    r.add_argument("--year-from", default="2017-01-01 00:00:00", help="type-frequency period start (inclusive)")
    r.add_argument("--year-to", default="2018-01-01 00:00:00", help="type-frequency period end (exclusive)")
    r.add_argument("--from", dest="lo", default="2010-01-01 00:00:00", help="report period start")
    r.add_argument("--to", dest="hi", default="2020-01-01 00:00:00", help="report period end")

    rp = sub.add_parser("replay", help="publish the raw event file to the two topics")
    rp.add_argument("--lines")
    rp.add_argument("--tables")
    rp.add_argument("--mode", default="T")
    rp.add_argument("--out")
    rp.add_argument("--kafka")
    rp.add_argument("--traffic-topic", default=TOPIC_TRAFFIC)
    rp.add_argument("--weather-topic", default=TOPIC_WEATHER)

    for name, help_text in (("monitor", "congestion documents and running delay statistics"),
                            ("score", "predict a traffic type for every weather message")):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--tables")
        s.add_argument("--kafka")
        s.add_argument("--checkpoint", required=True)
        s.add_argument("--out", required=True)
        s.add_argument("--once", action="store_true")
        s.add_argument("--topic", default=TOPIC_TRAFFIC if name == "monitor" else TOPIC_WEATHER)
        s.add_argument("--preview", type=int, default=10, help="changed cities or predictions printed per batch")
        if name == "monitor":
            s.add_argument("--city")
        else:
            s.add_argument("--model", required=True)

    t = sub.add_parser("train", help="fit and save the traffic-type forest")
    _event_input(t)
    t.add_argument("--model", required=True)
    return p


def _feed(args) -> dict:
    if args.kafka:
        return {"fmt": "kafka", "options": {"kafka.bootstrap.servers": args.kafka}}
    if not args.tables:
        raise SystemExit("give --tables or --kafka")
    return {"feed_path": table_path(args.tables, "feed_messages")}


def main(argv: list[str] | None = None, spark: SparkSession | None = None):
    """Run one application; returns its result (a DataFrame, a pair of them or running queries)."""
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"roadlens-{args.command}").getOrCreate()
    if args.command == "ingest":
        from roadlens.plans.ingest import event_file_ingest

        return event_file_ingest(spark, "", args.out, args.rejected, lines_path=args.csv)
    if args.command == "reports":
        from roadlens.plans import raw_file, reports

        options = dict(city_a=args.city_a, city_b=args.city_b, more_than=args.more_than,
                       year_lo=args.year_from, year_hi=args.year_to, lo=args.lo, hi=args.hi)
        if args.csv:
            return raw_file.raw_file_traffic_reports(spark, "", args.csv, args.rejected, **options)
        return reports.traffic_report_suite(spark, args.tables, show=True, **options)
    if args.command == "replay":
        from roadlens.plans.ingest import traffic_topic_replay

        fmt, options = ("kafka", {"kafka.bootstrap.servers": args.kafka}) if args.kafka else ("parquet", None)
        return traffic_topic_replay(
            spark, args.tables or "", mode=args.mode, lines_path=args.lines, out=args.out, fmt=fmt,
            options=options, topics={"T": args.traffic_topic, "W": args.weather_topic},
        )
    if args.command == "train":
        from roadlens.plans.model import train_forest
        from roadlens.plans.raw_file import raw_file_model_training

        if args.csv:
            metrics = raw_file_model_training(spark, "", args.csv, args.rejected, args.model)
            metrics.show(truncate=False)
            return metrics
        run = train_forest(spark, args.tables, model_path=args.model)
        run.metrics.show(truncate=False)
        if run.model:
            run.model.transform(run.test).select("traffic_id", "weather_id", "label", "prediction").show(10, truncate=False)
        return run.metrics
    from roadlens.streaming import jobs

    if args.command == "monitor":
        result = jobs.congestion_monitor(spark, city=args.city, checkpoint=args.checkpoint, out=args.out,
                                         available_now=args.once, topic=args.topic, preview=args.preview,
                                         **_feed(args))
    else:
        result = jobs.scoring_stream(spark, args.model, checkpoint=args.checkpoint, out=args.out,
                                     available_now=args.once, topic=args.topic, preview=args.preview,
                                     **_feed(args))
    if not args.once:
        queries = result if isinstance(result, tuple) else (result,)
        for q in queries:
            q.awaitTermination()
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
