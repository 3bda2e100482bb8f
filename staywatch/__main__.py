"""Command-line entry points, for ``spark-submit`` or ``python -m staywatch``.

    heavy-users INPUT OUTPUT              strict report over text files (fails on a bad line)
    heavy-users-sql INPUT OUTPUT          the same through SQL, stay field trimmed
    heavy-users-lenient INPUT OUTPUT QUARANTINE
    heavy-users-daily DATA OUTPUT DAY     one UTC day of the stay-record table
    alerts SLIDE WINDOW TOPICS BROKERS WORK [--lenient] [--batch SECONDS]
                                          sliding-window alerts from Kafka to topic 'default'

Options of the session (master, checkpoint folder, Kafka jars) come from
``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job in the current (or a new) Spark session."""
    parser = argparse.ArgumentParser(prog="staywatch")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("heavy-users", "heavy-users-sql"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
    p = sub.add_parser("heavy-users-lenient")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("quarantine")
    p = sub.add_parser("heavy-users-daily")
    p.add_argument("data")
    p.add_argument("output")
    p.add_argument("day")
    p = sub.add_parser("alerts")
    p.add_argument("slide", type=int, help="slide in seconds")
    p.add_argument("window", type=int, help="window in seconds, a multiple of the slide")
    p.add_argument("topics", help="comma-separated topic list")
    p.add_argument("brokers", help="Kafka bootstrap servers")
    p.add_argument("work", help="folder for the alert table and checkpoints")
    p.add_argument("--lenient", action="store_true", help="quarantine bad payloads instead of failing")
    p.add_argument("--batch", type=int, default=60, help="micro-batch interval in seconds")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"staywatch {args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")

    from staywatch.plans import record_reports, text_reports

    if args.job == "heavy-users":
        text_reports.run_heavy_users(spark, args.input, args.output)
    elif args.job == "heavy-users-sql":
        text_reports.run_heavy_users_sql(spark, args.input, args.output)
    elif args.job == "heavy-users-lenient":
        text_reports.run_heavy_users_lenient(spark, args.input, args.output, args.quarantine)
    elif args.job == "heavy-users-daily":
        record_reports.run_heavy_users_daily(spark, args.data, args.output, args.day)
    else:
        from staywatch.sources.topics import kafka_source
        from staywatch.streaming import alerts

        queries = alerts.heavy_user_alerts(
            spark, kafka_source(args.brokers), args.topics, args.brokers, args.work,
            window_s=args.window, slide_s=args.slide, strict=not args.lenient,
            trigger={"processingTime": f"{args.batch} seconds"},
        )
        # whichever query ends or fails first ends the job, so none stops unnoticed
        spark.streams.awaitAnyTermination()
        for query in queries:
            query.stop()


if __name__ == "__main__":
    main()
