"""Command line: run a job with ``python -m crashlens`` or spark-submit.

Examples::

    python -m crashlens report riskiest_neighborhoods --data /data/landed --show 10
    zip -r crashlens.zip crashlens
    spark-submit --py-files crashlens.zip crashlens/__main__.py daily \
        --raw s3://landing/crash_records/ --output s3://shared/crash_outputs
"""

from __future__ import annotations

import argparse

from crashlens.session import build_session

REPORTS = [
    "accidents_by_borough",
    "accidents_by_hour",
    "contributing_factor_share",
    "riskiest_neighborhoods",
    "riskiest_neighborhoods_by_year",
    "riskiest_streets",
    "vulnerable_road_users_by_borough",
    "monthly_crash_trend",
    "neighborhood_alerts",
    "borough_hour_heatmap",
    "weekday_hour_heatmap",
    "factor_share_by_borough",
]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="rebuild cleaned files, warehouse, star schema and dashboard tables")
    daily.add_argument("--raw", required=True, help="raw crash Parquet files or folder")
    daily.add_argument("--output", required=True, help="shared output folder")
    daily.add_argument("--csv", action="store_true", help="the raw files are CSV, not Parquet")
    refresh = sub.add_parser("refresh", help="merge a later extract into the daily tables and bring all of them up to date")
    refresh.add_argument("--extract", required=True, help="Parquet files or folder of the later extract, with extracted_at")
    clean = sub.add_parser("clean", help="clean raw crash CSV files into Parquet")
    clean.add_argument("--raw-csv", required=True, help="raw crash CSV files: a file, folder or glob such as landing/*.csv")
    clean.add_argument("--output", required=True)
    report = sub.add_parser("report", help="compute a dashboard report over landed tables")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--data", required=True, help="folder holding crash_records.parquet")
    report.add_argument("--output", help="write the report as Parquet here instead of showing it")
    report.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "daily":
        from crashlens.plans.daily import daily_refresh_job

        daily_refresh_job(spark, args.raw, args.output, csv=args.csv).show(truncate=False)
    elif args.command == "refresh":
        from crashlens.plans.daily import refresh_warehouse_job

        refresh_warehouse_job(spark, spark.read.parquet(args.extract)).show(truncate=False)
    elif args.command == "clean":
        from crashlens.plans.ingest import clean_feed_csv

        print(clean_feed_csv(spark, args.raw_csv, args.output).count(), "cleaned rows")
    else:
        from crashlens.plans import dashboard
        from crashlens.sources.parquet import parquet_sink

        result = getattr(dashboard, args.name)(spark, args.data)
        if args.output:
            parquet_sink(result, args.output)
        else:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
