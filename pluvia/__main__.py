"""Command line: ``python -m pluvia <job> ...`` runs one job on a cluster.

    clean      raw observation lines -> daily table (Parquet by year or TSV)
    quarantine unreadable observation or daily lines, with the reason
    report     a lookup, summary or forecast of a daily table, as text
    wordcount  INPUT OUTPUT: word<TAB>count lines (exactly two arguments)
    requests   answer a table of menu requests in bulk
    stream     keep the daily table current from a folder receiving files

Paths are anything Spark can read and write.  Every output folder is
replaced by a complete result or left without a ``_SUCCESS`` marker.
"""

from __future__ import annotations

import argparse
import sys

from pluvia.session import build_session


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pluvia", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="job", required=True)

    c = sub.add_parser("clean", help="clean raw observation lines into a daily table")
    c.add_argument("--lines", required=True, help="Parquet line table (src_file, line_no, value)")
    c.add_argument("--out", required=True)
    c.add_argument("--prefix", help="keep stations whose code starts with this (default: all)")
    c.add_argument("--quarantine", help="where to set aside short and malformed lines")
    c.add_argument("--layout", choices=["parquet", "tsv"], default="parquet")
    c.add_argument("--strict", action="store_true", help="stop on any malformed line")
    c.add_argument("--text", action="store_true", help="--lines is a folder of raw text files")

    r = sub.add_parser("report", help="render a lookup, summary or forecast as text")
    r.add_argument("kind", choices=["date", "yearly", "monthly", "forecast-day", "forecast-week"])
    r.add_argument("--daily", required=True, help="daily table: Parquet by year, or archived text lines")
    r.add_argument("--out", required=True)
    r.add_argument("--arg", help="yyyy/MM/dd for date and forecasts, a year for monthly")

    b = sub.add_parser("quarantine", help="set aside unreadable lines, with reasons")
    b.add_argument("kind", choices=["observations", "daily"])
    b.add_argument("--lines", required=True)
    b.add_argument("--out", required=True)

    w = sub.add_parser("wordcount", help="count tokens: INPUT OUTPUT")
    w.add_argument("paths", nargs="*")
    w.add_argument("--text", action="store_true", help="input is a folder of text files")

    q = sub.add_parser("requests", help="answer menu requests in bulk")
    q.add_argument("--requests", required=True)
    q.add_argument("--daily", required=True)
    q.add_argument("--out", required=True)

    s = sub.add_parser("stream", help="clean observation files as they arrive")
    s.add_argument("--source", required=True, help="folder (or glob) receiving line files")
    s.add_argument("--table", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--prefix", help="keep stations whose code starts with this (default: all)")
    s.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    s.add_argument("--max-files", type=int, help="files per micro-batch, to bound a batch after downtime")
    s.add_argument("--state-partitions", type=int, help="state partitions, fixed at the first start")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pluvia.plans import runs

    if args.job == "report":
        # Arguments are checked before a session starts or data is read.
        from pluvia.functions.dates import date_argument, year_argument

        if args.kind == "monthly":
            year_argument(args.arg)
        elif args.kind != "yearly":
            date_argument(args.arg)
    spark = build_session("pluvia-" + args.job)
    if args.job == "clean":
        runs.clean_to_table(
            spark, args.lines, args.out, args.prefix, args.quarantine, args.layout, args.strict, args.text
        )
    elif args.job == "report":
        jobs = {
            "date": lambda: runs.report_weather_on_date(spark, args.daily, args.arg, args.out),
            "yearly": lambda: runs.report_yearly_summary(spark, args.daily, args.out),
            "monthly": lambda: runs.report_monthly_summary(spark, args.daily, args.arg, args.out),
            "forecast-day": lambda: runs.report_forecast_day(spark, args.daily, args.arg, args.out),
            "forecast-week": lambda: runs.report_forecast_week(spark, args.daily, args.arg, args.out),
        }
        jobs[args.kind]()
    elif args.job == "quarantine":
        runs.quarantine_lines(spark, args.lines, args.out, args.kind)
    elif args.job == "wordcount":
        runs.word_count_to_folder(spark, args.paths, text_input=args.text)
    elif args.job == "requests":
        from pluvia.operators.requests import menu_requests, request_answers
        from pluvia.sinks import write_table
        from pluvia.sources.tables import read_table

        daily = runs.read_archived_daily(spark, args.daily)
        requests = read_table(spark, args.requests)
        write_table(request_answers(requests), f"{args.out}/requests")
        write_table(menu_requests(requests, daily), f"{args.out}/answers")
    elif args.job == "stream":
        from pluvia.streaming.observations import start_clean_stream

        query = start_clean_stream(
            spark, args.source, args.table, args.checkpoint, args.prefix,
            available_now=args.once, max_files_per_trigger=args.max_files,
            state_partitions=args.state_partitions,
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
