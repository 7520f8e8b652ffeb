"""Command line for the scheduled jobs.

    python -m cartwheel hourly --landing DIR --day YYYY-MM-DD --run-time "YYYY-MM-DD HH:MM:SS" \\
        --staged PATH [--raw PATH] [--customers PATH] --out DIR
    python -m cartwheel rebuild --landing DIR --staged PATH --as-of "..." --out DIR
    python -m cartwheel report NAME --tables DIR [--out PATH]

``report`` runs any table-folder model or analysis by name (for example
daily_sales, customer_summary, quality_report) and writes it as Parquet, or
shows it when no output is given.
"""

from __future__ import annotations

import argparse

from cartwheel.plans import analysis, checks, pipeline, service, snapshots, warehouse
from cartwheel.session import build_session

REPORT_MODULES = (warehouse, analysis, checks, service, snapshots)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwheel")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    hourly = sub.add_parser("hourly")
    hourly.add_argument("--landing", required=True)
    hourly.add_argument("--day", required=True)
    hourly.add_argument("--run-time", required=True)
    hourly.add_argument("--staged")
    hourly.add_argument("--staged-table", help="catalogue table laid out by event date, refreshed in place")
    hourly.add_argument("--raw")
    hourly.add_argument("--customers")
    hourly.add_argument("--order-history")
    hourly.add_argument("--out", required=True)
    rebuild = sub.add_parser("rebuild")
    rebuild.add_argument("--landing", required=True)
    rebuild.add_argument("--staged")
    rebuild.add_argument("--as-of", required=True)
    rebuild.add_argument("--out", required=True)
    report = sub.add_parser("report")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.command == "hourly":
        state = {"raw": args.raw, "staged": args.staged, "customers": args.customers,
                 "order_history": args.order_history}
        pipeline.hourly_run(spark, args.landing, args.day, args.run_time, state, args.out,
                            staged_table=args.staged_table).show(truncate=False)
    elif args.command == "rebuild":
        staged = spark.read.parquet(args.staged) if args.staged else None
        raw = pipeline.load_raw_events(spark, args.landing, None, args.as_of, out=f"{args.out}/raw",
                                       rejected_out=f"{args.out}/rejected").raw
        pipeline.full_rebuild(spark, raw, staged, args.as_of, args.out).show(truncate=False)
    else:
        df = _report(args.name)(spark, args.tables)
        if args.out:
            df.write.parquet(args.out)
        else:
            df.show(truncate=False)


if __name__ == "__main__":
    main()
