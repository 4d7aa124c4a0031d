"""Command line: publish the whole report, or run one query and write its result.

    python -m fleetcost publish --tables /data/warehouse --out /data/report --prev 2021 --cur 2022
    python -m fleetcost run cost_vs_income --tables /data/warehouse --out /data/cost_vs_income
    python -m fleetcost compact --table /data/car_costs --keys car_id calendar_year --out /data/car_costs_v2
    python -m fleetcost list
"""

from __future__ import annotations

import argparse
import inspect

from fleetcost import jobs
from fleetcost.session import build_session
from fleetcost.sources.sinks import write_dataset
from fleetcost.streaming.keyed_table import compact_snapshots


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetcost", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master; omit when submitted to a cluster")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="write every report query as its own Parquet dataset")
    pub.add_argument("--tables", required=True, help="folder with <table>.parquet")
    pub.add_argument("--out", required=True, help="output folder, replaced query by query")
    pub.add_argument("--prev", type=int, default=jobs.PREV_YEAR)
    pub.add_argument("--cur", type=int, default=jobs.CUR_YEAR)
    pub.add_argument("--years", type=int, nargs="+", default=list(jobs.MONTH_YEARS))
    pub.add_argument("--split", nargs="*", default=[], metavar="QUERY=COLUMN", help="split a query's dataset by a column")
    run = sub.add_parser("run", help="run one query and write its result as Parquet")
    run.add_argument("query", choices=sorted(available_jobs()))
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--work", help="folder in which a streaming query keeps its state; give the same one to continue")
    comp = sub.add_parser("compact", help="rewrite a keyed snapshot table as one snapshot in a new folder")
    comp.add_argument("--table", required=True, help="folder of the keyed table")
    comp.add_argument("--keys", required=True, nargs="+", help="key columns of the table")
    comp.add_argument("--out", required=True, help="new folder; later updates go there")
    sub.add_parser("list", help="list the available queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(available_jobs()):
            print(name)
        return
    spark = build_session("fleetcost", master=args.master)
    if args.command == "compact":
        base = compact_snapshots(spark, args.table, args.keys, args.out)
        print("nothing to compact" if base is None else f"compacted through batch {base} into {args.out}")
    elif args.command == "publish":
        jobs.publish_report(spark, args.tables, args.out, args.prev, args.cur, args.years,
                            dict(s.split("=", 1) for s in args.split)).show(truncate=False)
    else:
        work = {"work": args.work} if args.work else {}
        write_dataset(available_jobs()[args.query](spark, args.tables, **work), args.out)


if __name__ == "__main__":
    main()
