"""Run one job from the command line.

    python -m rankscope JOB --data DIR [--param name=value ...] [--out PATH] [--format parquet]
    spark-submit -m rankscope ...   (or: spark-submit rankscope/__main__.py ...)

Without ``--out`` the first rows are shown; with it the whole result is
written (Parquet by default, or CSV with a header). Jobs that store tables or
files take the place as a parameter. ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from rankscope.plans import (click_reports, collector, collector_runs, comparisons, facts_reports,
                             history_loads, history_reports, saving, snapshot_jobs, watchlist_advice,
                             watchlist_jobs, weekly)
from rankscope.session import build_session

MODULES = [history_reports, comparisons, facts_reports, click_reports, watchlist_jobs,
           watchlist_advice, collector, collector_runs, snapshot_jobs, history_loads, saving, weekly]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                found[name] = fn
    return found


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rankscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--param", action="append", default=[], help="name=value")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.data:
        parser.error(f"unknown job {args.job!r} or missing --data; use --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = registry[args.job](spark, args.data, **{k: _value(v) for k, v in params.items()})
    if not isinstance(result, DataFrame):  # a job that only writes
        print("done" if result is None else result)
    elif args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").option("escape", '"').csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
