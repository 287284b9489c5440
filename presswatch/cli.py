"""Command line: run one job over a table folder and write its result.

    python -m presswatch list
    python -m presswatch run mentions_timeline --tables /data/news --out /out/timeline
    python -m presswatch collect responses feeds sentiment reports --tables /data/news --store /data/store

With ``spark-submit`` use ``presswatch/__main__.py`` as the application
file.  Jobs are the ``run_*`` functions of :mod:`presswatch.plans`; the
result is written as Parquet (or CSV with a header) with ``--out``, or
shown on the console without it.  ``collect`` builds up one lasting store
over separate calls (see :mod:`presswatch.plans.collection`).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from presswatch.config import RunParams
from presswatch.plans import collection, ingest, outcomes, reports, sentiment, steps, streams

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job by name: ``run_<name>`` functions of the plan modules."""
    found: dict[str, Job] = {}
    for module in (collection, ingest, outcomes, reports, sentiment, steps, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_") :]] = fn
    return dict(sorted(found.items()))


def _utc_time(text: str) -> datetime:
    if text == "now":
        return datetime.now(timezone.utc).replace(microsecond=0)
    value = datetime.fromisoformat(text)
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)


def run_params(start: str | None, as_of: str | None) -> RunParams | None:
    """Run parameters from the command line, or None to keep the defaults."""
    if start is None and as_of is None:
        return None
    changes = {}
    if start is not None:
        changes["start"] = _utc_time(start)
    if as_of is not None:
        changes["as_of"] = _utc_time(as_of)
    return replace(RunParams(), **changes)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="presswatch", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="where to write the result (default: show it)")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    collect = sub.add_parser("collect", help="run collection steps on a lasting store")
    collect.add_argument("runs", nargs="+", choices=collection.RUNS)
    collect.add_argument("--tables", required=True, help="folder holding the input tables")
    collect.add_argument("--store", required=True, help="folder of the store, new or from earlier runs")
    for command in (run, collect):
        command.add_argument("--start", help="report window start, ISO time in UTC")
        command.add_argument("--as-of", dest="as_of", help="'now' or an ISO time in UTC (report window end)")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    params = run_params(args.start, args.as_of)
    if args.command == "collect":
        spark = SparkSession.builder.appName("presswatch-collect").getOrCreate()
        for name in args.runs:
            rows = collection.collection_run(spark, args.store, args.tables, name, params or RunParams())
            print(f"{name}: {rows} articles")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'presswatch list'")
    spark = SparkSession.builder.appName(f"presswatch-{args.job}").getOrCreate()
    job = registry[args.job]
    if params is not None and "params" in inspect.signature(job).parameters:
        result = job(spark, args.tables, params)
    else:
        result = job(spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0
