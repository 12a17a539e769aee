"""Command line: ``python -m supplyscope <command>``.

Commands:

* ``refresh INPUT_DIR OUTPUT_DIR [--format csv]`` builds the six vendor
  analytics tables from the raw inputs in ``INPUT_DIR`` and publishes them as
  CSV folders and catalog tables under ``OUTPUT_DIR``.
* ``query NAME INPUT_DIR [--show N] [--out PATH] [--state DIR]`` runs one
  query and shows its first rows or writes it as Parquet. A streaming query
  keeps its progress in ``--state`` and resumes from there.
* ``sql STATEMENT OUTPUT_DIR [--show N] [--out PATH]`` runs an analyst's own
  statement over the tables published in ``OUTPUT_DIR``, without raw inputs.
* ``reports OUTPUT_DIR RESULTS_DIR [--file SQL_FILE]`` runs a file of SQL
  reports over published tables and saves each result as CSV.
* ``load-csv INPUT_DIR OUTPUT_DIR`` goes from raw CSV files to published CSV
  tables loaded as SQL tables, and shows their control totals.
* ``list`` prints the available queries.

The session comes from ``spark-submit``; ``--local N`` runs on a local
session with N cores instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from supplyscope import jobs
from supplyscope.plans.refresh import raw_csv_to_sql_tables, refresh_vendor_tables, run_sql
from supplyscope.plans.report_pack import run_report_pack


def available_queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and fn is not jobs.raw_inputs
    }


def _session(local_cores: int | None) -> SparkSession:
    if local_cores:
        from supplyscope.session import local_session

        return local_session(local_cores)
    return SparkSession.builder.appName("supplyscope").getOrCreate()


def _deliver(df: DataFrame, show: int, out: str | None) -> None:
    if out:
        df.write.mode("overwrite").parquet(out)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="supplyscope")
    parser.add_argument("--local", type=int, default=None, help="run on a local session with this many cores")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="build and publish the six vendor tables")
    r.add_argument("input_dir")
    r.add_argument("output_dir")
    r.add_argument("--database", default=None)
    r.add_argument("--format", choices=("parquet", "csv"), default="parquet", help="format of the raw inputs")
    q = sub.add_parser("query", help="run one query")
    q.add_argument("name")
    q.add_argument("input_dir")
    q.add_argument("--state", default=None, help="folder where a streaming query keeps its progress")
    s = sub.add_parser("sql", help="run a statement over published tables")
    s.add_argument("statement")
    s.add_argument("output_dir")
    p = sub.add_parser("reports", help="run a file of SQL reports over published tables")
    p.add_argument("output_dir", help="where the tables were published")
    p.add_argument("results_dir", help="where each report is saved as CSV")
    p.add_argument("--file", default=None, help="SQL statements separated by semicolons; without it the vendor reports run")
    c = sub.add_parser("load-csv", help="from raw CSV files to published tables loaded as SQL tables")
    c.add_argument("input_dir", help="one or more folders separated by commas")
    c.add_argument("output_dir")
    c.add_argument("--database", default=None)
    for command in (q, s):
        command.add_argument("--show", type=int, default=20)
        command.add_argument("--out", default=None)
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_queries().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.command == "query":
        job = available_queries().get(args.name)
        if job is None:
            parser.error(f"unknown query {args.name}")
        if args.state and "state_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.name} is not a streaming query and takes no --state")
    spark = _session(args.local)
    if args.command == "refresh":
        inputs = jobs.raw_inputs(spark, args.input_dir, args.format)
        refresh_vendor_tables(spark, inputs, args.output_dir, args.database).show()
    elif args.command == "sql":
        _deliver(run_sql(spark, args.output_dir, args.statement), args.show, args.out)
    elif args.command == "reports":
        text = "\n".join(r.value for r in spark.read.text(args.file, wholetext=True).collect()) if args.file else None
        run_report_pack(spark, args.output_dir, args.results_dir, text).show(1000, truncate=False)
    elif args.command == "load-csv":
        raw_csv_to_sql_tables(spark, args.input_dir.split(","), args.output_dir, args.database).show(truncate=False)
    else:
        state = {"state_dir": args.state} if args.state else {}
        _deliver(job(spark, args.input_dir, **state), args.show, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
