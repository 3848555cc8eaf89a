"""Command line: run the report jobs or any query over a folder of parquet tables.

    python -m canvass weekly  --tables DIR_OR_JDBC_URL --organization 10007 --out DIR
    python -m canvass export  --tables DIR_OR_JDBC_URL --out DIR [--organization ID ...] [--report NAME ...]
    python -m canvass load    --source DIR_OR_JDBC_URL --format parquet|csv|jdbc --out DIR
    python -m canvass query   NAME --tables DIR --out DIR      (writes parquet)
    python -m canvass list

Spark settings come from the environment (spark-submit, spark-defaults.conf); set
``spark.checkpoint.dir`` to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from canvass.plans import (
    approximate,
    confidential,
    distributions,
    forecast,
    incremental,
    jobs,
    models,
    overlap,
    participation,
    quality,
    reports,
    revisions,
    scores,
    shifts,
    significance,
    tags,
)
from canvass.session import build_session
from canvass.sources.load import survey_tables_load
from canvass.sources.tables import read_jdbc_tables, read_parquet_tables

MODULES = (reports, distributions, participation, quality, jobs, incremental, approximate, tags, models, forecast, confidential, revisions, significance, scores, shifts, overlap)


def query_functions() -> dict:
    """Every ``run_<name>(spark, folder)`` query, by name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def read_tables(spark, source: str, driver: str | None, organizations: list[int] | None):
    """The tables of a parquet folder or, for a JDBC URL, of a database, from which only
    the given organizations are read."""
    if not source.startswith("jdbc:"):
        return read_parquet_tables(spark, source)
    return read_jdbc_tables(spark, source, {"driver": driver} if driver else None, organizations=organizations)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="canvass", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    weekly = sub.add_parser("weekly", help="write one organization's five report files")
    weekly.add_argument("--tables", required=True, help="folder of parquet tables, or a JDBC URL")
    weekly.add_argument("--jdbc-driver")
    weekly.add_argument("--organization", type=int, required=True)
    weekly.add_argument("--out", required=True)
    weekly.add_argument("--zero-division", choices=["inf", "null"], default="inf")
    export = sub.add_parser("export", help="write the five reports for every organization")
    export.add_argument("--tables", required=True, help="folder of parquet tables, or a JDBC URL")
    export.add_argument("--jdbc-driver")
    export.add_argument("--out", required=True)
    export.add_argument("--organization", type=int, action="append")
    export.add_argument("--report", choices=jobs.EXPORT_REPORTS, action="append", help="only this report; may be repeated")
    load = sub.add_parser("load", help="validate the seven tables into a typed snapshot")
    load.add_argument("--source", required=True)
    load.add_argument("--format", choices=["parquet", "csv", "jdbc"], default="parquet")
    load.add_argument("--out", required=True)
    load.add_argument("--jdbc-driver")
    query = sub.add_parser("query", help="run a query and write its result as parquet")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(query_functions())))
        return 0
    spark = build_session()
    if args.command == "weekly":
        tables = read_tables(spark, args.tables, args.jdbc_driver, [args.organization])
        rows = jobs.organization_report_run(tables, args.organization, args.out, args.zero_division)
        print(f"report rows: {rows.count()}")
    elif args.command == "export":
        manifest = jobs.all_organizations_export(read_tables(spark, args.tables, args.jdbc_driver, args.organization), args.out, args.organization, args.report or jobs.EXPORT_REPORTS)
        for row in manifest.orderBy("organization_id", "report").toLocalIterator():
            print(*row, sep="\t")
    elif args.command == "load":
        props = {"driver": args.jdbc_driver} if args.jdbc_driver else None
        survey_tables_load(spark, args.source, args.out, args.format, props).show(truncate=False)
    elif args.command == "query":
        functions = query_functions()
        if args.name not in functions:
            parser.error(f"unknown query {args.name!r}; see 'list'")
        functions[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
