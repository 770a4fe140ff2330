"""Command line: list the jobs, run one over a data folder, load sales into a lasting graph, erase customers.

    python -m tillgraph list
    python -m tillgraph run total_spent --data /data/retail --show 20
    python -m tillgraph run graph_incremental_load --data /data/retail --output /out/edges
    python -m tillgraph load --graph /graphs/retail --exports /landing/2017-05
    python -m tillgraph erase --data /data/retail --requests ids.txt --output /data/retail-erased
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from tillgraph.plans import analytics, erasure, files, graph_reports, ingest, loads, maintained_reports, raw_rows
from tillgraph.sources.csv_exports import raw_records, read_export_files
from tillgraph.sources.graph_store import GraphStore
from tillgraph.sources.tables import read_purchase_rows
from tillgraph.sources.workbooks import read_workbook_files

JOB_MODULES = [graph_reports, raw_rows, loads, files, ingest, maintained_reports, analytics]


def jobs() -> dict[str, Callable]:
    """Every public job of the plan modules: functions of (spark, base_dir) returning a DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or function.__module__ != module.__name__:
                continue
            if list(inspect.signature(function).parameters) == ["spark", "base_dir"]:
                found[name] = function
    return found


def load_graph(args: argparse.Namespace) -> None:
    """Merge rows or exports into the graph folder; loading the same sales again changes nothing."""
    from tillgraph.session import build_session

    spark = build_session(master=args.master, app_name="tillgraph-load")
    store = GraphStore(spark, args.graph)
    if args.data and args.corrections:
        loads.load_corrections(store, read_purchase_rows(spark, args.data))
        return
    if args.data:
        loads.load_batch(store, read_purchase_rows(spark, args.data), match=args.match)
        return
    if args.quarantine:
        exports = read_export_files(spark, args.exports) if args.exports else None
        uploads = read_workbook_files(spark, args.workbooks) if args.workbooks else None
        files.load_uploads(store, args.quarantine, exports, uploads, match=args.match)
    else:
        files.load_exports(store, raw_records(read_export_files(spark, args.exports)), match=args.match)


def erase(args: argparse.Namespace) -> None:
    """Write the data folder anew without the customers whose ids the request file lists."""
    from tillgraph.session import build_session

    spark = build_session(master=args.master, app_name="tillgraph-erase")
    # A line that is no id stops the job: nobody's request is passed over.
    requests = spark.read.text(args.requests).where("trim(value) != ''").selectExpr("bigint(trim(value)) AS customer_id")
    erasure.erase_customers(spark, args.data, requests, args.output).orderBy("customer_id").show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillgraph", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--master", default=None, help="Spark master; default: the submitting environment's")
    run.add_argument("--output", default=None, help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    load = commands.add_parser("load", help="merge sales into the graph kept in a folder")
    load.add_argument("--graph", required=True, help="folder of the graph; made by the first load")
    load.add_argument("--data", help="data folder whose purchase_rows are loaded")
    load.add_argument("--corrections", action="store_true", help="sales in --data replace their stored versions")
    load.add_argument("--exports", help="folder of CSV exports to load")
    load.add_argument("--workbooks", help="folder of workbooks to load; needs --quarantine")
    load.add_argument("--quarantine", help="write invalid fields of files here and load the other records")
    load.add_argument("--match", choices=["product_id", "variant"], default="product_id")
    load.add_argument("--master", default=None, help="Spark master; default: the submitting environment's")
    remove = commands.add_parser("erase", help="write a data folder anew without some customers")
    remove.add_argument("--data", required=True, help="folder holding the tables")
    remove.add_argument("--requests", required=True, help="text file with one customer id a line")
    remove.add_argument("--output", required=True, help="new folder for the tables and the report")
    remove.add_argument("--master", default=None, help="Spark master; default: the submitting environment's")
    remove.add_argument("--show", type=int, default=20, help="rows of the report to print")
    args = parser.parse_args(argv)
    if args.command == "load":
        if bool(args.data) == bool(args.exports or args.workbooks):
            parser.error("load needs either --data or files (--exports, --workbooks)")
        if args.data and args.quarantine or args.workbooks and not args.quarantine:
            parser.error("--quarantine goes with files, and --workbooks needs it")
        if args.corrections and (not args.data or args.match != "product_id"):
            parser.error("--corrections goes with --data and the default --match")
        load_graph(args)
        return
    if args.command == "erase":
        erase(args)
        return

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from tillgraph.session import build_session

    spark = build_session(master=args.master, app_name=f"tillgraph-{args.job}")
    result = available[args.job](spark, args.data)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
