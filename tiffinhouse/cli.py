"""Run the warehouse's jobs and queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.dashboard import queries as dashboard
from tiffinhouse.dashboard.extracts import export_marts
from tiffinhouse.dashboard.selection import UNFILTERED, Selection
from tiffinhouse.enrichment import queries as enrichment
from tiffinhouse.enrichment.classifiers import Classifier, KeywordClassifier
from tiffinhouse.enrichment.hosted import ChatEndpoint, build_hosted_classifier
from tiffinhouse.learning import queries as learning
from tiffinhouse.learning.comments import LearntClassifier
from tiffinhouse.models import queries as models
from tiffinhouse.models.dimensions import CALENDAR_RANGE
from tiffinhouse.plans import queries as plans
from tiffinhouse.plans.core import ORDER_MARTS, rebuild_marts
from tiffinhouse.plans.daily import refresh_warehouse
from tiffinhouse.plans.ingest import audit_records, landed_files, replace_raw_tables
from tiffinhouse.plans.rebuild import rebuild_from_files
from tiffinhouse.plans.repair import remove_resent_orders
from tiffinhouse.quality import queries as quality
from tiffinhouse.reports import queries as reports
from tiffinhouse.session import build_session
from tiffinhouse.sources import files, upkeep
from tiffinhouse.sources.schemas import FEED_SCHEMAS, FEEDS, TIMESTAMPED_FEEDS
from tiffinhouse.sources.warehouse import Warehouse

LINE_SEPARATORS = {"lf": "\n", "crlf": "\r\n"}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The entry points of every ``queries`` module, by name."""
    return {
        name: function
        for module in (models, plans, quality, enrichment, dashboard, reports, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith(("_", "read_"))
    }


def refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the daily job on the newly landed files."""
    classifier = _build_classifier(spark, args)
    options = {"calendar": tuple(args.calendar), **_csv_options(args)}
    results = refresh_warehouse(
        spark,
        args.landing,
        args.warehouse,
        classifier,
        args.full_refresh,
        args.run_id,
        args.label_limit,
        **options,
    )
    for result in results:
        print(*(value for value in result if value is not None), sep="\t")
    return int(any(result.status == "failed" for result in results))


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the raw tables from <feed>.csv files or <feed>/ folders."""
    warehouse = Warehouse(spark, args.warehouse)
    manifest = _build_manifest(spark, args)
    schemas = {} if args.infer else FEED_SCHEMAS
    report = replace_raw_tables(
        warehouse, manifest, schemas, TIMESTAMPED_FEEDS, args.csv, **_csv_options(args)
    )
    report.drop("column_names").show(len(manifest), truncate=False)
    return 0


def rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load CSV files by their headers, build the core warehouse in full and write the dashboard's files."""
    report = rebuild_from_files(
        spark,
        _build_manifest(spark, args),
        args.warehouse,
        args.output,
        **_csv_options(args),
    )
    report.drop("column_names").show(100, truncate=False)
    return 0


def marts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild some order marts from the stored fact, leaving all other tables as they are."""
    rebuild_marts(Warehouse(spark, args.warehouse), args.names)
    return 0


def repair(spark: SparkSession, args: argparse.Namespace) -> int:
    """Move orders that were sent again out of the raw table, so that its unique check passes."""
    remove_resent_orders(Warehouse(spark, args.warehouse))
    return 0


def audit(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the landed records that a load would reject, and count all records per feed and outcome."""
    per_file = audit_records(
        Warehouse(spark, args.warehouse), args.landing, **_csv_options(args)
    )
    outcomes = per_file.groupBy("feed", "outcome").sum("records")
    outcomes.toDF("feed", "outcome", "records").orderBy("feed", "outcome").show(
        100, truncate=False
    )
    return 0


def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one query, and show its first rows or write all of them."""
    rows = discover_queries()[args.name](spark, args.data, **_query_options(args))
    if args.output:
        rows.write.format(args.format).option("header", True).save(args.output)
    else:
        rows.show(truncate=60)
    return 0


def export(spark: SparkSession, args: argparse.Namespace) -> int:
    """Write the dashboard's four JSON files from the stored marts."""
    export_marts(Warehouse(spark, args.warehouse), args.output)
    return 0


def compact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge the small folders of some tables, and list the folders that they no longer use."""
    for name in args.tables:
        for path in upkeep.find_unreferenced_folders(
            upkeep.compact(Warehouse(spark, args.warehouse).table(name))
        ):
            print(path)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is refresh
        and args.classifier == "hosted"
        and not (args.model_url and args.model_name)
    ):
        parser.error("the hosted classifier needs --model-url and --model-name")
    if args.run is query:
        try:
            inspect.signature(discover_queries()[args.name]).bind(
                None, args.data, **_query_options(args)
            )
        except TypeError as mismatch:
            parser.error(f"the options do not suit {args.name}: {mismatch}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tiffinhouse").setLevel(logging.INFO)
    return args.run(build_session(args.master, dict(args.conf)), args)


def _build_manifest(
    spark: SparkSession, args: argparse.Namespace
) -> dict[str, list[str]]:
    manifest = {
        feed: [
            files.join(args.csv, f"{feed}.csv"),
            *landed_files(spark, args.csv, feed),
        ]
        for feed in FEEDS
    }
    return manifest | {name: [files.join(args.csv, file)] for name, file in args.table}


def _csv_options(args: argparse.Namespace) -> dict:
    by_line = (
        {"multiLine": False, "lineSep": LINE_SEPARATORS[args.one_record_per]}
        if args.one_record_per
        else {}
    )
    return {"sep": args.separator, **by_line}


def _query_options(args: argparse.Namespace) -> dict:
    """The options that were given, under the names of the queries' parameters."""
    selection = Selection(
        args.city, tuple(args.except_city), args.first_month, args.last_month
    )
    options = {
        name: vars(args)[name]
        for name in ("stored", "calendar", "cutoffs", "changed_since", "held_out_from")
    }
    options |= {
        "warehouse_dir": args.warehouse,
        "selection": selection != UNFILTERED and selection,
    }
    return {name: value for name, value in options.items() if value}


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_classifier(spark: SparkSession, args: argparse.Namespace) -> Classifier:
    if args.classifier == "hosted":
        return build_hosted_classifier(
            ChatEndpoint(args.model_url, args.model_name, args.key_variable)
        )
    return (
        LearntClassifier(Warehouse(spark, args.warehouse))
        if args.classifier == "learnt"
        else KeywordClassifier()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tiffinhouse", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for Spark",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if {"landing", "csv"} & set(folders):
            options.add_argument(
                "--separator", default=",", help="between the fields of a record"
            )
            options.add_argument(
                "--one-record-per",
                choices=LINE_SEPARATORS,
                help="no field holds this line end, so large files can be split",
            )
        if "csv" in folders:
            options.add_argument(
                "--table",
                nargs=2,
                action="append",
                default=[],
                metavar=("NAME", "FILE"),
                help="a file of another name",
            )
        return options

    calendar = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
    }

    options = command(refresh, "landing", "warehouse")
    options.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the facts, picking up late orders",
    )
    options.add_argument(
        "--calendar",
        **calendar,
        default=CALENDAR_RANGE,
        help="the days of the date dimension",
    )
    options.add_argument(
        "--run-id", help="a name for this run; repeat it to resume after a stop"
    )
    options.add_argument(
        "--label-limit", type=int, help="the most reviews to ask the model about"
    )
    options.add_argument(
        "--classifier", choices=["keywords", "learnt", "hosted"], default="keywords"
    )
    options.add_argument(
        "--model-url", help="the hosted model's chat-completions address"
    )
    options.add_argument("--model-name")
    options.add_argument(
        "--key-variable",
        help="the executors' environment variable that holds the API key",
    )

    options = command(load, "csv", "warehouse")
    options.add_argument(
        "--infer",
        action="store_true",
        help="take columns from the header and types from the values",
    )

    options = command(query, "data")
    options.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    options.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where a query that stores tables keeps them",
    )
    options.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    options.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    options.add_argument(
        "--city", action="append", help="a city that a panel shows; by default all"
    )
    options.add_argument("--except-city", action="append", default=[], metavar="CITY")
    options.add_argument("--first-month", type=_month, metavar="YYYY-MM")
    options.add_argument("--last-month", type=_month, metavar="YYYY-MM")
    options.add_argument(
        "--stored",
        action="store_true",
        help="compute a panel from the data folder's stored marts",
    )
    options.add_argument(
        "--calendar", **calendar, help="the days that a daily table covers"
    )
    options.add_argument(
        "--cutoffs",
        nargs="+",
        metavar="DAY",
        help="the load days at which a backfill takes a step",
    )
    options.add_argument(
        "--changed-since",
        metavar="DAY",
        help="the first load day that a refresh takes in",
    )
    options.add_argument(
        "--held-out-from",
        type=date.fromisoformat,
        metavar="DAY",
        help="the first day to predict",
    )

    command(rebuild, "csv", "warehouse", "output")
    command(marts, "warehouse").add_argument("names", nargs="+", choices=ORDER_MARTS)
    command(repair, "warehouse")
    command(audit, "landing", "warehouse")
    command(export, "warehouse", "output")
    command(compact, "warehouse").add_argument("tables", nargs="+", metavar="TABLE")
    return parser
