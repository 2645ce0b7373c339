"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from adgauge.assumptions import DEFAULT_ASSUMPTIONS, Assumptions
from adgauge.jobs.refresh import IncrementalResults
from adgauge.jobs.staged import RunFolder, run_stages, save_run
from adgauge.jobs.store import (
    DatabaseStore,
    ParquetStore,
    RecommendationStore,
    save_market,
    save_uploads,
)
from adgauge.jobs.warehouse import Warehouse, reload_database
from adgauge.plans.recommend import recommend
from adgauge.plans.scenarios import ALL_PRESSURES
from adgauge.registry import QUERIES, run_query, get_parameter_parsers
from adgauge.session import build_session
from adgauge.sources.csv_files import write_csv
from adgauge.sources.database import Database
from adgauge.sources.files import write_parquet
from adgauge.sources.layouts import write_by_seller
from adgauge.sources.schemas import TABLES
from adgauge.sources.tables import Sources, read_table
from adgauge.sources.versioned import VersionedTable
from adgauge.streaming import days, derived, sessions
from adgauge.streaming.live import read_loads

# Maps each streaming job name to its function and streaming source tables.
STREAMS = {
    "latest_ad_loads": (days.latest_ad_loads, ["ad_stats"]),
    "best_funnel_rows": (days.best_funnel_rows, ["sales_funnel"]),
    "price_state": (days.price_state, ["price_history"]),
    "funnel_with_ads": (days.funnel_with_ads, ["sales_funnel", "ad_stats"]),
    "seller_daily_spend": (derived.seller_daily_spend, ["ad_stats"]),
    "trailing_conversion": (derived.trailing_conversion, ["sales_funnel"]),
    "load_sessions": (sessions.load_sessions, ["sales_funnel"]),
    "recommendations": (derived.recommendations, ["sales_funnel", "ad_stats"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand named in ``argv``."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adgauge").setLevel(logging.INFO)
    if args.command == "list":
        for name, query_func in QUERIES.items():
            print(f"{name:<30} {inspect.getdoc(query_func).splitlines()[0]}")
            if parameters := get_parameter_parsers(name):
                print(f"{'':<30} --set {', '.join(parameters)}")
        return
    try:
        args.job(build_session(), args)
    except (AnalysisException, OSError, ValueError) as error:
        raise SystemExit(f"adgauge {args.command}: {error}") from error


def recommend_all(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find the optimal pressure for every SKU in one query and write the result clustered by seller."""
    result = recommend(
        _load_sources(spark, args),
        args.seller,
        args.pressures,
        assumptions=_build_assumptions(args),
    )
    write_by_seller(result, args.output)


def run_seller(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the staged pipeline for one seller and save the result. Reuse a run ID to resume an interrupted run."""
    run = RunFolder(spark, args.runs, args.run_id, args.csv)
    store = _open_store(spark, args)
    result = run_stages(
        run,
        _load_sources(spark, args),
        args.seller,
        args.pressures,
        assumptions=_build_assumptions(args),
    )
    save_run(run, result, store)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute recommendations for all sellers in one query and save them atomically per seller."""
    result = recommend(
        _load_sources(spark, args),
        pressures=args.pressures,
        assumptions=_build_assumptions(args),
    )
    save_market(result, _open_store(spark, args), args.refusals)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute SKUs with data loaded since the last refresh."""
    IncrementalResults(spark, args.output).refresh(
        _load_sources(spark, args), args.full
    )


def save(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save uploaded result rows atomically per run."""
    uploads_df = spark.read.schema(TABLES["result_uploads"].schema).parquet(args.lines)
    save_uploads(uploads_df, _open_store(spark, args), args.refusals)


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the source tables of a warehouse or database and clear its recommendations."""
    if args.into.startswith("jdbc:"):
        reload_database(
            _build_database(spark, args.into, args),
            _load_sources(spark, args),
            _pairs(args.table),
        )
    else:
        Warehouse(spark, args.into).reload(_load_sources(spark, args))


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from files in a landing directory."""
    job, tables = STREAMS[args.name]
    streams = {
        table: read_loads(spark, args.landing, table, args.files_per_batch)
        for table in tables
    }
    if job is not derived.recommendations:
        streaming_job = job(**streams, folder=args.output)
    elif args.data:
        sources = Sources.load(
            lambda name: (
                streams[name] if name in streams else read_table(spark, args.data, name)
            )
        )
        streaming_job = job(sources, args.output, buckets=args.buckets)
    else:
        raise SystemExit(
            "the recommendations stream needs --data for its five standing tables"
        )
    if args.every:
        streaming_job.start(processingTime=args.every).awaitTermination()
    else:
        streaming_job.catch_up()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a registered query on a data directory and show or write its result."""
    _output_result(run_query(spark, args.name, args.data, _pairs(args.set)), args)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or write the current snapshot of a store, refreshed table or streaming output."""
    _output_result(VersionedTable.open(spark, args.table).read(), args)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.output:
        result.show()
    else:
        (write_csv if args.csv else write_parquet)(result, args.output)


def _load_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    if args.warehouse:
        return Warehouse(spark, args.warehouse).sources()
    if args.database:
        return _build_database(spark, args.database, args).sources(_pairs(args.table))
    return Sources.from_folder(spark, args.data)


def _open_store(spark: SparkSession, args: argparse.Namespace) -> RecommendationStore:
    if not (location := args.store or args.database):
        if not args.warehouse:
            raise SystemExit("say where to save with --store")
        return Warehouse(spark, args.warehouse).recommendations()
    if location.startswith("jdbc:"):
        table = _pairs(args.table).get("recommendations", "recommendations")
        store = DatabaseStore(_build_database(spark, location, args), table)
    else:
        store = ParquetStore(spark, location)
    store.create()
    return store


def _build_database(
    spark: SparkSession, url: str, args: argparse.Namespace
) -> Database:
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    return Database(spark, url, _pairs([line for line in lines if "=" in line]))


def _build_assumptions(args: argparse.Namespace) -> Assumptions:
    return Assumptions(redemption=args.redemption, fixed_cost_per_unit=args.fixed_cost)


def _pairs(settings: Sequence[str]) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (setting.partition("=") for setting in settings)
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adgauge", description="Advertising pressure analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")

    def add_command(
        name: str, job: Callable, reads_sources: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, warehouse=None)
        if reads_sources:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument(
                "--data", help="folder with a <table>.parquet for each source table"
            )
            source_group.add_argument(
                "--warehouse", help="folder that the reload command filled"
            )
            source_group.add_argument(
                "--database", help="JDBC address of a database with the source tables"
            )
        if job in (recommend_all, run_seller, publish):
            subparser.add_argument(
                "--pressures",
                type=int,
                nargs="+",
                default=ALL_PRESSURES,
                help="default: 0 to 100",
            )
            subparser.add_argument(
                "--redemption", type=Decimal, default=DEFAULT_ASSUMPTIONS.redemption
            )
            subparser.add_argument(
                "--fixed-cost",
                type=float,
                default=DEFAULT_ASSUMPTIONS.fixed_cost_per_unit,
            )
        if reads_sources or job is save:
            subparser.add_argument(
                "--jdbc-properties",
                type=Path,
                help="file of name=value lines, such as user",
            )
            table_help = "TABLE=NAME, if a source table or recommendations has another name in the database"
            subparser.add_argument(
                "--table", action="append", default=[], help=table_help
            )
        return subparser

    subparser = add_command("recommend", recommend_all, reads_sources=True)
    subparser.add_argument("--seller", help="only this seller")
    subparser.add_argument("--output", required=True)

    subparser = add_command("run", run_seller, reads_sources=True)
    subparser.add_argument("--seller", required=True)
    subparser.add_argument(
        "--runs", required=True, help="folder for the stage outputs of all runs"
    )
    subparser.add_argument("--run-id", help="default: the current time")
    subparser.add_argument(
        "--csv", action="store_true", help="save the stages as CSV instead of Parquet"
    )
    subparser.add_argument(
        "--store",
        help="folder or JDBC address to save to; default: where the sources are",
    )

    subparser = add_command("publish", publish, reads_sources=True)
    subparser.add_argument(
        "--store",
        help="folder or JDBC address to save to; default: where the sources are",
    )
    subparser.add_argument(
        "--refusals", required=True, help="where to list the refused sellers"
    )

    subparser = add_command("refresh", refresh, reads_sources=True)
    subparser.add_argument("--output", required=True)
    subparser.add_argument("--full", action="store_true", help="recompute every SKU")

    subparser = add_command("save", save)
    subparser.add_argument(
        "--lines", required=True, help="Parquet table shaped like result_uploads"
    )
    subparser.add_argument(
        "--store", required=True, help="folder or JDBC address to save to"
    )
    subparser.add_argument(
        "--refusals", required=True, help="where to list the refused runs"
    )

    subparser = add_command("reload", reload, reads_sources=True)
    subparser.add_argument(
        "--into", required=True, help="the warehouse folder, or a JDBC address"
    )

    subparser = add_command("stream", stream)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--landing", required=True, help="folder with a subfolder per streamed table"
    )
    subparser.add_argument(
        "--data", help="folder with the tables that are not streamed"
    )
    subparser.add_argument(
        "--output", required=True, help="folder for the job's checkpoint and tables"
    )
    subparser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    subparser.add_argument("--files-per-batch", type=int)
    subparser.add_argument(
        "--buckets",
        type=int,
        default=derived.SKU_BUCKETS,
        help="folders per table of SKU history",
    )

    query_parser = add_command("query", query)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--data", required=True)
    query_parser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    export_parser = add_command("export", export)
    export_parser.add_argument("table", help="folder of numbered versions")
    for subparser in (query_parser, export_parser):
        subparser.add_argument("--output", help="default: show the first rows")
        subparser.add_argument(
            "--csv", action="store_true", help="write CSV instead of Parquet"
        )
    return parser
