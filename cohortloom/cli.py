"""Run the library's jobs, streams and queries from the command line."""

from __future__ import annotations

import argparse
import importlib
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortloom import plans
from cohortloom.functions.dates import DEFAULT_SPLIT_DATE, validate_month
from cohortloom.jobs import features, refresh, scoring, segmentation, selection
from cohortloom.jobs.audit import run_audit
from cohortloom.jobs.incremental import RfmsStore
from cohortloom.jobs.ingest import run_ingest
from cohortloom.jobs.marketing import write_action_plan, write_audiences
from cohortloom.jobs.monitoring import run_drift_monitor
from cohortloom.models.segmentation import SegmentationModel, Settings
from cohortloom.operators.drift import DEFAULT_THRESHOLD
from cohortloom.operators.outcomes import HORIZON_MONTHS
from cohortloom.operators.personas import ACTIONS
from cohortloom.operators.rfms import split_cohorts
from cohortloom.session import build_session
from cohortloom.sources.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS, SCHEMAS
from cohortloom.sources.storage import read_json_document, read_committed_table
from cohortloom.sources.tables import Shop, read_shop, read_tables, table_path
from cohortloom.streaming import customers, ingest, orders
from cohortloom.streaming.feeds import stream_csv_paths, read_table_stream

Command = Callable[[SparkSession, argparse.Namespace], None]


def _month(text: str) -> str:
    try:
        return validate_month(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _ready_made(name: str) -> Callable[[SparkSession, str], DataFrame]:
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        query = getattr(importlib.import_module(module_info.name), name, None)
        if getattr(query, "__module__", None) == module_info.name:
            return query
    raise argparse.ArgumentTypeError(f"{plans.__name__} has no query named {name!r}")


OPTIONS = {
    "--csv": {"required": True, "help": "folder of delivered CSV files"},
    "--tables": {"required": True, "help": "folder of the five Parquet tables"},
    "--rfms": {"required": True, "help": "a stored RFMS table"},
    "--output": {"required": True, "help": "folder for the outputs"},
    "--split-date": {
        "type": _month,
        "default": DEFAULT_SPLIT_DATE,
        "help": "cutoff, YYYY-MM",
    },
    "--split-dates": {
        "type": _month,
        "nargs": "+",
        "required": True,
        "help": "cutoffs, YYYY-MM",
    },
    "--settings": {"help": "JSON file of model settings"},
    "--model": {"help": "folder of a stored model"},
    "--dbcv-sample": {
        "type": int,
        "help": "estimate validity from so many persons per cluster",
    },
    "--threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "drift to flag",
    },
    "--neighbors": {"type": int, "nargs": "+", "default": selection.NEIGHBOR_COUNTS},
    "--radii": {"type": float, "nargs": "+", "default": selection.RADII},
    "--number": {"type": int, "required": True, "help": "number of the delivery"},
    "--interval": {
        "help": "keep polling this often, e.g. '1 minute'; else catch up and stop"
    },
    "--month": {
        "type": _month,
        "required": True,
        "help": "month of the refreshed table, YYYY-MM",
    },
    "--horizon": {
        "type": int,
        "default": HORIZON_MONTHS,
        "help": "months to follow the segments",
    },
    "--summaries": {"required": True, "help": "folder of the baseline summaries"},
    "--seeds": {"type": int, "nargs": "+", "default": selection.SEEDS},
    "--actions": {"help": "JSON file with an action for each persona"},
    "--name": {
        "type": _ready_made,
        "required": True,
        "help": "a query of cohortloom.plans",
    },
    "--save": {
        "help": "new Parquet table for the whole result; else its first rows are shown"
    },
}

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _read_json_document(spark: SparkSession, path: str) -> dict[str, Any]:
    document = read_json_document(spark, path)
    if document is None:
        raise SystemExit(f"{path} is missing or is not JSON")
    return document


def _load_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    return Settings.from_document(
        _read_json_document(spark, args.settings) if args.settings else {}
    )


def _resolve_model_path(args: argparse.Namespace) -> str:
    return args.model or segmentation.model_path(args.output, args.split_date)


def _read_streaming_shop(spark: SparkSession, folder: str) -> Shop:
    static_tables = read_tables(
        spark, folder, *(name for name in SCHEMAS if name != ORDERS)
    )
    return Shop(
        read_table_stream(spark, table_path(folder, ORDERS), ORDERS), *static_tables
    )


@_register_command("ingest", "--csv", "--output")
def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files into five typed tables and quarantine bad records."""
    file_report = run_ingest(spark, args.csv, args.output)
    file_report.groupBy("layout").sum("nb_accepted", "nb_rejected").show()


@_register_command("audit", "--tables", "--output")
def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run consistency checks across the five source tables."""
    run_audit(spark, args.tables, args.output).show()


@_register_command("rfms", "--csv", "--output")
def _rfms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the RFMS tables from CSV files."""
    features.run_rfms(spark, args.csv, args.output)


@_register_command("export", "--tables", "--output")
def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build RFMS tables for customers with and without reviews from typed tables."""
    features.export_by_review_status(spark, args.tables, args.output)


@_register_command("snapshots", "--tables", "--output", "--split-dates")
def _snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a point-in-time feature snapshot for each cutoff."""
    features.run_snapshots(spark, args.tables, args.output, args.split_dates)


@_register_command("merge", "--tables", "--output", "--number")
def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one delivery of new orders and late-arriving reviews into a stored RFMS table."""
    RfmsStore(spark, args.output).merge_delivery(
        args.number, read_shop(spark, args.tables)
    )


@_register_command(
    "segment", "--rfms", "--output", "--split-date", "--settings", "--dbcv-sample"
)
def _segment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the segmentation at a cutoff and save the labels, metrics and model."""
    segmentation.run_segmentation(
        spark,
        args.rfms,
        args.output,
        args.split_date,
        _load_settings(spark, args),
        args.dbcv_sample,
    )


@_register_command(
    "backfill", "--rfms", "--output", "--split-dates", "--settings", "--dbcv-sample"
)
def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the segmentation for multiple cutoffs, skipping completed ones."""
    segmentation.run_backfill(
        spark,
        args.rfms,
        args.output,
        args.split_dates,
        _load_settings(spark, args),
        args.dbcv_sample,
    )


@_register_command(
    "csv-to-segments",
    "--csv",
    "--output",
    "--split-date",
    "--settings",
    "--dbcv-sample",
)
def _csv_to_segments(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the rfms and segment commands in sequence, resuming an interrupted run."""
    segmentation.run_from_csv(
        spark,
        args.csv,
        args.output,
        args.split_date,
        _load_settings(spark, args),
        args.dbcv_sample,
    )


@_register_command("monitor", "--rfms", "--output", "--split-date", "--threshold")
def _monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check post-cutoff customers for drift against the model saved in the output folder."""
    run_drift_monitor(
        spark, args.rfms, args.output, args.split_date, args.threshold
    ).show()


@_register_command("score", "--rfms", "--output", "--month", "--model", "--split-date")
def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Assign a saved model's segments to customers with reviews in a refreshed RFMS table."""
    rfms = read_committed_table(spark, args.rfms)
    labels = scoring.score_month(
        _resolve_model_path(args), rfms, args.output, args.month
    )
    labels.groupBy("status").count().show()


@_register_command(
    "backtest", "--tables", "--output", "--model", "--split-date", "--horizon"
)
def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report post-cutoff purchase behavior for each segment of a saved model."""
    scoring.run_backtest(
        spark, _resolve_model_path(args), args.tables, args.output, args.horizon
    ).show()


@_register_command("summarize", "--rfms", "--summaries", "--split-date")
def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compact summary of a cutoff's baseline for the advise command."""
    refresh.write_summary(
        read_committed_table(spark, args.rfms), args.summaries, args.split_date
    )


@_register_command(
    "advise", "--rfms", "--summaries", "--output", "--split-date", "--threshold"
)
def _advise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recommend for each month whether to keep or refit a cutoff's model."""
    rfms = read_committed_table(spark, args.rfms)
    refresh.run_refresh_advice(
        rfms, args.summaries, args.output, args.split_date, args.threshold
    ).orderBy("purchase_month").show()


@_register_command(
    "stability", "--rfms", "--output", "--split-date", "--seeds", "--settings"
)
def _stability(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit with multiple random seeds and measure the stability of each segment."""
    baseline, _ = split_cohorts(read_committed_table(spark, args.rfms), args.split_date)
    _, report = selection.run_stability(
        baseline, args.output, args.seeds, _load_settings(spark, args)
    )
    report.orderBy("seed", "cluster").show()


@_register_command("compare", "--rfms", "--output", "--split-date", "--dbcv-sample")
def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank five clustering model families."""
    baseline, _ = split_cohorts(read_committed_table(spark, args.rfms), args.split_date)
    selection.run_comparison(baseline, args.output, args.dbcv_sample).show()


@_register_command(
    "search",
    "--rfms",
    "--output",
    "--split-date",
    "--neighbors",
    "--radii",
    "--dbcv-sample",
)
def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Grid search the neighbor count and radius, and save the best settings."""
    baseline, _ = split_cohorts(read_committed_table(spark, args.rfms), args.split_date)
    selection.run_search(
        baseline, args.output, args.neighbors, args.radii, dbcv_sample=args.dbcv_sample
    ).show(len(args.neighbors) * len(args.radii))


@_register_command("audiences", "--rfms", "--output", "--split-date", "--model")
def _audiences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one customer list per persona."""
    model = SegmentationModel.load(spark, args.model) if args.model else None
    rfms = read_committed_table(spark, args.rfms)
    write_audiences(rfms, args.output, args.split_date, model).groupBy(
        "persona"
    ).count().show()


@_register_command("plan", "--rfms", "--output", "--actions")
def _plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recommend an action for each list the audiences command wrote to the output folder."""
    actions = _read_json_document(spark, args.actions) if args.actions else ACTIONS
    write_action_plan(
        read_committed_table(spark, args.rfms), args.output, actions
    ).show()


@_register_command("stream-ingest", "--csv", "--output", "--interval")
def _stream_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files as they arrive."""
    ingest.start_ingest(
        stream_csv_paths(spark, args.csv), args.output, args.interval
    ).awaitTermination()


@_register_command("stream-scores", "--tables", "--output", "--interval")
def _stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each order's review score as new review files arrive."""
    reviews = read_table_stream(spark, table_path(args.tables, REVIEWS), REVIEWS)
    orders.start_review_scores(reviews, args.output, args.interval).awaitTermination()


@_register_command("stream-reconcile", "--tables", "--output", "--interval")
def _stream_reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update each order's reconciliation status as new item and payment files arrive."""
    streams = (
        read_table_stream(spark, table_path(args.tables, name), name)
        for name in (ITEMS, PAYMENTS)
    )
    orders.start_reconciliation(*streams, args.output, args.interval).awaitTermination()


@_register_command("stream-rfms", "--tables", "--output", "--interval")
def _stream_rfms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the RFMS table as new order files arrive."""
    shop = _read_streaming_shop(spark, args.tables)
    customers.start_rfms(shop, args.output, args.interval).awaitTermination()


@_register_command(
    "stream-assign", "--tables", "--output", "--model", "--split-date", "--interval"
)
def _stream_assign(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update segment assignments for post-cutoff customers as new order files arrive."""
    shop = _read_streaming_shop(spark, args.tables)
    customers.start_assignment(
        shop, _resolve_model_path(args), args.output, args.interval
    ).awaitTermination()


@_register_command("query", "--name", "--tables", "--save")
def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query, such as top_orders."""
    result = args.name(spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(prog="cohortloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, then start Spark and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (AnalysisException, FileNotFoundError) as error:
        raise SystemExit(f"cohortloom: {error}") from error
