"""Command-line interface. Every command exits with 0 on success, 1 on a data error, and 2 on a usage error."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallyhouse.jobs.compaction import SMALL_FILE_BYTES, compact_transactions
from tallyhouse.jobs.erasure import erase_players
from tallyhouse.jobs.exports import report_export
from tallyhouse.jobs.monthly import Status, run_monthly_job
from tallyhouse.jobs.refresh import (
    is_stored,
    default_mart_dir,
    refresh_summary,
    write_summary,
)
from tallyhouse.loading.deliveries import load_delivery
from tallyhouse.loading.quarantine import load_folders_leniently
from tallyhouse.plans.catalog import ANALYTICS, RAW, build_models, publish
from tallyhouse.quality.checks import CheckResult
from tallyhouse.quality.suite import CHECKS, failed_checks
from tallyhouse.schema import ERASURE_REQUESTS
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger("tallyhouse")


def _query_function(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(f"tallyhouse.{name}")
    except (AttributeError, ValueError):
        raise argparse.ArgumentTypeError(
            f"there is no query {name}; the README lists them"
        ) from None


_OPTIONS = {
    "--tables": {"required": True, "help": "the folder of the warehouse"},
    "--input": {
        "required": True,
        "help": "the folder with the delivery's seven CSV files",
    },
    "--reports": {"required": True, "help": "the folder for the reports"},
    "--quarantine": {
        "help": "store the good records, and set the others aside in this folder"
    },
    "--feeds": {
        "required": True,
        "help": "the folder with txn_feed, player_feed and rate_feed",
    },
    "--mart": {
        "help": "the folder of the stored mart (default: monthly_summary.parquet in the warehouse)"
    },
    "--requests": {"required": True, "help": "the Parquet table of erasure requests"},
    "--small-file-mb": {
        "type": int,
        "default": SMALL_FILE_BYTES >> 20,
        "help": "smaller files are merged",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "build the whole mart anew; needed after load and erase",
    },
    "--delivery-date": {
        "type": date.fromisoformat,
        "help": "recorded on inserted rows (default: today)",
    },
    "--raw": {"default": RAW, "help": "the catalog namespace of the raw tables"},
    "--analytics": {
        "default": ANALYTICS,
        "help": "the catalog namespace of the models",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing its start"
    },
    "--spark-log-level": {
        "default": "ERROR",
        "choices": ["ERROR", "WARN", "INFO"],
        "help": "for Spark's own log",
    },
    "name": {
        "type": _query_function,
        "help": "a query function, such as plans.marts.monthly_summary",
    },
    "statement": {"help": "Spark SQL over the raw tables and the models"},
}

Command = Callable[[Warehouse, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        return 0 if args.command(Warehouse(spark, args.tables), args) else 1
    except AnalysisException as error:
        log.error("%s", str(error).splitlines()[0] or error)
        return 2


def run(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run the monthly job: load a delivery, publish the models and the mart, run the checks, write the reports."""
    delivery = {args.delivery_date or date.today(): args.input}
    (result,) = run_monthly_job(
        warehouse, delivery, args.reports, args.raw, args.analytics, args.mart
    )
    _log_problems(result.load.problems, result.failed_checks or [])
    log.info("the run ended as %s", result.status.value)
    return result.status is Status.REPORTED


def load(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load a delivery. Any invalid record rejects the whole delivery unless --quarantine is set."""
    delivery_date = args.delivery_date or date.today()
    if args.quarantine:
        outcomes = load_folders_leniently(
            warehouse, {delivery_date: args.input}, args.quarantine
        )
        for table, outcome, count in sorted(
            outcomes.groupBy("table_name", "outcome").count().collect()
        ):
            log.info("%s: %d %s", table, count, outcome)
        return True
    report = load_delivery(warehouse, args.input, delivery_date)
    _log_problems(report.problems, [])
    return report.accepted


def merge(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Insert new rows from the three feeds and refresh the stored mart."""
    mart_dir = args.mart or default_mart_dir(warehouse)
    if args.rebuild or not is_stored(warehouse.spark, mart_dir):
        write_summary(warehouse.recover(), mart_dir)
    months = refresh_summary(
        warehouse, Warehouse(warehouse.spark, args.feeds), mart_dir
    )
    log.info("rewrote %d months of the mart", len(months))
    return True


def erase(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Delete players who requested erasure and reassign their transactions to anonymous placeholders."""
    requests = warehouse.spark.read.schema(ERASURE_REQUESTS.ddl).parquet(args.requests)
    _log_rewritten(erase_players(warehouse, requests))
    return True


def compact(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Compact the small files that incremental loads leave in the transaction tables."""
    _log_rewritten(compact_transactions(warehouse, args.small_file_mb << 20))
    return True


def check(warehouse: Warehouse, _args: argparse.Namespace) -> bool:
    """Run the data quality checks."""
    failures = failed_checks(build_models(warehouse))
    _log_problems([], failures)
    log.info("%d of %d checks passed", len(CHECKS) - len(failures), len(CHECKS))
    return not failures


def report(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Write the two reports, without running the checks."""
    is_empty = report_export(warehouse.spark, warehouse.root, args.reports).isEmpty()
    if is_empty:
        log.error("the monthly summary is empty; load a delivery first")
    return not is_empty


def query(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run one of the library's queries."""
    return _output_result(args.name(warehouse.spark, warehouse.root), args.output)


def sql(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Publish the models and run a SQL statement."""
    publish(warehouse, args.raw, args.analytics)
    return _output_result(warehouse.spark.sql(args.statement), args.output)


def _parser() -> argparse.ArgumentParser:
    command_options: dict[Command, list[str]] = {
        run: [
            "--input",
            "--reports",
            "--mart",
            "--delivery-date",
            "--raw",
            "--analytics",
        ],
        load: ["--input", "--delivery-date", "--quarantine"],
        merge: ["--feeds", "--mart", "--rebuild"],
        erase: ["--requests"],
        compact: ["--small-file-mb"],
        check: [],
        report: ["--reports"],
        query: ["name", "--output"],
        sql: ["statement", "--output", "--raw", "--analytics"],
    }
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in command_options.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in ("--tables", *option_names, "--spark-log-level"):
            subparser.add_argument(name, **_OPTIONS[name])
    return parser


def _log_problems(
    load_problems: Sequence[str], check_failures: Sequence[CheckResult]
) -> None:
    for problem in load_problems:
        log.error("delivery rejected: %s", problem)
    for result in check_failures:
        log.error(
            "%s on %s.%s has %d failures",
            result.check_name,
            result.model,
            result.column_name,
            result.failures,
        )


def _log_rewritten(months_by_table: Mapping[str, Sequence[date]]) -> None:
    for table, months in months_by_table.items():
        log.info("%s: rewrote %d months", table, len(months))


def _output_result(df: DataFrame, output_dir: str | None) -> bool:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=False)
    return True
