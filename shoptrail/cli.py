"""Clickstream analytics for a web shop's action log."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs.refresh import refresh_results
from shoptrail.jobs.report import ANALYSES, Report, analyse_log, run_report
from shoptrail.models.holdout import Cutoff
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.operators.quality import get_rejected_lines
from shoptrail.queries import QUERIES
from shoptrail.sources.action_table import ActionTable
from shoptrail.sources.schema import ACTION_SCHEMA
from shoptrail.sources.streams import watch_actions, watch_log_files
from shoptrail.sources.textlog import (
    MalformedLineError,
    read_numbered_lines,
    scan_lines,
)
from shoptrail.storage.scratch import materialize
from shoptrail.storage.tables import save
from shoptrail.streaming.alerts import RobotAlerts, UnpaidOrders
from shoptrail.streaming.boards import (
    CategoryLeaderboard,
    SessionLeaderboard,
    SlidingCategoryLeaderboard,
)
from shoptrail.streaming.conversion import LiveConversion
from shoptrail.streaming.ingest import DistinctActions, LogIngest
from shoptrail.streaming.visits import UserVisits

_STREAM_JOBS = {
    "ingest": (LogIngest, watch_log_files),
    "dedup": (DistinctActions, watch_actions),
    "categories": (CategoryLeaderboard, watch_actions),
    "sessions": (SessionLeaderboard, watch_actions),
    "sliding-categories": (SlidingCategoryLeaderboard, watch_actions),
    "conversion": (LiveConversion, watch_actions),
    "visits": (UserVisits, watch_actions),
    "unpaid-orders": (UnpaidOrders, watch_actions),
    "robots": (RobotAlerts, watch_actions),
}

_QUERY_OPTIONS = ("path", "cutoff", "category_id", "strict")

# Preview limit for stored results. Reports are bounded by their options and are shown in full.
_MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_results(results: dict[str, DataFrame], whole: bool = False) -> None:
    for name, result in results.items():
        print(name)
        display_df = materialize(result) if whole else result
        row_limit = display_df.count() if whole else _MAX_DISPLAY_ROWS
        display_df.orderBy(display_df.columns[:2]).show(row_limit, truncate=False)


def _show_report(report: Report) -> None:
    print(f"read {report.line_count} lines, skipped {report.skipped_count} malformed")
    _show_results(report.results, whole=True)


def _run_report_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write hot categories, their top sessions and page conversion for a text log."""
    _show_report(
        run_report(
            spark,
            args.log,
            args.output,
            args.path,
            args.analyses,
            args.strict,
            args.top,
        )
    )


def _run_conversion_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the conversion rates along a page path for a text log."""
    options = (args.path, ["conversion"], args.strict)
    if args.output:
        _show_report(run_report(spark, args.log, args.output, *options))
    else:
        _show_report(analyse_log(spark, args.log, *options))


def _run_load_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a text log into the action table and its quarantine."""
    table = ActionTable(spark, args.table)
    loaded = table.load_lines(
        scan_lines(spark.read, args.log), args.number, args.strict
    )
    rejects = table.quarantine()
    reject_count = rejects.filter(rejects.load_no == args.number).count()
    print(
        f"load {args.number} {'is' if loaded else 'was already'} done, {reject_count} lines quarantined"
    )


def _rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the malformed lines of a text log, with their file, line number and fault."""
    _show(save(get_rejected_lines(read_numbered_lines(spark, args.log)), args.output))


def _run_merge_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a late delivery into the action table."""
    late_actions = spark.read.schema(ACTION_SCHEMA).parquet(args.delivery)
    merged = ActionTable(spark, args.table).merge(late_actions, args.number)
    print(f"delivery {args.number} {'is' if merged else 'was already'} merged")


def _run_refresh_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update stored category counts, conversion and active users from the action table."""
    _show_results(
        refresh_results(spark, ActionTable(spark, args.table), args.output, args.path)
    )


def _run_stream_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored result current with the files that arrive in a folder."""
    job_class, read_stream = _STREAM_JOBS[args.job]
    job_kwargs = {"path": args.path} if job_class is LiveConversion else {}
    job = job_class(spark, args.output, **job_kwargs)
    job.start(read_stream(spark, args.input), args.every).awaitTermination()
    _show(job.result())


def _run_query_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of the shop's tables."""
    query = QUERIES[args.name]
    options = {
        name: value
        for name in _QUERY_OPTIONS
        if (value := vars(args)[name]) is not None
    }
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    result = query(spark, args.tables, **options)
    _show(save(result, args.output) if args.output else result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[..., None], **location_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in location_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="LOCATION", help=help_text
            )
        return subparser

    log_help = "text file, folder or pattern of the raw log"
    table_help = "folder of the action table"
    report = add_command(
        "report", _run_report_command, log=log_help, output="folder for the results"
    )
    conversion = add_command("conversion", _run_conversion_command, log=log_help)
    load = add_command("load", _run_load_command, log=log_help, table=table_help)
    add_command(
        "rejects", _rejects, log=log_help, output="new folder for the rejected lines"
    )
    merge = add_command(
        "merge",
        _run_merge_command,
        delivery="Parquet files of the delivery",
        table=table_help,
    )
    refresh = add_command(
        "refresh",
        _run_refresh_command,
        table=table_help,
        output="folder for the results",
    )
    stream = add_command(
        "stream",
        _run_stream_command,
        input="folder to watch",
        output="the job's own folder",
    )
    query = add_command(
        "query", _run_query_command, tables="folder with the shop's tables"
    )

    for subparser in (report, conversion, load, query):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on the first malformed line"
        )
    for subparser in (report, conversion, refresh, stream, query):
        subparser.add_argument(
            "--path",
            type=PagePath.parse,
            default=CHECKOUT_PATH,
            help="page ids, as in 1,2,3",
        )
    for subparser in (load, merge):
        subparser.add_argument(
            "--number", type=int, required=True, help="each number is applied once"
        )
    conversion.add_argument(
        "--output", metavar="LOCATION", help="folder to store the rates in"
    )
    report.add_argument("--analyses", nargs="+", choices=ANALYSES, default=ANALYSES)
    report.add_argument("--top", type=int, default=10, help="length of the top lists")
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--every", help="an interval such as '5 minutes'; else catch up once"
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output", metavar="LOCATION", help="new folder for the whole result"
    )
    query.add_argument(
        "--cutoff", type=Cutoff.parse, help="the first day that a model predicts"
    )
    query.add_argument("--category-id", type=int, help="the category to look at")
    query.set_defaults(**dict.fromkeys(_QUERY_OPTIONS))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Any other Spark configuration comes from ``spark-submit``."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("shoptrail").config(
        "spark.ui.enabled", args.ui
    )
    try:
        args.run(builder.getOrCreate(), args)
    except MalformedLineError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
