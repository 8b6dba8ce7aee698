"""Clickstream report of top categories, top sessions and conversion rates from the raw text log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.categories import (
    CATEGORY_COLUMNS,
    TOP_CATEGORIES_SCHEMA,
    filter_top_category_clicks,
    get_popularity_sort_order,
    get_top_categories,
)
from shoptrail.operators.conversion import RATES_SCHEMA, compute_conversion_rates
from shoptrail.operators.moves import MOVE_COLUMNS
from shoptrail.operators.page_path import CHECKOUT_PATH, PagePath
from shoptrail.operators.top_sessions import TOP_SESSIONS_SCHEMA, top_sessions
from shoptrail.plans.ranking import top
from shoptrail.sources.textlog import count_categories, read_log
from shoptrail.storage.scratch import materialize
from shoptrail.storage.tables import VersionedTable


@dataclass(frozen=True)
class _AnalysisSpec:
    """Input columns, output schema and combined-table column mapping for an analysis."""

    reads: Sequence[str]
    schema: str
    combined: dict[str, str]


_ANALYSES = {
    "categories": _AnalysisSpec(
        CATEGORY_COLUMNS,
        TOP_CATEGORIES_SCHEMA,
        dict(
            subject="category_id",
            rk="rk",
            n1="click_count",
            n2="order_count",
            n3="pay_count",
        ),
    ),
    "sessions": _AnalysisSpec(
        (*CATEGORY_COLUMNS, "session_id"),
        TOP_SESSIONS_SCHEMA,
        dict(subject="category_id", rk="rk", session_id="session_id", n1="cnt"),
    ),
    "conversion": _AnalysisSpec(
        MOVE_COLUMNS,
        RATES_SCHEMA,
        dict(
            subject="flow",
            rk="substring_index(flow, '->', 1)",
            n1="flow_count",
            n2="page_count",
            rate="rate",
        ),
    ),
}
ANALYSES = tuple(_ANALYSES)

_COMBINED_TYPES = {
    "subject": "STRING",
    "rk": "BIGINT",
    "session_id": "STRING",
    "n1": "BIGINT",
    "n2": "BIGINT",
    "n3": "BIGINT",
    "rate": "DOUBLE",
}


@dataclass(frozen=True)
class Report:
    """Results keyed by analysis name, with the number of lines read and skipped."""

    results: dict[str, DataFrame]
    line_count: int
    skipped_count: int

    def combined(self) -> DataFrame:
        """Union all results. ``section`` holds the analysis name, and unused columns are null."""
        sections = []
        for name, result in self.results.items():
            projection = [
                F.expr(_ANALYSES[name].combined.get(column, "NULL"))
                .cast(sql_type)
                .alias(column)
                for column, sql_type in _COMBINED_TYPES.items()
            ]
            sections.append(result.select(F.lit(name).alias("section"), *projection))
        return reduce(DataFrame.union, sections)


def analyse_log(
    spark: SparkSession,
    log_location: str,
    path: PagePath = CHECKOUT_PATH,
    analyses: Sequence[str] = ANALYSES,
    strict: bool = False,
    top_n: int = 10,
) -> Report:
    """Run the selected analyses on the text log at ``log_location``, ranking the ``top_n`` entries.

    The log is parsed once and pruned to the required columns. If only categories are requested,
    they are aggregated during parsing. The sessions analysis parses the top category ids as
    integers, so ``07`` matches 7 and a non-integer id fails the job.
    """
    if not analyses or not set(analyses) <= set(ANALYSES):
        raise ValueError(
            f"choose one or more of the analyses {ANALYSES}, not {tuple(analyses)}"
        )
    if set(analyses) == {"categories"}:
        counts, *line_counts = count_categories(spark, log_location, strict)
        return Report(
            {"categories": top(counts, get_popularity_sort_order(), top_n)},
            *line_counts,
        )
    columns = dict.fromkeys(
        column for name in analyses for column in _ANALYSES[name].reads
    )
    log = read_log(spark, log_location, list(columns), strict)

    results = {}
    if "categories" in analyses or "sessions" in analyses:
        results["categories"] = get_top_categories(log.actions, top_n)
    if "sessions" in analyses:
        results["categories"] = materialize(results["categories"])
        clicks = filter_top_category_clicks(log.actions, results["categories"], top_n)
        results["sessions"] = top_sessions(clicks, top_n)
    if "conversion" in analyses:
        results["conversion"] = compute_conversion_rates(log.actions, path)
    return Report(
        {name: results[name] for name in analyses}, log.line_count, log.skipped_count
    )


def run_report(
    spark: SparkSession,
    log_location: str,
    output: str,
    path: PagePath = CHECKOUT_PATH,
    analyses: Sequence[str] = ANALYSES,
    strict: bool = False,
    top_n: int = 10,
) -> Report:
    """Run :func:`analyse_log`, write each result under ``output`` and return the stored results.

    Reruns on the same log are idempotent and only write results missing after an interrupted run.
    A changed result is published as a new version of its table.
    """
    report = analyse_log(spark, log_location, path, analyses, strict, top_n)
    for name, result in report.results.items():
        _get_result_table(spark, output, name).refresh(result)
    return replace(
        report, results={name: read_result(spark, output, name) for name in analyses}
    )


def read_result(spark: SparkSession, output: str, analysis: str) -> DataFrame:
    """Read the latest result written by :func:`run_report` for an analysis."""
    return _get_result_table(spark, output, analysis).latest()


def _get_result_table(
    spark: SparkSession, output: str, analysis: str
) -> VersionedTable:
    return VersionedTable(spark, f"{output}/{analysis}", _ANALYSES[analysis].schema)
