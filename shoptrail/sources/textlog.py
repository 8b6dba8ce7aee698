"""Parsing of raw text logs, with one action per line as 13 underscore-delimited fields.

Fields are unquoted, and text fields are preserved verbatim, including empty strings and the literal
``null``. Spark's CSV reader would change both, so this module splits the lines itself.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from shoptrail.functions.actions import (
    get_action_type,
    extract_category_ids,
    count_by_action_type,
)
from shoptrail.functions.text import strict_integer
from shoptrail.plans.ranges import RANGE, SERIAL, number_rows
from shoptrail.sources.schema import ACTION_COLUMNS, FIELD_SEPARATOR, NUMBER_COLUMNS
from shoptrail.storage.scratch import materialize, materialize_with_aggregate

logger = logging.getLogger(__name__)


class MalformedLineError(ValueError):
    """Raised when a malformed log line is found in strict mode."""


@dataclass(frozen=True)
class ParsedLog:
    """Actions parsed from a text log, with total and skipped line counts."""

    actions: DataFrame
    line_count: int
    skipped_count: int


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    named_by_folder: bool = False,
) -> DataFrame:
    """Read text files under ``location`` as ``log_file`` and ``line``, in batch or streaming mode.

    ``log_file`` is the file name or, with ``named_by_folder``, the decoded value of the
    ``log_file=<name>`` partition directory (see :func:`restore_files`).
    """
    if named_by_folder:
        raw_lines = reader.schema("value STRING, log_file STRING").text(location)
        file_name = F.coalesce(F.url_decode("log_file"), F.lit(""))
    else:
        raw_lines = reader.text(location)
        file_name = F.col("_metadata.file_name")
    return raw_lines.select(file_name.alias("log_file"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read text files under ``location`` as ``log_file`` (full path), ``line_no`` and ``line``.

    Large files are still read in parallel: each task numbers its own input split, and offsets are
    derived from the per-split line counts.
    """
    lines = materialize(
        spark.read.text(location).select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_block_start").alias(RANGE),
            F.monotonically_increasing_id().alias(SERIAL),
            F.col("value").alias("line"),
        )
    )
    return number_rows(lines, ["log_file"], "line_no").select(
        "log_file", "line_no", "line"
    )


def restore_files(
    lines: DataFrame, location: str, named_by_folder: bool = False
) -> None:
    """Write archived log lines as plain text to a directory that must not already exist.

    With ``named_by_folder``, the output is partitioned into ``log_file=<name>`` directories.
    Names are URL-encoded because some file systems reject certain characters.
    """
    if named_by_folder:
        encoded = lines.select(F.url_encode("log_file").alias("log_file"), "line")
        encoded.write.partitionBy("log_file").text(location)
    else:
        lines.select("line").write.text(location)


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse and validate the ``line`` column.

    Adds the 13 action fields, ``field_count``, ``reason`` and ``bad_field``. ``reason`` is null
    for a well-formed line, ``short`` if it has too few fields, and ``number`` if the field named
    in ``bad_field`` is not a 64-bit integer. Fields after the 13th are ignored. With ``strict``,
    the first malformed line fails the job.
    """

    def get_field(name: str) -> Column:
        return F.get("_fields", ACTION_COLUMNS.index(name))

    # The generator blocks predicate pushdown. Without it, a filter on `reason` would be pushed
    # below the projection and re-evaluate the split for every field.
    validation_columns = F.inline(
        F.array(
            F.struct(
                F.size("_fields").alias("field_count"),
                *[
                    strict_integer(get_field(name)).alias(name)
                    for name in NUMBER_COLUMNS
                ],
            )
        )
    )
    has_missing_fields = F.col("field_count") < len(ACTION_COLUMNS)
    invalid_field = F.coalesce(
        *[F.when(F.col(name).isNull(), name) for name in NUMBER_COLUMNS]
    )
    fields = [
        n if n in NUMBER_COLUMNS else get_field(n).alias(n) for n in ACTION_COLUMNS
    ]
    parsed = (
        lines.withColumn("_fields", F.split("line", FIELD_SEPARATOR))
        .select("*", validation_columns)
        .select(
            *lines.columns,
            *fields,
            "field_count",
            F.when(has_missing_fields, "short")
            .when(invalid_field.isNotNull(), "number")
            .alias("reason"),
            F.when(~has_missing_fields, invalid_field).alias("bad_field"),
        )
    )
    if not strict:
        return parsed
    details = F.to_json(F.struct("reason", "bad_field", *lines.columns))
    error_expr = F.raise_error(F.concat(F.lit("malformed log line: "), details))
    return parsed.filter(F.when(is_well_formed(), True).otherwise(error_expr))


def is_well_formed() -> Column:
    """Return a predicate matching the valid rows produced by :func:`parse_lines`."""
    return F.col("reason").isNull()


@contextmanager
def reporting_malformed_lines() -> Iterator[None]:
    """Re-raise a task failure from strict parsing as :class:`MalformedLineError`."""
    try:
        yield
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise MalformedLineError(error.getMessageParameters()["errorMessage"]) from None


def read_log(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = ACTION_COLUMNS,
    strict: bool = False,
) -> ParsedLog:
    """Parse the text files under ``location`` once and materialize the given action columns.

    Malformed lines are skipped and counted in the same pass. With ``strict``, the first one
    raises :class:`MalformedLineError`.
    """
    metrics = Observation()
    parsed = parse_lines(scan_lines(spark.read, location), strict).observe(
        metrics, F.count("*").alias("lines"), F.count("reason").alias("skipped")
    )
    with reporting_malformed_lines():
        actions = materialize(parsed.filter(is_well_formed()).select(*columns))
    _log_skipped_lines(location, metrics.get["lines"], metrics.get["skipped"])
    return ParsedLog(actions, metrics.get["lines"], metrics.get["skipped"])


def count_categories(
    spark: SparkSession, location: str, strict: bool = False
) -> tuple[DataFrame, int, int]:
    """Return click, order and payment counts per category, plus total and skipped line counts.

    All counts come from a single aggregation over the text files, so the log is never materialized.
    """
    exploded_ids = F.posexplode_outer(F.when(is_well_formed(), extract_category_ids()))
    counts = (
        parse_lines(scan_lines(spark.read, location), strict)
        .select(
            "reason",
            get_action_type().alias("action"),
            exploded_ids.alias("entry_no", "category_id"),
        )
        .groupBy("category_id")
        .agg(
            *count_by_action_type(F.col("action")),
            F.count_if(F.coalesce("entry_no", F.lit(0)) == 0).alias("lines"),
            F.count("reason").alias("skipped"),
        )
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("lines", "skipped")
    ]
    with reporting_malformed_lines():
        counts, (line_count, skipped_count) = materialize_with_aggregate(
            counts, F.struct(*totals)
        )
    _log_skipped_lines(location, line_count, skipped_count)
    return (
        counts.dropna(subset="category_id").drop("lines", "skipped"),
        line_count,
        skipped_count,
    )


def _log_skipped_lines(location: str, line_count: int, skipped_count: int) -> None:
    level = logging.WARNING if skipped_count else logging.INFO
    logger.log(
        level, "skipped %d of %d lines in %s", skipped_count, line_count, location
    )
