"""Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoptrail.sources.schema import ACTION_COLUMNS, ACTION_SCHEMA
from shoptrail.sources.textlog import scan_lines
from shoptrail.storage.folder import Folder

# Approximate input size per micro-batch when processing a backlog.
BATCH_BYTES = 256 * 2**30

# By default, Spark ignores new files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def watch_actions(
    spark: SparkSession, location: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream actions from a Parquet directory or a single Parquet file."""
    reader = _create_stream_reader(spark, batch_bytes).schema(ACTION_SCHEMA)
    if not Folder(spark, location).exists():
        # The file source requires a directory or a glob, so build a glob matching the single file.
        parent, separator, file_name = location.rpartition("/")
        location = f"{parent}{separator}{{{file_name}}}"
    return reader.parquet(location).select(*ACTION_COLUMNS)


def watch_log_files(
    spark: SparkSession,
    location: str,
    batch_bytes: int = BATCH_BYTES,
    named_by_folder: bool = False,
) -> DataFrame:
    """Stream the text files in a directory as rows of ``log_file`` and ``line``.

    Each file is read once, so it must be complete when it appears.
    """
    return scan_lines(
        _create_stream_reader(spark, batch_bytes), location, named_by_folder
    )


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
