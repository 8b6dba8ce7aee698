"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared directory configured in ``spark.checkpoint.dir``. Each gets a
new subdirectory, and only those subdirectories are ever deleted.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoptrail.storage.folder import Folder

_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_active_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "open_folder", default=None
)


def get_checkpoint_location(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if location:
        return location
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback directory for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="shoptrail-", ignore_cleanup_errors=True)


class ScratchFolder(Folder):
    """A new temporary directory, deleted when its ``with`` block or the application exits.

    Within the block, :func:`materialize` writes to this directory and new scratch directories are
    nested under it. Long-running applications should wrap each unit of work in a block so that
    intermediate results do not accumulate.
    """

    def __init__(self, spark: SparkSession):
        active_dir = _active_folder.get()
        parent = active_dir.location if active_dir else get_checkpoint_location(spark)
        super().__init__(spark, f"{parent}/shoptrail-{uuid.uuid4().hex}")
        self.make()
        if not active_dir:
            self._fs.deleteOnExit(self._path)

    def __enter__(self) -> ScratchFolder:
        self._token = _active_folder.set(self)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _active_folder.reset(self._token)
        self.remove()

    def remove(self) -> None:
        """Recursively delete this directory."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to this directory as Parquet and return a DataFrame over the output."""
        location = f"{self.location}/{uuid.uuid4().hex}"
        rows.write.option(_WRITE_SUCCESS_MARKER, False).parquet(location)
        return self._spark.read.schema(rows.schema).parquet(location)


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up by the time the application exits."""
    return f"{ScratchFolder(spark).location}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once and truncate its lineage.

    The result is a Parquet table. Unlike a checkpoint, it supports column pruning and gives the
    optimizer accurate size statistics, so it is broadcast exactly when it is small enough.
    """
    return (_active_folder.get() or ScratchFolder(rows.sparkSession)).keep(rows)


def materialize_with_aggregate(
    rows: DataFrame,
    aggregate: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute ``aggregate`` in the same pass."""
    observation = Observation()
    materialized = materialize_fn(rows.observe(observation, aggregate.alias("value")))
    return materialized, observation.get["value"]


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate results."""
    output_dir = _active_folder.get() or ScratchFolder(spark)
    with ScratchFolder(spark):
        return output_dir.keep(compute())


class IterationState:
    """Materialized state of an iterative algorithm. Saving a new state deletes the previous one."""

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, which may depend on the previous one."""
        return self.keep_only(rows.sparkSession, lambda: rows)

    def keep_only(
        self, spark: SparkSession, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Save the result of ``compute`` as the next state and delete its intermediate results."""
        state_dir = ScratchFolder(spark)
        with ScratchFolder(spark):
            materialized = state_dir.keep(compute())
        if self._folder:
            self._folder.remove()
        self._folder = state_dir
        return materialized

    def keep_with(self, rows: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
        """Materialize the next iteration's state and compute ``aggregate`` in the same pass."""
        return materialize_with_aggregate(rows, aggregate, self.keep)
