"""Tables stored as immutable, versioned Parquet directories.

Each version is written to a hidden staging directory and then renamed, so it appears atomically.
Publishing an existing version is a no-op, which makes it safe to retry a load, a delivery or a
micro-batch after an interruption. A table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.storage.folder import Folder
from shoptrail.storage.scratch import materialize
from shoptrail.storage.settings import default_settings

VERSION = "version"
TOMBSTONE = "withdrawn"

# A task writes this many partitions concurrently before falling back to a sort, which may spill.
_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def save(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet to a directory that must not exist yet, and read it back."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def pin_parameters(spark: SparkSession, location: str, **parameters: object) -> None:
    """Record the parameters used for ``location``, and raise if a later run uses different ones.

    Changing a parameter between runs would silently corrupt incrementally updated results.
    """
    folder = Folder(spark, f"{location}/_parameters")
    digest = hashlib.sha256(json.dumps(parameters, sort_keys=True).encode()).hexdigest()
    if folder.names() not in ([], [digest]):
        raise ValueError(
            f"{location} was not started with {parameters}; use a new folder"
        )
    (folder / digest).make()


def _list_versions(folder: Folder) -> list[int]:
    prefix = f"{VERSION}="
    return sorted(
        int(n.removeprefix(prefix)) for n in folder.names() if n.startswith(prefix)
    )


class VersionedTable:
    """``version=<n>`` directories of snapshots (:meth:`latest`) or appends (:meth:`history`)."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._schema = StructType.fromDDL(f"{schema}, {VERSION} BIGINT")
        self._partition_by = list(partition_by)
        self.columns = self._schema.names[:-1]

    def versions(self, before: int | None = None) -> list[int]:
        """Return the published version numbers in ascending order."""
        return [n for n in _list_versions(self._folder) if before is None or n < before]

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been published."""
        return self._version_folder(version).exists()

    def publish(self, version: int, df: DataFrame) -> bool:
        """Write ``df`` as ``version``. If that version exists, do nothing and return False."""
        if self.has(version):
            return False
        self._stage(df).rename_to(self._version_folder(version))
        return True

    def publish_all(self, df: DataFrame) -> None:
        """Write each row to the new version given by its ``version`` column, in a single pass.

        Versions are committed one at a time in ascending order, so an interruption leaves no gap.
        """
        staging_dir = self._stage(df, VERSION)
        for version in _list_versions(staging_dir):
            (staging_dir / f"{VERSION}={version}").rename_to(
                self._version_folder(version)
            )

    def refresh(self, df: DataFrame) -> None:
        """Publish ``df`` as a new version, unless it matches the latest one."""
        versions = self.versions()
        if versions:
            df = materialize(df.select(self.columns))
            latest_df = self.latest()
            if df.exceptAll(latest_df).union(latest_df.exceptAll(df)).isEmpty():
                return
        self.publish(max(versions, default=-1) + 1, df)

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` column."""
        if not versions:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(null_cols).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.location
        )
        locations = [
            f"{self._folder.location}/{VERSION}={version}" for version in versions
        ]
        return reader.parquet(*locations).select(self._schema.names)

    def history(self, before: int | None = None) -> DataFrame:
        """Read all versions, or only those earlier than ``before``."""
        return self.read(self.versions(before))

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version (earlier than ``before``, if given); empty if there is none."""
        if before is not None and self.has(before - 1):
            return self.read([before - 1]).drop(VERSION)
        return self.read(self.versions(before)[-1:]).drop(VERSION)

    def _stage(self, df: DataFrame, *outer_cols: str) -> Folder:
        """Write ``df`` to a hidden staging directory, partitioned first by ``outer_cols``."""
        staging_dir = self._folder / f"_staging-{uuid.uuid4().hex}"
        writer = df.select(*self.columns, *outer_cols).write
        with default_settings(df.sparkSession, _WRITE_SETTINGS):
            writer.partitionBy([*outer_cols, *self._partition_by]).parquet(
                staging_dir.location
            )
        return staging_dir

    def _version_folder(self, version: int) -> Folder:
        return self._folder / f"{VERSION}={version}"


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Each version holds only the changed rows, so the cost of an update scales with the change
    rather than the table. Reads return the latest row per key. Updates are numbered from 0. Every
    ``compact_every`` updates, a full snapshot is written and earlier versions are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 200,
    ):
        self._compact_every = compact_every
        storage_schema = f"{schema}, {TOMBSTONE} BOOLEAN"
        self._changes = VersionedTable(spark, f"{location}/changes", storage_schema)
        self._compacted = VersionedTable(spark, f"{location}/compacted", storage_schema)
        self._key = list(key)
        self.columns = self._changes.columns[:-1]

    def update(self, version: int, changes: DataFrame) -> None:
        """Upsert ``changes``. Rows where ``withdrawn`` is true are tombstones that delete a key."""
        self._publish(self._changes, version, changes)
        if (version + 1) % self._compact_every == 0:
            self._publish(self._compacted, version, self.current(before=version + 1))

    def has(self, version: int) -> bool:
        """Return whether update ``version`` has been applied."""
        return self._changes.has(version)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the current table state, or the state prior to version ``before``."""
        base_versions, delta_versions = self._live_versions(before)
        df = self._compacted.read(base_versions).unionByName(
            self._changes.read(delta_versions)
        )
        value_cols = [name for name in self._changes.columns if name not in self._key]
        return (
            df.groupBy(self._key)
            .agg(*[F.max_by(name, VERSION).alias(name) for name in value_cols])
            .filter(~F.col(TOMBSTONE))
            .select(self.columns)
        )

    def _live_versions(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest compacted version, if any, and the update versions after it."""
        base = self._compacted.versions(before)[-1:]
        updates = self._changes.versions(before)
        return base, [version for version in updates if not base or version > base[0]]

    def _publish(self, table: VersionedTable, version: int, df: DataFrame) -> None:
        if TOMBSTONE not in df.columns:
            df = df.withColumn(TOMBSTONE, F.lit(False))
        table.publish(version, df.hint("rebalance"))
