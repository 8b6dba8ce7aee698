"""Change the number or size of a corpus's shards with minimal data movement.

A shard is a list of Parquet files. When resharding, each shard keeps its leading rows up to its new
capacity. A minimum-cost flow assigns the rest, in contiguous blocks, to shards with spare capacity.
Only files that lose a block are rewritten; the new manifest references the others in place. Text
is never shuffled, and existing files are never modified or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.llm.rows import join_results, get_unique_column_name
from shoptrail.llm.transport import min_cost_flow
from shoptrail.plans.joins import skew_join
from shoptrail.storage.scratch import ScratchFolder, materialize

# Fixed per-row overhead for the id, added to the text size.
_ROW_BYTES = 8

# Length of a run: consecutive rows in a file whose sizes are summed by a single task.
_ROWS_PER_RUN = 16_384


def get_row_size_bytes(text: Column) -> Column:
    """Return the row size in bytes: the UTF-8 text length (0 if null) plus the id overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + _ROW_BYTES


def plan_transfers(
    sizes: Sequence[int], capacities: Sequence[int], costs: np.ndarray | None = None
) -> list[tuple[int, int, int]]:
    """Return minimum-cost ``(source, target, bytes)`` transfers that bring shards within capacity.

    Shards with no entry in ``capacities`` are drained, and those with no entry in ``sizes`` are
    new. ``costs[a, b]`` is the per-byte cost from a to b, e.g. 1 within a rack and 10 across
    racks. It defaults to 1.
    """
    headroom = np.zeros(max(len(sizes), len(capacities)), np.int64)
    headroom[: len(capacities)] += np.array(capacities, np.int64)
    headroom[: len(sizes)] -= np.array(sizes, np.int64)
    sources = np.flatnonzero(headroom < 0)
    targets = np.flatnonzero(headroom > 0)
    default_costs = np.ones((len(sources), len(targets)), np.int8)
    edge_costs = (
        default_costs if costs is None else np.asarray(costs)[np.ix_(sources, targets)]
    )
    flow = min_cost_flow(-headroom[sources], headroom[targets], edge_costs)
    return [
        (int(sources[a]), int(targets[b]), int(flow[a, b]))
        for a, b in np.argwhere(flow)
    ]


@dataclass(frozen=True)
class ShardManifest:
    """The ordered Parquet ``files`` of each shard. All files share the same ``schema``."""

    spark: SparkSession
    schema: StructType
    files: list[list[str]]

    @classmethod
    def of_table(
        cls, spark: SparkSession, location: str, at_most: int
    ) -> ShardManifest:
        """Create one shard per file, assigning files round-robin if there are over ``at_most``.

        Only columns stored in the files are included; directory partition columns are ignored.
        """
        table = spark.read.parquet(location, recursiveFileLookup=True)
        files = sorted(table.inputFiles())
        num_shards = min(at_most, len(files))
        return cls(
            spark,
            table.schema,
            [files[shard::num_shards] for shard in range(num_shards)],
        )

    @classmethod
    def load(cls, spark: SparkSession, destination: str) -> ShardManifest:
        """Load the manifest that :meth:`reshard` wrote to ``destination``."""
        entries = (
            spark.read.parquet(f"{destination}/manifest").orderBy("shard").collect()
        )
        schema = spark.read.parquet(f"{destination}/schema").schema
        return cls(spark, schema, [row.files for row in entries])

    def read(self) -> DataFrame:
        """Read all rows, adding ``shard`` and ``slot``, a gapless 0-based index within the shard.

        Existing columns with those names are replaced.
        """
        rows, file_key, row_index = self._scan(self.files)
        counts = (
            rows.groupBy(file_key.alias("key")).count().join(self._listing(), "key")
        )
        end = F.sum("count").over(Window.partitionBy("shard").orderBy("rank"))
        file_offsets = materialize(
            counts.select("key", "shard", (end - F.col("count")).alias("slot"))
        )
        position_col = get_unique_column_name(rows, "place")
        indexed = rows.withColumn(
            position_col, F.struct(file_key.alias("file"), row_index.alias("row"))
        )
        defaults = dict.fromkeys(("shard", "slot"), F.lit(None))
        joined = join_results(
            indexed, F.col(position_col)["file"], file_offsets, defaults
        )
        return joined.withColumn(
            "slot", F.col("slot") + F.col(position_col)["row"]
        ).drop(position_col)

    def reshard(
        self,
        capacities: int | Sequence[int],
        destination: str,
        costs: np.ndarray | None = None,
    ) -> ShardManifest:
        """Reshard to the given byte ``capacities``, or to that many equal shards if given an int.

        New files and the manifest are written to ``destination``, which must be unused. The
        manifest is written last, so incomplete output cannot be loaded. See :func:`plan_transfers`
        for ``costs``.

        Rows are never split. Each is assigned by its midpoint byte offset, so a shard can deviate
        from its capacity by half a row per split point. Rows are identified by position, not value,
        so nulls, duplicate rows and duplicate texts need no special handling. All columns are
        preserved regardless of name. Empty input produces empty shards.
        """
        with ScratchFolder(self.spark):
            runs, row_sizes = self._measure()
            bytes_by_shard = dict(runs.groupBy("shard").sum("bytes").collect())
            shard_sizes = [
                bytes_by_shard.get(shard, 0) for shard in range(len(self.files))
            ]
            if isinstance(capacities, int):
                capacities = [-(-sum(shard_sizes) // capacities)] * capacities
            blocks = self._blocks(
                runs,
                row_sizes,
                shard_sizes,
                plan_transfers(shard_sizes, capacities, costs),
            )
            affected_df = (
                blocks.filter(F.col("new_shard") != F.col("shard"))
                .select("key")
                .distinct()
            )
            affected_keys = {row.key for row in affected_df.collect()}
            new_files = self._rewrite(affected_keys, blocks, f"{destination}/files")

        files = [[] for _ in capacities]
        for shard_files, old_files in zip(files, self.files):
            shard_files += [
                file
                for file in old_files
                if _normalize_file_uri(file) not in affected_keys
            ]
        for file in new_files:
            files[int(re.search(r"=(\d+)/[^/]+$", file)[1])].append(file)
        self._scan([])[0].write.parquet(f"{destination}/schema")
        manifest_data = {
            "shard": range(len(files)),
            "files": pa.array(files, pa.list_(pa.string())),
        }
        manifest = self.spark.createDataFrame(pa.table(manifest_data))
        manifest.coalesce(1).write.parquet(f"{destination}/manifest")
        return ShardManifest(self.spark, self.schema, files)

    def _scan(self, files: list[list[str]]) -> tuple[DataFrame, Column, Column]:
        """Return the rows of ``files``, plus columns for the file key and per-file row index."""
        rows = self._parquet(
            [unquote(file) for shard_files in files for file in shard_files]
        )
        metadata = rows.metadataColumn("_metadata")
        return (
            rows,
            F.regexp_replace(metadata["file_path"], ":/+", ":/"),
            metadata["row_index"],
        )

    def _parquet(self, paths: list[str]) -> DataFrame:
        """Read ``paths`` literally, without glob expansion or partition discovery."""
        escaped = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        return self.spark.read.schema(self.schema).parquet(
            *escaped, recursiveFileLookup=True
        )

    def _listing(self) -> DataFrame:
        """Return each file's ``key``, ``shard`` and ``rank`` within that shard."""
        entries = [
            {"key": _normalize_file_uri(file), "shard": shard, "rank": rank}
            for shard, shard_files in enumerate(self.files)
            for rank, file in enumerate(shard_files)
        ]
        schema = pa.schema(
            {"key": pa.string(), "shard": pa.int32(), "rank": pa.int32()}
        )
        return self.spark.createDataFrame(pa.Table.from_pylist(entries, schema))

    def _measure(self) -> tuple[DataFrame, DataFrame]:
        """Return each run's ``bytes`` and ``offset`` within its shard, and each row's size."""
        rows, file_key, row_index = self._scan(self.files)
        run_index = F.floor(row_index / _ROWS_PER_RUN)
        row_sizes = rows.select(
            file_key, run_index, row_index, get_row_size_bytes(F.col("text"))
        )
        row_sizes = materialize(row_sizes.toDF("key", "run", "row", "size"))
        runs = row_sizes.groupBy("key", "run").agg(F.sum("size").alias("bytes"))
        end = F.sum("bytes").over(Window.partitionBy("shard").orderBy("rank", "run"))
        run_offsets = runs.join(self._listing(), "key").withColumn(
            "offset", end - F.col("bytes")
        )
        return materialize(run_offsets), row_sizes

    def _blocks(
        self,
        runs: DataFrame,
        row_sizes: DataFrame,
        shard_sizes: list[int],
        transfers: list[tuple],
    ) -> DataFrame:
        """Split runs into blocks of rows, each with its ``first_row`` and ``new_shard``."""
        splits = [[{"start": 0, "to": shard}] for shard in range(len(shard_sizes))]
        remaining = list(shard_sizes)
        for source, target, num_bytes in transfers:
            remaining[source] -= num_bytes
            splits[source].insert(-1, {"start": remaining[source], "to": target})
        splits_type = pa.list_(pa.struct({"start": pa.int64(), "to": pa.int32()}))
        plan = {
            "shard": pa.array(range(len(splits)), pa.int32()),
            "cuts": pa.array(splits, splits_type),
        }
        run_plans = materialize(
            runs.join(self.spark.createDataFrame(pa.table(plan)), "shard")
        )

        end = F.sum("size").over(Window.partitionBy("key", "run").orderBy("row"))
        rows = skew_join(row_sizes.withColumn("end", end), run_plans, ["key", "run"])
        midpoint = F.col("offset") + F.col("end") - F.col("size") / 2
        new_shard = _get_target_shard(F.col("cuts"), midpoint).alias("new_shard")
        blocks = rows.groupBy("key", "run", "shard", new_shard)
        return materialize(blocks.agg(F.min("row").alias("first_row")))

    def _rewrite(
        self, affected_keys: set[str], blocks: DataFrame, location: str
    ) -> list[str]:
        """Rewrite the affected files partitioned by target shard and return the new file paths."""
        if not affected_keys:
            return []
        affected_files = [
            [file for file in files if _normalize_file_uri(file) in affected_keys]
            for files in self.files
        ]
        rows, file_key, row_index = self._scan(affected_files)
        position_col = get_unique_column_name(rows, "place")
        shard_col = get_unique_column_name(rows, "shard")
        run_key = F.struct(
            file_key.alias("key"), F.floor(row_index / _ROWS_PER_RUN).alias("run")
        )
        indexed = rows.withColumn(
            position_col, F.struct(run_key.alias("run"), row_index.alias("row"))
        )

        split = F.struct(
            F.col("first_row").alias("start"), F.col("new_shard").alias("to")
        )
        splits = blocks.groupBy(F.struct("key", "run").alias("key")).agg(
            F.sort_array(F.collect_list(split), asc=False).alias(shard_col)
        )
        (
            join_results(
                indexed,
                F.col(position_col)["run"],
                materialize(splits),
                {shard_col: F.lit(None)},
            )
            .withColumn(
                shard_col,
                _get_target_shard(F.col(shard_col), F.col(position_col)["row"]),
            )
            .sortWithinPartitions(shard_col, position_col)
            .drop(position_col)
            .write.partitionBy(shard_col)
            .parquet(location, compression="zstd")
        )
        return sorted(self._parquet([location]).inputFiles())


def _normalize_file_uri(uri: str) -> str:
    """Normalize to one slash after the scheme; Spark uses one or three for URIs with no host."""
    return re.sub(":/+", ":/", uri)


def _get_target_shard(splits: Column, position: Column) -> Column:
    """Return the shard of the nearest split at or before ``position``. Expects descending order."""
    return F.get(F.filter(splits, lambda split: split["start"] <= position), 0)["to"]


def write_shards(docs: DataFrame, num_shards: int, destination: str) -> ShardManifest:
    """Write ``docs`` with its current partitioning, then rebalance into ``num_shards`` shards."""
    docs.write.parquet(f"{destination}/initial", compression="zstd")
    manifest = ShardManifest.of_table(
        docs.sparkSession, f"{destination}/initial", num_shards
    )
    return manifest.reshard(num_shards, destination)
