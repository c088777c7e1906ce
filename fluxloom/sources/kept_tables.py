"""Partitioned Parquet tables with idempotent incremental loads.

Every load has an ID, such as a streaming batch ID. A load is applied exactly once, regardless of retries or
where an earlier attempt failed, and it reads and writes only the affected partitions.
Each table supports one writer at a time. Data is stored as plain Parquet, by default in `<folder>/rows`.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fluxloom.functions.clock import day_of
from fluxloom.sources.folders import (
    exists,
    is_write_complete,
    list_names,
    read_json,
    read_text,
    staging_folder,
    write_json,
)
from fluxloom.sources.sinks import replace_partitions, write_partitioned
from fluxloom.sources.tables import empty_table, read_stored

DEFAULT_BUCKETS = 16
MAX_LAYERS = 32

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class PartitionSpec:
    """A partition column's name and the expression that computes it."""

    name: str
    value: Column


def partition_by_day(column: str) -> PartitionSpec:
    """Partition by the calendar day of a timestamp column."""
    return PartitionSpec("day", day_of(F.col(column)))


def partition_by_bucket(
    spark: SparkSession, folder: str, column: str, n_buckets: int
) -> PartitionSpec:
    """Hash-partition into a fixed number of buckets, for tables whose rows have no stable date.

    The bucket count is saved in `folder` on first use and reused afterwards, since stored rows cannot be rebucketed.
    """
    config_path = f"{folder}/buckets.json"
    if exists(spark, config_path):
        n_buckets = read_json(spark, config_path)["buckets"]
    else:
        write_json(spark, config_path, {"buckets": n_buckets})
    return PartitionSpec("bucket", F.pmod(F.hash(column), F.lit(n_buckets)))


def new_load_id() -> str:
    """Generate a unique ID for a load that is never replayed, because its job recomputes the pending work each run."""
    return f"run-{uuid.uuid4().hex}"


def merge_by_aggregation(
    aggregate: Callable[..., DataFrame], *extra_columns: Column
) -> MergeFunction:
    """Return a merge function that aggregates the stored and changed rows. `aggregate` must accept its own output."""
    return lambda stored, changes: aggregate(
        stored.unionByName(changes), *extra_columns
    )


def upsert_by_key(key: str) -> MergeFunction:
    """Return a merge function that upserts the changed rows, replacing all stored rows with the same key."""
    return lambda stored, changes: stored.join(
        changes.select(key).distinct(), key, "left_anti"
    ).unionByName(changes)


def _select_all_stored(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A partitioned Parquet table. Use it directly for derived data that can be rewritten at any time."""

    spark: SparkSession
    folder: str
    schema: str
    layout: PartitionSpec
    rows_folder: str | None = None

    @property
    def path(self) -> str:
        return self.rows_folder or f"{self.folder}/rows"

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def partitions(self) -> list[str]:
        """Return the sorted folder names of the stored partitions, such as `day=2024-03-01`."""
        return [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith(f"{self.layout.name}=")
        ]

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions that `rows` belong to, collecting at most one value per calendar day or bucket."""
        values_df = (
            rows.select(self.layout.value.alias("value"))
            .distinct()
            .select(F.col("value").cast("string"))
        )
        return sorted(f"{self.layout.name}={row.value}" for row in values_df.collect())

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        if partitions is None:
            return read_stored(self.spark, self.path, self.schema)
        paths = [
            f"{self.path}/{name}"
            for name in sorted(set(partitions) & set(self.partitions()))
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(self.columns)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the partitions that `rows` belong to."""
        replace_partitions(self._placed(rows), self.path, self.layout.name)

    @contextmanager
    def stored_beside(
        self, rows: DataFrame, prefilter: MergeFunction = _select_all_stored
    ) -> Iterator[DataFrame]:
        """Yield the raw stored rows of the partitions that `rows` belong to, filtered by `prefilter(stored, rows)`.
        Unless the table is empty, `rows` is cached for the duration of the block.
        """
        if not self.partitions():
            yield empty_table(self.spark, self.schema)
            return
        with cached(rows):
            yield prefilter(PartitionedTable.read(self, self.partitions_of(rows)), rows)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.select(self.columns).withColumn(self.layout.name, self.layout.value)


class StagedTable(PartitionedTable, ABC):
    """A table that stages loads so that they can safely overwrite stored rows.

    Overwriting a partition is not atomic, so a failure partway through would lose data. A load's merged
    partitions are therefore written in full to `staged/` and then copied into the table, after which a commit
    marker is written to `applied/`. A fully staged load without a marker is reapplied before any new load.
    Streaming batch IDs increase monotonically, so only the last committed ID is recorded for them.
    """

    def has_load(self, load_id: str) -> bool:
        """Recover any interrupted loads, then return whether this load has been applied."""
        self._finish_stopped_loads()
        return self._is_applied(load_id)

    def applied_loads(self) -> list[str]:
        """Recover any interrupted loads, then return the applied load IDs, excluding numeric batch IDs."""
        self._finish_stopped_loads()
        return list_names(self.spark, f"{self.folder}/applied")

    def _staged(self, name: str = "") -> str:
        return f"{self.folder}/staged/{name}"

    def _is_applied(self, load_id: str) -> bool:
        if load_id.isdecimal():
            return int(load_id) <= max(self._batch_marks().values())
        return exists(self.spark, f"{self.folder}/applied/{load_id}")

    def _batch_marks(self) -> dict[str, int]:
        """Return the batch ID in each of two marker files. Writes alternate, so a failed write leaves one intact."""
        paths = (f"{self.folder}/last_batch/{name}" for name in "ab")
        return {
            path: int(exists(self.spark, path) and read_text(self.spark, path) or -1)
            for path in paths
        }

    def _stage_and_apply(self, load_id: str, rows: DataFrame) -> None:
        with staging_folder(self.spark, self._staged(load_id)) as staging_path:
            write_partitioned(self._placed(rows), staging_path, self.layout.name)
            self._apply(load_id, staging_path)

    @abstractmethod
    def _apply(self, load_id: str, staging_path: str) -> None:
        """Overwrite the table's partitions with the staged ones and mark the load as applied."""

    def _note_applied(self, load_id: str) -> None:
        if load_id.isdecimal():
            markers = self._batch_marks()
            write_json(self.spark, min(markers, key=markers.get), int(load_id))
        else:
            write_json(
                self.spark, f"{self.folder}/applied/{load_id}", {"load": load_id}
            )

    def _finish_stopped_loads(self) -> None:
        for name in list_names(self.spark, self._staged()):
            load_id = name.rpartition(".")[0]
            if not self._is_applied(load_id) and is_write_complete(
                self.spark, self._staged(name)
            ):
                self._apply(load_id, self._staged(name))


class MergedTable(StagedTable):
    """A copy-on-write table: each load is merged into the stored rows, so any reader can use the files directly."""

    def merge(self, load_id: str, changes: DataFrame, merge_fn: MergeFunction) -> None:
        """Overwrite the partitions affected by `changes` with `merge_fn(stored, changes)`."""
        if self.has_load(load_id):
            return
        with self.stored_beside(changes) as stored:
            self._stage_and_apply(load_id, merge_fn(stored, changes))

    def _apply(self, load_id: str, staging_path: str) -> None:
        staged_df = self._placed(read_stored(self.spark, staging_path, self.schema))
        writer = staged_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.layout.name)
        self._note_applied(load_id)


@dataclass(frozen=True, eq=False, kw_only=True)
class LayeredTable(StagedTable):
    """A merge-on-read table of aggregates for frequent small loads, each of which writes only its own rows.

    A load adds a layer, `<partition>/load=<id>`, and reads merge the layers. Once a partition has `MAX_LAYERS`
    layers, the next load that writes to it compacts them into one.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    """Aggregates rows with the same key. Must accept its own output as input."""

    def add(self, load_id: str, changes: DataFrame) -> None:
        """Write a load as a new layer, compacting affected partitions that have reached `MAX_LAYERS`."""
        if self.has_load(load_id):
            return
        with cached(changes):
            affected_partitions = (
                self.partitions_of(changes) if self.partitions() else []
            )
            to_compact = [
                name
                for name in affected_partitions
                if len(self._other_layers(name, load_id)) >= MAX_LAYERS
            ]
            should_compact = F.concat(
                F.lit(f"{self.layout.name}="), self.layout.value.cast("string")
            ).isin(to_compact)
            layer_df = self._placed(changes.filter(~should_compact)).withColumn(
                "load", F.lit(load_id)
            )
            replace_partitions(layer_df, self.path, self.layout.name, "load")
            if to_compact:
                combined_df = self.layers(to_compact).unionByName(
                    changes.filter(should_compact).select(self.columns)
                )
                self._stage_and_apply(load_id, self.aggregate(combined_df))
            else:
                self._note_applied(load_id)

    def layers(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the unmerged rows, so that callers can filter them before calling `aggregate`."""
        return super().read(partitions)

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the merged rows of the whole table, or of the given partitions."""
        return self.aggregate(self.layers(partitions)).select(self.columns)

    def _other_layers(self, partition: str, load_id: str) -> set[str]:
        return set(list_names(self.spark, f"{self.path}/{partition}")) - {
            f"load={load_id}",
            "_SUCCESS",
        }

    def _apply(self, load_id: str, staging_path: str) -> None:
        for name in list_names(self.spark, staging_path):
            if name.startswith(f"{self.layout.name}="):
                df = read_stored(
                    self.spark, f"{staging_path}/{name}", self.schema
                ).withColumn("load", F.lit(load_id))
                writer = df.write.option("partitionOverwriteMode", "static")
                writer.parquet(
                    f"{self.path}/{name}", mode="overwrite", partitionBy="load"
                )
        self._note_applied(load_id)


@dataclass(frozen=True, eq=False, kw_only=True)
class AppendOnlyTable(LayeredTable):
    """An append-only table. Rows are immutable, but layers are compacted to limit the number of files."""

    aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def add_new(
        self,
        load_id: str,
        rows: DataFrame,
        prefilter: MergeFunction = _select_all_stored,
    ) -> None:
        """Deduplicate `rows` and append those not already written by another load.

        `prefilter(stored, rows)` restricts the stored rows to possible duplicates before the anti join.
        """
        if self.has_load(load_id):
            return
        incoming_df = rows.distinct()
        table_with_load_id = PartitionedTable(
            self.spark, self.folder, f"{self.schema}, load string", self.layout
        )
        with table_with_load_id.stored_beside(incoming_df, prefilter) as stored:
            existing_df = stored.filter(F.col("load") != load_id)
            join_condition = [
                incoming_df[column].eqNullSafe(existing_df[column])
                for column in incoming_df.columns
            ]
            self.add(
                load_id, incoming_df.join(existing_df, join_condition, "left_anti")
            )
