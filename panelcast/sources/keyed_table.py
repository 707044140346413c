"""A copy-on-write Parquet table that supports upserts and deletes by key, rewriting only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64, year
from pyspark.sql.types import DateType, StructType

from panelcast.cluster import (
    broadcast_if_small,
    local_frame,
    materialize,
    task_count,
    tasks_for_rows,
)
from panelcast.operators.columns import any_null
from panelcast.sources import storage

_PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, stored as one directory of plain Parquet per partition.

    A commit merges its changes into the affected partitions, writes them to a new directory with a manifest of all
    partition locations, and then creates a commit marker. Readers use the latest marker, so they never see a partial
    commit. Older directories are retained because readers may still be using them. Concurrent writers are unsupported.

    Attributes:
        schema: The table schema as a DDL string.
        keys: The primary key columns. Must not be null.
        partition_by: The column to hash-partition on, by default the first key. Must be determined by the keys.
        n_partitions: Partition count for a new table, by default one per shuffle task. Ignored for existing tables.
        by_year: Partition a new table by the year of `partition_by` (a date or a year) instead of by hash. Suits
            loads that cover every series but only a few months. A large year is still written by multiple tasks.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    partition_by: str | None = None
    n_partitions: int | None = None
    by_year: bool = False

    def read(self, needed: DataFrame | None = None) -> DataFrame:
        """Read the latest committed snapshot.

        Args:
            needed: A materialized DataFrame with a subset of the columns, used as a semi-join filter.
                If it includes the partition column, unreferenced partitions are pruned.
        """
        n_partitions, live_dirs = self._layout()
        if (
            needed is not None
            and live_dirs
            and self._partition_column in needed.columns
        ):
            live_dirs = {
                name: live_dirs[name]
                for name in self._touched(needed, n_partitions)
                if name in live_dirs
            }
        df = self._scan(live_dirs)
        if needed is None or not live_dirs:
            return df
        return df.join(broadcast_if_small(needed), needed.columns, "left_semi").select(
            df.columns
        )

    def commit(self, changes: DataFrame, deleted: Column | bool = False) -> DataFrame:
        """Upsert `changes` by key and return the upserted rows.

        `changes` must have at most one row per key. Where `deleted` is true, the key is deleted instead.
        """
        typed_columns = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]
        changes = materialize(
            changes.select(*typed_columns, lit(deleted).alias("_deleted"))
        )
        n_partitions, live_dirs = self._layout()
        affected_dirs = {
            name: live_dirs.pop(name)
            for name in self._touched(changes, n_partitions)
            if name in live_dirs
        }
        self._write(
            self._merged(self._scan(affected_dirs), changes, n_partitions),
            n_partitions,
            live_dirs,
        )
        return changes.where(~col("_deleted")).drop("_deleted")

    def superseding(self, df: DataFrame, version_col: str) -> DataFrame:
        """Return the rows whose key is new or whose `version_col` is greater than the stored version.

        Adds a `stored` struct holding the existing row, if any. `df` is read more than once and should be
        materialized.
        """
        existing_df = self.read(needed=df.select(*self.keys)).select(
            *self.keys, struct("*").alias("stored")
        )
        is_newer = col("stored").isNull() | (
            col(version_col) > col("stored")[version_col]
        )
        return df.join(existing_df, list(self.keys), "left").where(is_newer)

    def _commits(self) -> list[str]:
        return storage.list_names(self.spark, f"{self.path}/commits")

    def _layout(self) -> tuple[int | None, dict[str, str]]:
        """Return the hash partition count (None if partitioned by year) and each non-empty partition's directory."""
        if not (commits := self._commits()):
            return (
                None if self.by_year else self.n_partitions or task_count(self.spark)
            ), {}
        manifest = storage.read_json(
            self.spark, f"{self.path}/data/{commits[-1]}/_layout.json"
        )
        if "folders" not in manifest:
            raise ValueError(
                f"{self.path} is stored as batches of changes; rebuild the table in a new folder"
            )
        return manifest["n_partitions"], manifest["folders"]

    @property
    def _partition_column(self) -> str:
        return self.partition_by or self.keys[0]

    def _partition(self, n_partitions: int | None) -> Column:
        field = StructType.fromDDL(self.schema)[self._partition_column]
        value = col(field.name).cast(field.dataType)
        if n_partitions is None:
            return (
                year(value) if isinstance(field.dataType, DateType) else value
            ).alias(_PARTITION_COLUMN)
        return pmod(xxhash64(value), n_partitions).alias(_PARTITION_COLUMN)

    def _touched(self, df: DataFrame, n_partitions: int | None) -> list[str]:
        return [
            f"{_PARTITION_COLUMN}={value}"
            for (value,) in df.select(self._partition(n_partitions))
            .distinct()
            .collect()
        ]

    def _scan(self, partition_dirs: dict[str, str]) -> DataFrame:
        if not partition_dirs:
            return local_frame(self.spark, [], self.schema)
        paths = [
            f"{self.path}/data/{commit_dir}/{name}"
            for name, commit_dir in partition_dirs.items()
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _merged(
        self, existing_df: DataFrame, changes: DataFrame, n_partitions: int | None
    ) -> DataFrame:
        """Apply the changes and add the partition column. A single sort serves both key matching and file layout."""
        new_df = changes.withColumn("_is_new", lit(True))
        is_new = col("_is_new")
        sort_keys = [_PARTITION_COLUMN, *self.keys]
        df = new_df.unionByName(existing_df, allowMissingColumns=True).select(
            "*", self._partition(n_partitions)
        )
        n_tasks = tasks_for_rows(self.spark, df.count())
        partitioned_df = (
            df.repartitionByRange(n_tasks, *sort_keys)
            if n_tasks
            else df.repartitionByRange(*sort_keys)
        )
        is_unchanged = F.max(is_new).over(
            Window.partitionBy(*sort_keys)
        ).isNull() | any_null(self.keys)
        should_keep = when(is_new, ~col("_deleted")).otherwise(is_unchanged)
        return (
            partitioned_df.withColumn("_stays", should_keep)
            .where("_stays")
            .select(*existing_df.columns, _PARTITION_COLUMN)
        )

    def _write(
        self, df: DataFrame, n_partitions: int | None, unchanged_dirs: dict[str, str]
    ) -> None:
        """Commit a new snapshot consisting of `df` and the partitions in `unchanged_dirs`."""
        commit_no = 1 + max(
            (int(name.partition("-")[0]) for name in self._commits()), default=0
        )
        commit_dir = f"{commit_no:09d}-{uuid.uuid4().hex}"
        path = f"{self.path}/data/{commit_dir}"
        df.write.parquet(path, partitionBy=_PARTITION_COLUMN)
        new_dirs = {
            name: commit_dir
            for name in storage.list_names(self.spark, path)
            if name.startswith(_PARTITION_COLUMN)
        }
        manifest = {"n_partitions": n_partitions, "folders": unchanged_dirs | new_dirs}
        storage.write_json(self.spark, f"{path}/_layout.json", manifest)
        storage.create_marker(self.spark, f"{self.path}/commits/{commit_dir}")
