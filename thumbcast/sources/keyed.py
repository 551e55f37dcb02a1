"""Upserts on plain Parquet directories."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from thumbcast.operators.ordering import latest_per_key
from thumbcast.sources.runs import Folder
from thumbcast.sources.sinks import read_output_tables


class KeyedTable:
    """A merge-on-read table with one row per non-null key, stored as a snapshot plus versioned deltas.

    An upsert writes only the changed rows and becomes visible to readers once committed. After ``max_changes`` deltas,
    the next upsert compacts the table into a new snapshot to keep reads cheap.
    """

    def __init__(
        self, folder: Folder, key: str, schema: StructType, max_changes: int = 16
    ):
        self.folder = folder
        self.key = key
        self.schema = schema
        self.max_changes = max_changes

    def next_version(self) -> int:
        """Return the latest version plus one, or 0 for a new table."""
        part_names = self.folder.part_names()
        return int(part_names[-1].removeprefix("version-")) + 1 if part_names else 0

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._merge(self._layers())

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or replace rows by key. Versions already committed are skipped, so batch replays are idempotent."""
        part_name = f"version-{version:09d}"
        if self.folder.part(part_name):
            return
        version_dfs = self._layers()
        is_snapshot = not version_dfs or len(version_dfs) > self.max_changes
        changes_df = changes_df.select(*self.schema.names)
        with self.folder.new_part(part_name, snapshot=is_snapshot) as part:
            part.write(
                "table",
                self._merge([*version_dfs, changes_df]) if is_snapshot else changes_df,
            )

    def _layers(self) -> list[DataFrame]:
        """Return the latest snapshot and all subsequent deltas, oldest first."""
        version_dfs = []
        for part_name in reversed(self.folder.part_names()):
            part = self.folder.part(part_name)
            version_dfs.insert(
                0,
                read_output_tables(
                    self.folder.spark, [part.path("table")], self.schema
                ),
            )
            if part.figures["snapshot"]:
                break
        return version_dfs

    def _merge(self, version_dfs: list[DataFrame]) -> DataFrame:
        if len(version_dfs) < 2:
            return (
                version_dfs[0]
                if version_dfs
                else read_output_tables(self.folder.spark, [], self.schema)
            )
        snapshot_df, *delta_dfs = version_dfs
        indexed_dfs = (
            delta_df.withColumn("_layer", lit(index))
            for index, delta_df in enumerate(delta_dfs)
        )
        latest_df = latest_per_key(
            reduce(DataFrame.unionByName, indexed_dfs), self.key, ["_layer"]
        )
        return (
            snapshot_df.join(latest_df, self.key, "left_anti")
            .unionByName(latest_df)
            .select(*self.schema.names)
        )
