"""Versioned Parquet tables with atomic writes.

Each write goes to a new directory and is committed by a numbered marker listing the directories in that version.
As a result, incomplete writes are never visible, a job can read the table it is overwriting, and writing a given
version is idempotent. No data is renamed or deleted, which suits object stores. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.cleaning import enforce_schema
from marquee.runtime import filesystem
from marquee.runtime.workspace import NO_SUCCESS_FILE
from marquee.schemas import STRING, struct
from marquee.sources.markers import MarkerStore
from marquee.sources.tables import Table, check_stored_types, empty_frame

# A version's manifest: maps each directory (relative to the table root, oldest first) to its number of writes.
PartitionVersions = dict[str, int]

# Maximum number of keys to push down to a scan as an IN filter.
LISTED_KEYS = 100


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully overwritten by each write. Earlier versions stay readable by version number.

    Rows are shuffled by the partition columns before a write to produce fewer, larger files. If partitions are so
    coarse that a write touches only a few, set ``rebalance=False`` to skip that shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    rebalance: bool = True

    @property
    def versions(self) -> MarkerStore:
        """The commit markers of the published versions."""
        return MarkerStore(self.spark, f"{self.path}/_published")

    def folders(self, version: int | None = None) -> list[str]:
        """Return all data directories needed to read the table as of ``version`` (default: latest)."""
        return [f"{self.path}/{folder}" for folder in self._parts(version)]

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Commit ``df`` as ``version`` (default: next) and return the row count, or 0 if already published."""
        latest_version = self.versions.highest()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        elif version in self.versions:
            return 0
        elif latest_version is not None and version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot go back to {version}"
            )
        previous_manifest = self._parts(latest_version)
        name, row_count = self._write(df, version)
        self.versions.add(
            version, json.dumps(self._combined(previous_manifest, name, version))
        )
        return row_count

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). The result is empty before the first version."""
        return self._valid(self._scan(self.folders(version)))

    def check_types(self) -> None:
        """Raise ``SchemaError`` if any current file differs from the declared schema."""
        non_empty_folders = [
            folder
            for folder in self.folders()
            if filesystem.names_in(self.spark, folder)
        ]
        check_stored_types(
            self.spark, non_empty_folders, self.schema, self.partition_by
        )

    def _parts(self, version: int | None) -> PartitionVersions:
        resolved_version = self.versions.highest(version)
        if resolved_version is not None:
            return json.loads(self.versions[resolved_version])
        if self._has_former_layout():
            raise ValueError(
                f"{self.path} keeps its markers inside its version folders; rebuild it under a new path"
            )
        return {}

    def _has_former_layout(self) -> bool:
        """Detect the legacy layout (markers inside version directories), so it is not mistaken for an empty table."""
        return not filesystem.exists(self.spark, self.versions.folder) and any(
            filesystem.exists(self.spark, f"{self.path}/{name}/_PUBLISHED")
            for name in filesystem.names_in(self.spark, self.path)
            if name.startswith("version=")
        )

    def _write(self, df: DataFrame, version: int) -> tuple[str, int]:
        name = f"version={version:012d}_{uuid.uuid4().hex[:12]}"
        output_df = self._arranged(enforce_schema(df, self.schema))
        observation = Observation()
        writer = output_df.observe(
            observation, F.expr("count(*) AS rows")
        ).write.options(**NO_SUCCESS_FILE)
        writer.partitionBy(*self.partition_by).parquet(f"{self.path}/{name}")
        return name, observation.get["rows"]

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Apply the table's physical layout to ``rows`` before writing."""
        return (
            rows.hint("rebalance", *self.partition_by)
            if self.partition_by and self.rebalance
            else rows
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read ``folders``, adding a ``version`` column taken from the directory names."""
        scan_schema = struct(self.schema, version=STRING)
        if not folders:
            return empty_frame(self.spark, scan_schema)
        return (
            self.spark.read.schema(scan_schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def _valid(self, scan_df: DataFrame) -> DataFrame:
        """Return the scanned rows that have not been superseded by a later write."""
        return scan_df.select(*self.schema.names)

    def _combined(
        self, previous_manifest: PartitionVersions, name: str, version: int
    ) -> PartitionVersions:
        """Build the new manifest after the directory ``name`` has been written."""
        return {name: 1}


@dataclass(frozen=True)
class BatchTable(VersionedTable):
    """A versioned table that each write appends to. An explicit version number makes an append idempotent.

    Whenever ``merge_after`` directories contain the same number of writes, they are compacted into one. After n
    writes, a read opens at most about ``merge_after`` * log(n) directories, and a row is rewritten log(n) times.
    """

    merge_after: int = 16

    def _combined(
        self, previous_manifest: PartitionVersions, name: str, version: int
    ) -> PartitionVersions:
        manifest = previous_manifest | {name: 1}
        while (
            len(
                same_tier := [
                    folder for folder in manifest if manifest[folder] == manifest[name]
                ]
            )
            >= self.merge_after
        ):
            compacted_df = self._valid(
                self._scan([f"{self.path}/{folder}" for folder in same_tier])
            )
            name, _ = self._write(compacted_df, version)
            manifest[name] = sum(manifest.pop(folder) for folder in same_tier)
        return manifest


@dataclass(frozen=True)
class KeyedTable(BatchTable):
    """A merge-on-read upsert table. Each write stores only its own rows, which replace all rows for those keys."""

    key: str = field(kw_only=True)

    def read_for(self, keys: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows matching ``keys``, a materialized DataFrame. If it is small, no other rows are shuffled.

        Files are sorted by key, so for a few keys the scan uses Parquet statistics to skip row groups and pages.
        """
        scan_df = self._scan(self.folders(version))
        keys = keys.select(self.key)
        if len(key_rows := keys.take(LISTED_KEYS + 1)) <= LISTED_KEYS:
            return self._valid(
                scan_df.filter(F.col(self.key).isin([key for (key,) in key_rows]))
            )
        return self._valid(scan_df.join(keys, self.key, "left_semi"))

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return (
            super()._arranged(rows).sortWithinPartitions(*self.partition_by, self.key)
        )

    def _valid(self, scan_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(F.desc("version"))
        )
        return super()._valid(
            scan_df.withColumn("_age", version_rank).filter("_age = 1")
        )


class PartitionTable(VersionedTable):
    """A table with dynamic partition overwrite: a write replaces only the top-level partitions it has rows for."""

    def _combined(
        self, previous_manifest: PartitionVersions, name: str, version: int
    ) -> PartitionVersions:
        written_partitions = [
            entry
            for entry in filesystem.names_in(self.spark, f"{self.path}/{name}")
            if "=" in entry
        ]
        retained_folders = [
            folder
            for folder in previous_manifest
            if folder.partition("/")[2] not in written_partitions
        ]
        return dict.fromkeys(
            [
                *retained_folders,
                *(f"{name}/{partition}" for partition in written_partitions),
            ],
            1,
        )


class RewritableTable(Table):
    """An append-only table that maintenance jobs can fully rewrite. Later reads and appends use the rewritten copy."""

    @property
    def _rewrites(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}_rewritten", self.schema, self.partition_by
        )

    def folder(self) -> str:
        return next(iter(self._rewrites.folders()), self.path)

    def publish(self, df: DataFrame) -> int:
        """Overwrite the table and return the new row count. Readers see the previous data until the write commits."""
        return self._rewrites.publish(df)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.publish(df)
    return table.read()
