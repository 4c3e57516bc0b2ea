"""Append-only tables, stored as plain directories that any Spark reader can open."""

import datetime as dt
import re
import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.operators.cleaning import SchemaError, enforce_schema
from marquee.operators.keys import null_safe_anti_join
from marquee.runtime import filesystem
from marquee.runtime.workspace import NO_SUCCESS_FILE, persisted

# Spark's part file names contain the task number and the UUID of the write job.
_WRITE_ID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.range(0).select().to(schema).limit(0)


def check_stored_types(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    """Raise :class:`SchemaError` unless the Parquet files have exactly the declared columns and types.

    The executors read every file's footer. Partition columns are skipped because directory names are untyped.
    """
    if not paths:
        return
    try:
        merged_schema = (
            spark.read.options(mergeSchema=True, recursiveFileLookup=True)
            .parquet(*paths)
            .schema
        )
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"the files in {paths} disagree on the type of a column"
        ) from error
    stored_types, declared_types = (
        {
            column.name: column.dataType.simpleString()
            for column in columns
            if column.name not in partition_by
        }
        for columns in (merged_schema, schema)
    )
    if stored_types != declared_types:
        raise SchemaError(
            f"{paths} hold {stored_types}, but {declared_types} is declared"
        )


@dataclass(frozen=True)
class Table:
    """An append-only, file-based table with a declared schema. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def folder(self) -> str:
        """Return the current data directory."""
        return self.path

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return filesystem.exists(self.spark, self.folder())

    def read(self, days: Collection[dt.date] | None = None) -> DataFrame:
        """Read the table. A table that was never written reads as empty; any other read error is raised.

        For a date-partitioned table, pass ``days`` to read only those partitions without listing the others.
        """
        folder = self.folder()
        paths = (
            [folder]
            if days is None
            else [f"{folder}/{self.partition_by[0]}={day}" for day in days]
        )
        paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .options(mode="FAILFAST", **self.options)
        )
        return (
            (reader if days is None else reader.option("basePath", folder))
            .load(paths)
            .select(*self.schema.names)
        )

    def settled(self) -> Self:
        """Complete any append that a crashed application left partially committed, and return the table.

        Call this before using the stored keys to decide what to write; otherwise the remaining rows of a partially
        committed key would be skipped. Files are committed only after all tasks have finished, so one visible file
        proves that the rest are complete. An append with no committed files is left for the job to retry.
        """
        folder = self.folder()
        partition_glob = "*=*/" * len(self.partition_by)
        pending_files = filesystem.glob_paths(
            self.spark, folder, f"_temporary/*/task_*/{partition_glob}part-*"
        )
        for write_id in {_WRITE_ID_PATTERN.search(path)[1] for path in pending_files}:
            if filesystem.glob_paths(
                self.spark, folder, f"{partition_glob}part-*-{write_id}*"
            ):
                for path in (path for path in pending_files if write_id in path):
                    filesystem.move(
                        self.spark,
                        f"{folder}/{path}",
                        f"{folder}/{path.split('/', 3)[3]}",
                    )
        return self

    def day_sizes(self) -> dict[dt.date, int]:
        """Return the size in bytes of each date partition. The table must be partitioned by a non-null date."""
        folder = self.folder()
        prefix = f"{self.partition_by[0]}="
        return {
            dt.date.fromisoformat(name.removeprefix(prefix)): filesystem.total_size(
                self.spark, f"{folder}/{name}"
            )
            for name in filesystem.names_in(self.spark, folder)
            if name.startswith(prefix)
        }

    def check_types(self) -> None:
        """Raise :class:`SchemaError` if any stored Parquet file differs from the declared schema."""
        if self.exists():
            check_stored_types(
                self.spark, [self.folder()], self.schema, self.partition_by
            )

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written. An empty batch writes nothing."""
        typed_df = enforce_schema(df, self.schema)
        # Rebalancing splits large partitions and coalesces small ones, so file sizes adapt to the data volume.
        rebalanced_df = typed_df.hint("rebalance", *self.partition_by)
        if self.partition_by:
            # A partitioned write creates no files for an empty batch, but would still create the table directory.
            return (
                self._write(rebalanced_df)
                if self.exists() or not typed_df.isEmpty()
                else 0
            )
        with persisted(typed_df):
            return 0 if typed_df.isEmpty() else self._write(rebalanced_df)

    def append_counted(self, df: DataFrame, row_count: int) -> int:
        """Append a DataFrame derived from ``row_count`` materialized rows, without an ``isEmpty`` check or shuffle."""
        return self._write(enforce_schema(df, self.schema)) if row_count else 0

    def _write(self, df: DataFrame) -> int:
        observation = Observation()
        writer = (
            df.observe(observation, F.expr("count(*) AS rows"))
            .write.format(self.format)
            .mode("append")
        )
        # Writes with the same attempt ID share a staging directory and would commit files left by a failed write.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.options(**self.options, **NO_SUCCESS_FILE).partitionBy(
            *self.partition_by
        ).save(self.folder())
        return observation.get["rows"]

    def insert_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        days: Collection[dt.date] | None = None,
    ) -> int:
        """Append rows whose key is not in the table yet (insert-only merge) and return the number inserted.

        Key matching is null-safe, so replays are idempotent. Duplicates within ``df`` are all inserted. If the key
        includes the partition date, pass the ``days`` in ``df`` to prune the other partitions.
        """
        return self.append(
            null_safe_anti_join(
                enforce_schema(df, self.schema), self.settled().read(days), keys
            )
        )


def merge_insert(
    df: DataFrame, path: str, keys: Sequence[str], schema: StructType | None = None
) -> int:
    """Run an insert-only merge into the Parquet table at ``path``, creating the table if it is missing."""
    return Table(df.sparkSession, path, (schema or df.schema).toNullable()).insert_new(
        df, keys
    )
