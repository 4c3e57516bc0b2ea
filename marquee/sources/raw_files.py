"""Read and write directories of raw JSON files, with one row per file."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.runtime import filesystem
from marquee.sources.tables import empty_frame

_SCAN_SCHEMA = schemas.struct(schemas.DETAIL_FILES, folder_name=schemas.STRING)


def _list_empty_files(scan_df: DataFrame) -> Iterator[tuple[str, str]]:
    """Yield the name and parent directory name of each zero-byte file, which Spark lists but does not read.

    Spark's file index keeps the same order with and without empty files, so binary search can locate each one.
    """
    file_index = scan_df._jdf.queryExecution().analyzed().relation().location()
    all_files = file_index.allFiles().toVector()
    empty_seq = all_files.take(0)
    scanned_files = (
        file_index.listFiles(empty_seq, empty_seq).head().files().toVector()
        if file_index.partitionSchema().isEmpty()
        else empty_seq
    )

    def is_mismatch(offset: int, position: int) -> bool:
        return (
            not scanned_files.apply(position)
            .fileStatus()
            .equals(all_files.apply(position + offset))
        )

    position = 0
    for offset in range(all_files.size() - scanned_files.size()):
        position = bisect_left(
            range(scanned_files.size()),
            True,
            position,
            key=partial(is_mismatch, offset),
        )
        if not (status := all_files.apply(position + offset)).getLen():
            yield status.getPath().getName(), status.getPath().getParent().getName()


def _scan(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read each file as a single text row. Return an empty DataFrame if the directory is missing."""
    if not filesystem.exists(spark, folder):
        return empty_frame(spark, _SCAN_SCHEMA)
    scan_df = spark.read.format("binaryFile").options(**options).load(folder)
    files = scan_df.selectExpr(
        "url_decode(replace(split_part(_metadata.file_path, '/', -1), '+', '%2B')) AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS landed_at",
        "string(content) AS content",
        "split_part(_metadata.file_path, '/', -2) AS folder_name",
    )
    # Zero-byte files are failed downloads and must be included so they can be quarantined.
    if empty_files := [
        (name, None, "", parent) for name, parent in _list_empty_files(scan_df)
    ]:
        return files.union(spark.createDataFrame(empty_files, _SCAN_SCHEMA))
    return files


def scan_listing_files(
    spark: SparkSession, folder: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read ``feed_id``, ``file_name`` and ``content`` for files in ``<folder>/<feed_id>/`` matching ``glob_pattern``.

    Files in a directory with a non-numeric name default to feed 0, as in a single-feed store.
    """
    files = _scan(
        spark, folder, recursiveFileLookup="true", pathGlobFilter=glob_pattern
    )
    return files.selectExpr(
        "coalesce(try_cast(folder_name AS BIGINT), 0) AS feed_id",
        "file_name",
        "content",
    )


def scan_detail_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``file_name``, ``landed_at`` and ``content`` for the ``*.json`` files directly under ``folder``."""
    return _scan(spark, folder, pathGlobFilter="*.json").drop("folder_name")


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to ``<folder>/<raw_path>`` from the executors and return the file count.

    ``folder`` must not exist yet, and must be on storage that all executors share and that PyArrow can open.
    """
    if filesystem.exists(files.sparkSession, folder):
        raise FileExistsError(folder)

    def write_partition(batches):
        import pyarrow
        import pyarrow.fs

        arrow_fs, root = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for raw_path, content in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if ".." in raw_path.split("/"):
                    raise ValueError(f"{raw_path} points outside the folder")
                target_path = f"{root}/{raw_path}"
                arrow_fs.create_dir(target_path.rpartition("/")[0])
                with arrow_fs.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(content)
            yield pyarrow.record_batch({"files": [batch.num_rows]})

    file_counts = files.select("raw_path", F.col("content").cast("binary")).mapInArrow(
        write_partition, "files bigint"
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0
