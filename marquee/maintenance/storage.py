"""Consolidate small files by compacting bronze and archiving raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.keys import first_per_key
from marquee.plans.lake import Lake
from marquee.sources.raw_files import write_files
from marquee.sources.tables import Table
from marquee.sources.versioned import VersionedTable


def _deduplicate_listings(listings: DataFrame) -> DataFrame:
    dedup_cols = [
        *schemas.SNAPSHOT_KEY,
        "popularity",
        "vote_count",
        "vote_average",
        "title",
    ]
    return first_per_key(listings, dedup_cols, schemas.LOAD_ORDER)


def compact_listings(listings: DataFrame, path: str) -> VersionedTable:
    """Write deduplicated listings to ``path`` in a few files per day, keeping the first copy of identical rows.

    Silver keeps the first row per film and day, so compaction does not affect its contents.
    """
    table = VersionedTable(
        listings.sparkSession, path, schemas.BRONZE_LISTINGS, ["run_date"]
    )
    table.publish(_deduplicate_listings(listings))
    return table


def compact_store(lake: Lake) -> DataFrame:
    """Compact the lake's bronze listings and return a report. Later runs read and append to the result."""
    before = lake.bronze_listings.settled().read()
    lake.bronze_listings.publish(_deduplicate_listings(before))
    return compaction_report(before, lake.bronze_listings.read())


def compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return daily row counts before compaction, and row, batch and file counts after it.

    ``after`` must be a plain file scan so that ``input_file_name`` identifies each row's file.
    """
    batch_file_counts = (
        after.withColumn("file", F.input_file_name())
        .groupBy("run_date", "batch_seq", "file")
        .count()
    )
    counts_after = batch_file_counts.groupBy(F.col("run_date").alias("day")).agg(
        F.sum("count").alias("rows_after"),
        F.count_distinct("batch_seq").alias("loads_after"),
        F.count_distinct("file").alias("files_after"),
    )
    counts_before = before.groupBy("run_date").agg(F.count("*").alias("rows_before"))
    return counts_before.join(
        F.broadcast(counts_after), F.expr("run_date <=> day")
    ).drop("day")


def union_raw_files(listing_files: DataFrame, detail_files: DataFrame) -> DataFrame:
    """Union listing and detail files into ``raw_path`` (relative to the raw layer) and ``content`` columns."""
    listings = listing_files.selectExpr(
        "concat_ws('/', 'listings', feed_id, file_name) AS raw_path", "content"
    )
    return listings.union(detail_files.selectExpr("'details/' || file_name", "content"))


class RawArchive:
    """Compressed Parquet archive from which raw files can be restored byte for byte."""

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.struct(raw_path=schemas.STRING, content=schemas.BINARY)
        self.table = Table(spark, path, schema, options={"compression": "zstd"})

    def add(self, files: DataFrame) -> int:
        """Insert rows from :func:`union_raw_files` whose path is not yet archived and return their count."""
        return self.table.insert_new(files, ["raw_path"])

    def manifest(self) -> DataFrame:
        """Return each file's size and SHA-256 digest, computed from the archived content."""
        return self.table.read().selectExpr(
            "raw_path",
            "CAST(length(content) AS BIGINT) AS byte_count",
            "sha2(content, 256) AS digest",
        )

    def restore(self, output_dir: str) -> int:
        """Extract all files into a new directory and return the file count."""
        return write_files(self.table.read(), output_dir)
