"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.runtime.workspace import materialize_with_count

# Maximum row count to broadcast: tens of megabytes for rows with a few fixed-width columns.
BROADCAST_ROWS = 1_000_000


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(CAST(text AS STRING), '') AS text"
    )


def text_digest(text: Column) -> Column:
    """Return a 128-bit digest of the text. Null is treated as an empty string."""
    return F.unhex(
        F.substring(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256), 1, 32)
    )


def document_join_key(docs: DataFrame) -> Column:
    """Build a document join key that works even when IDs are null or shared by different texts."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        text_digest(docs["text"]).alias("digest"),
    )


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``rows`` is at most ``BROADCAST_ROWS``. Otherwise its joins shuffle."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def materialize_join_keys(keys: DataFrame) -> DataFrame:
    """Materialize and count narrow key rows, broadcasting them if small to avoid shuffling the document text."""
    return broadcast_if_small(*materialize_with_count(keys))


def split_position() -> list[Column]:
    """Return a row's ``split`` start offset and a ``seq`` that increases within it. Use directly on a file scan."""
    return [
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"),
    ]


def with_running_total(
    df: DataFrame, value_col: str, split_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add the exclusive running sum of ``value_col`` as ``before``, and its overall sum as ``total``.

    Rows are ordered by ``split_cols`` and ``seq``, and sums restart for each ``within`` group. Each split is summed
    separately and only its subtotal enters the shared window, so no task sees more rows than one file split holds.
    """
    keys = [*within, *split_cols]
    preceding_rows = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*within)
    subtotals = df.groupBy(*keys).agg(F.sum(value_col).alias("sum"))
    base_offsets = subtotals.select(
        *keys,
        F.sum("sum")
        .over(group_window.orderBy(*split_cols).rowsBetween(*preceding_rows))
        .alias("base"),
        F.sum("sum").over(group_window).alias("total"),
    )
    local_sum = F.sum(value_col).over(
        Window.partitionBy(*keys).orderBy("seq").rowsBetween(*preceding_rows)
    )
    joined = df.withColumn("before", local_sum).join(base_offsets, keys)
    return joined.withColumn(
        "before", F.expr("coalesce(base, 0) + coalesce(before, 0)")
    ).drop("base")
