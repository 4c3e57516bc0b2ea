"""Data profiling for any table: missing values, duplicates, value counts and previews."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numbers import is_missing
from marquee.operators.cleaning import nans_to_nulls


def any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of ``columns`` is null or NaN."""
    has_missing = F.lit(False)
    for name in columns:
        has_missing = has_missing | is_missing(df.schema[name])
    return has_missing


def rows_with_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with missing values, listing the affected columns in ``missing_columns``."""
    missing_names = F.array(
        *[F.when(is_missing(df.schema[name]), name) for name in columns]
    )
    return df.filter(any_missing(df, columns)).withColumn(
        "missing_columns", F.array_compact(missing_names)
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return the ``column_name``, ``column_type`` and ``missing`` value count of each column in a single scan."""
    counts = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count_if(is_missing(field)).alias("missing"),
        )
        for field in df.schema
    ]
    return df.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def _group_sizes(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    return (
        nans_to_nulls(df.select(*keys))
        .groupBy(*keys)
        .agg(F.count("*").alias(count_col))
    )


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with ``duplicates``, the number of rows beyond the first per key. Missing values compare equal."""
    num_duplicates = F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0))
    return _group_sizes(df, keys, "_rows").agg(num_duplicates.alias("duplicates"))


def duplicate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys and their ``counts``, excluding keys with missing values."""
    return _group_sizes(df.dropna(subset=list(keys)), keys, "counts").filter(
        "counts > 1"
    )


def value_range(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the column's minimum (``lowest``) and maximum (``highest``)."""
    return df.agg(F.min(column).alias("lowest"), F.max(column).alias("highest"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-missing value, most frequent first."""
    counts = _group_sizes(df.dropna(subset=[column]), [column], "row_count")
    return counts.orderBy(F.desc("row_count"), column)


def _get_boundary_rows(
    df: DataFrame, order: Sequence[str], rows: int, direction: Callable[[str], Column]
) -> DataFrame:
    """Return the first or last rows. Only the leading sort column is fully scanned; its values prune row groups."""
    leading_col = order[0]
    is_boundary = F.lit(False)
    for (value,) in set(
        df.select(leading_col).orderBy(direction(leading_col)).take(rows)
    ):
        is_boundary = is_boundary | F.col(leading_col).eqNullSafe(value)
    boundary_df = df.filter(is_boundary).orderBy(*map(direction, order)).limit(rows)
    entries = F.collect_list(
        F.struct(F.struct(*order).alias("key"), F.struct("*").alias("row"))
    )
    indexed_df = boundary_df.agg(F.sort_array(entries).alias("entries")).select(
        F.posexplode("entries.row")
    )
    return indexed_df.select((F.col("pos") + 1).alias("place"), "col.*")


def head(df: DataFrame, order: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the first rows by ``order`` without a full sort, with a 1-based row number in ``place``."""
    return _get_boundary_rows(df, order, rows, F.asc)


def tail(df: DataFrame, order: Sequence[str], rows: int = 5) -> DataFrame:
    """Return the last rows by ``order``. The final row has the highest ``place``."""
    return _get_boundary_rows(df, order, rows, F.desc)
