"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from marquee.plain_sql import sql_for
from marquee.sources.dataset import INPUT_TABLES


def day(day_number: int) -> dt.date:
    """Return the date of day ``day_number`` of 2024; day 1 is a Monday."""
    return dt.date(2024, 1, 1) + dt.timedelta(day_number - 1)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    return list(map(_normalize_value, value)) if isinstance(value, list) else value


def _row_sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), round(value, 6))
        for value in row
        if isinstance(value, float)
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as plain tuples, sorted so that floating-point noise does not affect the order."""
    return sorted(map(_normalize_value, rows), key=_row_sort_key)


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual_rows = sort_rows(df.collect())
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            _values_match(a, b, tolerance) for a, b in zip(got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB result of ``sql``."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        assert df.columns == result.columns
        assert_rows(df, result.fetchall())


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start a Python worker."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def sql_rows(query_name: str, data_dir: str, columns: str = "*") -> list[tuple]:
    """Run one of the library's plain SQL queries in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"SELECT {columns} FROM ({sql_for(query_name)})"
        ).fetchall()


def snapshot_files(directory: str) -> dict[Path, tuple[int, bytes]]:
    """Return each file's modification time and contents, to verify that a job left a directory unchanged."""
    return {
        path: (path.stat().st_mtime_ns, path.read_bytes())
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
