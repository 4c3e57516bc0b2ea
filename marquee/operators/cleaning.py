"""Validate and enforce DataFrame schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from marquee.functions.numbers import checked_cast, is_floating, nan_to_null


class SchemaError(ValueError):
    """Raised when a DataFrame or stored table does not have the columns declared in its schema."""


def require_columns(columns: list[str], schema: StructType) -> None:
    """Raise :class:`SchemaError` if any column in ``schema`` is missing from ``columns``."""
    missing_cols = [name for name in schema.names if name not in columns]
    if missing_cols:
        raise SchemaError(f"declared columns {missing_cols} are not among {columns}")


def cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to their target types, failing the job if a cast would change a value."""
    schema = df.schema
    casts = {
        name: checked_cast(schema[name], target_type)
        for name, target_type in target_types.items()
        if schema[name].dataType.simpleString() != target_type.simpleString()
    }
    return df.withColumns(casts) if casts else df


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Unlike ``DataFrame.to``, fail on any missing column."""
    require_columns(df.columns, schema)
    return cast_columns(df, {field.name: field.dataType for field in schema}).select(
        *schema.names
    )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns so missing values have a single representation."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if is_floating(f) else f.name
            for f in df.schema
        ]
    )
