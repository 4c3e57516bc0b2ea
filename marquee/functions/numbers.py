"""Column expressions for numbers and missing values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StructField,
)


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """Check for null or NaN. Empty strings, zero and empty arrays do not count as missing."""
    is_null = F.isnull(field.name)
    return is_null | F.isnan(field.name) if is_floating(field) else is_null


def nan_to_null(value_col: str) -> Column:
    """Replace NaN with null, since Spark would otherwise sort it above every number."""
    return F.when(~F.isnan(value_col), F.col(value_col))


def positive_or_null(value_col: str) -> Column:
    """Return the value if it is positive, otherwise null. The sources use 0 to mean "unknown"."""
    return F.when(F.col(value_col) > 0, F.col(value_col))


def band_index(value_col: str, cuts: Sequence[Column | float]) -> Column:
    """Count the cut points strictly below the value, so a value equal to a cut point falls in the lower band."""
    return sum(((F.col(value_col) > cut).cast("int") for cut in cuts), F.lit(0))


def band_label(
    value_col: str, cuts: Sequence[Column | float], labels: Sequence[str]
) -> Column:
    """Return the label of the value's right-closed band. ``labels`` must have one more entry than ``cuts``."""
    return F.get(F.lit(list(labels)), band_index(value_col, cuts))


def row_fingerprint(columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of a row's values as the columns ``high`` and ``low``."""
    # Spark's hash skips nulls, so hash a null indicator for each column as well.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return [
        F.expr(f"xxhash64({seed}, {hash_inputs}) AS {alias}")
        for seed, alias in enumerate(("high", "low"))
    ]


def checked_cast(field: StructField, target_type: DataType) -> Column:
    """Cast a field, failing the job on overflow, a truncated fraction or unparseable text, regardless of ANSI mode."""
    value = F.col(field.name)
    converted = value.try_cast(target_type)
    is_lossy = converted.isNull()
    if isinstance(target_type, IntegralType) and isinstance(
        field.dataType, FractionalType
    ):
        is_lossy = is_lossy | (converted != value)
    message = F.concat(
        F.lit(f"{field.name} does not fit {target_type.simpleString()}: "),
        value.cast("string"),
    )
    return F.when(value.isNotNull() & is_lossy, F.raise_error(message)).otherwise(
        converted
    )
