"""Add columns whose expressions are too expensive to evaluate more than once per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column whose expression is evaluated once per row.

    Catalyst inlines a regular column's expression into every filter on it, but does not inline generator output.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array of numbers or dates, passed to Spark in a single call regardless of length."""
    elements = F.split(F.lit(",".join(map(str, values))), ",") if values else F.array()
    return elements.cast(f"array<{element_type}>")


def with_bucket_index(
    df: DataFrame, output_col: str, input_col: str, boundaries: Sequence
) -> DataFrame:
    """Add a bucket index by binary search: the number of ascending ``boundaries`` strictly below ``input_col``."""
    boundary_array = literal_array(
        boundaries, df.schema[input_col].dataType.simpleString()
    )
    indexed = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_index = F.col(output_col) + (1 << bit)
        exceeds_boundary = F.get(boundary_array, candidate_index - 1) < F.col(input_col)
        indexed = indexed.withColumn(
            output_col,
            F.when(exceeds_boundary, candidate_index).otherwise(F.col(output_col)),
        )
    return with_column_evaluated_once(indexed, output_col, F.col(output_col))
