"""Column expressions for arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_empty(array: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(array, F.array())


def pluck(structs: Column | str, field: str) -> Column:
    """Extract a field from each non-null struct, preserving order, duplicates and null field values."""
    return null_to_empty(F.array_compact(structs).getField(field))


def sorted_distinct(array: Column | str) -> Column:
    """Return the distinct non-null elements in ascending order, so that equal sets compare equal as arrays."""
    return F.sort_array(F.array_except(null_to_empty(array), F.array(F.lit(None))))


def format_quoted_list(strings: Column | str) -> Column:
    """Format a string array as ``['AB' 'CD']``, with an unquoted ``None`` for null elements."""
    quoted = F.transform(strings, lambda item: F.concat(F.lit("'"), item, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, " ", "None"), F.lit("]"))


def subset_masks(array: str) -> Column:
    """Generate one bitmask per non-empty subset of a non-empty array. The caller must keep the array short."""
    return F.expr(f"sequence(1, shiftleft(1, size({array})) - 1)")


def filter_by_mask(array: Column | str, mask_col: str) -> Column:
    """Keep the elements whose bit is set in ``mask_col``."""
    return F.filter(array, lambda _, index: F.bit_get(mask_col, index) == 1)
