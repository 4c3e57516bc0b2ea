"""Column expressions for strings."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``. Whitespace-only strings are preserved."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def contains_any(text: str, patterns: Sequence[str]) -> Column:
    """Check whether any regex matches within the text, ignoring ASCII case. Returns false for null."""
    return F.coalesce(F.col(text).rlike("(?is)" + "|".join(patterns)), F.lit(False))


def matching_patterns(text: str, patterns: Sequence[str]) -> Column:
    """Return the patterns that match according to :func:`contains_any`, in the given order."""
    return F.array_compact(
        F.array(*[F.when(contains_any(text, [p]), p) for p in patterns])
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
