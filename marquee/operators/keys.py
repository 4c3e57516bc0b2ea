"""Skew-tolerant deduplication, ranking and joins by key."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.runtime.workspace import materialize

NUM_SALTS = 1024
BROADCAST_THRESHOLD_BYTES = 10 << 20


def top_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(f"place <= {limit}")


def first_per_key(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (``dropDuplicates`` keeps an arbitrary row)."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def null_safe_anti_join(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``, using null-safe equality. Duplicates are preserved."""
    existing_keys = existing_df.select(
        *[F.col(key).alias(f"_known_{key}") for key in keys]
    ).distinct()
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_known_{key}")) for key in keys]
    return df.join(existing_keys, join_conditions, "left_anti")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join with a lookup that has few rows per key but may be too large to broadcast.

    Hashing the ``spread_by`` column distributes each key's rows over up to ``NUM_SALTS`` tasks. Lookup rows are
    replicated only for the salts that occur, so rare keys incur no unnecessary replication.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    salted_lookup = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left join on a skewed key, broadcasting the lookup if its estimated size is small and salting otherwise."""
    if _estimated_bytes(lookup_df) <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, [key], spread_by, "left")


def skew_safe_anti_join(
    df: DataFrame,
    existing_df: DataFrame,
    spread_by: str,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Run a skew-tolerant equivalent of :func:`null_safe_anti_join` on all columns of ``existing_df``.

    The distinct keys are materialized to obtain their size. If small enough, they are broadcast and ``df`` is
    filtered without a shuffle. Otherwise the join is salted.
    """
    join_key = F.struct(*existing_df.columns).alias("_code")
    existing_keys = materialize(existing_df.distinct()).select(
        join_key, F.lit(True).alias("_known")
    )
    joined_df = lookup_join(
        df.select("*", join_key), existing_keys, "_code", spread_by, broadcast_bytes
    )
    return joined_df.filter("_known IS NULL").select(*df.columns)


def highest(df: DataFrame, column: str) -> int:
    """Return the maximum of an integer column, or 0 if it has no non-null values."""
    return df.agg(F.max(column)).first()[0] or 0


def with_increasing_id(
    df: DataFrame, id_col: str, order_by: Sequence[str], offset: int
) -> DataFrame:
    """Add an ID column that starts above ``offset`` and increases with ``order_by``. IDs may have gaps."""
    return df.orderBy(*order_by).withColumn(
        id_col, F.monotonically_increasing_id() + F.lit(offset + 1)
    )


def split_by_range(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split rows into contiguous ranges of a non-null integer column, with roughly equal distinct value counts."""
    probabilities = [i / num_splits for i in range(1, num_splits + 1)]
    values = df.select(column).distinct()
    low, high, quantiles = values.agg(
        F.min(column), F.max(column), F.percentile_approx(column, probabilities)
    ).first()
    if quantiles is None:
        return [df] * num_splits
    boundaries = [low - 1, *quantiles[:-1], high]
    if boundaries != sorted(set(boundaries)):
        # Percentiles are computed as doubles, which cannot distinguish very large adjacent integers.
        boundaries = [
            low - 1 + (high - low + 1) * i // num_splits for i in range(num_splits + 1)
        ]
    return [
        df.filter(f"{column} > {start} AND {column} <= {end}")
        for start, end in pairwise(boundaries)
    ]
