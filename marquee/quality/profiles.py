"""Profiles of the bronze and silver tables: data types, missing values, duplicates and distributions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee import schemas
from marquee.functions.numbers import is_missing
from marquee.operators import profiling
from marquee.plans.lake import Lake


def _build_metric(
    name: str,
    amount: Column | None = None,
    on_date: Column | None = None,
    kind: str | None = None,
) -> Column:
    return F.struct(
        F.lit(name).alias("metric"),
        F.lit(amount).cast("bigint").alias("amount"),
        F.lit(on_date).cast("date").alias("on_date"),
        F.lit(kind).cast("string").alias("column_type"),
    )


def _profile_table(
    name: str,
    df: DataFrame,
    duplicate_checks: Mapping[str, Sequence[str]],
    *extra_metrics: Column,
) -> DataFrame:
    """Compute a table's metrics, using one scan for all global aggregates and one per duplicate check."""
    metrics = F.array(
        _build_metric("rows", F.count("*")),
        _build_metric(
            "rows_with_missing", F.count_if(profiling.any_missing(df, df.columns))
        ),
        *[
            _build_metric(
                f"missing:{f.name}",
                F.count_if(is_missing(f)),
                kind=f.dataType.simpleString(),
            )
            for f in df.schema
        ],
        *extra_metrics,
    )
    profile_df = df.agg(metrics.alias("metrics")).select(F.inline("metrics"))
    for metric, columns in duplicate_checks.items():
        count_df = profiling.duplicate_count(df, columns).selectExpr(
            f"'{metric}' AS metric", "duplicates AS amount"
        )
        profile_df = profile_df.unionByName(count_df, allowMissingColumns=True)
    return profile_df.select(F.lit(name).alias("table_name"), "*")


def bronze_profile(listings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return one row per bronze table and metric, excluding load metadata columns."""
    listings_profile = _profile_table(
        "bronze_listings",
        listings.select(*schemas.SNAPSHOT.names),
        {
            "duplicate_keys": schemas.SNAPSHOT_KEY,
            "duplicate_rows": schemas.SNAPSHOT.names,
        },
        _build_metric("first_date", on_date=F.min("run_date")),
        _build_metric("last_date", on_date=F.max("run_date")),
    )
    movies_profile = _profile_table(
        "bronze_movies",
        movies.select(*schemas.FILM_DETAILS.names),
        {"duplicate_keys": ["movie_id"]},
    )
    return listings_profile.unionByName(movies_profile)


def silver_profile(lake: Lake) -> DataFrame:
    """Validate the stored silver column types and count the current rows per rating band and per platform flag."""
    counts = []
    for table, column in (
        (lake.silver_snapshots, "rating_category"),
        (lake.silver_details, "available_on_platform"),
    ):
        table.check_types()
        counts.append(
            profiling.value_counts(table.read(), column).selectExpr(
                f"'{column}' AS column_name",
                f"CAST({column} AS STRING) AS label",
                "row_count",
            )
        )
    rank_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "label"
    )
    return reduce(DataFrame.union, counts).withColumn(
        "place", F.row_number().over(rank_window)
    )


def preview_tables(lake: Lake, num_rows: int = 5) -> dict[str, DataFrame]:
    """Return the first and last ``num_rows`` rows, by key, of both silver tables and the three dimension tables."""
    sort_keys_by_table = {
        "silver_snapshots": ("date", "movie_id"),
        "silver_details": ("movie_id", "title"),
        "dim_countries": ("movie_id", "origin_countries", "country_common"),
        "dim_languages": ("movie_id", "original_language"),
        "dim_genres": ("genre_id", "genre_name"),
    }

    def get_head_and_tail(df: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
        head = profiling.head(df, sort_keys, num_rows).select(
            F.lit("head").alias("side"), "*"
        )
        return head.union(
            profiling.tail(df, sort_keys, num_rows).select(F.lit("tail"), "*")
        )

    return {
        name: get_head_and_tail(getattr(lake, name).read(), keys)
        for name, keys in sort_keys_by_table.items()
    }
