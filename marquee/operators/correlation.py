"""Rank correlation within groups of any size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.quantiles import mean_ranks
from marquee.runtime.workspace import materialize


def spearman(
    df: DataFrame,
    group_col: str,
    id_col: str,
    base_col: str,
    other_cols: Mapping[str, str],
) -> DataFrame:
    """Return each group's row count (``cases``) and Spearman correlation of ``base_col`` with each of ``other_cols``.

    ``other_cols`` maps output names to columns. ``id_col`` must be unique within a group, and no value may be missing.
    Tied values share their mean rank. A correlation is null if either column is constant.
    """
    measure_cols = [base_col, *other_cols.values()]
    unpivoted = materialize(
        df.unpivot(
            [group_col, id_col],
            [F.col(name).cast("double").alias(name) for name in measure_cols],
            "measure",
            "value",
        )
    )
    # Materialize both sides so Spark can split skewed join partitions when many rows tie.
    ranks = materialize(mean_ranks(unpivoted, "value", [group_col, "measure"]))
    pivoted_ranks = (
        unpivoted.join(ranks, [group_col, "measure", "value"])
        .groupBy(group_col, id_col)
        .agg(
            *[
                F.expr(f"max(rank) FILTER (WHERE measure = '{name}') AS {name}")
                for name in measure_cols
            ]
        )
    )
    correlations = [
        F.try_divide(
            F.covar_pop(base_col, other_col),
            F.stddev_pop(base_col) * F.stddev_pop(other_col),
        ).alias(name)
        for name, other_col in other_cols.items()
    ]
    return pivoted_ranks.groupBy(group_col).agg(
        F.count("*").alias("cases"), *correlations
    )
