"""Aggregation over overlapping sets without an all-pairs comparison.

Sets are sorted arrays of distinct non-null items, as produced by ``functions.arrays.sorted_distinct``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import filter_by_mask, subset_masks

# Sets larger than this have too many subsets to enumerate, and are joined on individual items instead.
MAX_NARROW_SET_SIZE = 10


def _explode_subsets(df: DataFrame) -> DataFrame:
    return df.withColumn("mask", F.explode(subset_masks("items"))).withColumn(
        "subset", filter_by_mask("items", "mask")
    )


def overlap_totals(
    probes: DataFrame,
    sets: DataFrame,
    group_col: str,
    measures: Sequence[str],
    max_narrow_size: int = MAX_NARROW_SET_SIZE,
) -> DataFrame:
    """For each distinct (``group_col``, ``items``) in ``probes``, sum ``measures`` over overlapping sets in its group.

    Measures are aggregated per subset and combined by inclusion-exclusion, so the cost scales with the number of
    distinct sets rather than the number of pairs. Sets must be non-empty. Both DataFrames are scanned multiple times.
    """
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    is_narrow = F.size("items") <= max_narrow_size
    probes = probes.select(group_col, "items").distinct()
    sets = sets.groupBy(group_col, "items").agg(*sum_exprs)
    subset_totals = (
        _explode_subsets(sets.filter(is_narrow))
        .groupBy(group_col, "subset")
        .agg(*sum_exprs)
    )
    terms = (
        _explode_subsets(probes.filter(is_narrow))
        .join(subset_totals, [group_col, "subset"])
        .selectExpr(
            group_col,
            "items",
            *[
                f"if(bit_count(mask) % 2 = 1, {name}, -{name}) AS {name}"
                for name in measures
            ],
        )
    )
    for probe_sets, other_sets in (
        (probes.filter(~is_narrow), sets),
        (probes.filter(is_narrow), sets.filter(~is_narrow)),
    ):
        postings = other_sets.selectExpr(
            group_col, *measures, "items AS other_items", "explode(items) AS item"
        )
        terms = terms.unionByName(
            probe_sets.withColumn("item", F.explode("items"))
            .join(postings, [group_col, "item"])
            .filter("item = array_min(array_intersect(items, other_items))")
            .select(group_col, "items", *measures)
        )
    return terms.groupBy(group_col, "items").agg(*sum_exprs)
