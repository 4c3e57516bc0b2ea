"""Top-k set similarity search with bounded work per set.

The search is exact for sets that are identical, share a rare item, or are both small. The remaining pairs, in which
a wide set shares only frequent items, are found approximately with MinHash and may be missed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.arrays import subset_masks
from marquee.operators.keys import salted_join, top_per_key
from marquee.runtime.workspace import materialize, materialize_with_count, task_count

# An item is rare if it occurs in at most this many sets. Sets that share a rare item are paired directly.
MAX_RARE_FREQUENCY = 32

# Sets whose frequent item count exceeds this are considered wide: they have too many subsets to enumerate.
MAX_SMALL_SET_SIZE = 10

_NUM_MINHASH_ORDERINGS = 48
_NUM_NEIGHBOURS = 5


def _repartition_pairs_by_id(pairs: DataFrame) -> DataFrame:
    """Repartition pairs by ``id``, deriving the number of partitions from the row count.

    Spark sizes join tasks by their input, which is far smaller than the pairs they produce. Aggregating in those
    same tasks would hold all their pairs in memory.
    """
    materialized_pairs, row_count = materialize_with_count(pairs)
    return materialized_pairs.repartition(
        task_count(pairs.sparkSession, row_count), "id"
    )


def _sort_items_by_frequency(sets: DataFrame, max_rare_frequency: int) -> DataFrame:
    """Sort each set's ``items`` by ascending frequency, and add its ``size`` and ``unique`` and ``rare`` counts."""
    postings = sets.selectExpr("id", "explode(items) AS item")
    item_frequencies = postings.groupBy("item").agg(F.count("*").alias("holders"))
    return (
        salted_join(postings, item_frequencies, ["item"], "id")
        .repartition("id")
        .groupBy("id")
        .agg(
            F.expr("sort_array(collect_list(struct(holders, item))).item AS items"),
            F.expr("int(count(*)) AS size"),
            F.expr("int(count_if(holders = 1)) AS unique"),
            F.expr(f"int(count_if(holders <= {max_rare_frequency})) AS rare"),
        )
    )


def _find_subset_candidates(
    sets: DataFrame, partners: int, threshold: float, max_small_size: int
) -> DataFrame:
    """Find candidate pairs that share only frequent items, each with a lower bound on its similarity.

    Among the sets that contain a given subset, the smallest are the most similar to any of the others. Each subset
    therefore needs only its ``partners + 1`` smallest supersets, regardless of its frequency. The bound equals the
    exact similarity for every pair in a set's final top matches.
    """
    # The hash ignores nulls, so it depends only on the items selected by the mask.
    hash_args_sql = "".join(
        f", if(bit_get(mask, {bit}) = 1, get(common, {bit}), NULL)"
        for bit in range(max_small_size)
    )
    small_sets = sets.filter(
        f"size - rare BETWEEN {threshold} * size AND {max_small_size}"
    )
    subset_count = (
        small_sets.selectExpr("sum(shiftleft(1L, size - rare))").first()[0] or 0
    )
    subsets = (
        small_sets.repartition(task_count(sets.sparkSession, subset_count), "id")
        .selectExpr(
            "id",
            "size",
            "slice(items, rare + 1, size) AS common",
            f"int(ceil({threshold} * size)) AS needed",
        )
        .withColumn("mask", F.explode(subset_masks("common")))
        .filter("bit_count(mask) >= needed")
        .selectExpr(
            "id",
            "size",
            f"xxhash64(0{hash_args_sql}) AS subset",
            "bit_count(mask) AS shared",
        )
    )
    # Materializing the join inputs lets Spark split partitions skewed by very frequent subsets.
    shared_subsets = materialize(
        subsets.groupBy("subset").count().filter("count > 1").select("subset")
    )
    postings = materialize(subsets.join(shared_subsets, "subset", "left_semi"))
    smallest = top_per_key(postings, ["subset"], ["size", "id"], partners + 1)
    pairs = postings.join(
        materialize(
            smallest.selectExpr("subset", "id AS other_id", "size AS other_size")
        ),
        "subset",
    )
    return pairs.selectExpr(
        "id", "other_id", "shared / (size + other_size - shared) AS similarity"
    )


def _find_rare_item_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Find candidate pairs (``id``, ``other_id``) that share a rare item and could reach ``threshold``.

    With items sorted by frequency, similar sets must have overlapping prefixes (prefix and positional filtering;
    Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection").
    """
    # ``reach`` is an upper bound on the overlap with another set, if this is their rarest shared item.
    prefixes = (
        sets.selectExpr(
            "id",
            "size",
            "unique",
            "posexplode(slice(items, 1, rare)) AS (position, item)",
        )
        .withColumn("reach", F.expr("size - position"))
        .filter(f"position >= unique AND reach >= {threshold} * size")
    )
    other_prefixes = prefixes.selectExpr(
        "item", "id AS other_id", "size AS other_size", "reach AS other_reach"
    )
    position_filter = f"least(reach, other_reach) * (1 + {threshold}) >= {threshold} * (size + other_size)"
    return (
        prefixes.join(other_prefixes, "item")
        .filter(f"id < other_id AND {position_filter}")
        .select("id", "other_id")
    )


def _find_minhash_candidates(
    sets: DataFrame, threshold: float, max_small_size: int
) -> DataFrame:
    """Find candidate pairs (``id``, ``other_id``) involving a wide set, from neighbours in several MinHash orderings.

    Sorting by MinHash signature places sets with greater overlap closer together (LSH forest; Bawa, Condie and
    Ganesan, 2005). Each set is paired with a fixed number of neighbours, regardless of how many sets are similar.
    """
    hashes_sql = "sort_array(transform(slice(items, rare + 1, size), item -> hash(ordering, item)))"
    signatures = (
        sets.filter(
            f"size - rare >= {threshold} * greatest(size, {max_small_size + 1})"
        )
        .withColumn(
            "ordering", F.explode(F.sequence(F.lit(1), F.lit(_NUM_MINHASH_ORDERINGS)))
        )
        .selectExpr(
            "id",
            f"size - rare > {max_small_size} AS wide",
            "ordering",
            f"slice({hashes_sql}, 1, 16) AS signature",
        )
        .withColumn("opening", F.expr("xxhash64(ordering, slice(signature, 1, 2))"))
    )
    prefix_matches = signatures.join(
        materialize(signatures.filter("wide").select("opening").distinct()),
        "opening",
        "left_semi",
    )
    sorted_df = prefix_matches.orderBy(
        "ordering", "signature", F.hash("ordering", "id")
    )
    sorted_df = materialize(
        sorted_df.selectExpr("id", "wide", "monotonically_increasing_id() AS position")
    )
    window = (
        Window.partitionBy(F.expr("position div 4096"))
        .orderBy("position")
        .rowsBetween(1, _NUM_NEIGHBOURS)
    )
    return (
        sorted_df.withColumn(
            "others", F.collect_list(F.struct("id", "wide")).over(window)
        )
        .withColumn("other", F.explode("others"))
        .filter("wide OR other.wide")
        .selectExpr("least(id, other.id) AS id", "greatest(id, other.id) AS other_id")
    )


def _scored(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each distinct pair, and return the pair in both directions."""
    return (
        _repartition_pairs_by_id(pairs)
        .distinct()
        .join(sets.select("id", "items"), "id")
        .join(sets.selectExpr("id AS other_id", "items AS other_items"), "other_id")
        .withColumn("shared", F.expr("size(array_intersect(items, other_items))"))
        .withColumn(
            "similarity", F.expr("shared / (size(items) + size(other_items) - shared)")
        )
        .selectExpr(
            "stack(2, id, other_id, other_id, id) AS (id, other_id)", "similarity"
        )
    )


def find_most_similar(
    sets: DataFrame,
    partners: int,
    threshold: float,
    max_rare_frequency: int = MAX_RARE_FREQUENCY,
    max_small_size: int = MAX_SMALL_SET_SIZE,
) -> DataFrame:
    """Find the top ``partners`` matches per (``id``, ``items``) row with Jaccard similarity of at least ``threshold``.

    ``items`` must be distinct and sorted ascending. Returns ``id``, ``other_id``, ``place`` and the exact
    ``similarity``. Tie-breaking at the cutoff is unspecified.
    """
    hashed_sets = materialize(sets.withColumn("key", F.xxhash64("items"))).filter(
        "size(items) > 0"
    )
    # Keeping ``partners + 1`` of each group of identical sets is enough for any top-k result, including their own.
    representatives = materialize(
        top_per_key(hashed_sets, ["key"], ["id"], partners + 1)
    )
    exact_matches = hashed_sets.join(
        representatives.selectExpr("key", "id AS other_id"), "key"
    ).selectExpr("id", "other_id", "1D")
    sorted_sets = materialize(
        _sort_items_by_frequency(representatives, max_rare_frequency)
    )
    unscored_pairs = _find_rare_item_candidates(sorted_sets, threshold).union(
        _find_minhash_candidates(sorted_sets, threshold, max_small_size)
    )
    candidates = (
        _find_subset_candidates(sorted_sets, partners, threshold, max_small_size)
        .union(_scored(unscored_pairs, sorted_sets))
        .union(exact_matches)
        .filter(f"id <> other_id AND similarity >= {threshold}D")
    )
    pairs = (
        _repartition_pairs_by_id(candidates)
        .groupBy("id", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_matches = top_per_key(
        pairs, ["id"], [F.desc("similarity"), "other_id"], partners
    )
    return top_matches.select("id", "other_id", "place", "similarity")
