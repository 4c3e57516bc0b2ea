"""Connected components, neighbour counts and PageRank on graphs defined by group membership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.keys import salted_join
from marquee.operators.linear import solve_membership_system
from marquee.runtime.workspace import materialize, materialize_measured

# Groups with more nodes than this are considered wide and are not expanded into node pairs.
MAX_NARROW_GROUP_SIZE = 32

_SLICE_SIZE = 64


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours (``smallest``), and whether it is a star centre or leaf."""
    endpoints = edges.selectExpr(
        "inline(array(struct(high AS node, low AS other), struct(low AS node, low AS other)))"
    )
    return endpoints.groupBy("node").agg(
        F.expr("min(other) AS smallest"),
        F.expr("min(other) = node OR count(*) = 1 AS settled"),
    )


def connected_components(members: DataFrame) -> DataFrame:
    """Label each ``node`` in (``group``, ``node``) rows with the smallest node of its connected ``component``.

    Each group is initialised as a star centred on its smallest node, which avoids generating all pairs. Large-star
    and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond") then merge the stars in
    O(log^2 n) iterations regardless of graph diameter, without increasing the edge count. Isolated nodes are omitted.
    """
    centres = (
        members.groupBy("group")
        .agg(F.min("node").alias("low"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    stars = salted_join(members, centres, ["group"], "node").selectExpr(
        "node AS high", "low"
    )
    while True:
        edges = materialize(stars.filter("high <> low").distinct())
        nodes, metrics = materialize_measured(
            _summarise_neighbourhoods(edges), unsettled=F.expr("count_if(NOT settled)")
        )
        if not metrics["unsettled"]:
            return nodes.selectExpr("node", "smallest AS component")
        large_star_edges = salted_join(
            edges, nodes.selectExpr("node AS low", "smallest"), ["low"], "high"
        )
        large_star_edges = materialize(
            large_star_edges.selectExpr("high", "smallest AS low")
        )
        parents = large_star_edges.groupBy("high").agg(F.min("low").alias("parent"))
        siblings = salted_join(large_star_edges, parents, ["high"], "low").select(
            "low", "parent"
        )
        stars = parents.union(siblings).toDF("high", "low")


def _cooccurring_pairs(groups: DataFrame) -> DataFrame:
    """Return the distinct ordered (``kind``, ``other_kind``) pairs within ``kinds`` arrays, including self-pairs.

    Arrays are sliced and repartitioned so that no single task generates all the pairs of a large array.
    """
    sliced = groups.selectExpr(
        "*", f"explode(sequence(1, size(kinds), {_SLICE_SIZE})) AS start"
    )
    repartitioned = sliced.repartition(
        groups.sparkSession.sparkContext.defaultParallelism, "group", "start"
    )
    exploded = repartitioned.selectExpr(
        f"explode(slice(kinds, start, {_SLICE_SIZE})) AS kind", "kinds"
    )
    return exploded.selectExpr("kind", "explode(kinds) AS other_kind").distinct()


def count_neighbours(
    groups: DataFrame, max_narrow_size: int = MAX_NARROW_GROUP_SIZE
) -> DataFrame:
    """Count the other nodes that share a group with each ``node``, given (``group``, ``nodes``) rows.

    Node arrays are deduplicated, and only those with at most ``max_narrow_size`` nodes are expanded into pairs.
    Nodes in exactly the same wide groups have the same neighbours in those groups, so wide groups are processed
    per equivalence class (``kind``) instead of per node.
    """
    distinct_groups = materialize(
        groups.select("nodes")
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    wide_members = distinct_groups.filter(
        f"size(nodes) > {max_narrow_size}"
    ).selectExpr("group", "explode(nodes) AS node")
    fingerprint = F.expr(
        "struct(bit_xor(xxhash64(group)), bit_xor(xxhash64(1, group))) AS kind"
    )
    node_kinds = materialize(wide_members.groupBy("node").agg(fingerprint))
    group_kinds = (
        wide_members.join(node_kinds, "node")
        .groupBy("group")
        .agg(F.collect_set("kind").alias("kinds"))
    )
    kind_pairs = materialize(_cooccurring_pairs(group_kinds))
    sized_pairs = kind_pairs.join(
        node_kinds.groupBy(F.col("kind").alias("other_kind")).count(), "other_kind"
    )
    wide_counts = node_kinds.join(
        sized_pairs.groupBy("kind").agg(F.expr("sum(count) - 1 AS partners")), "kind"
    )

    pairs = (
        distinct_groups.filter(f"size(nodes) <= {max_narrow_size}")
        .selectExpr("explode(nodes) AS node", "nodes")
        .selectExpr("node", "explode(nodes) AS partner")
        .distinct()
        .join(node_kinds, "node", "left")
        .join(node_kinds.toDF("partner", "other_kind"), "partner", "left")
    )
    both_wide = F.expr("kind IS NOT NULL AND other_kind IS NOT NULL")
    uncounted = pairs.filter(both_wide).join(
        kind_pairs, ["kind", "other_kind"], "left_anti"
    )
    # Self-pairs contribute 0 to the count, but keep isolated nodes in the output.
    narrow_counts = (
        pairs.filter(~both_wide)
        .unionByName(uncounted)
        .selectExpr("node", "if(node = partner, 0L, 1L) AS partners")
    )
    return (
        narrow_counts.union(wide_counts.select("node", "partners"))
        .groupBy("node")
        .agg(F.sum("partners").alias("partners"))
    )


def page_rank(groups: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank (``node``, ``rank``) from (``group``, ``nodes``) rows, weighting edges by shared group count.

    For weight matrix W and weighted degree matrix S, the stationary distribution is proportional to S * x, where
    (S - damping * W) * x = 1, and to 1 for isolated nodes. Solving this takes far fewer passes than power iteration.
    """
    members = groups.selectExpr(
        "group", "size(nodes) - 1 AS others", "explode(nodes) AS node"
    )
    nodes = members.groupBy("node").agg(
        F.expr("sum(others) AS strength"), F.expr("count_if(others > 0) AS groups")
    )
    equations = nodes.selectExpr(
        "*", f"greatest(strength, 1) + {damping}D * groups AS diagonal", "1D AS target"
    )
    solved = solve_membership_system(
        members.filter("others > 0"), equations, ["node"], -damping
    )
    scores = solved.selectExpr("node", "greatest(strength, 1) * solution AS visits")
    return scores.select(
        "node", (F.col("visits") / scores.agg(F.sum("visits")).scalar()).alias("rank")
    )
