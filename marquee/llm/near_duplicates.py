"""Cluster near-duplicate documents by weighted Jaccard similarity over TF-IDF word shingles."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from marquee.llm.frames import (
    broadcast_if_small,
    document_join_key,
    materialize_join_keys,
    text_digest,
    select_id_and_text,
)
from marquee.llm.shingle_weights import count_shingles, build_tfidf_vectors
from marquee.llm.weighted_minhash import (
    lsh_band_keys,
    weighted_intersection,
    merge_similar_labels,
)
from marquee.operators.graph import connected_components
from marquee.operators.keys import first_per_key, salted_join
from marquee.runtime.workspace import materialize, materialize_measured

# Each LSH bucket is split into blocks of about this many shingles; a task compares two blocks at a time.
BLOCK_SHINGLES = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle weighting and LSH parameters for near-duplicate detection.

    Each shingle of ``width`` words has weight tf * (1 + ln(documents / frequency)) ** idf_power. Duplicates lower
    the IDF of the shingles they share, so with a power of 1 the largest duplicate clusters are the hardest to
    detect; the default dampens this effect. LSH uses ``bands`` bands of ``rows`` MinHash samples and misses a pair
    at the ``threshold`` with probability (1 - threshold ** rows) ** bands, or 1 in 38,000 by default.
    """

    threshold: float = 0.8
    width: int = 5
    idf_power: float = 0.5
    bands: int = 20
    rows: int = 4

    @property
    def lowest(self) -> float:
        """The threshold minus a floating-point tolerance."""
        return self.threshold - 1e-9

    def reached_by(self, intersection: str, union: str) -> str:
        """Return a SQL predicate that checks whether ``intersection / union`` meets the threshold."""
        return f"{intersection} >= {self.lowest}D * ({union})"


def _select_candidates(
    texts: DataFrame, members: DataFrame, private: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct texts that could have a near duplicate, each with a ``node`` id.

    Private shingles (those unique to one document) have the highest IDF, so a text with too large a fraction of
    them cannot meet the threshold and is pruned.
    """
    pruned = private.filter(f"private > {1 - config.threshold + 1e-6}")
    keys = materialize_join_keys(
        members.select("text_key").distinct().join(pruned, "text_key", "left_anti")
    )
    candidates = texts.join(keys, "text_key", "left_semi").select(
        text_digest(F.col("text")).alias("digest"), "text"
    )
    return materialize(
        candidates.dropDuplicates(["digest"]).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def _assign_lsh_buckets(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each node to one LSH ``bucket`` per band, treating its private shingles as a single feature."""
    features = F.expr(
        "IF(private > 0, array_append(shingles, xxhash64(digest)), shingles)"
    )
    weights = F.expr("IF(private > 0, array_append(weights, private), weights)")
    buckets = F.explode(
        lsh_band_keys(features, weights, config.bands, config.rows)
    ).alias("bucket")
    return vectors.select(
        "node", "shared", "private", "total", F.size("shingles").alias("size"), buckets
    )


def _select_pivots(slots: DataFrame) -> DataFrame:
    """Select the node with the lowest private weight fraction (``oddity``) in each multi-node bucket.

    The result is materialized because adaptive query execution cannot split a skewed bucket in a join with an
    aggregate.
    """
    pivot = F.expr(
        "min(struct(private / total AS oddity, node, shared, total)) AS pivot"
    )
    buckets = slots.groupBy("bucket").agg(pivot, F.count("*").alias("nodes"))
    return materialize(buckets.filter("nodes > 1").select("bucket", "pivot.*"))


def _link_to_pivots(
    slots: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each ``node`` to every similar ``pivot`` in its buckets, and each matched pivot to itself.

    In a duplicate cluster the pivot is the original text, so resolving it takes about one comparison per member.
    """
    max_intersection = "least(p.shared, s.shared)"
    pairs = (
        _select_pivots(slots)
        .alias("p")
        .join(slots.alias("s"), "bucket")
        .filter("p.node <> s.node")
        .filter(
            config.reached_by(
                max_intersection, f"p.total + s.total - {max_intersection}"
            )
        )
        .selectExpr("s.node", "p.node AS pivot", "oddity")
        .distinct()
    )
    features = vectors.select("node", "shingles", "weights", "total")
    joined = pairs.join(features, "node").join(
        features.toDF("pivot", "pivot_shingles", "pivot_weights", "other"), "pivot"
    )
    intersection = weighted_intersection(
        *map(F.col, ("shingles", "weights", "pivot_shingles", "pivot_weights"))
    )
    matches = joined.withColumn("common", intersection).filter(
        config.reached_by("common", "total + other - common")
    )
    return matches.selectExpr(
        "pivot", "oddity", "explode(array(node, pivot)) AS node"
    ).distinct()


def _unresolved_bucket_members(slots: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members of buckets with multiple labels, flagging those ``outside`` the dominant label.

    A node is pruned if it cannot meet the threshold even against its bucket's minimum total and private weights.
    Each row carries the block counts for the whole bucket (``blocks``) and for the members outside the dominant
    label (``outside_blocks``).
    """
    label_stats = slots.groupBy("bucket", "label").agg(
        F.sum("size").alias("size"),
        F.min("total").alias("lightest"),
        F.min("private").alias("plainest"),
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.expr("max(struct(size, label)).label AS most_common"),
        F.expr("min(lightest) AS lightest"),
        F.expr("min(plainest) AS plainest"),
        F.expr("count(*) AS labels"),
        F.expr(f"sum(size) div {BLOCK_SHINGLES} + 1 AS blocks"),
        F.expr(f"(sum(size) - max(size)) div {BLOCK_SHINGLES} + 1 AS outside_blocks"),
    )
    return (
        slots.join(materialize(bucket_stats.filter("labels > 1")), "bucket")
        .filter(
            config.reached_by(
                "shared", "private + greatest(lightest, shared + plainest)"
            )
        )
        .selectExpr(
            "bucket",
            "node",
            "label",
            "blocks",
            "outside_blocks",
            "label <> most_common AS outside",
        )
    )


def _cross_cluster_links(
    unresolved: DataFrame, vectors: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each bucket's ``outside`` nodes with all of its nodes in blocks, and link the labels of matches."""
    member_vectors = unresolved.join(
        vectors.select("node", "shingles", "weights", "total"), "node"
    )

    def group_by_block_pair(
        df: DataFrame, hash_col: str, explode_col: str
    ) -> GroupedData:
        block_exprs = (
            f"pmod(xxhash64(node), {hash_col}s) AS {hash_col}",
            f"explode(sequence(0L, {explode_col}s - 1)) AS {explode_col}",
        )
        replicated = df.selectExpr(
            "bucket", "label", "shingles", "weights", "total", *block_exprs
        )
        # Both cogroup sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        return replicated.toDF(*replicated.columns).groupBy(
            "bucket", "outside_block", "block"
        )

    query_blocks = group_by_block_pair(
        member_vectors.filter("outside"), "outside_block", "block"
    )
    return query_blocks.cogroup(
        group_by_block_pair(member_vectors, "block", "outside_block")
    ).applyInArrow(
        lambda queries, candidates: merge_similar_labels(
            queries, candidates, config.lowest
        ),
        "group long, node long",
    )


def _find_components(vectors: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the connected ``component`` of each ``node``, equivalent to comparing all pairs in every bucket.

    Each node is first labelled with the linked pivot that has the lowest private weight fraction. Nodes with the
    same label are already connected, so the second pass covers only buckets with multiple labels, and only pairs
    with a node outside the dominant label.
    """
    bucket_members = materialize(_assign_lsh_buckets(vectors, config))
    pivot_links = materialize(_link_to_pivots(bucket_members, vectors, config))
    best_pivots = first_per_key(pivot_links, ["node"], ["oddity", "pivot"])
    labels = (
        vectors.select("node")
        .join(best_pivots, "node", "left")
        .selectExpr("node", "coalesce(pivot, node) AS label")
    )
    labels = materialize(labels)
    unresolved = materialize(
        _unresolved_bucket_members(bucket_members.join(labels, "node"), config)
    )
    cross_links = _cross_cluster_links(unresolved, vectors, config)
    edges = (
        pivot_links.join(labels, "node")
        .selectExpr("pivot AS group", "label AS node")
        .union(cross_links)
    )
    components = connected_components(materialize(edges.distinct())).withColumnRenamed(
        "node", "label"
    )
    assignments = salted_join(labels, components, ["label"], "node", "left")
    return assignments.selectExpr("node", "coalesce(component, label) AS component")


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, the text ``digest``, ``class_id``, ``class_size`` and a ``kept`` flag for each row."""
    texts = select_id_and_text(docs).withColumn("text_key", F.xxhash64("text"))
    metadata_cols = [
        text_digest(F.col("text")).alias("digest"),
        F.octet_length("text").alias("bytes"),
    ]
    members, corpus_stats = materialize_measured(
        texts.select("doc_id", "text_key", *metadata_cols),
        documents=F.count("*"),
        bytes=F.sum("bytes"),
    )
    frequencies, private = count_shingles(
        texts.select("text_key", "text"), config.width, corpus_stats["bytes"] or 0
    )
    nodes = _select_candidates(texts, members, private, config)
    vectors = build_tfidf_vectors(
        nodes, frequencies, corpus_stats["documents"], config.width, config.idf_power
    )
    nodes = nodes.select("node", "digest")
    vectors = materialize(vectors.join(nodes, "node")).filter(
        config.reached_by("shared", "total")
    )
    components = nodes.join(_find_components(vectors, config), "node").select(
        "digest", "component"
    )

    exact_groups = members.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    exact_groups = materialize(exact_groups.join(components, "digest", "left"))
    exact_groups = exact_groups.withColumn(
        "own", F.expr("struct(isnull(first_id), first_id, digest)")
    )
    clustered = exact_groups.filter("component IS NOT NULL")
    classes = clustered.groupBy("component").agg(
        F.min("own").alias("first"), F.sum("copies").alias("size")
    )
    unclustered = exact_groups.filter("component IS NULL").select(
        "digest", "own", "copies"
    )
    assignments = (
        salted_join(clustered, classes, ["component"], "digest")
        .select("digest", "first", "size")
        .union(unclustered)
    )
    return members.join(assignments, "digest").selectExpr(
        "doc_id",
        "digest",
        "first.first_id AS class_id",
        "size AS class_size",
        "doc_id <=> first.first_id AND digest = first.digest AS kept",
    )


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each row.

    A class contains the documents connected transitively by exact or near-duplicate matches. Its id is its
    smallest ``doc_id``, and that document is kept. Case and punctuation are ignored, and a text shorter than the
    shingle width forms one shingle. Null text is treated as empty, and texts without words match only their exact
    duplicates.

    A row with a null id is kept only if its class has no non-null id, in which case the class id is null.
    Duplicate rows count towards the class size and get identical results. Different texts that share an id are
    classified independently.
    """
    return _assign_duplicate_classes(docs, similarity).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class from :func:`find_duplicate_classes`, preserving all columns.

    If multiple rows share the kept id and text, one is chosen deterministically.
    """
    doc_counts = (
        _assign_duplicate_classes(docs, similarity)
        .groupBy(F.struct("doc_id", "digest").alias("doc"), "kept")
        .count()
    )
    duplicates = doc_counts.filter("NOT kept OR count > 1")
    duplicates, stats = materialize_measured(
        duplicates, rows=F.count("*"), kept=F.count_if("kept")
    )
    duplicate_keys = broadcast_if_small(duplicates.select("doc"), stats["rows"])
    unique_docs = docs.join(
        duplicate_keys, document_join_key(docs) == duplicate_keys["doc"], "left_anti"
    )
    if not stats["kept"]:
        return unique_docs
    keyed_docs = docs.select(
        document_join_key(docs).alias("doc"), F.struct("*").alias("row")
    )
    tied_docs = keyed_docs.join(
        broadcast_if_small(duplicates.filter("kept").select("doc"), stats["kept"]),
        "doc",
        "left_semi",
    )
    return unique_docs.union(
        tied_docs.groupBy("doc")
        .agg(F.expr("min_by(row, md5(to_json(row))) AS row"))
        .select("row.*")
    )
