"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import segment_ids, segment_positions
from marquee.llm.tasks import prepare_workers
from marquee.operators.keys import top_per_key

_INITIAL_DEPTH = 8
_INT64_INFO = np.iinfo(np.int64)


def quantize(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or contains a null, NaN or infinity."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


class SortedLists:
    """Index over one shard of vectors, with row indices sorted by each dimension in both directions."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._rows = np.concatenate([ascending[:, ::-1], ascending])

    def top(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` row indices, their scores and the number of rows scored. Ties go to the lower index.

        Each dimension is scanned from its largest contribution to the score, and every row visited is fully scored.
        The inner product with the values at the current depth is an upper bound for all unseen rows. The search
        stops once that bound is strictly below the kth score, since an unseen row with a lower index could win a tie.
        """
        num_rows, num_dims = self.vectors.shape
        dimensions = np.arange(num_dims)
        list_indices = dimensions + num_dims * (query < 0)
        seen = excluded.copy()
        top_rows = np.zeros(0, np.int64)
        scores = np.zeros(0, self.vectors.dtype)
        prev_depth, depth = 0, _INITIAL_DEPTH
        while not seen.all():
            visited = np.zeros(num_rows, bool)
            visited[self._rows[list_indices, prev_depth:depth]] = True
            new_rows = np.flatnonzero(visited & ~seen)
            seen |= visited
            top_rows, scores = _top_k(
                np.append(top_rows, new_rows),
                np.append(scores, self.vectors[new_rows] @ query),
                k,
            )
            frontier = self.vectors[
                self._rows[list_indices, min(depth, num_rows - 1)], dimensions
            ]
            if len(top_rows) == k and frontier @ query < scores[-1]:
                break
            prev_depth, depth = depth, 2 * depth
        return top_rows, scores, int(seen.sum() - excluded.sum())


def _top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        rows = rows[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]


def _to_lossless_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert integer vectors to a zero-padded matrix with the fastest dtype that keeps inner products exact."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())), np.int64)
    matrix[segment_ids(lengths), segment_positions(lengths)] = (
        vectors.flatten().to_numpy()
    )
    score_bound = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1]
    return matrix.astype(
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )


def _search_shard(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = []
    if len(queries) and len(shard):
        shard = shard.sort_by("vec_id")
        ids = shard["vec_id"].to_numpy()
        matrix = _to_lossless_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *queries["vector"].chunks])
        )
        index = SortedLists(matrix[: len(shard)])
        query_rows = zip(
            queries["query_id"].to_pylist(),
            queries["variant"].to_pylist(),
            matrix[len(shard) :],
        )
        for query_id, variant, query in query_rows:
            rows, scores, rows_scored = index.top(query, k, ids == query_id)
            results += [
                (
                    query_id,
                    variant,
                    ids[row],
                    min(max(int(score), _INT64_INFO.min), _INT64_INFO.max),
                    rows_scored,
                )
                for row, score in zip(rows, scores)
            ]
    columns = np.array(results, np.int64).reshape(-1, 5).T
    return pa.table(
        list(columns), ["query_id", "variant", "vec_id", "score", "rows_scored"]
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Find the top ``k`` (``vec_id``, ``vector``) rows by inner product for each (``query_id``, ``vector``) row.

    Vectors are integer arrays. Returns ``query_id``, a 1-based ``rank``, ``vec_id``, ``score`` and ``rows_scored``,
    the number of rows scored in the result's shard before the search stopped. Vectors are hash-partitioned into
    shards and queries into blocks. Each task searches one shard for one block, and per-shard results are merged.

    Ties go to the smaller id. Rows with the query's own id are excluded, and a query with fewer than ``k``
    candidates returns all of them. Rows with a null id, vector or component are dropped. Shorter vectors are
    zero-padded. Duplicate candidates are ranked separately, while duplicate queries are deduplicated. Scores that
    overflow 64 bits are clamped to the long range.
    """
    prepare_workers(vectors.sparkSession)

    def select_valid_rows(df: DataFrame, id_col: str) -> DataFrame:
        typed_df = df.selectExpr(
            f"CAST({id_col} AS BIGINT) AS {id_col}",
            "CAST(vector AS ARRAY<BIGINT>) AS vector",
        )
        return typed_df.filter(
            f"{id_col} IS NOT NULL AND size(array_compact(vector)) = array_size(vector)"
        )

    def bucket_and_replicate(
        df: DataFrame, id_col: str, bucket_col: str, replica_col: str
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"CAST(pmod(xxhash64({id_col}, vector), {num_buckets[bucket_col]}) AS INT) AS {bucket_col}",
            f"explode(sequence(0, {num_buckets[replica_col] - 1})) AS {replica_col}",
        )

    num_buckets = {
        "shard": vectors.count() // shard_rows + 1,
        "block": queries.count() // block_rows + 1,
    }
    queries_df = (
        select_valid_rows(queries, "query_id")
        .distinct()
        .withColumn("variant", F.xxhash64("vector"))
    )
    # At most k copies of a row can appear in the results, so cap duplicates at k to avoid skewing a shard.
    candidates_df = top_per_key(
        select_valid_rows(vectors, "vec_id"), ["vec_id", "vector"], ["vec_id"], k
    ).drop("place")
    per_shard_df = (
        bucket_and_replicate(queries_df, "query_id", "block", "shard")
        .groupBy("shard", "block")
        .cogroup(
            bucket_and_replicate(candidates_df, "vec_id", "shard", "block").groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k),
            "query_id long, variant long, vec_id long, score long, rows_scored long",
        )
    )
    merged_df = top_per_key(
        per_shard_df,
        ["query_id", "variant"],
        [F.desc("score"), "vec_id", "rows_scored"],
        k,
    )
    return merged_df.selectExpr(
        "query_id", "place AS rank", "vec_id", "score", "rows_scored"
    )
