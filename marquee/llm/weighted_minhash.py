"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity that it estimates."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    split_by_size,
)

_MAX_CACHED_FEATURES = 1 << 15


def _bits_to_uniforms(bits: np.ndarray, count: int) -> list[np.ndarray]:
    """Derive up to three independent uniform values in the open interval (0, 1) from each random 64-bit value."""
    fields = ((bits >> 21 * i).astype(np.int32) & 0x1FFFFF for i in range(count))
    return [(field.astype(np.float32) + 0.5) / 0x200000 for field in fields]


def consistent_weighted_samples(
    features: np.ndarray, weights: np.ndarray, sizes: np.ndarray, num_samples: int
) -> np.ndarray:
    """Compute a signature of ``num_samples`` hashed (feature, level) pairs for each non-empty weighted set.

    The sets are concatenated into flat arrays. The random variables depend only on the feature and the sample
    index, so two sets collide on a sample with probability equal to their weighted Jaccard similarity.
    """
    log_weights = np.log(weights).astype(np.float32)
    starts = lengths_to_offsets(sizes)[:-1]
    signatures = np.empty((len(sizes), num_samples), np.uint64)
    for i, seed in enumerate(
        mix64(GOLDEN_GAMMA * np.arange(1, num_samples + 1, dtype=np.uint64))
    ):
        bits = mix64(features ^ seed)
        (u1, u2, shift), (u3, u4) = _bits_to_uniforms(bits, 3), _bits_to_uniforms(
            mix64(bits), 2
        )
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights / step + shift)
        cost = np.log(scale) - step * (level - shift + 1)
        min_indices = np.flatnonzero(
            cost == np.repeat(np.minimum.reduceat(cost, starts), sizes)
        )
        argmins = min_indices[min_indices.searchsorted(starts)]
        signatures[:, i] = mix64(
            bits[argmins] + level[argmins].astype(np.int64).view(np.uint64)
        )
    return signatures


def lsh_band_keys(
    features: Column, weights: Column, num_bands: int, rows_per_band: int
) -> Column:
    """Return one LSH key per band for a non-empty weighted set. Different bands never share keys."""

    @F.arrow_udf("array<long>")
    def compute_band_keys(features: pa.Array, weights: pa.Array) -> pa.Array:
        sizes = features.value_lengths().to_numpy()
        signatures = [
            consistent_weighted_samples(
                features[chunk].flatten().to_numpy().view(np.uint64),
                weights[chunk].flatten().to_numpy(),
                sizes[chunk],
                num_bands * rows_per_band,
            )
            for chunk in split_by_size(sizes, _MAX_CACHED_FEATURES)
        ]
        band_keys = np.concatenate(signatures).reshape(-1, rows_per_band).sum(axis=1)
        return to_list_array(
            band_keys.view(np.int64), num_bands * np.arange(len(sizes) + 1)
        )

    return compute_band_keys(features, weights)


def weighted_intersection(
    features: Column, weights: Column, other_features: Column, other_weights: Column
) -> Column:
    """Sum the minimum weight of each feature shared by two sets. Both feature arrays must be sorted ascending."""

    @F.arrow_udf("double")
    def sum_min_weights(
        features: pa.Array,
        weights: pa.Array,
        other_features: pa.Array,
        other_weights: pa.Array,
    ) -> pa.Array:
        sums = []
        for row in zip(features, weights, other_features, other_weights):
            left, left_weights, right, right_weights = (
                cell.values.to_numpy() for cell in row
            )
            right_indices = np.minimum(right.searchsorted(left), len(right) - 1)
            sums.append(
                np.minimum(left_weights, right_weights[right_indices])[
                    right[right_indices] == left
                ].sum()
            )
        return pa.array(sums, pa.float64())

    return sum_min_weights(features, weights, other_features, other_weights)


def merge_similar_labels(
    queries: pa.Table, candidates: pa.Table, threshold: float
) -> pa.Table:
    """Merge the labels of similar sets from two blocks of (``label``, ``shingles``, ``weights``, ``total``) rows.

    Returns each merged label as ``node`` with its assigned ``group``; singletons are omitted. The output therefore
    never has more rows than the two blocks combined, regardless of the number of similar pairs.
    """
    if not (len(queries) and len(candidates)):
        return pa.table(dict.fromkeys(("group", "node"), np.zeros(0, np.int64)))
    sets = pa.concat_tables([candidates, queries], promote_options="default")
    features, feature_ids = np.unique(
        pc.list_flatten(sets["shingles"]).to_numpy(), return_inverse=True
    )
    weights = pc.list_flatten(sets["weights"]).to_numpy()
    totals = sets["total"].to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(sets["shingles"]).to_numpy())
    labels, label_ids = np.unique(sets["label"].to_numpy(), return_inverse=True)
    groups = labels.copy()
    dense_query = np.zeros(len(features))
    candidate_span = slice(offsets[len(candidates)])
    for row in range(len(candidates), len(sets)):
        query_span = slice(offsets[row], offsets[row + 1])
        dense_query[feature_ids[query_span]] = weights[query_span]
        intersection = np.add.reduceat(
            np.minimum(
                dense_query[feature_ids[candidate_span]], weights[candidate_span]
            ),
            offsets[: len(candidates)],
        )
        dense_query[feature_ids[query_span]] = 0
        matches = np.flatnonzero(
            intersection
            >= threshold * (totals[row] + totals[: len(candidates)] - intersection)
        )
        if len(matches):
            groups[np.isin(groups, groups[label_ids[matches]])] = groups[label_ids[row]]
    is_merged = np.isin(groups, groups[groups != labels])
    return pa.table({"group": groups[is_merged], "node": labels[is_merged]})
