"""Compute TF-IDF weights for word shingles from exact corpus-wide document frequencies.

Nearly all shingles are private, meaning that they occur in only one document. They are counted in packed form, at
about ten bytes each, and never expanded into rows, because only their fraction of each text is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.arrays import to_binary_array, to_byte_buffer, segment_ids, runs
from marquee.llm.tasks import map_slices
from marquee.llm.words import Words
from marquee.runtime.workspace import materialize, setting

# Target amount of text per hash bucket. Counting one bucket's shingles takes about 150 MB of memory.
TEXT_BYTES_PER_BUCKET = 16 << 20

# Metadata for a run of packed shingles: their document frequency within the slice and, when that is 1,
# the source text and the fraction of it that each shingle represents.
_RUN_DTYPE = np.dtype(
    [("text_key", "<i8"), ("share", "<f4"), ("documents", "<i4"), ("length", "<i4")]
)
_COUNTS_SCHEMA = pa.schema(
    {"key": pa.int64(), "frequency": pa.int64(), "private": pa.float32()}
)


def _shingle_occurrences(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct (shingle, row) pairs sorted by shingle, their term frequencies, and each row's shingle count."""
    shingles, sizes = Words.of(texts).shingles(width)
    order = np.argsort(shingles)
    shingles = shingles[order]
    pairs = np.sort(segment_ids(runs(shingles)[1]) << 32 | segment_ids(sizes)[order])
    starts, term_freqs = runs(pairs)
    return shingles[starts], pairs[starts] & 0xFFFFFFFF, term_freqs, sizes


def _pack_shingle_buckets(part: pa.RecordBatch, width: int, num_buckets: int) -> list:
    """Pack a slice's distinct shingles into one row per bucket, so each is shuffled only once per slice."""
    shingles, rows, _, sizes = _shingle_occurrences(part["text"], width)
    starts, doc_freqs = runs(shingles)
    shingles, rows = shingles[starts], rows[starts]
    bucket = ((shingles >> 32) * num_buckets >> 32).view(np.int64)
    keys = bucket << 32 | np.where(doc_freqs > 1, len(part) + doc_freqs, rows)
    order = np.argsort(keys)
    run_starts, lengths = runs(keys[order])
    first = order[run_starts]
    run_metadata = np.rec.fromarrays(
        [
            part["text_key"].to_numpy()[rows[first]],
            1 / sizes[rows[first]],
            doc_freqs[first],
            lengths,
        ],
        dtype=_RUN_DTYPE,
    )
    bucket_starts, _ = runs(keys[first] >> 32)
    return [
        keys[first[bucket_starts]] >> 32,
        to_binary_array(
            shingles[order], 8 * np.append(run_starts[bucket_starts], len(order))
        ),
        to_binary_array(
            run_metadata.view(np.uint8),
            _RUN_DTYPE.itemsize * np.append(bucket_starts, len(run_metadata)),
        ),
    ]


def _count_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For one bucket, yield each shared shingle's document frequency, then each text's private shingle fraction."""
    packed = [
        (to_byte_buffer(batch["shingles"])[0], to_byte_buffer(batch["runs"])[0])
        for batch in batches
    ]
    shingles, run_metadata = (
        np.concatenate(chunks).view(dtype)
        for chunks, dtype in zip(zip(*packed), (np.int64, _RUN_DTYPE))
    )
    packed.clear()
    order = np.argsort(shingles)
    shingles = shingles[order]
    run_ids = segment_ids(run_metadata["length"]).astype(np.int32)[order]
    starts, _ = runs(shingles)
    doc_freqs = np.add.reduceat(
        run_metadata["documents"][run_ids], starts, dtype=np.int64
    )
    is_shared = doc_freqs > 1
    yield pa.record_batch(
        [shingles[starts[is_shared]], doc_freqs[is_shared], pa.nulls(is_shared.sum())],
        schema=_COUNTS_SCHEMA,
    )
    run_fractions = (
        np.bincount(run_ids[starts[~is_shared]], minlength=len(run_metadata))
        * run_metadata["share"]
    )
    text_keys, text_indices = np.unique(
        run_metadata["text_key"][run_fractions > 0], return_inverse=True
    )
    private_fractions = np.bincount(
        text_indices, run_fractions[run_fractions > 0]
    ).astype(np.float32)
    yield pa.record_batch(
        [text_keys, pa.nulls(len(text_keys)), private_fractions], schema=_COUNTS_SCHEMA
    )


def count_shingles(
    texts: DataFrame, width: int, text_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Count shingles across (``text_key``, ``text``) rows whose total text size is ``text_bytes``.

    Returns two DataFrames: the document ``frequency`` of each ``shingle`` found in at least two rows, and the
    ``private`` shingle fraction of each ``text_key`` that has shingles found in no other row.
    """
    num_buckets = text_bytes // TEXT_BYTES_PER_BUCKET + 1
    packed = map_slices(
        texts,
        lambda part: _pack_shingle_buckets(part, width, num_buckets),
        "bucket long, shingles binary, runs binary",
    )
    counts = packed.groupBy("bucket").applyInArrow(
        _count_bucket, "key long, frequency long, private float"
    )
    # Clean up the shuffle files: they are as large as the corpus and unused once the result is materialized.
    with setting(
        texts.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        counts = materialize(counts)
    frequencies = counts.filter("frequency IS NOT NULL").selectExpr(
        "key AS shingle", "frequency"
    )
    private_fractions = counts.filter("private IS NOT NULL").selectExpr(
        "key AS text_key", "private"
    )
    return frequencies, private_fractions.groupBy("text_key").agg(
        F.sum("private").alias("private")
    )


def build_tfidf_vectors(
    texts: DataFrame,
    frequencies: DataFrame,
    documents: int,
    width: int,
    idf_power: float,
) -> DataFrame:
    """Build a sparse TF-IDF vector of shared ``shingles`` and ``weights`` for each (``node``, ``text``) row.

    Each weight is tf * (1 + ln(documents / frequency)) ** idf_power. ``shared`` is the total weight of the listed
    shingles, ``private`` is the total weight of shingles unique to the document, and ``total`` is their sum.
    Texts without words produce no row.
    """

    def count_term_frequencies(part: pa.RecordBatch) -> list:
        shingles, rows, term_freqs, _ = _shingle_occurrences(part["text"], width)
        return [part["node"].to_numpy()[rows], shingles.view(np.int64), term_freqs]

    weighted = (
        map_slices(
            texts.select("node", "text"),
            count_term_frequencies,
            "node long, shingle long, repeats long",
        )
        .join(frequencies, "shingle", "left")
        .withColumn(
            "weight",
            F.expr(
                f"repeats * pow(1 + ln({documents} / coalesce(frequency, 1)), {idf_power})"
            ),
        )
    )
    aggregated = weighted.groupBy("node").agg(
        F.expr(
            "sort_array(collect_list(IF(frequency > 1, struct(shingle, weight), NULL))) AS entries"
        ),
        F.expr("sum(IF(frequency > 1, 0, repeats)) AS private_repeats"),
    )
    return aggregated.selectExpr(
        "node",
        "entries.shingle AS shingles",
        "entries.weight AS weights",
        "aggregate(entries.weight, 0D, (total, weight) -> total + weight) AS shared",
        f"private_repeats * pow(1 + ln({max(documents, 1)}), {idf_power}) AS private",
    ).withColumn("total", F.expr("shared + private"))
