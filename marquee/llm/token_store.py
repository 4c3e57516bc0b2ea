"""Tokenize documents and store the token ids in ORC files that support per-stripe reads and lookups by doc id."""

import functools
import json
import zlib
from collections.abc import Collection
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
)
from marquee.llm.frames import split_position, select_id_and_text, with_running_total
from marquee.llm.tasks import map_slices, prepare_workers, share
from marquee.llm.vocabularies import read_vocabulary
from marquee.runtime.workspace import materialize

SCHEMA = "doc_id long, ids array<int>"

# Spark part file names contain the task number followed by a per-task file counter.
_PART_FILE_PATTERN = r"^part-(\d+)-.*c(\d+)\."

_MAX_CACHED_WORDS = 1 << 19
_MAX_CACHED_BYTES = 64 << 20
_WORDS_PER_CALL = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Flag each space or line feed known not to follow whitespace. Byte-level BPE never merges across these."""
    is_non_space = data > 0x20
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_non_space[
            np.minimum(
                np.flatnonzero(data == lead_byte)[:, None] + (1, 2), len(data) - 1
            )
        ] = False
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_non_space[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    return is_word_start


class TextEncoder:
    """Encoder that produces the same ids as running a ``tokenizers`` tokenizer without adding special tokens.

    For plain byte-level BPE, each distinct word is tokenized once, with a bounded cache shared across batches.
    Any other tokenizer is run on the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                config["model"].get(key)
                for key in ("end_of_word_suffix", "continuing_subword_prefix")
            )
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["content"].split() != [token["content"]]
                for token in config["added_tokens"]
            )
        )
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @functools.cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def _ids(self, text: str) -> list[int]:
        # The fast batch API skips offset tracking. A batch size of one avoids using more cores than the task has.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks, concatenating them only where the tokenizer is guaranteed to split them again."""
        data, offsets = to_byte_buffer(words)
        is_chunk_boundary = ~_word_starts(data)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        raw = data.tobytes()
        encoded = (
            self._ids(raw[start:end].decode())
            for start, end in pairwise(offsets[is_chunk_boundary].tolist())
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(words.take(cache_misses))]
        )
        if len(ids) <= _MAX_CACHED_WORDS and ids.nbytes <= _MAX_CACHED_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, words.take(cache_misses)]),
                ids,
            )
        return ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.int32()))
        data, offsets = to_byte_buffer(texts)
        is_word_start = _word_starts(data)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of_words(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[word_offsets.searchsorted(offsets)]
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write (``doc_id``, ``ids``) to a new folder of ORC files.

    Documents are sorted by ascending id across the numbered part files. ORC stores the token ids with integer
    run-length encoding, in stripes of about ``stripe_bytes`` that tasks can read independently. Each group of
    ``row_index_stride`` rows (minimum 1000) has an index entry with min/max statistics and a Bloom filter on ``doc_id``.

    A null or empty text is encoded as just ``end_id``. Null ids sort first, rows with the same id are ordered by
    text hash, and duplicate rows are preserved. Empty input produces a folder that reads back as empty.
    """
    encoder = share(
        docs.sparkSession,
        TextEncoder(read_vocabulary(tokenizer_path, "byte_bpe_50k.json").decode()),
    )

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = encoder.value.encode(batch["text"])
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return [
            batch["doc_id"],
            to_list_array(terminated_ids, offsets + np.arange(len(offsets))),
        ]

    # Sort first: texts are smaller than their token ids, and range sampling in a later sort would encode them twice.
    sorted_df = select_id_and_text(docs).orderBy("doc_id", F.xxhash64("text"))
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_slices(sorted_df, encode_batch, SCHEMA).write.options(**orc_options).orc(folder)


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read (``doc_id``, ``ids``) rows from a token store, optionally filtered to ``doc_ids``.

    Each task reads the stripes in its split. Predicates on ``doc_id``, applied here or later, are pushed down to
    the file, stripe and row group statistics and the Bloom filters before any token ids are decoded.
    """
    tokens_df = spark.read.schema(SCHEMA).orc(folder)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def token_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the token ids as little-endian unsigned 32-bit integers. Offsets follow file order.
    """
    prepare_workers(spark)
    task_id, file_seq = (
        F.regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group).cast("long")
        for group in (1, 2)
    )
    position_cols = (
        task_id.alias("file"),
        file_seq.alias("file_part"),
        *split_position(),
    )
    tokens_df = read_tokens(spark, folder).select("doc_id", *position_cols, "ids")
    checksums_df = tokens_df.mapInArrow(
        lambda batches: map(_with_checksums, batches),
        "doc_id long, file long, file_part long, split long, seq long, n_tokens long, ids_crc32 long",
    )
    offsets_df = with_running_total(
        materialize(checksums_df), "n_tokens", ["file", "file_part", "split"]
    )
    return offsets_df.selectExpr("doc_id", "before AS start", "n_tokens", "ids_crc32")


def _with_checksums(batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
    offsets = batch["ids"].offsets.to_numpy()
    checksums = pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.int64(),
    )
    with_counts = batch.drop_columns("ids").append_column(
        "n_tokens", pa.array(np.diff(offsets), pa.int64())
    )
    return with_counts.append_column("ids_crc32", checksums)
