"""Find benchmark items in documents by size-partitioned MinHash containment search. No Python runs on executors.

A short item in a long document has a Jaccard similarity near zero, so fixed-length MinHash signatures would almost
never match. This module uses scaled MinHash: a signature contains all of a set's hashes up to a ceiling, so it
grows with the set. The fraction of an item's signature found in a document's signature estimates its containment.

Items are partitioned by size in powers of two, and each partition has its own ceiling: high for short items, where
few shingles can be dropped, and low for long ones. It is the lowest value at which every item's signature has more
hashes than a matching document is allowed to miss, so the search has no false negatives.

Boilerplate shared by many items, such as an instruction, is excluded from their signatures as far as that guarantee
allows. Otherwise every document containing it would join with all of those items. It still counts in verification.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import (
    broadcast_if_small,
    document_join_key,
    materialize_join_keys,
    select_id_and_text,
)
from marquee.operators.columns import with_column_evaluated_once
from marquee.runtime.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
    setting,
)

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A shingle that appears in more than this many items is treated as boilerplate.
BOILERPLATE_ITEM_THRESHOLD = 16


@dataclass(frozen=True)
class _SizePartition:
    """A partition of the items whose shingle count is in [2**size_class, 2**(size_class + 1))."""

    size_class: int
    ceiling: int
    fewest_needed: int


def _with_words(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        df, "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    ).drop("text")


def _shingle_hashes(width: int) -> Column:
    """Hash each shingle of ``width`` consecutive ``words``. Each hash equals that of an array of the same words."""
    words_sql = ", ".join(f"words[start + {offset}]" for offset in range(width))
    return F.expr(
        f"""CASE WHEN size(words) >= {width}
                 THEN transform(sequence(0, size(words) - {width}), start -> xxhash64({words_sql})) ELSE array() END"""
    )


def _with_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Replace ``text`` with ``shingles``, its shingle hashes for all the given widths."""
    return with_column_evaluated_once(
        _with_words(docs), "shingles", F.concat(*map(_shingle_hashes, widths))
    ).drop("words")


def _shingle_benchmark_items(
    benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return each distinct item with its sorted shingle hashes, their ``width`` and the count ``needed`` to match."""
    items = _with_words(
        benchmark.selectExpr("item_id", "CAST(text AS STRING) AS text").distinct()
    )
    shingles = F.when(F.size("words") < width, F.array(F.xxhash64("words"))).otherwise(
        _shingle_hashes(width)
    )
    items = items.filter("size(words) > 0").select(
        "item_id",
        F.sort_array(F.array_distinct(shingles)).alias("hashes"),
        F.least(F.size("words"), F.lit(width)).alias("width"),
    )
    return items.selectExpr(
        "monotonically_increasing_id() AS item",
        "*",
        "length(bin(size(hashes))) - 1 AS size_class",
        f"CAST(ceil({threshold!r}BD * size(hashes)) AS INT) AS needed",
    )


def _with_distinctive_hashes(items: DataFrame) -> DataFrame:
    """Add ``telling``, the hashes without boilerplate, always keeping more than a matching document may miss.

    An item with too few distinctive shingles keeps its least frequent boilerplate shingles.
    """
    postings = items.selectExpr("item", "explode(hashes) AS hash")
    boilerplate = materialize_join_keys(
        postings.groupBy("hash").count().filter(f"count > {BOILERPLATE_ITEM_THRESHOLD}")
    )
    by_frequency_desc = F.expr(
        "sort_array(collect_list(struct(count, hash)), false) AS stock"
    )
    joined = items.join(
        postings.join(boilerplate, "hash").groupBy("item").agg(by_frequency_desc),
        "item",
        "left",
    )
    removable_sql = "filter(stock, shingle -> shingle.count > coalesce(get(stock, needed - 1).count, 0)).hash"
    return joined.withColumn(
        "telling", F.expr(f"coalesce(array_except(hashes, {removable_sql}), hashes)")
    ).drop("stock")


def _build_size_partitions(items: DataFrame) -> list[_SizePartition]:
    """Collect the size partitions (at most 31), sorted by descending ceiling."""
    ceiling = F.expr("max(telling[size(hashes) - needed]) AS ceiling")
    rows = items.groupBy("size_class").agg(ceiling, F.min("needed")).collect()
    return sorted(
        (_SizePartition(*row) for row in rows), key=lambda partition: -partition.ceiling
    )


def _first_matching_ceiling(cases: list[tuple[Column, _SizePartition]]) -> Column:
    ceilings = [F.when(condition, partition.ceiling) for condition, partition in cases]
    return F.coalesce(*ceilings, F.lit(None)).cast("long")


def _item_signatures(items: DataFrame, partitions: list[_SizePartition]) -> DataFrame:
    """Return one row per ``item`` and ``minhash``, with the number of hashes a candidate document must ``match``."""
    ceiling = _first_matching_ceiling(
        [
            (F.col("size_class") == partition.size_class, partition)
            for partition in partitions
        ]
    )
    signatures = items.withColumn(
        "signature", F.filter("telling", lambda value: value <= ceiling)
    )
    with_min_matches = signatures.selectExpr(
        "item", "size(signature) - (size(hashes) - needed) AS match", "signature"
    )
    return with_min_matches.selectExpr("item", "match", "explode(signature) AS minhash")


def _document_signatures(
    docs: DataFrame, partitions: list[_SizePartition]
) -> DataFrame:
    """Return one row per document ``minhash``, up to the highest ceiling of the partitions it is large enough to match.

    The document's signatures for the other partitions are subsets of this one.
    """
    ceiling = _first_matching_ceiling(
        [
            (F.size("shingles") >= partition.fewest_needed, partition)
            for partition in partitions
        ]
    )
    with_ceiling = with_column_evaluated_once(docs, "ceiling", ceiling)
    return with_ceiling.selectExpr(
        "doc", "ceiling", "explode(shingles) AS minhash"
    ).filter("minhash <= ceiling")


def _collisions(
    texts: DataFrame, items: DataFrame, item_hashes: int, widths: Sequence[int]
) -> DataFrame:
    """Return one row for each ``minhash`` shared by the signatures of a ``doc`` and an ``item``."""
    items = materialize(_with_distinctive_hashes(items))
    partitions = _build_size_partitions(items)
    index = broadcast_if_small(_item_signatures(items, partitions), item_hashes)
    return _document_signatures(_with_shingles(texts, widths), partitions).join(
        index, "minhash"
    )


def _containment_search(
    docs: DataFrame, benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    items, metrics = materialize_measured(
        _shingle_benchmark_items(benchmark, threshold, width),
        hashes=F.sum(F.size("hashes")),
        widths=F.collect_set("width"),
    )
    widths = sorted(metrics["widths"] or [width])
    item_hashes = metrics["hashes"] or 0
    texts = select_id_and_text(docs)
    texts = texts.select(document_join_key(texts).alias("doc"), "text")

    collisions = _collisions(texts, items, item_hashes, widths)
    signature_matches = (
        collisions.groupBy("doc", "item", "match").count().filter("count >= match")
    )
    candidates, pair_count = materialize_with_count(
        signature_matches.select("doc", "item")
    )

    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc"), pair_count), "doc", "left_semi"
    )
    pairs = _with_shingles(candidate_docs, widths).join(
        broadcast_if_small(candidates, pair_count), "doc"
    )
    pairs = pairs.join(broadcast_if_small(items, item_hashes), "item")
    with_overlap = with_column_evaluated_once(
        pairs, "shared_shingles", F.size(F.array_intersect("shingles", "hashes"))
    )
    matches = with_overlap.filter("shared_shingles >= needed")
    return matches.selectExpr(
        "doc", "item_id", "shared_shingles", "size(hashes) AS item_shingles"
    ).distinct()


def _materialize_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: float, width: int
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    # JVM lowercasing is sufficient here, and ICU first spends up to a minute building tables on every executor.
    with setting(docs.sparkSession, "spark.sql.icu.caseMappings.enabled", "false"):
        return materialize(_containment_search(docs, benchmark, threshold, width))


def find_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Find pairs of document and benchmark item (``item_id``, ``text``) with containment of at least ``threshold``.

    Returns ``doc_id``, ``item_id``, the exact counts of distinct ``shared_shingles`` and ``item_shingles``, and
    their ratio, ``containment``. A shingle is ``width`` consecutive lowercased alphanumeric tokens.

    Null texts and texts without tokens match nothing. An item with fewer than ``width`` tokens becomes a single
    shorter shingle and matches every document that contains those tokens consecutively.
    Null IDs are preserved, duplicate rows count once, and texts that share an ID are evaluated separately.
    The item index uses a broadcast join if it is small and a shuffle join otherwise.
    """
    return _materialize_matches(docs, benchmark, threshold, width).selectExpr(
        "doc.doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        "shared_shingles / item_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Drop the documents reported by :func:`find_contaminated`, preserving all columns."""
    contaminated_keys = materialize_join_keys(
        _materialize_matches(docs, benchmark, threshold, width).select("doc").distinct()
    )
    return docs.join(
        contaminated_keys,
        document_join_key(docs) == contaminated_keys["doc"],
        "left_anti",
    )
