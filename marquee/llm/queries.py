"""Corpus queries over a data directory with ``documents``, ``embeddings``, ``benchmark`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination,
    licenses,
    near_duplicates,
    segmentation,
    token_store,
    toxicity,
)
from marquee.llm.language_model import LanguageModel
from marquee.llm.threshold_search import quantize, top_inner_products
from marquee.runtime.workspace import new_folder_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner-product neighbours of every fiftieth embedding, quantized in steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(
        vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"),
        vectors,
        k=5,
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contaminated(
        read_table(spark, data_dir, "documents"), benchmark
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return near_duplicates.find_duplicate_classes(
        read_table(spark, data_dir, "documents")
    )


def stored_token_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to ORC as token ids and return the per-document manifest."""
    output_dir = new_folder_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), output_dir)
    return token_store.token_manifest(spark, output_dir)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on a 90% split. Null ids go to the training set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(CAST(doc_id AS STRING)) % 10 <=> 0")
    model = LanguageModel.train(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def sampled_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample distinct SentencePiece segmentations of each document, with a round-trip decoding check."""
    return segmentation.sample_segmentations(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and predict per-category toxicity probabilities for all documents."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.fit_to_toxic_labels(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs)


def license_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all document spans that name or quote a known licence."""
    return licenses.find_license_matches(read_table(spark, data_dir, "documents"))
