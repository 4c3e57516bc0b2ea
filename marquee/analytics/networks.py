"""Similarity and graph analytics for films and companies. The ``films`` DataFrame comes from ``marquee.views``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.arrays import sorted_distinct
from marquee.functions.dates import parse_iso_date
from marquee.functions.text import ascii_lower
from marquee.operators import graph
from marquee.operators.keys import salted_join
from marquee.operators.similarity import find_most_similar
from marquee.rules import UNKNOWN
from marquee.runtime.workspace import materialize


def _hash_attributes(namespace: str, values: Column | str) -> Column:
    return F.transform(
        sorted_distinct(values), lambda value: F.xxhash64(F.lit(namespace), value)
    )


def find_similar_films(
    films: DataFrame, top_n: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Find each film's nearest neighbours by set similarity over genres, companies, countries and language."""
    features = F.concat(
        _hash_attributes("genre", "genres.id"),
        _hash_attributes("company", "production_companies.id"),
        _hash_attributes("country", "origin_countries"),
        _hash_attributes("language", F.array("original_language")),
    )
    feature_sets = films.select(
        F.col("movie_id").alias("id"), F.sort_array(features).alias("items")
    )
    return find_most_similar(feature_sets, top_n, threshold).withColumnRenamed(
        "id", "movie_id"
    )


def identity_clusters(films: DataFrame) -> DataFrame:
    """Cluster ids that refer to the same film, matching transitively on IMDb id or on title and release date."""
    title = ascii_lower(F.trim("title"))
    release_date = parse_iso_date("release_date").cast("string")
    match_keys = F.array(
        F.when(~F.col("imdb_id").isin("", UNKNOWN), F.concat(F.lit("id:"), "imdb_id")),
        F.when(title != "", F.concat(release_date, F.lit(":"), title)),
    )
    nodes = materialize(
        films.select(
            F.col("movie_id").alias("node"), F.array_compact(match_keys).alias("links")
        )
    )
    components = graph.connected_components(
        nodes.select("node", F.explode("links").alias("group"))
    )
    components_with_size = salted_join(
        components, components.groupBy("component").count(), ["component"], "node"
    )
    return nodes.join(components_with_size, "node", "left").selectExpr(
        "node AS movie_id",
        "coalesce(component, node) AS cluster_id",
        "coalesce(count, 1) AS cluster_size",
    )


def company_influence(films: DataFrame) -> DataFrame:
    """Compute each company's degree (partner count) and PageRank in the co-production graph."""
    film_companies = materialize(
        films.select("movie_id", sorted_distinct("production_companies.id")).toDF(
            "group", "nodes"
        )
    )
    centrality = graph.count_neighbours(film_companies).join(
        graph.page_rank(film_companies), "node"
    )
    return centrality.selectExpr("node AS company_id", "partners", "rank AS influence")
