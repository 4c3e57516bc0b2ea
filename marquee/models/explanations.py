"""Descriptive models: regressions of run length and rating, and clustering of films by performance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import views
from marquee.functions.arrays import sorted_distinct
from marquee.models import features
from marquee.operators.linear import fit_least_squares, solve_membership_system
from marquee.runtime.workspace import materialize_measured


def tenure_regression(showings: DataFrame, films: DataFrame) -> DataFrame:
    """Regress log days listed on budget, runtime, co-production and platform, using OLS over complete runs."""
    samples = views.get_complete_runs(showings).join(
        features.build_film_features(films).dropna(), "movie_id"
    )
    fit = fit_least_squares(
        samples.withColumn("ln_days", F.ln("days_listed")),
        features.FILM_FEATURES,
        "ln_days",
    )
    estimates = {"coefficient": fit.coefficients, "std_error": fit.std_errors}
    return showings.sparkSession.tvf.posexplode(
        F.lit(["intercept", *features.FILM_FEATURES])
    ).select(
        F.col("col").alias("term"),
        *[
            F.get(F.lit(values).cast("array<double>"), "pos").alias(name)
            for name, values in estimates.items()
        ],
        F.lit(fit.rows).cast("bigint").alias("films"),
    )


def rating_effects(
    history: DataFrame, films: DataFrame, l2_penalty: float = 10.0
) -> DataFrame:
    """Estimate an adjusted rating for each language, genre and company, controlling for the others.

    Fits a ridge regression of each film's latest rating with one coefficient per factor level. The number of
    coefficients grows with the number of companies, so they are solved for as a distributed vector.
    """
    rated_films, stats = materialize_measured(
        films.join(
            views.summarize_film_history(history).filter("last_rating IS NOT NULL"),
            "movie_id",
        ).select(
            F.col("movie_id").alias("group"),
            "last_rating",
            sorted_distinct(F.array("original_language")).alias("language"),
            sorted_distinct("genres.id").cast("array<string>").alias("genre"),
            sorted_distinct("production_companies.id")
            .cast("array<string>")
            .alias("company"),
        ),
        mean=F.avg("last_rating"),
    )
    level_cols = ["factor", "level_key"]
    global_mean = F.lit(stats["mean"]).cast("double")
    memberships = rated_films.unpivot(
        ["group", "last_rating"], ["language", "genre", "company"], "factor", "keys"
    ).withColumn("level_key", F.explode("keys"))
    equations = memberships.groupBy(*level_cols).agg(
        F.count("*").alias("groups"),
        F.sum(F.col("last_rating") - global_mean).alias("target"),
        F.lit(l2_penalty).alias("diagonal"),
    )
    effects = solve_membership_system(memberships, equations, level_cols, scale=1.0)
    return effects.select(
        *level_cols,
        F.col("groups").alias("films"),
        (global_mean + F.col("solution")).alias("adjusted_rating"),
    )


def cluster_films(
    history: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster films with k-means on standardised days listed, peak popularity, peak votes and latest rating."""
    feature_exprs = {
        "tenure": F.ln("days_listed"),
        "reach": F.ln("peak_popularity"),
        "turnout": F.ln("peak_votes"),
        "rating": F.col("last_rating"),
    }
    samples, stats = materialize_measured(
        views.summarize_film_history(history)
        .filter("peak_popularity > 0 AND peak_votes > 0 AND last_rating > 0")
        .select(
            "movie_id",
            "days_listed",
            *[expr.alias(name) for name, expr in feature_exprs.items()],
        ),
        **{f"mean_{name}": F.avg(name) for name in feature_exprs},
        **{f"spread_{name}": F.stddev_pop(name) for name in feature_exprs},
    )
    if not any(stats[f"spread_{name}"] for name in feature_exprs):
        return samples.select("movie_id", "days_listed", F.lit(0).alias("segment"))
    z_scores = {
        name: (F.col(name) - stats[f"mean_{name}"]) / (stats[f"spread_{name}"] or 1.0)
        for name in feature_exprs
    }
    vectors = VectorAssembler(
        inputCols=list(feature_exprs), outputCol="features"
    ).transform(samples.withColumns(z_scores))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).select("movie_id", "days_listed", "segment")
