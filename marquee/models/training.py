"""Model training and scoring with missing-value handling."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.runtime.workspace import materialize_measured

_STATISTICS = ("count", "min", "avg", "max")


def fit_and_score(
    samples: DataFrame,
    feature_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    binary: bool = False,
) -> DataFrame:
    """Fit ``label`` on rows flagged ``train``; return ``passthrough_cols`` and ``prediction`` for those flagged ``score``.

    Uses ridge regression, or logistic regression with probability output when ``binary`` is true.
    Null and non-finite features are imputed with the training mean and get a missing-value indicator, so no row
    is dropped. Features are clipped to their training range. Without training rows, the prediction is null.
    """
    numeric_cols = [*feature_cols, "label"]
    finite_exprs = [
        f"if(abs({name}) < double('inf'), double({name}), NULL) AS {name}"
        for name in numeric_cols
    ]
    cleaned = samples.selectExpr(*passthrough_cols, "train", "score", *finite_exprs)
    materialized, stats = materialize_measured(
        cleaned.withColumn("train", F.expr("train AND label IS NOT NULL")).filter(
            "train OR score"
        ),
        cases=F.count_if("train"),
        **{
            f"{stat}_{name}": F.expr(f"{stat}(if(train, {name}, NULL))")
            for name in numeric_cols
            for stat in _STATISTICS
        },
    )

    feature_exprs = {}
    for name in feature_cols:
        non_null_count, lower, mean, upper = (
            stats[f"{stat}_{name}"] for stat in _STATISTICS
        )
        if lower != upper:
            feature_exprs[f"{name}_value"] = (
                f"least(greatest(coalesce({name}, {mean!r}D), {lower!r}D), {upper!r}D)"
            )
        if 0 < non_null_count < stats["cases"]:
            feature_exprs[f"{name}_missing"] = f"double({name} IS NULL)"
    if not feature_exprs or stats["min_label"] == stats["max_label"]:
        return materialized.filter("score").select(
            *passthrough_cols,
            F.lit(stats["avg_label"]).cast("double").alias("prediction"),
        )

    training = materialized.filter("train").selectExpr(
        "label", *[f"{expr} AS {name}" for name, expr in feature_exprs.items()]
    )
    # Scale regularisation by 1/n so it stabilises small training sets and has little effect on large ones.
    l2_penalty = 1 / stats["cases"]
    estimator = (LogisticRegression if binary else GeneralizedLinearRegression)(
        regParam=l2_penalty
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features").transform(
            training
        )
    )
    terms = [
        f"{float(weight)!r}D * {expr}"
        for weight, expr in zip(model.coefficients.toArray(), feature_exprs.values())
    ]
    linear_predictor = F.expr(" + ".join(terms)) + model.intercept
    return materialized.filter("score").select(
        *passthrough_cols,
        (1 / (1 + F.exp(-linear_predictor)) if binary else linear_predictor).alias(
            "prediction"
        ),
    )
