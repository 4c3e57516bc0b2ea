"""Least squares regression and a solver for large sparse linear systems."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.runtime.workspace import (
    materialize,
    materialize_measured,
    persisted,
    setting,
    task_count,
)

_MAX_PASSES = 1000

# Each iteration is materialized, so Spark does not need to retain its shuffle files.
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Standardised terms are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LeastSquaresFit:
    """OLS estimates from ``rows`` observations, intercept first. Estimates are None if they are not identifiable."""

    rows: int
    coefficients: list[float] | None = None
    std_errors: list[float] | None = None


def fit_least_squares(
    df: DataFrame, terms: Sequence[str], outcome: str
) -> LeastSquaresFit:
    """Fit ordinary least squares with classical standard errors, computing means and covariances in one pass."""
    columns = [*terms, outcome]
    row_count, means, covariances = df.agg(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(
            *[
                F.covar_pop(*sorted((col_a, col_b)))
                for col_a in columns
                for col_b in columns
            ]
        ),
    ).first()
    degrees_of_freedom = row_count - len(terms) - 1
    if degrees_of_freedom < 1:
        return LeastSquaresFit(row_count)
    cov_matrix = np.reshape(covariances, (len(columns), len(columns)))
    cov_xx = cov_matrix[:-1, :-1]
    cov_xy = cov_matrix[:-1, -1]
    x_mean = np.array(means[:-1])
    x_std = np.sqrt(np.diag(cov_xx))
    if (
        not x_std.all()
        or np.linalg.eigvalsh(cov_xx / np.outer(x_std, x_std))[0]
        < _COLLINEARITY_TOLERANCE
    ):
        return LeastSquaresFit(row_count)
    cov_xx_inv = np.linalg.inv(cov_xx)
    slopes = cov_xx_inv @ cov_xy
    variance_scale = max(cov_matrix[-1, -1] - slopes @ cov_xy, 0.0) / degrees_of_freedom
    variances = variance_scale * np.array(
        [1 + x_mean @ cov_xx_inv @ x_mean, *np.diag(cov_xx_inv)]
    )
    return LeastSquaresFit(
        row_count,
        [float(means[-1] - slopes @ x_mean), *slopes.tolist()],
        np.sqrt(variances).tolist(),
    )


def _join_in_blocks(
    members: DataFrame, unknowns: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    """Replicate each unknown to its ``blocks`` and join with ``members``, which is partitioned by ``block``.

    ``members`` is not shuffled, even when an unknown belongs to most groups. The hint prevents a broadcast join,
    which would collect all unknowns on the driver.
    """
    replicas = (
        unknowns.withColumn("block", F.explode("blocks"))
        .drop("blocks")
        .repartitionById(block_count, "block")
    )
    return members.join(replicas.hint("shuffle_hash"), ["block", *keys])


def _with_matvec_product(
    state: DataFrame, memberships: DataFrame, block_count: int, scale: float
) -> DataFrame:
    """Add ``q``, the product of the system matrix and ``p``, by summing ``p`` per group and then per unknown."""
    group_sums = _join_in_blocks(
        memberships, state.select("unknown", "blocks", "p"), ["unknown"], block_count
    ).select(
        "unknown", F.sum("p").over(Window.partitionBy("block", "group")).alias("shared")
    )
    totals = group_sums.groupBy("unknown").agg(F.sum("shared").alias("shared"))
    return state.join(totals.hint("merge"), "unknown", "left").selectExpr(
        *state.columns, f"diagonal * p + {scale!r}D * coalesce(shared, 0) AS q"
    )


def solve_membership_system(
    members: DataFrame,
    equations: DataFrame,
    keys: Sequence[str],
    scale: float,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Solve (D + scale * B^T B) x = b, which must be positive definite, and add x to ``equations`` as ``solution``.

    ``equations`` has one row per unknown: its ``keys``, its entries in D (``diagonal``) and b (``target``), and its
    group count (``groups``). ``members`` holds the nonzero entries of the binary matrix B as (``group``, ``keys``).

    Uses the conjugate gradient method with diagonal preconditioning. B^T B is never built, as it would contain every
    pair within a group. Vectors stay distributed, and each iteration returns five scalars to the driver. Groups are
    hash-partitioned once into blocks of bounded size, and each iteration sends a block only its own unknowns' entries.
    """
    spark = members.sparkSession
    indexed, counts = materialize_measured(
        equations.withColumn("unknown", F.monotonically_increasing_id()),
        members=F.sum("groups"),
    )
    block_count = task_count(spark, counts["members"] or 0)
    block_members = members.select(
        F.pmod(F.xxhash64("group"), F.lit(block_count)).cast("int").alias("block"),
        "group",
        *keys,
    )
    routing_table = (
        block_members.select(*keys, "block")
        .distinct()
        .groupBy(*keys)
        .agg(F.collect_list("block").alias("blocks"))
    )
    unknowns = materialize(
        indexed.join(routing_table.hint("merge"), list(keys), "left")
    )
    pivot_sql = f"(diagonal + {scale!r}D * groups)"
    state = unknowns.selectExpr(
        "unknown",
        "blocks",
        "diagonal",
        f"{pivot_sql} AS pivot",
        "0D AS x",
        "target AS r",
        f"target / {pivot_sql} AS p",
    )
    metric_exprs = {
        "rz": F.expr("sum(r * r / pivot)"),
        "qz": F.expr("sum(q * r / pivot)"),
        "qq": F.expr("sum(q * q / pivot)"),
        "pq": F.expr("sum(p * q)"),
        "residual": F.expr("coalesce(max(abs(r / pivot)), 0)"),
    }
    joined_members = _join_in_blocks(
        block_members.repartitionById(block_count, "block"), unknowns, keys, block_count
    )
    sorted_members = joined_members.select(
        "block", "group", "unknown"
    ).sortWithinPartitions("block", "group")
    with persisted(sorted_members) as memberships, setting(
        spark, _SHUFFLE_CLEANUP_CONF, "true"
    ):
        threshold = None
        for _ in range(_MAX_PASSES):
            state, metrics = materialize_measured(
                _with_matvec_product(state, memberships, block_count, scale),
                **metric_exprs,
            )
            threshold = (
                tolerance * metrics["residual"] if threshold is None else threshold
            )
            if metrics["residual"] <= threshold:
                solution = state.selectExpr("unknown", "x AS solution")
                return indexed.join(solution.hint("merge"), "unknown").drop("unknown")
            alpha = metrics["rz"] / metrics["pq"]
            beta = max(
                1 + alpha * (alpha * metrics["qq"] - 2 * metrics["qz"]) / metrics["rz"],
                0.0,
            )
            r = f"(r - {alpha!r}D * q)"
            update_exprs = [
                f"x + {alpha!r}D * p AS x",
                f"{r} AS r",
                f"{r} / pivot + {beta!r}D * p AS p",
            ]
            state = state.selectExpr(
                "unknown", "blocks", "diagonal", "pivot", *update_exprs
            )
    raise ArithmeticError(
        f"no solution after {_MAX_PASSES} passes; the system may not be positive definite"
    )
