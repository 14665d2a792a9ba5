"""Ridge regression on two crossed factors, solved using only joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stageflow.operators.joins import lookup_join
from stageflow.sources.scratch import materialize_with_metrics

_MAX_ITERATIONS = 1_000


def fit_crossed_effects(
    cells: DataFrame, row_key: str, column_key: str, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Fit an ``effect`` for each row and each column by minimising, over the distinct cells,
    ``sum((value - row effect - column effect)^2)`` plus the sum of all squared effects.

    Given the column effects, each row effect is a shrunken mean. Substituting it leaves a symmetric
    system in the column effects, solved by conjugate gradients with a Jacobi preconditioner. The
    Chronopoulos and Gear (1989) variant needs one pass per iteration: inner products are collected as
    observed metrics while the vectors are written. The system is diagonally dominant with margin ``slack``,
    so ``residual / slack`` bounds the error of every effect. Iteration stops once it is within ``tolerance``.
    """

    def join_row_effects(values_df: DataFrame) -> DataFrame:
        return lookup_join(cells, _shrunken_means(values_df, row_key), row_key, "inner")

    state = (
        join_row_effects(cells)
        .groupBy(column_key)
        .agg(
            expr("count(*) + 1 AS diagonal"),
            expr("1 + sum(share) AS slack"),
            expr("sum(value - effect) AS residual"),
        )
        .selectExpr("*", "0D AS solution", "0D AS direction", "0D AS mapped_direction")
    )
    residual_norm_sq = step_size = None
    for _ in range(_MAX_ITERATIONS):
        preconditioned = state.selectExpr(column_key, "residual / diagonal AS value")
        effects_by_column = join_row_effects(
            lookup_join(cells.drop("value"), preconditioned, column_key, "inner")
        ).groupBy(column_key)
        state, metrics = materialize_with_metrics(
            state.join(effects_by_column.agg(expr("sum(effect) AS echo")), column_key),
            size=expr("sum(residual * residual / diagonal)"),
            curvature=expr("sum((residual - echo) * residual / diagonal)"),
            error=expr("nvl(max(abs(residual) / slack), 0)"),
        )
        if metrics["error"] <= tolerance:
            column_effects = state.selectExpr(column_key, "solution AS effect")
            partial_residuals = lookup_join(
                cells, column_effects, column_key, "inner"
            ).selectExpr(row_key, "value - effect AS value")
            return (
                _shrunken_means(partial_residuals, row_key).drop("share"),
                column_effects,
            )
        beta = metrics["size"] / residual_norm_sq if residual_norm_sq else 0.0
        residual_norm_sq = metrics["size"]
        step_size = residual_norm_sq / (
            metrics["curvature"]
            - (beta * residual_norm_sq / step_size if step_size else 0.0)
        )
        direction = f"(residual / diagonal + {beta!r}D * direction)"
        mapped_direction = f"(residual - echo + {beta!r}D * mapped_direction)"
        state = state.selectExpr(
            column_key,
            "diagonal",
            "slack",
            f"residual - {step_size!r}D * {mapped_direction} AS residual",
            f"solution + {step_size!r}D * {direction} AS solution",
            f"{direction} AS direction",
            f"{mapped_direction} AS mapped_direction",
        )
    raise RuntimeError(
        f"the effects did not come within {tolerance} in {_MAX_ITERATIONS} steps"
    )


def _shrunken_means(values_df: DataFrame, row_key: str) -> DataFrame:
    return values_df.groupBy(row_key).agg(
        expr("sum(value) / (count(*) + 1) AS effect"),
        expr("1 / (count(*) + 1) AS share"),
    )
