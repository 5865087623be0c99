"""Grouped statistics that use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    ceil,
    col,
    count,
    covar_pop,
    floor,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from skyetl.functions import alias_columns

# Limits the quantile sketch's relative rank error to 0.1%.
SKETCH_ACCURACY = 1000


def exact_percentiles(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated percentiles per group from a histogram.

    ``histogram`` has the ``group_by`` columns, ``value_column`` and ``count``. Returns ``count``,
    ``minimum``, ``maximum`` and a column per entry of ``quantiles``. Only each group's distinct
    values are sorted, regardless of the underlying row count.
    """
    running_window = Window.partitionBy(*group_by).orderBy(value_column)
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "_through": F.sum("count").over(running_window),
            "_size": F.sum("count").over(group_window),
        }
    )

    def interpolate_percentile(quantile: float) -> Column:
        position = quantile * (col("_size") - 1)
        lower, upper = (
            F.min(when(col("_through") > index, col(value_column).cast("double")))
            for index in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*group_by).agg(
        *alias_columns(
            count=F.sum("count"),
            minimum=F.min(value_column),
            maximum=F.max(value_column),
        ),
        *[
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def approx_percentiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return an aggregate expression per entry of ``quantiles``, all sharing one quantile sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def _is_non_constant(name: str) -> Column:
    return F.min(name) < F.max(name)


def correlation(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate for two non-null columns; null if either is constant."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(_is_non_constant(x) & _is_non_constant(y), coefficient)


def _determinant(matrix: Sequence[Sequence[Column]]) -> Column:
    if len(matrix) == 1:
        return matrix[0][0]
    terms = (
        (-1) ** index
        * entry
        * _determinant([[*row[:index], *row[index + 1 :]] for row in matrix[1:]])
        for index, entry in enumerate(matrix[0])
    )
    return sum(terms)


def fit_least_squares(
    df: DataFrame,
    group_by: Sequence[str],
    response: str,
    predictors: Sequence[str],
    min_determinant: float = 1e-6,
) -> DataFrame:
    """Fit a linear regression of ``response`` on a few ``predictors`` per group. Values must not be null.

    Returns ``count``, ``intercept`` and a ``per_<predictor>`` slope for each predictor. The
    coefficients are null if a predictor is constant or the determinant of the predictors'
    correlation matrix is below ``min_determinant``. Covariances are computed in a single
    aggregation, and the normal equations are solved with Cramer's rule.
    """
    variables = [*predictors, response]

    def covariance_name(a: str, b: str) -> str:
        return "_cov_{}_{}".format(*sorted((a, b)))

    moments = df.groupBy(*group_by).agg(
        count("*").alias("count"),
        array_min(array(*map(_is_non_constant, predictors))).alias("_all_vary"),
        *[avg(name).alias(f"_mean_{name}") for name in variables],
        *[
            covar_pop(a, b).alias(covariance_name(a, b))
            for a, b in combinations_with_replacement(variables, 2)
        ],
    )

    def covariance_det(replaced_predictor: str | None = None) -> Column:
        columns = [
            response if name == replaced_predictor else name for name in predictors
        ]
        return _determinant(
            [[col(covariance_name(a, b)) for b in columns] for a in predictors]
        )

    correlation_det = covariance_det()
    for name in predictors:
        correlation_det = try_divide(correlation_det, covariance_name(name, name))
    is_solvable = col("_all_vary") & (correlation_det >= min_determinant)
    slopes = {
        f"per_{name}": when(
            is_solvable, try_divide(covariance_det(name), covariance_det())
        )
        for name in predictors
    }
    mean_contribution = sum(
        col(f"per_{name}") * col(f"_mean_{name}") for name in predictors
    )
    intercept = (col(f"_mean_{response}") - mean_contribution).alias("intercept")
    return moments.withColumns(slopes).select(*group_by, "count", intercept, *slopes)
