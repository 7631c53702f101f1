"""Least-squares lines: fit, fitted values and the printed equation.

The fit is ordinary least squares with an intercept over the rows where
both x and y are non-NULL, computed by Spark's ``regr_*`` aggregates in one
pass. They are algebraic aggregates, so each group's fit is combined
map-side and a group of any size costs one row of shuffle per task. With
fewer than two points or a constant x the coefficients are NULL, never NaN.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.columns import rounded_label


def _not_nan(c: F.Column) -> F.Column:
    return F.when(~F.isnan(c), c)


def linear_fit(df: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, intercept, slope, n)`` for y on x, per group when ``by`` is given.

    ``n`` counts the complete pairs and may be 0 for a group that has none.
    """
    return df.groupBy(*by).agg(
        _not_nan(F.regr_intercept(F.col(y), F.col(x))).alias("intercept"),
        _not_nan(F.regr_slope(F.col(y), F.col(x))).alias("slope"),
        F.regr_count(F.col(y), F.col(x)).cast("bigint").alias("n"),
    )


def fitted_values(df: DataFrame, x: str, y: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each complete ``(x, y)`` row with ``fitted``, its value on the single fitted line.

    The one-row fit is attached as a scalar subquery: Spark computes it once
    and evaluates ``intercept + slope * x`` in the same projection, with no
    join.
    """
    fit = linear_fit(df, x, y).select(F.struct("intercept", "slope").alias("fit")).scalar()
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keep, x, y, (fit["intercept"] + fit["slope"] * F.col(x)).alias("fitted")
    )


def add_equation(fits: DataFrame) -> DataFrame:
    """Add ``equation``: ``y = <intercept> + <slope> x``, each rounded to 2 places.

    Rounding is half-to-even with no trailing zeros; a negative slope reads
    ``+ -0.07 x``. The label is NULL when the fit is.
    """
    return fits.withColumn(
        "equation",
        F.concat(
            F.lit("y = "),
            rounded_label(F.col("intercept")),
            F.lit(" + "),
            rounded_label(F.col("slope")),
            F.lit(" x"),
        ),
    )
