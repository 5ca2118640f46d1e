"""Simple linear regression of y on x as one Spark aggregate.

``regr_*`` aggregates merge centred moments pairwise (Welford style), so the fit is
numerically stable, needs a single pass and never brings rows to the driver. The in-sample
error takes a second pass over the residuals of the fitted line.

The legacy columns reproduce the original program's formulas: its intercept used the mean
of y where the mean of x belongs, and its error figure summed unsquared residuals, which
reduces to ``sqrt(slope * (mean_x - mean_y))``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_aggs(x: str = "x", y: str = "y") -> list[Column]:
    """Count, means and centred sums of a pair of columns."""
    return [
        F.count(F.lit(1)).alias("n"),
        F.regr_avgx(y, x).alias("mean_x"),
        F.regr_avgy(y, x).alias("mean_y"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
    ]


def line_columns(n: Column, mean_x: Column, mean_y: Column, sxy: Column, sxx: Column) -> dict[str, Column]:
    """Slope, intercept and the legacy figures from the moments of a pair."""
    slope = F.when((n > 0) & (sxx > 0), sxy / sxx)
    legacy_product = slope * (mean_x - mean_y)
    return {
        "slope": slope,
        "intercept": mean_y - slope * mean_x,
        "legacy_intercept": mean_y - slope * mean_y,
        "legacy_error": F.when(legacy_product >= 0, F.sqrt(legacy_product)),
    }


def fit_line(pairs: DataFrame, x: str = "x", y: str = "y", group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares line of ``y`` on ``x``: one row per group, or one row overall.

    Output: ``*group_cols, n, slope, intercept, rmse, legacy_intercept, legacy_error``. With no
    rows or a constant x the statistics are NULL but the row (and its count) remains.

    The rmse comes from a second pass over the residuals of the fitted line rather than
    from ``syy - sxy^2 / sxx``, which loses all precision when the fit is nearly perfect.
    The line reaches that pass as a scalar subquery (or, per group, a join on the group
    keys against one row per group), so the rows are never brought together.
    """
    data = pairs.select(*group_cols, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    moments = data.groupBy(*group_cols).agg(*moment_aggs()) if group_cols else data.agg(*moment_aggs())
    cols = line_columns(F.col("n"), F.col("mean_x"), F.col("mean_y"), F.col("sxy"), F.col("sxx"))
    lines = moments.select(*group_cols, F.col("n").cast("bigint").alias("n"),
                           *[c.alias(name) for name, c in cols.items()])
    if group_cols:
        fitted = data.join(lines.select(*group_cols, "slope", "intercept"), list(group_cols))
        residual = F.col("slope") * F.col("x") + F.col("intercept") - F.col("y")
        mse = fitted.groupBy(*group_cols).agg(F.avg(F.pow(residual, 2)).alias("_mse"))
        out = lines.join(mse, list(group_cols), "left")
        rmse = F.sqrt("_mse")
    else:
        # The line enters the residual pass once, as a scalar subquery held in a column.
        line = lines.select(F.struct("slope", "intercept").alias("line")).scalar()
        with_line = data.select("x", "y", line.alias("_line"))
        residual = F.col("_line.slope") * F.col("x") + F.col("_line.intercept") - F.col("y")
        mse = with_line.agg(F.avg(F.pow(residual, 2)).alias("_mse")).select("_mse").scalar()
        out = lines
        rmse = F.sqrt(mse)
    return out.select(*group_cols, "n", "slope", "intercept", F.when(F.col("slope").isNotNull(), rmse).alias("rmse"),
                      "legacy_intercept", "legacy_error")


def centred_moments(pairs: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """n, mean_x, mean_y and the centred sums sxy, sxx, syy (not divided by n)."""
    data = pairs.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    m = data.agg(*moment_aggs())
    return m.select(F.col("n").cast("bigint").alias("n"), "mean_x", "mean_y", "sxy", "sxx", "syy")


def apply_line(rows: DataFrame, model: DataFrame, x: str, out: str = "prediction") -> DataFrame:
    """Add ``slope * x + intercept`` from a one-row model, not clamped to any scale.

    The model enters as a scalar subquery: Spark computes it once, ships the two numbers to
    every task, and the rows are neither shuffled nor joined.
    """
    line = model.select(F.struct("slope", "intercept").alias("line")).scalar()
    with_line = rows.withColumn("_line", line)
    return with_line.withColumn(
        out, F.col("_line.slope") * F.col(x).cast("double") + F.col("_line.intercept")).drop("_line")
