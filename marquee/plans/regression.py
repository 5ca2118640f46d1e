"""Rating models: straight lines of rating on budget or income, and multi-feature fits.

Training rows come from one join of the listing with the ratings; each fit is then a single
aggregate. Where a model has more than one coefficient, Spark aggregates the (small, fixed
size) normal equations or Newton steps and the driver solves them, as MLlib's weighted least
squares does: only a handful of numbers ever leave the executors.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.films import parsed_ratings, recent_us
from marquee.operators.regression import apply_line, centred_moments as moments_of, fit_line
from marquee.session import literal_table, persist
from marquee.sources import tables

LINE_COLUMNS = ["n", "slope", "intercept", "rmse", "legacy_intercept", "legacy_error"]


def budget_pairs(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title_id, x = dollar budget, y = rating) for rated recent US films; repeats multiply."""
    films = (recent_us(movies).select("title_id", P.dollar_amount("budget_raw").alias("x"))
             .where(F.col("x").isNotNull()))
    return films.join(parsed_ratings(ratings), "title_id").select("title_id", "x", F.col("rating").alias("y"))


def income_pairs(movies: DataFrame, ratings: DataFrame, require_dollar_budget: bool = True) -> DataFrame:
    """(title_id, x = income, y = rating) for rated recent US films that have a dollar budget.

    The budget only has to be marked with '$' (the population of the original income model);
    pass ``require_dollar_budget=False`` to fit over every recent US film instead. The income
    may be a bare number; NULL, empty and other currencies drop the row.
    """
    films = recent_us(movies)
    if require_dollar_budget:
        films = films.where(F.col("budget_raw").contains("$"))
    films = films.select("title_id", P.strip_dollar("income_raw").alias("x")).where(F.col("x").isNotNull())
    return films.join(parsed_ratings(ratings), "title_id").select("title_id", "x", F.col("rating").alias("y"))


def rating_budget_regression_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    return fit_line(budget_pairs(movies, ratings)).select(*LINE_COLUMNS)


def rating_income_regression_of(movies: DataFrame, ratings: DataFrame, require_dollar_budget: bool = True) -> DataFrame:
    return fit_line(income_pairs(movies, ratings, require_dollar_budget)).select(*LINE_COLUMNS)


def regression_residuals_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each training row with its fitted rating and residual (prediction - rating)."""
    pairs = budget_pairs(movies, ratings)
    fitted = apply_line(pairs, fit_line(pairs), "x")
    return fitted.select(
        "title_id",
        F.col("x").cast("double").alias("budget"),
        F.col("y").cast("double").alias("rating"),
        "prediction",
        (F.col("prediction") - F.col("y").cast("double")).alias("residual"),
    )


def score_films_by_budget_model_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The budget model applied to every listing row with a dollar budget, of any country or year."""
    model = fit_line(budget_pairs(movies, ratings))
    films = (movies.select("title_id", P.dollar_amount("budget_raw").alias("budget"))
             .where(F.col("budget").isNotNull()))
    scored = apply_line(films, model, "budget", "predicted_rating")
    return scored.select("title_id", F.col("budget").cast("double").alias("budget"), "predicted_rating")


def centred_moments_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    return moments_of(budget_pairs(movies, ratings))


def rating_regression_holdout_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Fit on titles not ending in 0 or 1, measure the error on those that do.

    The split is a pure function of the title id, so it is repeatable, needs no sampling
    state, and puts every row of a title on the same side.
    """
    pairs = budget_pairs(movies, ratings).select(
        F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"),
        F.col("title_id").rlike("[01]$").alias("is_test"))
    train = F.when(~F.col("is_test"), F.lit(1))
    fit = pairs.agg(
        F.count(train).alias("n_train"),
        F.count_if("is_test").alias("n_test"),
        F.regr_slope(F.when(~F.col("is_test"), F.col("y")), F.col("x")).alias("slope"),
        F.regr_intercept(F.when(~F.col("is_test"), F.col("y")), F.col("x")).alias("intercept"),
        F.regr_sxx(F.when(~F.col("is_test"), F.col("y")), F.col("x")).alias("_sxx"),
    )
    line = fit.select(F.struct(F.when(F.col("_sxx") > 0, F.col("slope")).alias("slope"),
                               "intercept").alias("line")).scalar()
    squared = pairs.select("x", "y", "is_test", line.alias("_line")).select(
        "is_test", F.pow(F.col("_line.slope") * F.col("x") + F.col("_line.intercept") - F.col("y"), 2).alias("sq"))
    errors = squared.agg(
        F.avg(F.when(~F.col("is_test"), F.col("sq"))).alias("train_mse"),
        F.avg(F.when(F.col("is_test"), F.col("sq"))).alias("test_mse"),
    ).select(F.struct("train_mse", "test_mse").alias("mse")).scalar()
    return fit.select("*", errors.alias("_mse")).select(
        F.col("n_train").cast("bigint").alias("n_train"),
        F.col("n_test").cast("bigint").alias("n_test"),
        F.when(F.col("_sxx") > 0, F.col("slope")).alias("slope"),
        F.when(F.col("_sxx") > 0, F.col("intercept")).alias("intercept"),
        F.sqrt(F.col("_mse.train_mse")).alias("train_rmse"),
        F.sqrt(F.col("_mse.test_mse")).alias("test_rmse"),
    )


def rating_budget_regression_by_decade_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """A separate least-squares line of rating on dollar budget for each decade of US films."""
    films = (movies.where(P.us_filter("country"))
             .select("title_id", P.decade(P.parse_year("year_raw")).alias("decade"),
                     P.dollar_amount("budget_raw").alias("x"))
             .where(F.col("decade").isNotNull() & F.col("x").isNotNull()))
    pairs = films.join(parsed_ratings(ratings), "title_id").select("decade", "x", F.col("rating").alias("y"))
    return fit_line(pairs, group_cols=("decade",)).select("decade", "n", "slope", "intercept", "rmse")


def _n_cast(cast_raw: str = "cast_raw"):
    return F.size(P.split_cast(cast_raw))


def _feature_rows(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    films = recent_us(movies).select(
        "title_id",
        P.parse_year("year_raw").alias("year"),
        P.dollar_amount("budget_raw").alias("budget"),
        P.dollar_amount("income_raw").alias("income"),
        _n_cast().alias("n_cast"))
    return films.join(parsed_ratings(ratings), "title_id")


def _solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray | None:
    if not np.all(np.isfinite(matrix)) or not np.all(np.isfinite(rhs)):
        return None
    if np.linalg.matrix_rank(matrix) < matrix.shape[0]:
        return None
    return np.linalg.solve(matrix, rhs)


def _term_table(spark: SparkSession, terms: list[str], coefs: list[float | None], n: int) -> DataFrame:
    rows = [(t, None if c is None else float(c), int(n)) for t, c in zip(terms, coefs)]
    return literal_table(spark, rows, "term string, coefficient double, n bigint")


def rating_multifeature_model_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ordinary least squares of rating on log budget, log income, year and cast size.

    One aggregate returns the means and centred cross-products of the four features and the
    rating (numerically stable pairwise merges); the 4x4 system is solved on the driver.
    """
    spark = movies.sparkSession
    rows = (_feature_rows(movies, ratings)
            .where(F.col("budget").isNotNull() & F.col("income").isNotNull())
            .select(F.log10(F.when(F.col("budget") > 0, F.col("budget").cast("double"))).alias("f0"),
                    F.log10(F.when(F.col("income") > 0, F.col("income").cast("double"))).alias("f1"),
                    F.col("year").cast("double").alias("f2"),
                    F.col("n_cast").cast("double").alias("f3"),
                    F.col("rating").cast("double").alias("y"))
            .dropna())
    names = ["f0", "f1", "f2", "f3"]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in names + ["y"]]
    for i, a in enumerate(names):
        for b in names[i:] + ["y"]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    stats = rows.agg(*aggs).collect()[0].asDict()
    n = stats["n"]
    terms = ["intercept", "log10_budget", "log10_income", "year", "n_cast"]
    coefs: list[float | None] = [None] * 5
    if n and n >= len(terms):
        cov = np.zeros((4, 4))
        for i, a in enumerate(names):
            for j, b in enumerate(names):
                key = f"c_{a}_{b}" if i <= j else f"c_{b}_{a}"
                cov[i, j] = stats[key]
        rhs = np.array([stats[f"c_{a}_y"] for a in names])
        beta = _solve(cov, rhs)
        if beta is not None:
            means = np.array([stats[f"m_{a}"] for a in names])
            coefs = [float(stats["m_y"] - beta @ means), *[float(b) for b in beta]]
    return _term_table(spark, terms, coefs, n or 0)


def high_rating_classifier_of(movies: DataFrame, ratings: DataFrame, threshold: float = 8.0,
                              max_iter: int = 50, tol: float = 1e-10) -> DataFrame:
    """Logistic model of P(rating >= 8) on log budget, years since 2000 and cast size.

    Newton's method: each step is one Spark aggregate of the gradient and Hessian (fifteen
    numbers), solved on the driver. The training rows are kept in memory across steps. When
    the classes are separable the maximum likelihood does not exist and every coefficient is
    NULL.
    """
    spark = movies.sparkSession
    rows = (_feature_rows(movies, ratings)
            .where(F.col("budget") > 0)
            .select(F.lit(1.0).alias("x0"),
                    F.log10(F.col("budget").cast("double")).alias("x1"),
                    (F.col("year") - F.lit(2000)).cast("double").alias("x2"),
                    F.col("n_cast").cast("double").alias("x3"),
                    (F.col("rating") >= F.lit(threshold)).cast("double").alias("label")))
    rows = persist(rows)
    try:
        return _fit_logistic(spark, rows, max_iter, tol)
    finally:
        rows.unpersist()


def _fit_logistic(spark: SparkSession, rows: DataFrame, max_iter: int, tol: float) -> DataFrame:
    xs = ["x0", "x1", "x2", "x3"]
    terms = ["intercept", "log10_budget", "year", "n_cast"]
    head = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos"),
                    *[F.avg(c).alias(f"m_{c}") for c in xs], *[F.stddev_pop(c).alias(f"s_{c}") for c in xs]
                    ).collect()[0].asDict()
    n = int(head["n"] or 0)
    pos = float(head["pos"] or 0.0)
    if n == 0 or pos == 0 or pos == n:
        return _term_table(spark, terms, [None] * 4, n)
    # Standardise the features so that Newton steps are well conditioned.
    mean = np.array([0.0] + [head[f"m_{c}"] for c in xs[1:]])
    scale = np.array([1.0] + [head[f"s_{c}"] or 1.0 for c in xs[1:]])
    scale[scale == 0] = 1.0
    z = [F.lit(1.0)] + [(F.col(c) - F.lit(mean[i])) / F.lit(scale[i]) for i, c in enumerate(xs) if i > 0]
    beta = np.zeros(4)
    converged = False
    for _ in range(max_iter):
        eta = sum((F.lit(float(beta[i])) * z[i] for i in range(4)), F.lit(0.0))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        w = p * (F.lit(1.0) - p)
        aggs = [F.sum((F.col("label") - p) * z[i]).alias(f"g{i}") for i in range(4)]
        aggs += [F.sum(w * z[i] * z[j]).alias(f"h{i}{j}") for i in range(4) for j in range(i, 4)]
        got = rows.agg(*aggs).collect()[0].asDict()
        grad = np.array([got[f"g{i}"] for i in range(4)])
        hess = np.zeros((4, 4))
        for i in range(4):
            for j in range(i, 4):
                hess[i, j] = hess[j, i] = got[f"h{i}{j}"]
        step = _solve(hess, grad)
        if step is None:
            break
        beta = beta + step
        if not np.all(np.isfinite(beta)) or np.max(np.abs(beta)) > 1e6:
            break
        if np.max(np.abs(step)) < tol * max(1.0, float(np.max(np.abs(beta)))):
            converged = True
            break
    if not converged or np.max(np.abs(beta)) > 50:
        # Coefficients running away mean the classes are separable: no finite maximiser.
        return _term_table(spark, terms, [None] * 4, n)
    coef = beta / scale
    coef[0] = beta[0] - float(np.sum(beta[1:] * mean[1:] / scale[1:]))
    return _term_table(spark, terms, [float(c) if math.isfinite(c) else None for c in coef], n)


def rating_budget_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_budget_regression_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def rating_income_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_income_regression_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def regression_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_residuals_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def score_films_by_budget_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_films_by_budget_model_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def centred_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return centred_moments_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def rating_regression_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_regression_holdout_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def rating_budget_regression_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_budget_regression_by_decade_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def rating_multifeature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_multifeature_model_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def high_rating_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_rating_classifier_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
