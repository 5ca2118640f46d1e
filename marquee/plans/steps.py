"""The building blocks of the analyses, each runnable on its own over whole tables.

Every function takes (spark, data_folder) and returns the intermediate table that step
produces inside the larger analyses: readers, populations, typed columns, pair tables,
fitted lines, samples. They are useful for inspecting a step in isolation and for checking
a change to one step against the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.functions.bands import SCORE_BANDS, band_order
from marquee.operators import neighbours as N
from marquee.operators.films import named_people, parsed_ratings, recent_us, us_movies
from marquee.plans import cast, people, regression
from marquee.plans.report import full_report_of
from marquee.session import fresh_work_path
from marquee.sources import sinks, tables

USED_MOVIE_COLUMNS = ["title_id", "year_raw", "genre", "country", "cast_raw", "score", "budget_raw", "income_raw"]


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing columns the analyses use, with the score typed."""
    m = tables.movies(spark, data_dir)
    return m.select(*[P.parse_rating("score").alias("score") if c == "score" else F.col(c)
                      for c in USED_MOVIE_COLUMNS])


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title_id, rating) with the rating typed; every row kept."""
    return tables.ratings(spark, data_dir).select("title_id", P.parse_rating("rating").alias("rating"))


def read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title_id, person_id) of every credit, repeats included."""
    return tables.credits(spark, data_dir).select("title_id", "person_id")


def read_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """(person_id, name) of real person records."""
    return named_people(tables.people(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the main report to a fresh folder below the shared work folder and read it back."""
    report = full_report_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir),
                            tables.credits(spark, data_dir), tables.people(spark, data_dir))
    path = fresh_work_path(spark, "report")
    sinks.write_report(report, path)
    return spark.read.parquet(path)


def filter_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows whose country names the US (case-sensitive substring)."""
    return us_movies(tables.movies(spark, data_dir)).select("title_id", "country")


def filter_min_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows released in 2000 or later (four-digit years only)."""
    m = tables.movies(spark, data_dir)
    return m.select("title_id", P.parse_year("year_raw").alias("year")).where(F.col("year") >= P.MIN_RECENT_YEAR)


def filter_dollar_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows whose budget is a parsable dollar amount."""
    m = tables.movies(spark, data_dir)
    return m.select("title_id", P.dollar_amount("budget_raw").alias("budget")).where(F.col("budget").isNotNull())


def filter_income_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the income model: rated recent US films with a dollar budget and an income."""
    return regression.income_pairs(tables.movies(spark, data_dir), tables.ratings(spark, data_dir)).select(
        "title_id", F.col("x").alias("income"), F.col("y").alias("rating"))


def filter_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent US films with a dollar budget, each with its score band (half-open ranges)."""
    rows = score_money_pairs(spark, data_dir)
    return rows.select("score", "budget", band_order(F.col("score"), SCORE_BANDS).alias("band_order"))


def us_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return us_movies(tables.movies(spark, data_dir)).select("title_id", "genre")


def score_money_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(score, budget) of recent US films with a parsable score and dollar budget."""
    return (recent_us(tables.movies(spark, data_dir))
            .select(P.parse_rating("score").alias("score"), P.dollar_amount("budget_raw").alias("budget"))
            .where(F.col("score").isNotNull() & F.col("budget").isNotNull()))


def title_money_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title_id, budget) of recent US films with a dollar budget: the regression's films."""
    return (recent_us(tables.movies(spark, data_dir))
            .select(F.trim("title_id").alias("title_id"), P.dollar_amount("budget_raw").alias("budget"))
            .where(F.col("budget").isNotNull()))


def join_budget_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = regression.budget_pairs(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
    return pairs.select("title_id", F.col("x").alias("budget"), F.col("y").alias("rating"))


def join_income_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_income_present(spark, data_dir)


def us_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(title_id, rating) pairs of US listing rows with their parsable ratings; repeats multiply."""
    films = us_movies(tables.movies(spark, data_dir)).select("title_id")
    return films.join(parsed_ratings(tables.ratings(spark, data_dir)), "title_id")


def join_credit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(person_id, rating): every credit on a US film paired with each of the film's ratings."""
    pairs = us_movie_ratings(spark, data_dir)
    return tables.credits(spark, data_dir).select("title_id", "person_id").join(pairs, "title_id").select(
        "person_id", "rating")


def join_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-person mean ratings with names; people without a record drop out."""
    return people.mean_rating_by_person(spark, data_dir).where(F.col("name").isNotNull())


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sums and means of the budget regression's budgets and ratings."""
    pairs = regression.budget_pairs(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
    n = F.count(F.lit(1))
    return pairs.agg(n.cast("bigint").alias("n"), F.sum("x").alias("sum_budget"), F.sum("y").alias("sum_rating"),
                     P.exact_mean(F.sum("x"), n).alias("mean_budget"), P.exact_mean(F.sum("y"), n).alias("mean_rating"))


def fit_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope and intercept of both models, one row per model."""
    return _both_models(spark, data_dir, ["n", "slope", "intercept", "legacy_intercept"])


def regression_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """True rmse and the as-written error figure of both models."""
    return _both_models(spark, data_dir, ["n", "rmse", "legacy_error"])


def _both_models(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    m, r = tables.movies(spark, data_dir), tables.ratings(spark, data_dir)
    budget = regression.rating_budget_regression_of(m, r).select(F.lit("budget").alias("model"), *columns)
    income = regression.rating_income_regression_of(m, r).select(F.lit("income").alias("model"), *columns)
    return budget.unionByName(income)


def evaluation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 catalogue rows by title id, then rating: the backtest's inputs."""
    cat = cast.catalogue_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
    return cat.orderBy("title_id", "rating", "cast_raw").limit(cast.BACKTEST_FILMS).select("title_id", "rating",
                                                                                           "cast_raw")


def clean_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar budget and income of every listing row ('$' removed, NULL if not dollars or unparsable)."""
    m = tables.movies(spark, data_dir)
    return m.select("title_id", P.dollar_amount("budget_raw").alias("budget"),
                    P.dollar_amount("income_raw").alias("income"))


def type_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and score of every listing row, typed; malformed values become NULL."""
    m = tables.movies(spark, data_dir)
    return m.select("title_id", P.parse_year("year_raw").alias("year"), P.parse_rating("score").alias("score"))


def top_k_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked neighbours of each prediction request: (request_id, rank, title_id, overlap, rating)."""
    m, r = tables.movies(spark, data_dir), tables.ratings(spark, data_dir)
    entries = cast.entries_of(m, r)
    queries = cast.request_queries(tables.cast_queries(spark, data_dir), False)
    rows = N.neighbour_rows(N.search(entries, queries))
    return rows.select(F.col("qid").alias("request_id"), "rank", "title_id", "overlap",
                       F.col("rating").cast("double").alias("rating"))


def filter_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out predictions that found at least one neighbour."""
    detail = cast.backtest_prediction_detail(spark, data_dir)
    return detail.where(F.col("prediction").isNotNull())


def filter_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-one-out predictions within one point of the actual rating, tested exactly."""
    return cast.backtest_prediction_detail(spark, data_dir).where(F.col("within_one"))
