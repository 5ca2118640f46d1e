"""The main report: six analyses as one long-form table of numbers.

Sections, in order: top-rated people, the 100-film cast backtest, mean budget by score band,
mean score by income band, and the budget and income regressions. The listing and the ratings are read once each, cut
down to the US films and the columns in use, and joined once for the three analyses of rated films. Each section's
wide result is unpivoted to (item, metric, value) rows and the six are unioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators import neighbours as N
from marquee.operators.films import rated_films, recent_us, us_movies
from marquee.operators.regression import fit_line
from marquee.plans import bands, cast, people, regression
from marquee.session import cut_lineage
from marquee.sources import sinks, tables

REPORT_COLUMNS = ["section_order", "section", "item", "metric", "value"]


def _long(df: DataFrame, order: int, section: str, item, metrics: list[str]) -> DataFrame:
    wide = df.select(item.cast("string").alias("item"), *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot(["item"], metrics, "metric", "value")
    return long.select(F.lit(order).cast("int").alias("section_order"), F.lit(section).alias("section"),
                       "item", "metric", "value")


LISTING_COLUMNS = ["title_id", "year_raw", "country", "cast_raw", "score", "budget_raw", "income_raw"]


def full_report_of(movies: DataFrame, ratings: DataFrame, credits: DataFrame, people_df: DataFrame) -> DataFrame:
    listing = cut_lineage(us_movies(movies).select(*LISTING_COLUMNS))
    ratings = cut_lineage(ratings.select("title_id", "rating"))
    rated = rated_films(recent_us(listing).select(
        "title_id", "cast_raw", P.dollar_amount("budget_raw").alias("budget"),
        F.when(F.col("budget_raw").contains("$"), P.strip_dollar("income_raw")).alias("income")), ratings)

    def line_on(amount: str) -> DataFrame:
        pairs = rated.where(F.col(amount).isNotNull()).select(F.col(amount).alias("x"), F.col("rating").alias("y"),
                                                              F.explode(F.sequence(F.lit(1), F.col("n"))))
        return fit_line(pairs)

    everything = F.lit("all")
    parts = [
        _long(people.top_rated_people_of(listing, ratings, credits, people_df), 1, "top_rated_people",
              F.col("person_id"), ["avg_rating", "n_credits"]),
        _long(cast.backtest_entries(N.catalogue_entries(rated, P.split_cast, copies="n")), 2, "backtest_cast_prediction",
              everything, ["n_input", "n_predicted", "n_within", "share_within"]),
        _long(bands.budget_by_score_band_of(listing), 3, "budget_by_score_band", F.col("band_order"),
              ["n_films", "avg_budget"]),
        _long(bands.score_by_income_band_of(listing), 4, "score_by_income_band", F.col("band_order"),
              ["n_films", "avg_score"]),
        _long(line_on("budget"), 5, "rating_budget_regression", everything, regression.LINE_COLUMNS),
        _long(line_on("income"), 6, "rating_income_regression", everything, regression.LINE_COLUMNS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_report_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir),
                          tables.credits(spark, data_dir), tables.people(spark, data_dir))


def write_full_report(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                      source_format: str = "parquet") -> None:
    """Read the four source tables with declared schemas, write the report table to ``target``."""
    report = full_report_of(tables.movies(spark, source, source_format),
                            *[tables.read_table(spark, source, name, source_format) for name in ("ratings", "credits")],
                            tables.people(spark, source, source_format))
    sinks.write_report(report, target, fmt)
