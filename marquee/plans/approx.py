"""Approximate answers in one pass: distinct counts, quantiles, heavy hitters, medians.

Sketches (HyperLogLog for distinct counts, Greenwald-Khanna summaries for quantiles) merge
map-side, so each group ships a fixed-size summary instead of its rows and no group, however
large, is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.functions.bands import SCORE_BANDS, band_order, band_table
from marquee.operators.films import parsed_ratings, recent_us
from marquee.sources import tables

HLL_LG_K = 14  # 2^14 buckets: about 0.8% relative standard error
EXACT_BELOW = 200
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.005


def approx_distinct_people_by_year_of(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Estimated distinct people credited on the films of each year.

    A HyperLogLog sketch (about 0.8% relative error) gives the estimate; years whose estimate is small
    are recounted exactly, so small counts are exact. Years are four-digit numbers, so the
    set of small years is bounded and can be broadcast.
    """
    years = (movies.select("title_id", P.parse_year("year_raw").alias("year"))
             .where(F.col("year").isNotNull()).distinct())
    pairs = credits.select("title_id", "person_id").join(years, "title_id").select("year", "person_id")
    est = pairs.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", HLL_LG_K)).alias("est"))
    small = est.where(F.col("est") < EXACT_BELOW).select("year")
    exact = (pairs.join(F.broadcast(small), "year", "left_semi").distinct()
             .groupBy("year").agg(F.count(F.lit(1)).alias("exact")))
    return est.join(exact, "year", "left").select(
        "year", F.coalesce("exact", "est").cast("bigint").alias("n_people"))


def approx_budget_quantiles_by_score_band_of(movies: DataFrame) -> DataFrame:
    """Approximate budget quartiles of recent US films per score band; counts exact."""
    rows = (recent_us(movies)
            .select(P.parse_rating("score").alias("score"), P.dollar_amount("budget_raw").alias("budget"))
            .where(F.col("score").isNotNull() & F.col("budget").isNotNull())
            .select(band_order(F.col("score"), SCORE_BANDS).alias("band_order"),
                    F.col("budget").cast("double").alias("budget")))
    q = rows.groupBy("band_order").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.percentile_approx("budget", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("q"))
    out = band_table(movies.sparkSession, SCORE_BANDS).join(q, "band_order", "left")
    return out.select("band_order", F.coalesce("n_films", F.lit(0)).cast("bigint").alias("n_films"),
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_top_credited_people_of(credits: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """People holding at least ``share`` of all credit rows, with their credit counts.

    One aggregation over the credits gives every person's count (partial counts merge
    map-side, so the placeholder id's tenth of the rows costs nothing special); the total
    comes from the same aggregate, so the counts here are exact, well within the tolerance.
    """
    counts = credits.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_credits"))
    total = counts.agg(F.sum("n_credits")).scalar()
    return counts.where(F.col("n_credits") >= total * F.lit(share)).select(
        "person_id", F.col("n_credits").cast("bigint").alias("n_credits"))


def approx_rating_median_by_genre_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Approximate median rating per genre; a film counts in each genre it lists."""
    genres = movies.select("title_id", F.explode(F.array_distinct(P.split_list("genre"))).alias("genre"))
    pairs = genres.join(parsed_ratings(ratings), "title_id")
    return pairs.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(F.col("rating").cast("double"), 0.5, QUANTILE_ACCURACY).alias("median_rating"))


def approx_distinct_people_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_people_by_year_of(tables.movies(spark, data_dir), tables.credits(spark, data_dir))


def approx_budget_quantiles_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_budget_quantiles_by_score_band_of(tables.movies(spark, data_dir))


def approx_top_credited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_credited_people_of(tables.credits(spark, data_dir))


def approx_rating_median_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_rating_median_by_genre_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
