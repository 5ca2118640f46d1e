"""Films by decade, genre and country with every subtotal, each film once in each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.films import parsed_ratings
from marquee.sources import tables

DIMENSIONS = {"decade": "int", "genre": "string", "country": "string"}


def _mean(values: str) -> Column:
    """The mean of an array of decimals, NULL if it is empty or missing."""
    total = F.aggregate(values, F.lit(0).cast("decimal(38,2)"), lambda a, v: (a + v).cast("decimal(38,2)"))
    return F.when(F.size(values) > 0, P.exact_mean(total, F.size(values)))


def film_summary_cube_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Counts and means for all combinations of decade, genre and country; NULL stands for any.

    The rows of a title are first folded into one, with the sets of its values. It is then
    counted under each value and under "any", so no combination sees it twice and none needs a distinct count.
    """
    def every(lists: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(lists)))

    listed = movies.groupBy("title_id").agg(
        F.collect_set(P.decade(P.parse_year("year_raw"))).alias("decade"), every(P.split_list("genre")).alias("genre"),
        every(P.split_list("country")).alias("country"), F.collect_set(P.dollar_amount("budget_raw")).alias("budgets"),
        F.collect_set(P.dollar_amount("income_raw")).alias("incomes"))
    rated = parsed_ratings(ratings).groupBy("title_id").agg(F.collect_set("rating").alias("ratings"))
    rows = listed.join(rated, "title_id", "left").select(
        *DIMENSIONS, _mean("ratings").alias("rating"), _mean("budgets").alias("budget"), _mean("incomes").alias("income"))
    for name, kind in DIMENSIONS.items():
        rows = rows.withColumn(name, F.explode(F.concat(F.array(F.lit(None).cast(kind)), name)))
    return rows.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("n_films"), *[F.avg(c).alias(f"mean_{c}") for c in ("rating", "budget", "income")])


def film_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_summary_cube_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
