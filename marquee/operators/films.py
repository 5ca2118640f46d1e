"""Typed views of the raw film tables and the populations the analyses share.

Each function maps DataFrames to a lazy DataFrame. Selecting only the columns an analysis
needs lets Spark prune the Parquet scan down to them, and the filters reach the scan as
pushed predicates where the format allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.session import cut_lineage


def typed_movies(movies: DataFrame) -> DataFrame:
    """The film listing with parsed year, score, cast list, dollar amounts and US flag.

    One row per input row; nothing is dropped.
    """
    return movies.select(
        "title_id",
        P.parse_year("year_raw").alias("year"),
        "genre",
        "country",
        "cast_raw",
        P.split_cast("cast_raw").alias("cast_names"),
        P.parse_rating("score").alias("score"),
        P.dollar_amount("budget_raw").alias("budget"),
        P.dollar_amount("income_raw").alias("income"),
        P.is_us("country").alias("is_us"),
    )


def typed_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with the rating as decimal(3,1) and the vote count as bigint; nothing dropped."""
    return ratings.select(
        "title_id",
        P.parse_rating("rating").alias("rating"),
        F.trim("total_votes").try_cast("bigint").alias("total_votes"),
    )


def parsed_ratings(ratings: DataFrame) -> DataFrame:
    """(title_id, rating) for every ratings row whose rating parses; repeats kept."""
    return (ratings.select("title_id", P.parse_rating("rating").alias("rating"))
            .where(F.col("rating").isNotNull()))


def named_people(people: DataFrame) -> DataFrame:
    """(person_id, name) of real person records; broken fragments are left out."""
    return people.where(P.is_person_id("person_id")).select("person_id", "name")


def recent_us(movies: DataFrame, min_year: int = P.MIN_RECENT_YEAR) -> DataFrame:
    """Listing rows whose country names the US and whose year is at least ``min_year``."""
    return movies.where(P.us_filter("country") & (P.parse_year("year_raw") >= min_year))


def us_movies(movies: DataFrame) -> DataFrame:
    """Listing rows whose country names the US, of any year."""
    return movies.where(P.us_filter("country"))


def rated_cast_catalogue(movies: DataFrame, ratings: DataFrame,
                         min_year: int = P.MIN_RECENT_YEAR) -> DataFrame:
    """Rated recent US films with their casts: the base of every cast-based prediction.

    Every qualifying listing row is paired with every parsable rating of its title, so
    repeated rows on either side multiply, as an inner join does.
    """
    films = recent_us(movies, min_year).select("title_id", "cast_raw")
    return (films.join(parsed_ratings(ratings), "title_id")
            .select("title_id", "cast_raw", P.split_cast("cast_raw").alias("cast_names"), "rating"))


def rated_films(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """``films`` with each rating of their title; ``n`` says how many equal rows each stands for. Stored."""
    listed = films.groupBy(*films.columns).agg(F.count(F.lit(1)).alias("m"))
    rated = parsed_ratings(ratings).groupBy("title_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    return cut_lineage(listed.join(rated, "title_id").select(*films.columns, "rating", (F.col("m") * F.col("c")).alias("n")))


def us_film_genres(movies: DataFrame) -> DataFrame:
    """Genre text of each US listing row of any year."""
    return us_movies(movies).select("title_id", "genre")
