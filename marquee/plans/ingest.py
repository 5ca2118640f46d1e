"""Loading the raw exports into typed tables, and simple views of the listing.

The loaders keep every row: a malformed value becomes NULL and is counted, it never fails the
job and never drops the row. Each ``*_of`` function maps raw DataFrames to the typed table; the
``ingest_*_job`` functions add the writing side (typed table, quarantine, failure counts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.films import (named_people, parsed_ratings, recent_us, typed_movies, typed_ratings,
                                     us_film_genres as genres_of)
from marquee.sources import sinks, tables

MOVIE_COLUMNS = ["title_id", "year", "genre", "country", "cast_raw", "cast_names", "score", "budget", "income",
                 "is_us"]


def ingest_movies_of(movies: DataFrame) -> DataFrame:
    return typed_movies(movies).select(*MOVIE_COLUMNS)


def movie_parse_failures(movies: DataFrame) -> DataFrame:
    """Per typed column, the non-NULL raw values that failed to parse (one aggregate pass)."""
    checks = {
        "year": (F.col("year_raw"), P.parse_year("year_raw")),
        "score": (F.col("score"), P.parse_rating("score")),
        "budget": (F.col("budget_raw"), P.dollar_amount("budget_raw")),
        "income": (F.col("income_raw"), P.dollar_amount("income_raw")),
    }
    agg = movies.agg(*[F.count_if(raw.isNotNull() & parsed.isNull()).alias(name)
                       for name, (raw, parsed) in checks.items()])
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).cast("bigint").alias("n_failed"))
                      for name in checks])
    return agg.select(F.inline(pairs))


def ingest_movies_job(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                      source_format: str = "parquet") -> DataFrame:
    """Read the listing with its declared 22-column schema, write the typed table, count failures.

    CSV input is read multi-line, as descriptions hold newlines. Returns the per-column failure
    counts (a few rows).
    """
    raw = tables.movies(spark, source, source_format)
    sinks.write_table(ingest_movies_of(raw), target, fmt)
    return movie_parse_failures(raw)


def ingest_ratings_of(ratings: DataFrame) -> DataFrame:
    return typed_ratings(ratings)


def ingest_ratings_job(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                       source_format: str = "parquet") -> None:
    sinks.write_table(ingest_ratings_of(tables.read_table(spark, source, "ratings", source_format)), target, fmt)


def ingest_credits_of(credits: DataFrame) -> DataFrame:
    return credits.select("title_id", "person_id", "ordering", "category")


def ingest_credits_job(spark: SparkSession, source: str, target: str, fmt: str = "parquet",
                       source_format: str = "parquet") -> None:
    sinks.write_table(ingest_credits_of(tables.read_table(spark, source, "credits", source_format)), target, fmt)


def ingest_people_of(people: DataFrame) -> DataFrame:
    """Real person records; namesakes stay separate rows."""
    return named_people(people)


def people_quarantine(people: DataFrame) -> DataFrame:
    """Rows set aside as fragments of broken records, with the reason."""
    pid = F.col("person_id")
    reason = (F.when(pid.isNull(), F.lit("missing person_id"))
              .when(F.length(pid) <= 2, F.lit("person_id too short"))
              .otherwise(F.lit("person_id does not start with 'nm'")))
    return people.where(~P.is_person_id("person_id")).select("person_id", "name", reason.alias("reason"))


def ingest_people_job(spark: SparkSession, source: str, target: str, quarantine: str, fmt: str = "parquet",
                      source_format: str = "parquet") -> None:
    """Write the people table and the quarantined fragments.

    CSV input is read multi-line, so a biography holding commas, quotes or newlines stays in
    one record and names are never cut at a comma.
    """
    raw = tables.people(spark, source, source_format)
    sinks.write_table(ingest_people_of(raw), target, fmt)
    sinks.write_table(people_quarantine(raw), quarantine, fmt)


def catalogue_summary_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One-row profile of the listing: population counts, budget and score means."""
    year = P.parse_year("year_raw")
    us = P.is_us("country")
    recent = us & F.coalesce(year >= P.MIN_RECENT_YEAR, F.lit(False))
    budget = F.when(recent, P.dollar_amount("budget_raw"))
    score = F.when(recent, P.parse_rating("score"))
    listing = movies.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("title_id").alias("n_titles"),
        F.count_if(us).alias("n_us"),
        F.count_if(recent).alias("n_recent_us"),
        F.count(budget).alias("n_dollar_budget"),
        P.exact_mean(F.sum(budget), F.count(budget)).alias("mean_budget"),
        P.exact_mean(F.sum(score), F.count(score)).alias("mean_score"),
    )
    # Catalogue rows multiply per title, so count them from per-title counts, not by joining rows.
    films = recent_us(movies).groupBy("title_id").agg(F.count(F.lit(1)).alias("m"))
    rated = parsed_ratings(ratings).groupBy("title_id").agg(F.count(F.lit(1)).alias("c"))
    n_catalogue = films.join(rated, "title_id").agg(F.sum(F.col("m") * F.col("c"))).scalar()
    return listing.select(
        *[F.col(c).cast("bigint").alias(c) for c in ["n_rows", "n_titles", "n_us", "n_recent_us", "n_dollar_budget"]],
        "mean_budget", "mean_score", F.coalesce(n_catalogue, F.lit(0)).cast("bigint").alias("n_catalogue"))


def film_money_amounts_of(movies: DataFrame) -> DataFrame:
    """Each money text split into currency (text before the first digit) and amount, any currency."""
    fields = F.array(*[F.struct(F.lit(name).alias("field"), F.col(col).alias("raw"))
                       for name, col in [("budget", "budget_raw"), ("usa_income", "usa_income_raw"),
                                         ("income", "income_raw")]])
    rows = movies.select("title_id", F.inline(fields)).where(F.col("raw").isNotNull())
    currency = F.trim(F.regexp_extract("raw", r"^([^0-9]*)", 1))
    rest = F.regexp_extract("raw", r"^[^0-9]*(.*)$", 1)
    amount = F.trim(F.replace(rest, F.lit(","), F.lit(""))).try_cast(P.MONEY_TYPE)
    return rows.select("title_id", "field", "raw", F.when(currency != "", currency).alias("currency"),
                       amount.alias("amount"))


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_movies_of(tables.movies(spark, data_dir))


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_ratings_of(tables.ratings(spark, data_dir))


def ingest_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_credits_of(tables.credits(spark, data_dir))


def ingest_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_people_of(tables.people(spark, data_dir))


def catalogue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_summary_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def film_money_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_money_amounts_of(tables.movies(spark, data_dir))


def us_film_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return genres_of(tables.movies(spark, data_dir))
