"""Data quality reports: orphans, mismatches, duplicates, agreement and validation counts.

Credits are the largest table and one placeholder person id holds about a tenth of them, so
the credit checks never shuffle credit rows by person id. They first reduce credits to
distinct ids (partial aggregation absorbs the skew), decide per id, and only then touch the
credit rows again, through a broadcast of the few offending ids when their checked count is
small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.films import named_people, parsed_ratings
from marquee.sources import tables

BROADCAST_IDS = 1_000_000


def _bounded_broadcast(ids: DataFrame) -> DataFrame:
    """Broadcast a key set only after checking that it is small; shuffle it otherwise."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def orphan_credits_of(credits: DataFrame, movies: DataFrame, people: DataFrame) -> DataFrame:
    """Credit rows whose title is missing from the listing or whose person has no record."""
    titles = credits.select("title_id").distinct()
    known_titles = movies.select("title_id").distinct()
    missing_titles = titles.join(known_titles, "title_id", "left_anti")
    persons = credits.select("person_id").distinct()
    known = named_people(people).select("person_id")
    missing_persons = persons.join(known, "person_id", "left_anti")
    mt = _bounded_broadcast(missing_titles.select("title_id", F.lit(True).alias("missing_title")))
    mp = _bounded_broadcast(missing_persons.select("person_id", F.lit(True).alias("missing_person")))
    flagged = (credits.select("title_id", "ordering", "person_id")
               .join(mt, "title_id", "left").join(mp, "person_id", "left"))
    return flagged.where(F.col("missing_title").isNotNull() | F.col("missing_person").isNotNull()).select(
        "title_id", "ordering", "person_id",
        F.coalesce("missing_title", F.lit(False)).alias("missing_title"),
        F.coalesce("missing_person", F.lit(False)).alias("missing_person"))


def cast_credit_mismatch_of(credits: DataFrame, people: DataFrame, movies: DataFrame) -> DataFrame:
    """Acting credits whose person's name is absent from every cast text of the title."""
    acting = (credits.where(F.col("category").isin("actor", "actress"))
              .select("title_id", "person_id").distinct())
    named = acting.join(people.where(F.col("person_id").startswith("nm")).select("person_id", "name"), "person_id")
    listed = named.join(movies.select("title_id").distinct(), "title_id", "left_semi")
    billed = movies.select("title_id", F.explode(P.split_cast("cast_raw")).alias("name")).distinct()
    return listed.join(billed, ["title_id", "name"], "left_anti").select("title_id", "person_id", "name")


def _duplicates(df: DataFrame, source: str) -> DataFrame:
    counts = df.groupBy("title_id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)
    repeated = df.join(counts.select("title_id"), "title_id", "left_semi")
    versions = repeated.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_versions"))
    return counts.join(versions, "title_id").select(
        F.lit(source).alias("source"), "title_id", F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_versions").cast("bigint").alias("n_versions"))


def duplicate_titles_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title ids listed more than once, with their row and distinct-version counts.

    Only the rows of repeated ids (a small share) are grouped on all their columns.
    """
    return _duplicates(movies, "movies").unionByName(_duplicates(ratings, "ratings"))


def score_rating_agreement_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per decade: pairs, mean and mean absolute score-minus-rating, and their correlation."""
    films = (movies.select("title_id", P.decade(P.parse_year("year_raw")).alias("decade"),
                           P.parse_rating("score").alias("score"))
             .where(F.col("decade").isNotNull() & F.col("score").isNotNull()))
    pairs = films.join(parsed_ratings(ratings), "title_id")
    diff = F.col("score") - F.col("rating")
    agg = pairs.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(diff).alias("_sd"),
        F.sum(F.abs(diff)).alias("_sad"),
        F.corr(F.col("score").cast("double"), F.col("rating").cast("double")).alias("_corr"),
        F.stddev_pop(F.col("score").cast("double")).alias("_ss"),
        F.stddev_pop(F.col("rating").cast("double")).alias("_sr"))
    defined = (F.col("n") >= 2) & (F.col("_ss") > 0) & (F.col("_sr") > 0)
    return agg.select("decade", F.col("n").cast("bigint").alias("n"),
                      P.exact_mean(F.col("_sd"), F.col("n")).alias("mean_diff"),
                      P.exact_mean(F.col("_sad"), F.col("n")).alias("mean_abs_diff"),
                      F.when(defined, F.col("_corr")).alias("correlation"))


def rating_histogram_by_decade_of(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings in whole-point bins per release decade; titles with conflicting years left out."""
    years = (movies.select("title_id", P.parse_year("year_raw").alias("year"))
             .groupBy("title_id").agg(F.countDistinct("year").alias("_k"), F.max("year").alias("year"))
             .where(F.col("_k") == 1))
    pairs = years.join(parsed_ratings(ratings), "title_id")
    return (pairs.select(P.decade("year").alias("decade"), F.floor("rating").cast("int").alias("bin"))
            .groupBy("decade", "bin").agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def validation_report_of(movies: DataFrame, ratings: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """Missing and malformed value counts per checked column, one aggregate pass per table."""
    def dollar(c):
        return F.col(c).contains("$") & P.strip_dollar(c).isNotNull()

    movie_checks = [
        ("year_raw", F.col("year_raw"), P.parse_year("year_raw").isNotNull()),
        ("score", F.col("score"), P.on_rating_scale("score")),
        ("budget_raw", F.col("budget_raw"), dollar("budget_raw")),
        ("income_raw", F.col("income_raw"), dollar("income_raw")),
        ("cast_raw", F.col("cast_raw"), F.col("cast_raw") != ""),
    ]

    def report(df: DataFrame, table: str, checks) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("n_rows")]
        for name, value, valid in checks:
            aggs.append(F.count_if(value.isNull()).alias(f"{name}__null"))
            aggs.append(F.count_if(value.isNotNull() & ~F.coalesce(valid, F.lit(False))).alias(f"{name}__bad"))
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                                  F.col("n_rows").cast("bigint").alias("n_rows"),
                                  F.col(f"{name}__null").cast("bigint").alias("n_null"),
                                  F.col(f"{name}__bad").cast("bigint").alias("n_invalid"))
                         for name, _, _ in checks])
        return df.agg(*aggs).select(F.inline(rows))

    movies_report = report(movies, "movies", movie_checks)
    ratings_report = report(ratings, "ratings", [("rating", F.col("rating"), P.on_rating_scale("rating"))])
    people_report = report(people, "people", [("person_id", F.col("person_id"), P.is_person_id("person_id"))])
    # Credits are first reduced to one row per person id, so the skewed id is never shuffled alone.
    per_person = credits.groupBy("person_id").agg(F.count(F.lit(1)).alias("c"))
    valid_ids = named_people(people).select("person_id").distinct().withColumn("ok", F.lit(True))
    checked = per_person.join(valid_ids, "person_id", "left")
    credits_report = checked.agg(
        F.sum("c").alias("n_rows"),
        F.sum(F.when(F.col("person_id").isNull(), F.col("c"))).alias("n_null"),
        F.sum(F.when(F.col("person_id").isNotNull() & F.col("ok").isNull(), F.col("c"))).alias("n_invalid"),
    ).select(F.lit("credits").alias("table_name"), F.lit("person_id").alias("column_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_rows", "n_null", "n_invalid"]])
    return movies_report.unionByName(ratings_report).unionByName(people_report).unionByName(credits_report)


def orphan_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_credits_of(tables.credits(spark, data_dir), tables.movies(spark, data_dir),
                             tables.people(spark, data_dir))


def cast_credit_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_credit_mismatch_of(tables.credits(spark, data_dir), tables.people(spark, data_dir),
                                   tables.movies(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_titles_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def score_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_rating_agreement_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def rating_histogram_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_histogram_by_decade_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_report_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir),
                                tables.credits(spark, data_dir), tables.people(spark, data_dir))
