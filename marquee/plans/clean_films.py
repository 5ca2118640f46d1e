"""One consistent data set from the raw exports: each film once, disagreements listed, broken references set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.joins import balanced_lookup
from marquee.sources import sinks, tables

#: Columns that the rows of a title must agree on, in the order in which conflicts are named.
AGREED = ["title", "year", "genre", "country", "cast_raw", "score", "rating"]


def _stated(movies: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each listing row and each ratings row says about its title."""
    listed = movies.select("title_id", "title", P.parse_year("year_raw").alias("year"), "genre", "country", "cast_raw",
                           P.parse_rating("score").alias("score"))
    return listed, ratings.select("title_id", P.parse_rating("rating").alias("rating"))


def _known_people(people: DataFrame) -> DataFrame:
    return people.where(F.col("person_id").startswith("nm")).select("person_id").distinct()


def clean_films_of(movies: DataFrame, ratings: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """One row per listed title; a column on which its rows disagree is NULL and named in ``conflicts``.

    Rows agree when the least and greatest value are equal, so no title's values are ever gathered.
    """
    listed, rated = _stated(movies, ratings)

    def ends(rows: DataFrame) -> DataFrame:
        names = rows.columns[1:]
        return rows.groupBy("title_id").agg(*[F.min(c).alias(f"{c}_low") for c in names], *[F.max(c).alias(f"{c}_high") for c in names])

    credited = balanced_lookup(credits.select("title_id", "person_id").distinct(),
                               _known_people(people).withColumn("known", F.lit(1)), "person_id")
    n_people = credited.groupBy("title_id").agg(F.count("known").alias("n_people"))
    films = ends(listed).join(ends(rated), "title_id", "left").join(n_people, "title_id", "left")
    disagree = [F.when(F.col(f"{c}_low") != F.col(f"{c}_high"), F.lit(c)) for c in AGREED]
    only = {c: F.when(F.col(f"{c}_low") == F.col(f"{c}_high"), F.col(f"{c}_low")).alias(c) for c in AGREED}
    return films.select("title_id", *only.values(), F.coalesce("n_people", F.lit(0)).cast("bigint").alias("n_people"),
                        F.array_compact(F.array(*disagree)).alias("conflicts"))


def conflicting_values(films: DataFrame, movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title_id, column, value, n_rows): what the rows of a title say where they disagree."""
    found = films.select("title_id", F.explode("conflicts").alias("column"))
    stated = None
    for rows in _stated(movies, ratings):
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in rows.columns[1:]])
        said = rows.select("title_id", F.inline(pairs)).where(F.col("value").isNotNull())
        stated = said if stated is None else stated.union(said)
    return stated.join(found, ["title_id", "column"], "left_semi").groupBy("title_id", "column", "value").agg(
        F.count(F.lit(1)).alias("n_rows"))


def with_reasons(rows: DataFrame, titles: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """``rows`` with the ``reason`` why their references are broken, NULL for sound ones."""
    checks: list[tuple[str, str, DataFrame]] = [("title_id", "unknown title", titles)]
    if people is not None:
        checks.append(("person_id", "unknown person", people))
    given, reasons = rows, []
    for key, reason, known in checks:
        rows = balanced_lookup(rows, known.withColumn(f"_{key}", F.lit(True)), key, counted=given)
        reasons.append(F.when(F.col(f"_{key}").isNull(), reason))
    return rows.withColumn("reason", F.concat_ws(", ", *reasons)).withColumn(
        "reason", F.when(F.col("reason") != "", F.col("reason"))).drop(*[f"_{key}" for key, *_ in checks])


def write_clean_dataset(spark: SparkSession, source: str, target: str) -> None:
    """Write the clean data set of the tables in ``source`` below ``target``.

    ``films`` and ``credits`` are the sound tables, with exact repeats of a credit once. ``quarantine/credits`` and
    ``quarantine/ratings`` hold rows with broken references and the reason, ``quarantine/conflicts`` the
    values on which the rows of a title disagree.
    """
    movies, ratings = tables.movies(spark, source), tables.ratings(spark, source)
    credits, people = tables.credits(spark, source), tables.people(spark, source)
    sinks.write_table(clean_films_of(movies, ratings, credits, people), f"{target}/films")
    films = spark.read.parquet(f"{target}/films")
    titles = films.select("title_id")
    checked = with_reasons(credits, titles, _known_people(people))
    sinks.write_table(checked.where("reason IS NULL").drop("reason").distinct().select(*credits.columns), f"{target}/credits")
    sinks.write_table(checked.where("reason IS NOT NULL"), f"{target}/quarantine/credits")
    sinks.write_table(with_reasons(ratings, titles).where("reason IS NOT NULL"), f"{target}/quarantine/ratings")
    sinks.write_table(conflicting_values(films, movies, ratings), f"{target}/quarantine/conflicts")


def build_clean_film_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_films_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir), tables.credits(spark, data_dir),
                          tables.people(spark, data_dir))
