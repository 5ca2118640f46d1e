"""People analyses: mean rating of each credited person, rankings, filmographies and pairs.

Rating pairs multiply as inner joins do (a title with two US listing rows and two ratings
gives each of its credits four pairs), but the plans never build those rows. Each title is
first reduced to one row of weights (listing rows times rating count and rating sum), which
is then joined to the credits: the join input stays one row per credit, and the per-person
aggregate runs map-side first, so a person credited on a tenth of all rows (such as a
placeholder id) costs no more than anyone else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.films import named_people, parsed_ratings, us_movies
from marquee.sources import tables

PERSON_COLUMNS = ["person_id", "name", "avg_rating", "n_credits"]


def _title_rating_weights(movies: DataFrame, ratings: DataFrame, by_genre: bool = False) -> DataFrame:
    """Per US title (and genre): the number and rating sum of the pairs each credit gets."""
    keys = ["title_id"]
    films = us_movies(movies)
    if by_genre:
        films = films.select("title_id", F.explode(F.array_distinct(P.split_list("genre"))).alias("genre"))
        keys = ["title_id", "genre"]
    listing = films.groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
    rated = parsed_ratings(ratings).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("c"), F.sum("rating").alias("s"))
    return listing.join(rated, "title_id").select(
        *keys, (F.col("m") * F.col("c")).alias("w_n"), (F.col("s") * F.col("m")).alias("w_sum"))


def person_rating_stats(movies: DataFrame, ratings: DataFrame, credits: DataFrame,
                        by_genre: bool = False) -> DataFrame:
    """(person_id[, genre], rating_sum, n_credits) over the US films each person is credited on."""
    weights = _title_rating_weights(movies, ratings, by_genre)
    keys = ["genre", "person_id"] if by_genre else ["person_id"]
    return (credits.select("title_id", "person_id").join(weights, "title_id")
            .groupBy(*keys).agg(F.sum("w_sum").alias("rating_sum"),
                                F.sum("w_n").cast("bigint").alias("n_credits")))


def _with_mean(stats: DataFrame) -> DataFrame:
    return stats.withColumn("avg_rating", P.exact_mean(F.col("rating_sum"), F.col("n_credits")))


def mean_rating_by_person_of(movies: DataFrame, ratings: DataFrame, credits: DataFrame,
                             people: DataFrame) -> DataFrame:
    """Every credited person's mean rating over their US films; name NULL when unknown."""
    stats = _with_mean(person_rating_stats(movies, ratings, credits))
    return stats.join(named_people(people), "person_id", "left").select(*PERSON_COLUMNS)


def top_rated_people_of(movies: DataFrame, ratings: DataFrame, credits: DataFrame, people: DataFrame,
                        k: int = 10, min_credits: int = 1) -> DataFrame:
    """The ``k`` named people with the highest mean rating, ties by person id.

    People without a name record drop out before the cut. The final ordering is a top-k
    (``TakeOrderedAndProject``): no global sort, each task keeps only its best ``k``.
    """
    stats = _with_mean(person_rating_stats(movies, ratings, credits))
    if min_credits > 1:
        stats = stats.where(F.col("n_credits") >= min_credits)
    named = stats.join(named_people(people), "person_id")
    return named.orderBy(F.desc("avg_rating"), "person_id").limit(k).select(*PERSON_COLUMNS)


def top_rated_people_by_genre_of(movies: DataFrame, ratings: DataFrame, credits: DataFrame,
                                 people: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the ``k`` named people with the highest mean rating over US films of it."""
    stats = _with_mean(person_rating_stats(movies, ratings, credits, by_genre=True))
    named = stats.join(named_people(people), "person_id")
    w = Window.partitionBy("genre").orderBy(F.desc("avg_rating"), "person_id")
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("genre", "rank", *PERSON_COLUMNS)


def person_filmography_of(movies: DataFrame, ratings: DataFrame, credits: DataFrame,
                          people: DataFrame) -> DataFrame:
    """Per credited person: credits, titles, active years and mean title rating, any country."""
    per_title = credits.groupBy("person_id", "title_id").agg(F.count(F.lit(1)).alias("n"))
    years = (movies.select("title_id", P.parse_year("year_raw").alias("year"))
             .groupBy("title_id").agg(F.min("year").alias("y0"), F.max("year").alias("y1")))
    rated = parsed_ratings(ratings).groupBy("title_id").agg(
        P.exact_mean(F.sum("rating"), F.count(F.lit(1))).alias("title_mean"))
    titles = years.join(rated, "title_id", "full")
    per_person = (per_title.join(titles, "title_id", "left")
                  .groupBy("person_id")
                  .agg(F.sum("n").cast("bigint").alias("n_credits"),
                       F.count(F.lit(1)).cast("bigint").alias("n_titles"),
                       F.min("y0").alias("first_year"),
                       F.max("y1").alias("last_year"),
                       F.count("title_mean").cast("bigint").alias("n_rated"),
                       F.avg("title_mean").alias("mean_rating")))
    names = people.where(F.col("person_id").startswith("nm")).select("person_id", "name")
    return per_person.join(names, "person_id", "left").select(
        "person_id", "name", "n_credits", "n_titles", "first_year", "last_year", "n_rated", "mean_rating")


def film_collaboration_pairs_of(credits: DataFrame, min_shared: int = 3) -> DataFrame:
    """Unordered pairs of people credited together on at least ``min_shared`` distinct titles.

    A pair can only reach the threshold if both people have that many titles, so people
    below it are pruned before the per-title self-join (the a-priori rule). Pairs are built
    within a title only, so the work grows with the principals per title, not with the
    number of titles a prolific person has.
    """
    links = credits.select("title_id", "person_id").distinct()
    busy = links.groupBy("person_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    kept = links.join(busy.select("person_id"), "person_id", "left_semi")
    a = kept.select("title_id", F.col("person_id").alias("person_a"))
    b = kept.select("title_id", F.col("person_id").alias("person_b"))
    pairs = a.join(b, "title_id").where(F.col("person_a") < F.col("person_b"))
    return (pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).cast("bigint").alias("n_shared"))
            .where(F.col("n_shared") >= min_shared))


def ambiguous_cast_names_of(people: DataFrame, movies: DataFrame) -> DataFrame:
    """Names held by several person records, with the number of films whose cast lists them."""
    ids = (named_people(people).groupBy("name")
           .agg(F.countDistinct("person_id").alias("n_ids")).where(F.col("n_ids") >= 2))
    billed = (movies.select("title_id", F.explode(F.array_distinct(P.split_cast("cast_raw"))).alias("name"))
              .join(ids.select("name"), "name", "left_semi")
              .groupBy("name").agg(F.countDistinct("title_id").alias("n_films")))
    return ids.join(billed, "name", "left").select(
        "name", F.col("n_ids").cast("bigint").alias("n_ids"),
        F.coalesce(F.col("n_films"), F.lit(0)).cast("bigint").alias("n_films"))


def _load4(spark: SparkSession, data_dir: str):
    return (tables.movies(spark, data_dir), tables.ratings(spark, data_dir),
            tables.credits(spark, data_dir), tables.people(spark, data_dir))


def top_rated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_people_of(*_load4(spark, data_dir))


def mean_rating_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_rating_by_person_of(*_load4(spark, data_dir))


def top_rated_people_min_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_people_of(*_load4(spark, data_dir), min_credits=5)


def top_rated_people_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_people_by_genre_of(*_load4(spark, data_dir))


def person_filmography(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_filmography_of(*_load4(spark, data_dir))


def film_collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return film_collaboration_pairs_of(tables.credits(spark, data_dir))


def ambiguous_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return ambiguous_cast_names_of(tables.people(spark, data_dir), tables.movies(spark, data_dir))
