"""Directors and actors who worked together, and how the director's films rate with and without the actor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.films import parsed_ratings
from marquee.operators.joins import balanced_join, balanced_lookup
from marquee.session import cut_lineage
from marquee.sources import tables


def director_actor_ratings_of(credits: DataFrame, ratings: DataFrame, people: DataFrame) -> DataFrame:
    """One row per director and actor with a rated title in common; every title weighs the same.

    The films apart are the director's totals less the joint films, so no director is ever matched with the
    films that an actor is missing from.
    """
    rated = parsed_ratings(ratings).groupBy("title_id").agg(F.sum("rating").alias("s"), F.count(F.lit(1)).alias("c")).select(
        "title_id", P.exact_mean(F.col("s"), F.col("c")).alias("mean"))

    def credited(name: str, *categories: str) -> DataFrame:
        return credits.where(F.col("category").isin(*categories)).select("title_id", F.col("person_id").alias(name)).distinct()

    directed = credited("director_id", "director").join(rated, "title_id")
    joint = cut_lineage(balanced_join(directed, credited("actor_id", "actor", "actress"), "title_id").where("director_id <> actor_id")
                        .groupBy("director_id", "actor_id").agg(F.count(F.lit(1)).alias("n_together"), F.sum("mean").alias("together")))
    names = people.where(F.col("person_id").startswith("nm")).groupBy("person_id").agg(F.min("name").alias("name"))

    def named(role: str) -> DataFrame:
        return names.select(F.col("person_id").alias(f"{role}_id"), F.col("name").alias(role))

    totals = directed.groupBy("director_id").agg(F.count(F.lit(1)).alias("n"), F.sum("mean").alias("total")).join(
        named("director"), "director_id", "left")
    found = balanced_lookup(balanced_lookup(joint, totals, "director_id"), named("actor"), "actor_id", counted=joint)
    n_apart = F.col("n") - F.col("n_together")
    return found.select(
        "director_id", "actor_id", "director", "actor", "n_together",
        P.exact_mean(F.col("together"), F.col("n_together")).alias("mean_together"), n_apart.alias("n_apart"),
        P.exact_mean(F.col("total") - F.col("together"), n_apart).alias("mean_apart"))


def director_actor_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return director_actor_ratings_of(tables.credits(spark, data_dir), tables.ratings(spark, data_dir), tables.people(spark, data_dir))
