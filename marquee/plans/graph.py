"""Co-credit graph analyses and the person-effect rating model.

All of them read the credits as a bipartite (title, person) edge list; see
``marquee.operators.graph`` for why the person-person graph is never materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import graph as G
from marquee.operators.films import named_people, parsed_ratings
from marquee.operators.models import ridge_person_effects
from marquee.session import persist
from marquee.sources import tables

EFFECT_RIDGE = 10.0


def collaboration_components_of(credits: DataFrame) -> DataFrame:
    return G.connected_components(G.title_person_edges(credits))


def busiest_person(credits: DataFrame, people: DataFrame) -> str | None:
    """The named person credited on the most distinct titles (ties by id): a default source."""
    edges = G.title_person_edges(credits)
    counts = (edges.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
              .join(named_people(people).select("person_id"), "person_id", "left_semi"))
    top = counts.orderBy(F.desc("n"), "person_id").limit(1).collect()
    return top[0]["person_id"] if top else None


def separation_from_person_of(credits: DataFrame, source_id: str | None) -> DataFrame:
    if source_id is None:
        return credits.sparkSession.createDataFrame([], "person_id string, distance int")
    return G.separation(G.title_person_edges(credits), source_id)


def person_rank_of(credits: DataFrame) -> DataFrame:
    return G.weighted_rank(G.title_person_edges(credits))


def person_rank_top_of(credits: DataFrame, people: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most central people of the co-credit graph, with names and credit counts."""
    ranks = person_rank_of(credits)
    top = persist(ranks.orderBy(F.desc("rank"), "person_id").limit(k))
    # Only the credits and names of the people at the top are counted and joined.
    chosen = F.broadcast(top.select("person_id"))
    counts = (credits.join(chosen, "person_id", "left_semi").groupBy("person_id")
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_credits")))
    names = named_people(people.join(chosen, "person_id", "left_semi"))
    return (top.join(counts, "person_id").join(names, "person_id", "left")
            .select("person_id", "name", "rank", "n_credits"))


def person_effect_model_of(ratings: DataFrame, credits: DataFrame, ridge: float = EFFECT_RIDGE) -> DataFrame:
    """Each person's additive effect on film ratings, by ridge regression over credited casts.

    Films are titles with a parsable rating and a credit; a film's target is its mean rating.
    """
    y = parsed_ratings(ratings).groupBy("title_id").agg((F.sum("rating").cast("double") / F.count(F.lit(1))).alias("y"))
    edges = G.title_person_edges(credits).join(y.select("title_id"), "title_id", "left_semi")
    films = y.join(edges.select("title_id").distinct(), "title_id", "left_semi")
    return ridge_person_effects(films.withColumnRenamed("title_id", "film"),
                                edges.withColumnRenamed("title_id", "film"), ridge)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaboration_components_of(tables.credits(spark, data_dir))


def separation_from_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees of separation from the most widely credited named person."""
    credits = tables.credits(spark, data_dir)
    return separation_from_person_of(credits, busiest_person(credits, tables.people(spark, data_dir)))


def person_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_rank_of(tables.credits(spark, data_dir))


def person_rank_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_rank_top_of(tables.credits(spark, data_dir), tables.people(spark, data_dir))


def person_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_effect_model_of(tables.ratings(spark, data_dir), tables.credits(spark, data_dir))
