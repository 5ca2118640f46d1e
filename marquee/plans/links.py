"""Linking the names that films bill to person records, by evidence and never by guessing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.joins import balanced_join, balanced_lookup, key_counts
from marquee.sources import tables


def billed_names(cast_raw: str | Column = "cast_raw") -> Column:
    """The names of a cast text; 'Jr.' stays with the name before it, and empty parts are left out."""
    parts = F.filter(P.split_cast(cast_raw), lambda part: part != "")
    return F.filter(F.split(F.array_join(parts, P.CAST_SEPARATOR), r", (?!Jr\.(?:, |$))"), lambda name: name != "")


def link_cast_to_people_of(movies: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """One row per title and billed name, with the person record that it must be, if there is just one.

    People credited on the title come first; others with the name count only where there are none. Namesakes are counted
    before they meet the films, so a common name never pairs all its films with all its people.
    """
    billed = movies.select("title_id", F.explode(billed_names()).alias("name")).distinct()
    persons = people.where(F.col("person_id").startswith("nm")).select("person_id", "name").distinct()
    # No person comes twice below, as both sides are distinct. The rows as they are tell well enough which people are on many titles.
    found = [F.count("person_id").alias("n"), F.min("person_id").alias("id")]
    counts = key_counts(credits, people, "person_id")
    credited = (balanced_join(credits.select("title_id", "person_id").distinct(), persons, "person_id", counts)
                .groupBy("title_id", "name").agg(F.struct(*found).alias("credited")))
    namesakes = persons.groupBy("name").agg(F.struct(*found).alias("named"))
    linked = balanced_lookup(billed.join(credited, ["title_id", "name"], "left"), namesakes, "name", counted=billed)
    best = F.coalesce("credited", "named")
    return linked.select(
        "title_id", "name", F.when(best["n"] == 1, best["id"]).alias("person_id"),
        F.coalesce(best["n"], F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("credited").isNotNull(), "credit").when(F.col("named").isNotNull(), "name").alias("evidence"))


def link_cast_to_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_cast_to_people_of(tables.movies(spark, data_dir), tables.credits(spark, data_dir), tables.people(spark, data_dir))
