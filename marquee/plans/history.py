"""The rating history of every title: gapless periods of equal ratings.

Periods follow from the rating events of a title: its loaded rating, then its valid updates by the time of
change. A late update can split a period or shift its ends, and it may matter that an earlier update repeated
the rating before it. The stored history therefore keeps the events beside the periods. A new feed is
merged into the events, and only the titles with new ones get new periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.films import parsed_ratings
from marquee.operators.ordered import in_slices
from marquee.plans.updates import valid_updates
from marquee.session import cut_lineage, fresh_work_path
from marquee.sources import tables, versioned

PERIOD_COLUMNS = ["title_id", "period", "rating", "valid_from", "valid_to"]


def loaded_events(ratings: DataFrame) -> DataFrame:
    """(title_id, updated_at, update_id, rating): the greatest loaded rating of each title, before all updates."""
    return parsed_ratings(ratings).groupBy("title_id").agg(F.max("rating").alias("rating")).select(
        "title_id", F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("bigint").alias("update_id"), "rating")


def merged_events(*events: DataFrame) -> DataFrame:
    """One event for each title and time, that of the largest update_id; repeated ones count once."""
    every = events[0]
    for more in events[1:]:
        every = every.unionByName(more)
    return every.groupBy("title_id", "updated_at").agg(F.max(F.struct("update_id", "rating")).alias("last")).select(
        "title_id", "updated_at", "last.update_id", "last.rating")


def rating_periods(events: DataFrame) -> DataFrame:
    """The periods of merged events, numbered from 1 in each title.

    A title with very many updates is spread over slices of the time order. Within a slice windows find the changes;
    between slices, one row for each carries the last rating, the number of periods and the next start.
    """
    sliced = in_slices(events.select("title_id", "updated_at", "rating"), "title_id", "updated_at")
    within = Window.partitionBy("title_id", "slice").orderBy("updated_at")
    slices = Window.partitionBy("title_id").orderBy("slice")
    last = sliced.groupBy("title_id", "slice").agg(F.max(F.struct("updated_at", "rating"))["rating"].alias("last"))
    before = last.select("title_id", "slice", F.lag("last").over(slices).alias("before"))
    starts = cut_lineage(sliced.withColumn("previous", F.lag("rating").over(within)).join(before, ["title_id", "slice"])
                         .where(~F.col("rating").eqNullSafe(F.coalesce("previous", "before")))
                         .select("title_id", "slice", "updated_at", "rating"))
    found = starts.groupBy("title_id", "slice").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("updated_at"))["updated_at"].alias("first"))
    around = found.select("title_id", "slice", F.lead("first").over(slices).alias("next"),
                          F.coalesce(F.sum("n").over(slices.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    return starts.select("*", F.row_number().over(within).alias("at"), F.lead("updated_at").over(within).alias("following")).join(
        around, ["title_id", "slice"]).select(
        "title_id", (F.col("earlier") + F.col("at")).cast("int").alias("period"), "rating",
        F.col("updated_at").alias("valid_from"), F.coalesce("following", "next").alias("valid_to"))


def _events_of(updates: DataFrame) -> DataFrame:
    return valid_updates(updates).select("title_id", "updated_at", "update_id", "rating")


def create_history(spark: SparkSession, source: str, root: str) -> None:
    """Write the history of the loaded ratings in ``source``: tables ``events`` and ``periods`` below ``root``."""
    events = loaded_events(tables.ratings(spark, source))
    versioned.write_version(events, f"{root}/events", 0)
    versioned.write_version(rating_periods(events), f"{root}/periods", 0)


def apply_updates(spark: SparkSession, root: str, updates: DataFrame) -> None:
    """Merge a feed into the stored history, correcting the periods of the titles that it changes.

    The events are written before the periods. A run that stops between the two leaves the old version current, as the
    periods have the last word, and the next run writes both anew.
    """
    current = versioned.latest_version(spark, f"{root}/periods")
    if current is None:
        raise FileNotFoundError(f"no rating history at {root}; create it first")
    stored = versioned.read_version(spark, f"{root}/events", current)
    periods = versioned.read_version(spark, f"{root}/periods", current)
    versioned.write_version(merged_events(stored, _events_of(updates)), f"{root}/events", current + 1)
    events = versioned.read_version(spark, f"{root}/events", current + 1)
    known = stored.select("title_id", F.struct("updated_at", "update_id").alias("known"))
    here = events.withColumn("event", F.struct("updated_at", "update_id"))
    changed = cut_lineage(here.join(known, (here.title_id == known.title_id) & here.event.eqNullSafe(known.known), "left_anti")
                          .select("title_id").distinct())
    renewed = rating_periods(events.join(changed, "title_id", "left_semi"))
    versioned.write_version(periods.join(changed, "title_id", "left_anti").unionByName(renewed), f"{root}/periods", current + 1)


def rating_on(periods: DataFrame, when: str) -> DataFrame:
    """(title_id, rating) as they stood at a time, such as ``2024-05-01 12:00:00``."""
    at = F.lit(when).cast("timestamp")
    return periods.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                         & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("title_id", "rating")


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of the loaded ratings, brought up to date with the feed."""
    root = fresh_work_path(spark, "rating-history")
    create_history(spark, data_dir, root)
    apply_updates(spark, root, tables.rating_updates(spark, data_dir))
    return versioned.read_version(spark, f"{root}/periods").select(*PERIOD_COLUMNS)
