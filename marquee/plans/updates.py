"""Folding the rating-change feed into the ratings.

"Latest valid update wins" is a maximum over (updated_at, update_id), so it does not depend on
arrival order, lateness or repeated deliveries, and applying the same feed twice changes
nothing. Each title's latest update is found with a partial aggregate, so a popular title
with many updates never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.films import parsed_ratings
from marquee.sources import tables, versioned

STATE_COLUMNS = ["title_id", "rating", "total_votes", "updated_at", "update_id"]


def valid_rating(c: str | Column = "rating") -> Column:
    """The update's rating when it reads as a decimal from 1.0 to 10.0, else NULL."""
    return F.when(P.on_rating_scale(c), P.parse_rating(c))


def valid_updates(updates: DataFrame) -> DataFrame:
    return (updates.select("update_id", "title_id", valid_rating("rating").alias("rating"), "total_votes",
                           "updated_at")
            .where(F.col("rating").isNotNull()))


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per title, its latest valid update by updated_at, ties by the larger update_id."""
    latest = valid_updates(updates).groupBy("title_id").agg(
        F.max(F.struct("updated_at", "update_id", "rating", "total_votes")).alias("u"))
    return latest.select("title_id", F.col("u.rating").alias("rating"), F.col("u.total_votes").alias("total_votes"),
                         F.col("u.updated_at").alias("updated_at"), F.col("u.update_id").alias("update_id"))


def base_ratings(ratings: DataFrame) -> DataFrame:
    """Per title of the loaded ratings, its greatest parsable rating and vote count."""
    return ratings.groupBy("title_id").agg(
        F.max(P.parse_rating("rating")).alias("rating"),
        F.max(F.trim("total_votes").try_cast("bigint")).alias("total_votes"))


def merge_latest(base: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: titles with an update take it, the others keep their base values."""
    b = base.select("title_id", F.col("rating").alias("b_rating"), F.col("total_votes").alias("b_votes"))
    merged = b.join(latest, "title_id", "full")
    has = F.col("update_id").isNotNull()
    return merged.select(
        "title_id",
        F.when(has, F.col("rating")).otherwise(F.col("b_rating")).cast(P.SCORE_TYPE).alias("rating"),
        F.when(has, F.col("total_votes")).otherwise(F.col("b_votes")).cast("bigint").alias("total_votes"),
        "updated_at", F.col("update_id").cast("bigint").alias("update_id"))


def merge_rating_updates_of(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per title in the ratings or in a valid update, carrying its latest valid rating."""
    return merge_latest(base_ratings(ratings), latest_updates(updates))


def merge_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Fold new updates into a stored state table (``STATE_COLUMNS``), idempotently.

    Stored rows that came from an update compete with the new updates on (updated_at,
    update_id); rows without one keep their values unless an update arrives.
    """
    from_state = state.where(F.col("update_id").isNotNull()).select(
        "title_id", "rating", "total_votes", "updated_at", "update_id")
    new = latest_updates(updates)
    both = from_state.unionByName(new).groupBy("title_id").agg(
        F.max(F.struct("updated_at", "update_id", "rating", "total_votes")).alias("u"))
    latest = both.select("title_id", F.col("u.rating").alias("rating"), F.col("u.total_votes").alias("total_votes"),
                         F.col("u.updated_at").alias("updated_at"), F.col("u.update_id").alias("update_id"))
    base = state.where(F.col("update_id").isNull()).select("title_id", "rating", "total_votes")
    return merge_latest(base, latest)


def merge_rating_updates_job(spark: SparkSession, ratings_dir: str, updates: DataFrame, table_root: str) -> DataFrame:
    """Merge a batch of updates into the stored ratings table and commit a new version.

    The first run seeds the table from the loaded ratings. Returns the number of ignored
    (invalid or NULL) updates in the batch, copies counted once, as a one-row DataFrame.
    """
    current = versioned.latest_version(spark, table_root)
    if current is None:
        state = merge_latest(base_ratings(tables.ratings(spark, ratings_dir)), latest_updates(updates.limit(0)))
        next_version = 0
    else:
        state = versioned.read_version(spark, table_root, current)
        next_version = current + 1
    versioned.write_version(merge_state(state, updates), table_root, next_version)
    ignored = F.when(~P.on_rating_scale("rating"), F.col("update_id"))
    return updates.agg(F.count_distinct(ignored).cast("bigint").alias("n_ignored"))


def rating_drift_of(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """Titles whose latest valid update moved at least one point from their mean loaded rating."""
    base = parsed_ratings(ratings).groupBy("title_id").agg(
        F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n"))
    latest = latest_updates(updates).select("title_id", F.col("rating").alias("latest"), "update_id")
    both = base.join(latest, "title_id")
    # |latest - s/n| >= 1 tested exactly as |latest * n - s| >= n.
    moved = F.abs(F.col("latest") * F.col("_n") - F.col("_s")) >= F.col("_n")
    base_rating = P.exact_mean(F.col("_s"), F.col("_n"))
    return both.where(moved).select(
        "title_id", base_rating.alias("base_rating"), F.col("latest").cast("double").alias("latest_rating"),
        (F.col("latest").cast("double") - base_rating).alias("drift"), "update_id")


def rating_update_latency_of(updates: DataFrame, late_hours: float = 6.0) -> DataFrame:
    """Per arrival day: updates, share arriving late, and arrival-delay quantiles in hours.

    Sizes the lateness allowance of the streaming jobs. Copies of an update count once; the
    quantiles come from mergeable sketches, the counts are exact.
    """
    once = updates.dropDuplicates(["update_id"])
    hours = (F.col("received_at").cast("double") - F.col("updated_at").cast("double")) / 3600.0
    rows = once.select(F.to_date("received_at").alias("day"), hours.alias("delay_hours"))
    agg = rows.groupBy("day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_updates"),
        F.count_if(F.col("delay_hours") > late_hours).alias("_late"),
        F.percentile_approx("delay_hours", [0.5, 0.95], 10_000).alias("_q"),
        F.max("delay_hours").alias("max_hours"))
    return agg.select("day", "n_updates", P.exact_mean(F.col("_late"), F.col("n_updates")).alias("share_late"),
                      F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"), "max_hours")


def rating_update_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_update_latency_of(tables.rating_updates(spark, data_dir))


def merge_rating_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_rating_updates_of(tables.ratings(spark, data_dir), tables.rating_updates(spark, data_dir))


def rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_drift_of(tables.ratings(spark, data_dir), tables.rating_updates(spark, data_dir))
