"""A stored catalogue of recent US films that follows the rating-change feed.

The table keeps every listed film, rated or not, because an update may rate it later. A row stands for equal
listing rows under one rating: ``n_rows`` of the catalogue have its title, cast and rating. A title that the feed has
rated has that one rating, with the time and id of the update it came from, so an update is applied only if it is later
than the one already there. Neither the order of the feed nor its repetition changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators import neighbours as N
from marquee.operators.films import parsed_ratings, recent_us
from marquee.plans import cast
from marquee.plans.updates import latest_updates
from marquee.session import fresh_work_path
from marquee.sources import tables, versioned

COLUMNS = ["title_id", "cast_raw", "n_listed", "rating", "n_rows", "updated_at", "update_id"]


def first_catalogue(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """The catalogue table before any update; films without a rating have none and stand for no rows."""
    listed = recent_us(movies).groupBy("title_id", "cast_raw").agg(F.count(F.lit(1)).alias("n_listed"))
    rated = parsed_ratings(ratings).groupBy("title_id", "rating").agg(F.count(F.lit(1)).alias("n_rated"))
    return listed.join(rated, "title_id", "left").select(
        "title_id", "cast_raw", "n_listed", "rating", (F.col("n_listed") * F.coalesce("n_rated", F.lit(0))).alias("n_rows"),
        F.lit(None).cast("timestamp").alias("updated_at"), F.lit(None).cast("bigint").alias("update_id"))


def with_updates(catalogue: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalogue after a feed: each title has the rating of its latest valid update, if it has one."""
    latest = latest_updates(updates).select("title_id", F.struct("updated_at", "update_id", "rating").alias("new"))
    both = catalogue.join(latest, "title_id", "left")
    stale = F.col("new").isNotNull() & (F.col("update_id").isNull() | (
        F.struct("updated_at", "update_id") < F.struct("new.updated_at", "new.update_id")))
    changed = both.where(stale).groupBy("title_id", "cast_raw", "n_listed", "new").agg(F.lit(1)).select(
        "title_id", "cast_raw", "n_listed", "new.rating", F.col("n_listed").alias("n_rows"), "new.updated_at", "new.update_id")
    return both.where(~stale).select(*COLUMNS).unionByName(changed)


def create_catalogue(spark: SparkSession, source: str, root: str) -> None:
    """Write the first version of the catalogue table at ``root`` from the tables in ``source``."""
    versioned.write_version(first_catalogue(tables.movies(spark, source), tables.ratings(spark, source)), root, 0)


def update_catalogue(spark: SparkSession, root: str, updates: DataFrame) -> None:
    """Bring the catalogue table at ``root`` up to date with a feed, as its next version."""
    current = versioned.latest_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no catalogue at {root}; create it first")
    versioned.write_version(with_updates(versioned.read_version(spark, root, current), updates), root, current + 1)


def catalogue_entries(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The stored catalogue, its newest version by default, as entries for predictions."""
    stored = versioned.read_version(spark, root, version).where("n_rows > 0")
    return N.catalogue_entries(stored, P.split_cast, copies="n_rows")


def predict_cast(spark: SparkSession, root: str, names: list[str], exclude_id: str | None = None) -> float | None:
    """The rating that the stored catalogue predicts for one cast; None if no film shares a name with it."""
    request = cast.cast_request(spark, names, exclude_id)
    return cast.predict_from_entries(catalogue_entries(spark, root), request).first()["prediction"]


def refresh_cast_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request's prediction from the catalogue as first stored and after the feed of rating changes."""
    root = fresh_work_path(spark, "catalogue")
    create_catalogue(spark, data_dir, root)
    update_catalogue(spark, root, tables.rating_updates(spark, data_dir))
    requests = tables.cast_queries(spark, data_dir)
    old, new = (cast.predict_from_entries(catalogue_entries(spark, root, version), requests).select(
        "request_id", F.col("prediction").alias(name)) for version, name in enumerate(["old_prediction", "new_prediction"]))
    return old.join(new, "request_id")
