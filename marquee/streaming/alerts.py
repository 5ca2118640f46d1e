"""Alerts for ratings that swing by a point or more within a week, kept up to date while the feed runs.

An update is compared with the earlier ones of its title, by time of change, up to seven days back. Time is divided
into weeks, so these stand in the update's own week or the one before. Running extremes within a week give
both without comparing pairs, and even a title with very many updates is divided by its weeks.

Each batch states anew the alerts of the title weeks that its updates can change. More updates only add alerts or widen
the range of recent ratings, so for each update the last batch's statement holds and nothing is ever withdrawn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.updates import valid_updates
from marquee.session import fresh_work_path
from marquee.streaming import jobs

WEEK = 7 * 24 * 3600 * 1_000_000
ALERTS = "update_id bigint, title_id string, updated_at timestamp, rating decimal(3,1), lowest decimal(3,1), highest decimal(3,1)"
SEEN = "update_id bigint, title_id string, rating decimal(3,1), updated_at timestamp, month date"


def _week(time: str) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(WEEK)).cast("long")


def rating_swings(updates: DataFrame, least: float = 1.0) -> DataFrame:
    """Updates (update_id, title_id, rating, updated_at), each given once, that differ by ``least`` from a recent rating.

    Recent ratings are those of the title's earlier updates at most seven days before, exactly seven days included;
    updates of one time are ordered by their ids. ``lowest`` and ``highest`` are their extremes.
    """
    own = updates.select("update_id", "title_id", "updated_at", "rating", _week("updated_at").alias("week"),
                         F.unix_micros("updated_at").alias("at"), F.lit(False).alias("past"))
    # The week before, moved on by a week: what is recent for an update then stands at its time or later.
    rows = own.unionByName(own.withColumns({"week": F.col("week") + 1, "at": F.col("at") + WEEK, "past": F.lit(True)}))
    title_week = Window.partitionBy("title_id", "week")
    before = title_week.orderBy("at", "update_id").rowsBetween(Window.unboundedPreceding, -1)
    after = title_week.orderBy(F.desc("at"), F.desc("past")).rowsBetween(Window.unboundedPreceding, -1)
    this_week, last_week = F.when(~F.col("past"), F.col("rating")), F.when(F.col("past"), F.col("rating"))
    ranged = rows.select("*", F.least(F.min(this_week).over(before), F.min(last_week).over(after)).alias("lowest"),
                         F.greatest(F.max(this_week).over(before), F.max(last_week).over(after)).alias("highest"))
    swings = (F.col("rating") - F.col("lowest") >= least) | (F.col("highest") - F.col("rating") >= least)
    return ranged.where(~F.col("past") & swings).select("update_id", "title_id", "updated_at", "rating", "lowest", "highest")


def run_rating_alerts_stream(spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = True,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Write alerts below ``root`` while the feed of rating changes runs.

    Updates are stored by month of change, so a batch reads only the months around its own updates. A batch that runs again after
    a stop replaces what it wrote. Ratings that don't read as a number from 1 to 10 are ignored.
    """
    def alert(batch: DataFrame, batch_id: int) -> None:
        valid = valid_updates(batch).where("updated_at is not null").select(
            "update_id", "title_id", "rating", "updated_at", jobs.month_of("updated_at").alias("month"))
        new = jobs.first_seen(valid, f"{root}/updates", ["update_id"], batch_id)
        first, last = new.agg(F.min("updated_at"), F.max("updated_at")).collect()[0]
        if first is None:
            return
        months = F.col("month").between(F.trunc(F.lit(first) - F.expr("INTERVAL 14 DAYS"), "month"), F.lit(last) + F.expr("INTERVAL 14 DAYS"))
        stored = jobs.read_batches(batch.sparkSession, f"{root}/updates", SEEN).where(months & (F.col("batch_id") <= batch_id))

        def around(weeks: list[int]) -> DataFrame:
            """Title weeks at these distances from those of the new updates."""
            return new.select("title_id", F.explode(F.array(*[_week("updated_at") + w for w in weeks])).alias("week")).distinct()

        near = stored.withColumn("week", _week("updated_at")).join(around([-1, 0, 1]), ["title_id", "week"], "left_semi")
        changed = rating_swings(near).withColumn("week", _week("updated_at")).join(around([0, 1]), ["title_id", "week"], "left_semi")
        jobs.append_by_batch(f"{root}/alerts")(changed.drop("week"), batch_id)

    feed = jobs.table_stream(spark, source, "rating_updates", max_files_per_trigger)
    return jobs.start(feed.writeStream.foreachBatch(alert), checkpoint, available_now)


def rating_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they stand now, one for each update."""
    stated = jobs.read_batches(spark, f"{root}/alerts", ALERTS)
    last = F.max_by(F.struct(*[c for c in stated.columns if c not in ("update_id", "batch_id")]), "batch_id")
    return stated.groupBy("update_id").agg(last.alias("alert")).select("update_id", "alert.*")


def rating_swing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed of rating changes through the job and return its alerts."""
    work = fresh_work_path(spark, "rating-swing-alerts")
    run_rating_alerts_stream(spark, data_dir, f"{work}/table", f"{work}/checkpoint")
    return rating_alerts_table(spark, f"{work}/table")
