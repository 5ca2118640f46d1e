"""How well budget, income and shared cast predict ratings of films that no model has seen."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators import neighbours as N
from marquee.operators.films import rated_films, recent_us
from marquee.sources import tables

FOLDS = 5
METHODS = ["budget", "income", "cast", "mean"]


def fold_of(title_id: Column) -> Column:
    """Five groups by the last character of the title id: 0-1, 2-3, 4-5, 6-7 and all others."""
    last = F.substring(title_id, -1, 1)
    return F.when(last.rlike("^[0-7]$"), F.floor(last.cast("int") / 2)).otherwise(FOLDS - 1).cast("int")


def cast_key(title_id: str = "title_id", cast_raw: str = "cast_raw") -> Column:
    return F.struct(F.col(title_id).alias("title_id"), F.xxhash64(cast_raw).alias("cast"))


def _cast_queries(entries: DataFrame) -> DataFrame:
    """A query for each different cast of a title, with the tokens that its entries have already."""
    return entries.select(cast_key().alias("qid"), F.col("title_id").alias("exclude"), "tokens").distinct()


def folded_neighbours(rows: DataFrame, settings: N.SearchSettings = N.SearchSettings()) -> DataFrame:
    """(qid, n_neighbours, rating_sum) for every cast, from the films of the other groups alone.

    The groups are parts of the search, so one search answers all of them and no film can meet one of its own.
    """
    entries = N.catalogue_entries(rows, P.split_cast, copies="n")
    queries = _cast_queries(entries).withColumn("part", fold_of(F.col("exclude")))
    return N.predictions(N.search(entries.withColumn("part", fold_of(F.col("title_id"))), queries, settings))


def fold_models(rows: DataFrame) -> DataFrame:
    """For every group the models of the rows outside it: their mean rating and the lines on budget and income.

    One aggregate gives sums per group, and those of the other four groups are added up. Amounts and ratings are
    taken from their overall means, which keeps the squares small.
    """
    y = F.col("rating").cast("double")
    centres = rows.agg(*[F.avg(F.col(x).cast("double")).alias(x) for x in ("budget", "income")], F.avg(y).alias("rating"))
    centre = centres.select(F.struct("*")).scalar()
    data = rows.withColumn("c", centre)
    sums = [F.sum("n").alias("n"), F.sum(F.col("rating") * F.col("n")).alias("total")]
    for x in ("budget", "income"):
        dx, dy = F.col(x).cast("double") - F.col(f"c.{x}"), F.when(F.col(x).isNotNull(), y - F.col("c.rating"))
        weight = F.when(F.col(x).isNotNull(), F.col("n"))
        for name, value in {"n": weight, "x": dx * weight, "y": dy * weight, "xx": dx * dx * weight, "xy": dx * dy * weight}.items():
            sums.append(F.sum(value).alias(f"{x}_{name}"))
        sums += [F.min(x).alias(f"{x}_low"), F.max(x).alias(f"{x}_high")]
    groups = data.groupBy(fold_of(F.col("title_id")).alias("group")).agg(*sums)
    folds = rows.sparkSession.range(FOLDS).select(F.col("id").cast("int").alias("fold"))
    ends = {"low": F.min, "high": F.max}
    rest = folds.join(groups, F.col("fold") != F.col("group")).groupBy("fold").agg(
        *[ends.get(c.split("_")[-1], F.sum)(c).alias(c) for c in groups.columns[1:]])

    def line(x: str) -> Column:
        """The line of the rating on ``x``, given two different amounts."""
        n, sx, sy, sxx, sxy = (F.col(f"{x}_{name}") for name in ("n", "x", "y", "xx", "xy"))
        slope = (sxy - sx * sy / n) / (sxx - sx * sx / n)
        level = centre["rating"] + sy / n - slope * (centre[x] + sx / n)
        return F.when(F.col(f"{x}_low") < F.col(f"{x}_high"), F.struct(slope.alias("slope"), level.alias("level")))

    return rest.select("fold", P.exact_mean(F.col("total"), F.col("n")).alias("mean"), line("budget").alias("budget_line"),
                       line("income").alias("income_line"))


def compare_rating_predictors_of(movies: DataFrame, ratings: DataFrame,
                                 settings: N.SearchSettings = N.SearchSettings()) -> DataFrame:
    """Errors of four predictors over the same rows, those that all of them can predict."""
    films = recent_us(movies).select(
        "title_id", "cast_raw", P.dollar_amount("budget_raw").alias("budget"),
        F.when(F.col("budget_raw").contains("$"), P.strip_dollar("income_raw")).alias("income"))
    rows = rated_films(films, ratings)
    # Five rows of models.
    known = rows.withColumn("fold", fold_of(F.col("title_id"))).join(F.broadcast(fold_models(rows)), "fold")
    both = known.withColumn("qid", cast_key()).join(folded_neighbours(rows, settings), "qid")
    actual, k = F.col("rating").cast("double"), F.col("n_neighbours")
    predicted = {m: F.col(f"{m}_line.slope") * F.col(m).cast("double") + F.col(f"{m}_line.level") for m in ("budget", "income")}
    predicted |= {"cast": P.exact_mean(F.col("rating_sum"), k), "mean": F.col("mean")}
    within = {m: F.abs(actual - value) <= 1 for m, value in predicted.items()}
    within["cast"] = F.abs(F.col("rating") * k - F.col("rating_sum")) <= k
    scored = both.select("n", *[F.struct((actual - predicted[m]).alias("error"), within[m].alias("within")).alias(m) for m in METHODS])
    scored = scored.where(" and ".join(f"{m}.error is not null" for m in METHODS))
    sums = scored.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), *[F.struct(
        F.lit(m).alias("method"), F.sum(F.col(f"{m}.error") * F.col(f"{m}.error") * F.col("n")).alias("squares"),
        F.sum(F.when(F.col(f"{m}.within"), F.col("n")).otherwise(0)).alias("within")).alias(m) for m in METHODS])
    return sums.select("n", F.inline(F.array(*METHODS))).select(
        "method", "n", F.sqrt(P.exact_mean(F.col("squares"), F.col("n"))).alias("rmse"),
        P.exact_mean(F.col("within"), F.col("n")).alias("share_within"))


def backtest_by_decade_of(movies: DataFrame, ratings: DataFrame, settings: N.SearchSettings = N.SearchSettings()) -> DataFrame:
    """Leave-one-out accuracy of cast-based prediction per release decade, over rated US films of all years."""
    films = movies.where(P.us_filter("country")).select("title_id", "cast_raw", P.decade(P.parse_year("year_raw")).alias("decade"))
    rows = rated_films(films.where(F.col("decade").isNotNull()), ratings)
    entries = N.catalogue_entries(rows, P.split_cast, copies="n")
    found = N.predictions(N.search(entries, _cast_queries(entries), settings))
    both = rows.withColumn("qid", cast_key()).join(found, "qid", "left")
    k, error = F.col("n_neighbours"), F.col("rating").cast("double") - P.exact_mean(F.col("rating_sum"), F.col("n_neighbours"))
    within = F.abs(F.col("rating") * k - F.col("rating_sum")) <= k
    counts = both.groupBy("decade").agg(
        F.sum("n").alias("n_input"), F.coalesce(F.sum(F.when(k > 0, F.col("n"))), F.lit(0)).alias("n_predicted"),
        F.coalesce(F.sum(F.when(within, F.col("n"))), F.lit(0)).alias("n_within"), F.sum(error * error * F.col("n")).alias("squares"))
    return counts.select("decade", "n_input", "n_predicted", "n_within",
                         P.exact_mean(F.col("n_within"), F.col("n_predicted")).alias("share_within"),
                         F.sqrt(P.exact_mean(F.col("squares"), F.col("n_predicted"))).alias("rmse"))


def compare_rating_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_rating_predictors_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def backtest_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_by_decade_of(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))
