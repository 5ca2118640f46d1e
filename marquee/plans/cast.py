"""Cast-based rating prediction: predictions, explanations, backtests and neighbour lists.

A film's rating is predicted as the unweighted mean rating of the (up to) ten catalogue films
whose casts share most names with it. The catalogue is the rated recent US films. Requests
are answered all at once by one distributed neighbour search
(``marquee.operators.neighbours``), never one at a time from the driver.

The catalogue can be written once (``write_catalogue``) and read back by any number of prediction
and backtest jobs (``predict_from_catalogue``, ``backtest_catalogue``), which then touch neither the
listing nor the ratings. ``cast_request`` makes the request table for a single cast.

The legacy variants reproduce the original program's matching rules for comparison with
earlier outputs: a cast holding no comma and no quote loses its first and last characters
(the original stripped CSV quotes that such a field never had), an empty cast is one empty
name that matches other empty casts, "no prediction" is the number 0, and the one-point test
uses doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators import neighbours as N
from marquee.operators.films import rated_cast_catalogue, recent_us
from marquee.operators.joins import key_counts
from marquee.sources import sinks, tables

K = 10
BACKTEST_FILMS = 100
TOLERANCE = 1


def legacy_film_names(cast_raw: str | Column = "cast_raw") -> Column:
    """Names as the original program read them from a quoted CSV field."""
    raw = F.col(cast_raw) if isinstance(cast_raw, str) else cast_raw
    unquoted = ~raw.contains(",") & ~raw.contains('"')
    clipped = F.when(unquoted, F.substring(raw, F.lit(2), F.length(raw) - F.lit(2))).otherwise(raw)
    return F.when(raw.isNull() | (raw == ""), F.array(F.lit(""))).otherwise(F.split(clipped, P.CAST_SEPARATOR, -1))


def legacy_request_names(names: str | Column = "cast_names") -> Column:
    """Request names with NULL elements dropped; a NULL or empty list is one empty name."""
    given = F.col(names) if isinstance(names, str) else names
    return F.when(given.isNull() | (F.size(given) == 0), F.array(F.lit(""))).otherwise(
        F.filter(given, lambda x: x.isNotNull()))


def catalogue_of(movies: DataFrame, ratings: DataFrame, legacy: bool = False) -> DataFrame:
    """Catalogue rows (title_id, cast_raw, cast_names, rating)."""
    cat = rated_cast_catalogue(movies, ratings)
    if legacy:
        cat = cat.withColumn("cast_names", legacy_film_names("cast_raw"))
    return cat


def write_catalogue(spark: SparkSession, source: str, target: str, source_format: str = "parquet") -> None:
    """Write the catalogue of the tables in ``source`` to ``target``, replacing what was there."""
    catalogue = catalogue_of(tables.movies(spark, source, source_format),
                             tables.ratings(spark, source, source_format))
    sinks.write_table(catalogue, target)


def catalogue_entries_of(catalogue: DataFrame, legacy: bool = False) -> DataFrame:
    """Catalogue entries (distinct rows with a count), names split by the chosen rules."""
    return N.catalogue_entries(catalogue.select("title_id", "rating", "cast_raw"),
                               legacy_film_names if legacy else P.split_cast)


def entries_of(movies: DataFrame, ratings: DataFrame, legacy: bool = False) -> DataFrame:
    """The entries of the catalogue that a listing and its ratings give."""
    return catalogue_entries_of(rated_cast_catalogue(movies, ratings), legacy)


def cast_request(spark: SparkSession, names: list[str], exclude_id: str | None = None) -> DataFrame:
    """A request table with one cast, leaving out the film ``exclude_id`` if given."""
    return spark.createDataFrame([(1, names, exclude_id)], "request_id bigint, cast_names array<string>, exclude_id string")


def request_queries(cast_queries: DataFrame, legacy: bool) -> DataFrame:
    names = legacy_request_names("cast_names") if legacy else F.coalesce(
        F.filter("cast_names", lambda x: x.isNotNull()), F.array().cast("array<string>"))
    return cast_queries.select(F.col("request_id").alias("qid"), N.name_tokens(names).alias("tokens"),
                               F.col("exclude_id").alias("exclude"))


def _mean() -> Column:
    return P.exact_mean(F.col("rating_sum"), F.col("n_neighbours"))


def predict_rating_by_cast_of(movies: DataFrame, ratings: DataFrame, cast_queries: DataFrame,
                              legacy: bool = False, settings: N.SearchSettings = N.SearchSettings()) -> DataFrame:
    """``predict_from_catalogue`` with the catalogue built from a listing and its ratings."""
    return predict_from_catalogue(rated_cast_catalogue(movies, ratings), cast_queries, legacy, settings)


def predict_from_catalogue(catalogue: DataFrame, cast_queries: DataFrame, legacy: bool = False,
                           settings: N.SearchSettings = N.SearchSettings()) -> DataFrame:
    """One prediction per request: mean rating of its neighbours (NULL, or 0 in legacy mode, if none)."""
    return predict_from_entries(catalogue_entries_of(catalogue, legacy), cast_queries, legacy, settings)


def predict_from_entries(entries: DataFrame, cast_queries: DataFrame, legacy: bool = False,
                         settings: N.SearchSettings = N.SearchSettings()) -> DataFrame:
    """``predict_from_catalogue`` with the entries that a catalogue was folded into."""
    queries = request_queries(cast_queries, legacy)
    stats = N.predictions(N.search(entries, queries, settings))
    none = F.lit(0.0) if legacy else F.lit(None).cast("double")
    out = cast_queries.select(F.col("request_id").alias("qid")).join(stats, "qid", "left")
    return out.select(
        F.col("qid").alias("request_id"),
        F.coalesce(_mean(), none).alias("prediction"),
        F.coalesce(F.col("n_neighbours"), F.lit(0)).cast("int").alias("n_neighbours"))


def explain_cast_prediction_of(movies: DataFrame, ratings: DataFrame, cast_queries: DataFrame,
                               settings: N.SearchSettings = N.SearchSettings()) -> DataFrame:
    """The neighbours behind each request's prediction, one row per neighbour place."""
    entries = entries_of(movies, ratings)
    top = N.search(entries, request_queries(cast_queries, False), settings)
    means = N.predictions(top).select("qid", _mean().alias("prediction"))
    casts = entries.select("ekey", "title_id", "rating", "cast_raw")
    rows = N.neighbour_rows(top).join(casts, ["ekey", "title_id", "rating"]).join(means, "qid")
    return rows.select(
        F.col("qid").alias("request_id"), "rank", "title_id", "overlap", "cast_raw",
        F.col("rating").cast("double").alias("rating"), "prediction",
        F.concat_ws(", ", F.col("overlap").cast("string"), F.col("cast_raw")).alias("evidence"))


def _backtest_inputs(entries: DataFrame, n: int | None) -> DataFrame:
    """Entries used as inputs, with ``weight`` = how many catalogue rows they stand for.

    With ``n``, the first ``n`` catalogue rows by title id then rating; a sampling operator,
    so the limit is the feature: at most ``n`` entries are sorted, on one task.
    """
    if n is None:
        return entries.withColumn("weight", F.col("mult"))
    order = ["title_id", "rating", "ekey"]
    first = entries.orderBy(*order).limit(n)
    before = F.coalesce(F.sum("mult").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    return (first.withColumn("_before", before).where(F.col("_before") < n)
            .withColumn("weight", F.least(F.col("mult"), F.lit(n) - F.col("_before"))).drop("_before"))


def _as_queries(inputs: DataFrame) -> DataFrame:
    qid = F.struct("title_id", "rating", "ekey", "weight")
    return inputs.select(qid.alias("qid"), "tokens", F.col("title_id").alias("exclude"))


def _within(actual: Column, rating_sum: Column, n: Column, legacy: bool) -> Column:
    if legacy:
        return F.abs(actual.cast("double") - rating_sum.cast("double") / n.cast("double")) <= F.lit(float(TOLERANCE))
    # Exact decimal test of |actual - sum / n| <= tolerance, as |actual * n - sum| <= tolerance * n.
    return F.abs(actual * n - rating_sum) <= F.lit(TOLERANCE) * n


def backtest_detail(entries: DataFrame, n: int | None, k: int = K, legacy: bool = False,
                    settings: N.SearchSettings | None = None) -> DataFrame:
    """Per input entry: (title_id, rating, weight, n_neighbours, rating_sum, prediction, within)."""
    settings = settings or N.SearchSettings(k=k)
    inputs = _backtest_inputs(entries, n)
    stats = N.predictions(N.search(entries, _as_queries(inputs), settings))
    q = _as_queries(inputs).select("qid")
    out = q.join(stats, "qid", "left")
    n_nb = F.coalesce(F.col("n_neighbours"), F.lit(0))
    return out.select(
        F.col("qid.title_id").alias("title_id"), F.col("qid.rating").alias("rating"),
        F.col("qid.weight").alias("weight"), n_nb.alias("n_neighbours"), "rating_sum",
        _mean().alias("prediction"),
        F.when(n_nb > 0, _within(F.col("qid.rating"), F.col("rating_sum"), n_nb, legacy)).alias("within"))


def backtest_summary(detail: DataFrame) -> DataFrame:
    """n_input, n_predicted, n_within and share_within from a weighted detail table."""
    agg = detail.agg(
        F.sum("weight").alias("n_input"),
        F.sum(F.when(F.col("n_neighbours") > 0, F.col("weight"))).alias("n_predicted"),
        F.sum(F.when(F.col("within"), F.col("weight"))).alias("n_within"))
    n_input = F.coalesce(F.col("n_input"), F.lit(0)).cast("bigint")
    n_pred = F.coalesce(F.col("n_predicted"), F.lit(0)).cast("bigint")
    n_within = F.coalesce(F.col("n_within"), F.lit(0)).cast("bigint")
    return agg.select(n_input.alias("n_input"), n_pred.alias("n_predicted"), n_within.alias("n_within"),
                      P.exact_mean(n_within, n_pred).alias("share_within"))


def backtest_cast_prediction_of(movies: DataFrame, ratings: DataFrame, n: int | None = BACKTEST_FILMS,
                                legacy: bool = False, settings: N.SearchSettings | None = None) -> DataFrame:
    """``backtest_catalogue`` with the catalogue built from a listing and its ratings."""
    return backtest_catalogue(rated_cast_catalogue(movies, ratings), n, legacy, settings)


def backtest_catalogue(catalogue: DataFrame, n: int | None = BACKTEST_FILMS, legacy: bool = False,
                       settings: N.SearchSettings | None = None) -> DataFrame:
    """Leave-one-out test: each input predicted from the rest of the catalogue (other titles).

    Inputs without neighbours only add to ``n_input``, which is summed from the inputs
    themselves, so the predictions are never joined back to them.
    """
    return backtest_entries(catalogue_entries_of(catalogue, legacy), n, legacy, settings)


def backtest_entries(entries: DataFrame, n: int | None = BACKTEST_FILMS, legacy: bool = False,
                     settings: N.SearchSettings | None = None) -> DataFrame:
    """``backtest_catalogue`` with the entries that a catalogue was folded into."""
    settings = settings or N.SearchSettings(k=K)
    inputs = _backtest_inputs(entries, n)
    stats = N.predictions(N.search(entries, _as_queries(inputs), settings))
    if legacy:  # the number 0 stands for "no prediction", so a mean of 0 counts as none
        stats = stats.where(F.col("rating_sum") != 0)
    n_input = inputs.agg(F.sum("weight")).scalar()
    weight = F.col("qid.weight")
    hit = _within(F.col("qid.rating"), F.col("rating_sum"), F.col("n_neighbours"), legacy)
    agg = stats.agg(F.sum(weight).alias("n_predicted"), F.sum(F.when(hit, weight)).alias("n_within"))
    n_pred = F.coalesce(F.col("n_predicted"), F.lit(0)).cast("bigint")
    n_within = F.coalesce(F.col("n_within"), F.lit(0)).cast("bigint")
    return agg.select(F.coalesce(n_input, F.lit(0)).cast("bigint").alias("n_input"), n_pred.alias("n_predicted"),
                      n_within.alias("n_within"), P.exact_mean(n_within, n_pred).alias("share_within"))


def backtest_prediction_detail_of(movies: DataFrame, ratings: DataFrame,
                                  settings: N.SearchSettings | None = None) -> DataFrame:
    """Leave-one-out prediction for every catalogue row, with its error and hit flag."""
    detail = backtest_detail(entries_of(movies, ratings), None, settings=settings)
    rows = detail.select("*", F.explode(F.sequence(F.lit(1), F.col("weight"))).alias("_copy"))
    err = F.abs(F.col("rating").cast("double") - F.col("prediction"))
    return rows.select("title_id", F.col("rating").cast("double").alias("rating"), "prediction",
                       F.col("n_neighbours").cast("int").alias("n_neighbours"),
                       F.when(F.col("n_neighbours") > 0, err).alias("abs_error"),
                       F.col("within").alias("within_one"))


def tune_neighbour_count_of(movies: DataFrame, ratings: DataFrame, max_k: int = 20,
                            settings: N.SearchSettings | None = None) -> DataFrame:
    """Leave-one-out accuracy for every neighbour count 1..max_k, from one search with k = max_k.

    The neighbours of a smaller k are the first k of the larger list, so one search and a
    running sum per query give every k.
    """
    settings = settings or N.SearchSettings(k=max_k)
    entries = entries_of(movies, ratings)
    inputs = _backtest_inputs(entries, None)
    top = N.search(entries, _as_queries(inputs), settings)
    rows = N.neighbour_rows(top)
    per_q = Window.partitionBy("qid")
    running = rows.select(
        "qid", "rank",
        F.sum("rating").over(per_q.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.count(F.lit(1)).over(per_q).alias("n_q"))
    ks = F.when(F.col("rank") < F.col("n_q"), F.array("rank")).otherwise(F.sequence(F.col("rank"), F.lit(max_k)))
    per_k = running.select("qid", "rank", "cum", F.explode(ks).alias("k"))
    actual = F.col("qid.rating")
    weight = F.col("qid.weight")
    pred = F.col("cum").cast("double") / F.col("rank").cast("double")
    hit = _within(actual, F.col("cum"), F.col("rank"), False)
    sq = (actual.cast("double") - pred) * (actual.cast("double") - pred)
    agg = per_k.groupBy("k").agg(
        F.sum(weight).alias("n_predicted"),
        F.sum(F.when(hit, weight).otherwise(0)).alias("n_within"),
        F.sum(sq * weight).alias("_sse"))
    grid = per_k.sparkSession.range(1, max_k + 1).select(F.col("id").cast("int").alias("k"))
    out = grid.join(agg, "k", "left")
    n_pred = F.coalesce(F.col("n_predicted"), F.lit(0)).cast("bigint")
    n_within = F.coalesce(F.col("n_within"), F.lit(0)).cast("bigint")
    return out.select("k", n_pred.alias("n_predicted"), n_within.alias("n_within"),
                      P.exact_mean(n_within, n_pred).alias("share_within"),
                      F.sqrt(P.exact_mean(F.col("_sse"), n_pred)).alias("rmse"))


def sampled_backtest_of(movies: DataFrame, ratings: DataFrame, fraction: float = 0.01, seed: int = 42,
                        settings: N.SearchSettings | None = None) -> DataFrame:
    """Backtest on a Bernoulli sample of catalogue rows, each predicted from the full catalogue.

    Each catalogue row is kept when a hash of (row, copy number, seed) falls below the
    fraction, so the sample is repeatable for a seed and independent of partitioning.
    """
    settings = settings or N.SearchSettings(k=K)
    entries = entries_of(movies, ratings)
    scale = 1_000_000
    copies = entries.select("ekey", F.explode(F.sequence(F.lit(1), F.col("mult"))).alias("_copy"))
    drawn = copies.where(F.pmod(F.xxhash64("ekey", "_copy", F.lit(seed)), F.lit(scale)) < F.lit(int(fraction * scale)))
    weights = drawn.groupBy("ekey").agg(F.count(F.lit(1)).alias("weight"))
    inputs = entries.join(weights, "ekey")
    stats = N.predictions(N.search(entries, _as_queries(inputs), settings))
    detail = _as_queries(inputs).select("qid").join(stats, "qid", "left").select(
        F.col("qid.weight").alias("weight"), F.coalesce(F.col("n_neighbours"), F.lit(0)).alias("n_neighbours"),
        F.when(F.col("n_neighbours") > 0,
               _within(F.col("qid.rating"), F.col("rating_sum"), F.col("n_neighbours"), False)).alias("within"))
    return backtest_summary(detail)


def backtest_by_genre_of(movies: DataFrame, ratings: DataFrame,
                         settings: N.SearchSettings | None = None) -> DataFrame:
    """Leave-one-out accuracy of cast-based prediction per genre of the predicted film.

    A catalogue row counts in every genre its title lists in the US listing (genre text split
    on ',' and trimmed). The per-row predictions come from one search over the catalogue.
    """
    detail = backtest_detail(entries_of(movies, ratings), None, settings=settings)
    genres = (recent_us(movies).select("title_id", F.explode(P.split_list("genre")).alias("genre"))
              .distinct())
    rows = detail.join(genres, "title_id")
    err = F.col("rating").cast("double") - F.col("prediction")
    agg = rows.groupBy("genre").agg(
        F.sum("weight").alias("n_input"),
        F.sum(F.when(F.col("n_neighbours") > 0, F.col("weight"))).alias("n_predicted"),
        F.sum(F.when(F.col("within"), F.col("weight"))).alias("n_within"),
        F.sum(F.when(F.col("n_neighbours") > 0, err * err * F.col("weight"))).alias("_sse"))
    n_pred = F.coalesce(F.col("n_predicted"), F.lit(0)).cast("bigint")
    n_within = F.coalesce(F.col("n_within"), F.lit(0)).cast("bigint")
    return agg.select("genre", F.col("n_input").cast("bigint").alias("n_input"), n_pred.alias("n_predicted"),
                      n_within.alias("n_within"), P.exact_mean(n_within, n_pred).alias("share_within"),
                      F.sqrt(P.exact_mean(F.col("_sse"), n_pred)).alias("rmse"))


def split_cast_names_of(movies: DataFrame) -> DataFrame:
    """One row per listing row and billed name, with its 1-based position."""
    return movies.select("title_id", F.posexplode(P.split_cast("cast_raw")).alias("pos", "name")).select(
        "title_id", (F.col("pos") + 1).cast("int").alias("position"), "name")


def cast_overlap_pairs_of(movies: DataFrame, ratings: DataFrame, cast_queries: DataFrame) -> DataFrame:
    """Every (request, catalogue row) pair sharing at least one name, with its overlap.

    The output itself lists all such pairs, so this is a plain name join that forms each pair under
    the first name it shares; repeated catalogue rows give repeated pairs.
    """
    entries = entries_of(movies, ratings)
    listed = N.first_keys(entries, *N.ENTRY_COLUMNS)
    asked = N.first_keys(request_queries(cast_queries, False), "qid", "exclude")
    pairs = N.overlaps(asked, listed, key_counts(asked, listed, "key"), lambda common: common[0] == F.col("key"))
    rows = pairs.select("*", F.explode(F.sequence(F.lit(1), F.col("mult"))).alias("_copy"))
    return rows.select(F.col("qid").alias("request_id"), "title_id",
                       F.col("rating").cast("double").alias("rating"), "overlap")


def _distinct_casts(entries: DataFrame) -> DataFrame:
    """Distinct (title_id, cast_raw) of the catalogue with a compact key.

    The search carries only the 64-bit key (and the title for the exclusion), not the cast
    text, through its shuffles; the text is joined back to the few result rows.
    """
    films = entries.select("title_id", "cast_raw").distinct()
    return films.select(F.struct("title_id", F.xxhash64("title_id", "cast_raw").alias("h")).alias("qid"),
                        "title_id", "cast_raw")


def top_cast_neighbours_of(movies: DataFrame, ratings: DataFrame,
                           settings: N.SearchSettings = N.SearchSettings()) -> DataFrame:
    """For each distinct (title, cast) of the catalogue, its ten most cast-similar other films."""
    entries = entries_of(movies, ratings)
    films = _distinct_casts(entries)
    queries = films.select("qid", N.name_tokens(P.split_cast("cast_raw")).alias("tokens"), F.col("title_id").alias("exclude"))
    rows = N.neighbour_rows(N.search(entries, queries, settings))
    found = rows.select("qid", "rank", F.col("title_id").alias("neighbour_id"), "overlap",
                        F.col("rating").cast("double").alias("neighbour_rating"))
    return found.join(films, "qid").select("title_id", "cast_raw", "rank", "neighbour_id", "overlap",
                                           "neighbour_rating")


def approx_cast_neighbours_of(movies: DataFrame, ratings: DataFrame, k: int = K) -> DataFrame:
    """Likely ten most cast-similar films of each catalogue film, without the search among widely cast names.

    Same output as ``top_cast_neighbours``; overlaps are exact, but a neighbour that shares only
    such names with the film may be missed.
    """
    entries = entries_of(movies, ratings)
    films = _distinct_casts(entries)
    queries = films.select("qid", N.name_tokens(P.split_cast("cast_raw")).alias("tokens"), F.col("title_id").alias("exclude"))
    rows = N.neighbour_rows(N.approximate_search(entries, queries, k=k))
    found = rows.select("qid", "rank", F.col("title_id").alias("neighbour_id"), "overlap",
                        F.col("rating").cast("double").alias("neighbour_rating"))
    return found.join(films, "qid").select("title_id", "cast_raw", "rank", "neighbour_id", "overlap",
                                           "neighbour_rating")


def _mt(spark: SparkSession, data_dir: str):
    return tables.movies(spark, data_dir), tables.ratings(spark, data_dir)


def build_rated_cast_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_of(*_mt(spark, data_dir))


def predict_rating_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_rating_by_cast_of(*_mt(spark, data_dir), tables.cast_queries(spark, data_dir))


def predict_rating_by_cast_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_rating_by_cast_of(*_mt(spark, data_dir), tables.cast_queries(spark, data_dir), legacy=True)


def explain_cast_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain_cast_prediction_of(*_mt(spark, data_dir), tables.cast_queries(spark, data_dir))


def backtest_cast_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_cast_prediction_of(*_mt(spark, data_dir))


def backtest_cast_prediction_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_cast_prediction_of(*_mt(spark, data_dir), n=None)


def backtest_cast_prediction_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_cast_prediction_of(*_mt(spark, data_dir), legacy=True)


def backtest_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_by_genre_of(*_mt(spark, data_dir))


def backtest_prediction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_prediction_detail_of(*_mt(spark, data_dir))


def tune_neighbour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return tune_neighbour_count_of(*_mt(spark, data_dir))


def sampled_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_backtest_of(*_mt(spark, data_dir))


def split_cast_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_cast_names_of(tables.movies(spark, data_dir))


def cast_overlap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_overlap_pairs_of(*_mt(spark, data_dir), tables.cast_queries(spark, data_dir))


def top_cast_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cast_neighbours_of(*_mt(spark, data_dir))


def approx_cast_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_cast_neighbours_of(*_mt(spark, data_dir))
