"""Values at the edge of what the analyses accept, on a few made-up rows each."""

from __future__ import annotations

import csv
from decimal import Decimal

import numpy as np
from fixtures import _movie_row

from marquee.plans import cast, ingest, regression, updates
from marquee.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA


def _films(spark, rows):
    """Listing and ratings from (title_id, year, cast, budget, income, rating)."""
    movies = [_movie_row(t, year, "USA", names, "5.0", budget, income) for t, year, names, budget, income, _ in rows]
    return (spark.createDataFrame(movies, MOVIES_SCHEMA),
            spark.createDataFrame([(r[0], r[5], "10", None, None) for r in rows], RATINGS_SCHEMA))


def test_ratings_are_tested_before_rounding(spark):
    rows = spark.createDataFrame([("10.04",), ("0.96",), ("10.0",), (" 7.5 ",), ("n/a",), (None,)], "rating string")
    got = [r[0] for r in rows.select(updates.valid_rating("rating")).collect()]
    assert got == [None, None, Decimal("10.0"), Decimal("7.5"), None, None]


def test_copies_of_an_ignored_update_count_once(spark, data_root, scratch_dir):
    feed = spark.createDataFrame([(1, "tt1", "n/a"), (1, "tt1", "n/a"), (2, "tt1", None), (3, "tt1", "7.0")],
                                 "update_id long, title_id string, rating string").selectExpr(
        "*", "5L total_votes", "timestamp'2024-01-01' updated_at", "timestamp'2024-01-01' received_at")
    ignored = updates.merge_rating_updates_job(spark, str(data_root / "sf0.001"), feed, f"{scratch_dir}/ratings")
    assert ignored.collect()[0].n_ignored == 2


def test_a_mean_of_zero_is_no_legacy_prediction(spark):
    tables = _films(spark, [("tt1", "2001", "Ann, Bob", None, None, "0.0"), ("tt2", "2002", "Ann, Bob", None, None, "0.0")])
    row = cast.backtest_cast_prediction_of(*tables, legacy=True).collect()[0]
    assert (row.n_input, row.n_predicted, row.n_within, row.share_within) == (2, 0, 0, None)
    assert cast.backtest_cast_prediction_of(*tables).collect()[0].n_predicted == 2


def test_five_films_determine_five_coefficients(spark):
    films = [("tt1", "2001", "A", "$ 10", "$ 10", "5.0"), ("tt2", "2002", "A, B", "$ 100", "$ 10", "6.0"),
             ("tt3", "2003", "A", "$ 1000", "$ 1000", "5.5"), ("tt4", "2005", "A, B, C", "$ 10", "$ 100", "7.0"),
             ("tt5", "2010", "A, B", "$ 100", "$ 1000", "4.0")]
    design = np.array([[1, 1, 1, 2001, 1], [1, 2, 1, 2002, 2], [1, 3, 3, 2003, 1], [1, 1, 2, 2005, 3], [1, 2, 3, 2010, 2]], float)
    want = np.linalg.solve(design, [5.0, 6.0, 5.5, 7.0, 4.0])
    got = [r.coefficient for r in regression.rating_multifeature_model_of(*_films(spark, films)).collect()]
    assert np.allclose(got, want, rtol=1e-6)
    four = regression.rating_multifeature_model_of(*_films(spark, films[:4])).collect()
    assert all(r.coefficient is None for r in four)


def test_newlines_in_csv_descriptions_keep_a_film_whole(spark, scratch_dir):
    row = dict(zip(MOVIES_SCHEMA.names, _movie_row("tt1", "2001", "USA", "Ann", "5.0", "$ 10", "$ 10")))
    with open(f"{scratch_dir}/movies.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, MOVIES_SCHEMA.names)
        writer.writeheader()
        writer.writerow(row | {"description": 'First line\nsecond "quoted" line'})
    ingest.ingest_movies_job(spark, scratch_dir, f"{scratch_dir}/films", source_format="csv")
    assert [r.title_id for r in spark.read.parquet(f"{scratch_dir}/films").collect()] == ["tt1"]


def test_ratings_and_credits_jobs_write_every_row(spark, data_root, scratch_dir):
    source = str(data_root / "odd")
    for name, job in (("ratings", ingest.ingest_ratings_job), ("credits", ingest.ingest_credits_job)):
        job(spark, source, f"{scratch_dir}/{name}")
        assert spark.read.parquet(f"{scratch_dir}/{name}").count() == spark.read.parquet(f"{source}/{name}.parquet").count()
