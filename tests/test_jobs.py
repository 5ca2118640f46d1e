"""Jobs that write tables: typed ingestion, quarantine, idempotent rating merge, the report."""

from __future__ import annotations

from pathlib import Path

from marquee.plans import cast, ingest, report
from marquee.sources import tables


def test_ingest_movies_job_counts_failures(spark, data_root, scratch_dir):
    src = str(data_root / "odd")
    failures = {r.column_name: r.n_failed for r in
                ingest.ingest_movies_job(spark, src, f"{scratch_dir}/films").collect()}
    written = spark.read.parquet(f"{scratch_dir}/films")
    raw = tables.movies(spark, src)
    assert written.count() == raw.count()
    assert set(failures) == {"year", "score", "budget", "income"}
    assert failures["year"] == raw.where("year_raw IS NOT NULL").count() - written.where("year IS NOT NULL").count()


def test_ingest_people_job_quarantines_fragments(spark, data_root, scratch_dir):
    src = str(data_root / "odd")
    ingest.ingest_people_job(spark, src, f"{scratch_dir}/people", f"{scratch_dir}/rejected")
    kept = spark.read.parquet(f"{scratch_dir}/people")
    rejected = spark.read.parquet(f"{scratch_dir}/rejected")
    assert kept.count() + rejected.count() == tables.people(spark, src).count()
    assert rejected.where("reason IS NULL").count() == 0
    assert kept.where("NOT startswith(person_id, 'nm')").count() == 0


def test_write_full_report(spark, data_root, scratch_dir):
    src = str(data_root / "sf0.001")
    target = f"{scratch_dir}/report"
    report.write_full_report(spark, src, target)
    written = spark.read.parquet(target)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, report.full_report(spark, src).collect()))
    assert len(list(Path(target).glob("*.parquet"))) == 1


def test_stored_catalogue_answers_like_the_source_tables(spark, data_root, scratch_dir):
    src = str(data_root / "odd")
    cast.write_catalogue(spark, src, f"{scratch_dir}/catalogue")
    stored = spark.read.parquet(f"{scratch_dir}/catalogue")
    requests = tables.cast_queries(spark, src)
    def rows(df): return sorted(map(str, df.collect()))
    assert rows(cast.predict_from_catalogue(stored, requests)) == rows(cast.predict_rating_by_cast(spark, src))
    assert rows(cast.backtest_catalogue(stored, n=None)) == rows(cast.backtest_cast_prediction_all(spark, src))


def test_one_cast_is_predicted_from_films_that_share_its_names(spark):
    # Made-up films: two share a name with the request, one of them is left out.
    catalogue = spark.createDataFrame([("tt1", "Ann, Bob", 8.0), ("tt2", "Ann", 6.0), ("tt3", "Cy", 2.0)],
                                      "title_id string, cast_raw string, rating double").selectExpr(
        "title_id", "cast_raw", "CAST(rating AS DECIMAL(3,1)) AS rating")
    def predicted(*request): return cast.predict_from_catalogue(catalogue, cast.cast_request(spark, *request)).collect()[0]
    assert predicted(["Ann", "Bob"])[1:] == (7.0, 2)
    assert predicted(["Ann", "Bob"], "tt1")[1:] == (6.0, 1)
    assert predicted([])[1:] == (None, 0)
