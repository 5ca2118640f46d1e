"""Approximate queries within their stated error bounds; fitted models against numpy."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
import pytest

from marquee.plans import approx, cast, clusters, regression

RECENT_US = """contains(country, 'USA') AND regexp_full_match(trim(year_raw), '[0-9]{4}')
               AND TRY_CAST(trim(year_raw) AS INTEGER) >= 2000"""


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def _con(folder):
    con = duckdb.connect()
    for t in ("movies", "ratings", "credits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _rank_ok(values, value, q, tolerance):
    """Some position of ``value`` in the sorted values is within tolerance of rank q * n."""
    values = sorted(values)
    n = len(values)
    lo = sum(v < value for v in values)
    hi = sum(v <= value for v in values)
    target = q * n
    return value in values and (lo - tolerance * n <= target <= hi + tolerance * n)


def test_distinct_people_by_year(spark, folder):
    exact = dict(_con(folder).execute("""
        SELECT y, count(DISTINCT person_id) FROM (
            SELECT DISTINCT title_id, TRY_CAST(trim(year_raw) AS INTEGER) AS y FROM movies
            WHERE regexp_full_match(trim(year_raw), '[0-9]{4}')) m JOIN credits USING (title_id) GROUP BY y
    """).fetchall())
    got = {r.year: r.n_people for r in approx.approx_distinct_people_by_year(spark, folder).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert got[year] == n if n < 100 else abs(got[year] - n) <= 0.05 * n


def test_budget_quantiles(spark, folder):
    rows = _con(folder).execute(f"""
        SELECT CASE WHEN s >= 8 THEN 1 WHEN s >= 6 THEN 2 WHEN s >= 4 THEN 3 ELSE 4 END, CAST(b AS DOUBLE) FROM (
            SELECT TRY_CAST(trim(score) AS DECIMAL(3,1)) AS s,
                   CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS b
            FROM movies WHERE {RECENT_US}) WHERE s IS NOT NULL AND b IS NOT NULL
    """).fetchall()
    by_band: dict[int, list[float]] = {}
    for band, b in rows:
        by_band.setdefault(band, []).append(b)
    for r in approx.approx_budget_quantiles_by_score_band(spark, folder).collect():
        values = by_band.get(r.band_order, [])
        assert r.n_films == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert (v is None) if not values else _rank_ok(values, v, q, 0.01)


def test_top_credited_people(spark, folder):
    counts = Counter(p for (p,) in _con(folder).execute("SELECT person_id FROM credits").fetchall())
    total = sum(counts.values())
    got = {r.person_id: r.n_credits for r in approx.approx_top_credited_people(spark, folder).collect()}
    assert {p for p, c in counts.items() if c >= 0.005 * total} <= set(got)
    assert all(counts[p] >= 0.0025 * total and abs(c - counts[p]) <= 0.0005 * total for p, c in got.items())


def test_rating_median_by_genre(spark, folder):
    rows = _con(folder).execute("""
        SELECT trim(g), CAST(TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) AS DOUBLE) FROM (
            SELECT DISTINCT rid, title_id, trim(g) AS g FROM (
                SELECT row_number() OVER () AS rid, title_id, unnest(string_split(genre, ',')) AS g FROM movies)
            WHERE trim(g) <> '') JOIN ratings r USING (title_id)
        WHERE TRY_CAST(trim(r.rating) AS DECIMAL(3,1)) IS NOT NULL
    """).fetchall()
    by_genre: dict[str, list[float]] = {}
    for g, v in rows:
        by_genre.setdefault(g, []).append(v)
    got = approx.approx_rating_median_by_genre(spark, folder).collect()
    assert {r.genre for r in got} == set(by_genre)
    for r in got:
        assert r.n == len(by_genre[r.genre])
        assert _rank_ok(by_genre[r.genre], r.median_rating, 0.5, 0.01)


def _model_rows(folder, extra_where: str):
    return np.array(_con(folder).execute(f"""
        SELECT log10(CAST(b AS DOUBLE)), log10(CAST(i AS DOUBLE)), y, n_cast, CAST(r AS DOUBLE) FROM (
            SELECT m.title_id, TRY_CAST(trim(m.year_raw) AS INTEGER) AS y,
                   CASE WHEN contains(budget_raw, '$') THEN TRY_CAST(trim(replace(budget_raw, '$', '')) AS DECIMAL(18,2)) END AS b,
                   CASE WHEN contains(income_raw, '$') THEN TRY_CAST(trim(replace(income_raw, '$', '')) AS DECIMAL(18,2)) END AS i,
                   CASE WHEN cast_raw IS NULL OR cast_raw = '' THEN 0 ELSE len(string_split(cast_raw, ', ')) END AS n_cast,
                   TRY_CAST(trim(rt.rating) AS DECIMAL(3,1)) AS r
            FROM movies m JOIN ratings rt ON rt.title_id = m.title_id WHERE {RECENT_US})
        WHERE r IS NOT NULL AND {extra_where}
    """).fetchall(), dtype=float)


def test_multifeature_model(spark, folder):
    data = _model_rows(folder, "b > 0 AND i > 0")
    x = np.column_stack([np.ones(len(data)), data[:, 0], data[:, 1], data[:, 2], data[:, 3]])
    beta, *_ = np.linalg.lstsq(x, data[:, 4], rcond=None)
    got = {r.term: r for r in regression.rating_multifeature_model(spark, folder).collect()}
    for term, want in zip(["intercept", "log10_budget", "log10_income", "year", "n_cast"], beta):
        assert got[term].n == len(data)
        assert math.isclose(got[term].coefficient, want, rel_tol=1e-6, abs_tol=1e-8)


def test_logistic_classifier(spark, folder):
    data = _model_rows(folder, "b > 0")
    x = np.column_stack([np.ones(len(data)), data[:, 0], data[:, 2] - 2000, data[:, 3]])
    y = (data[:, 4] >= 8.0).astype(float)
    beta = np.zeros(4)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    got = {r.term: r.coefficient for r in regression.high_rating_classifier(spark, folder).collect()}
    for term, want in zip(["intercept", "log10_budget", "year", "n_cast"], beta):
        assert abs(got[term] - want) <= max(1e-4, 1e-3 * abs(want))


def test_sampled_backtest_is_a_fair_sample(spark, folder):
    full = cast.backtest_cast_prediction_all(spark, folder).collect()[0]
    got = cast.sampled_backtest(spark, folder).collect()[0]
    expected = 0.01 * full.n_input
    assert abs(got.n_input - expected) <= 4 * math.sqrt(full.n_input * 0.01 * 0.99) + 1
    assert got.n_within <= got.n_predicted <= got.n_input


def test_approximate_neighbours_report_true_overlaps(spark, folder):
    exact = {(r.title_id, r.cast_raw, r.neighbour_id) for r in cast.top_cast_neighbours(spark, folder).collect()}
    rows = cast.approx_cast_neighbours(spark, folder).collect()
    assert rows
    # Every reported overlap is the real multiset overlap of the two casts.
    catalogue = {r.title_id: r.cast_raw for r in cast.build_rated_cast_catalogue(spark, folder).collect()}
    for r in rows[:500]:
        mine = Counter(r.cast_raw.split(", ")) if r.cast_raw else Counter()
        theirs = Counter(catalogue[r.neighbour_id].split(", ")) if catalogue[r.neighbour_id] else Counter()
        assert r.overlap == sum(min(c, theirs[n]) for n, c in mine.items())
    found = {(r.title_id, r.cast_raw, r.neighbour_id) for r in rows}
    assert len(found & exact) >= 0.9 * len(exact)


def test_film_clusters(spark, folder):
    rows = clusters.film_clusters(spark, folder).collect()
    assert rows and {r.cluster for r in rows} <= set(range(5))


def test_rating_update_latency(spark, folder):
    from marquee.plans import updates

    rows = _con(folder).execute(f"""
        SELECT CAST(received_at AS DATE), (epoch(received_at) - epoch(updated_at)) / 3600.0
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/rating_updates.parquet'))
    """).fetchall()
    by_day: dict = {}
    for day, hours in rows:
        by_day.setdefault(day, []).append(hours)
    got = updates.rating_update_latency(spark, folder).collect()
    assert {r.day for r in got} == set(by_day)
    for r in got:
        values = by_day[r.day]
        assert r.n_updates == len(values)
        assert math.isclose(r.share_late, sum(v > 6 for v in values) / len(values))
        assert math.isclose(r.max_hours, max(values), rel_tol=1e-9)
        assert _rank_ok([round(v, 6) for v in values], round(r.p50_hours, 6), 0.5, 0.01)
