"""Hand-computed results on the small fixture, in default and legacy modes."""

from __future__ import annotations

import math

import pytest
from fixtures import golden_tables

from marquee.plans import cast, people, regression


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def _bands(df, col):
    return [(r.n_films, None if r[col] is None else round(r[col], 6)) for r in df.orderBy("band_order").collect()]


@pytest.mark.parametrize("fn, expected", [
    (regression.rating_budget_regression_of, (5, 3.847707e-8, 4.757952, 0.551889, 6.020000, 1.123409)),
    (regression.rating_income_regression_of, (4, 4.219433e-8, 4.456952, 0.480270, 6.150000, 1.301172)),
])
def test_regressions(t, fn, expected):
    r = fn(t["movies"], t["ratings"]).collect()[0]
    assert r.n == expected[0]
    for got, want in zip([r.slope, r.intercept, r.rmse, r.legacy_intercept, r.legacy_error], expected[1:]):
        assert math.isclose(got, want, rel_tol=1e-5)


def test_residuals_sum_to_zero(t):
    rows = regression.regression_residuals_of(t["movies"], t["ratings"]).collect()
    assert len(rows) == 5
    assert abs(sum(r.residual for r in rows)) < 1e-9


def test_top_rated_people(t):
    rows = people.top_rated_people_of(t["movies"], t["ratings"], t["credits"], t["people"]).collect()
    got = [(r.person_id, round(r.avg_rating, 6)) for r in rows]
    assert got == [("nm4", 9.0), ("nm5", 9.0), ("nm1", 8.2), ("nm2", 7.8), ("nm3", 4.666667)]
    assert rows[0].name == "Hal, Jr."


def test_backtest_default_and_legacy(t):
    r = cast.backtest_cast_prediction_of(t["movies"], t["ratings"]).collect()[0]
    assert (r.n_input, r.n_predicted, r.n_within, r.share_within) == (8, 5, 1, 0.2)
    legacy = cast.backtest_cast_prediction_of(t["movies"], t["ratings"], legacy=True).collect()[0]
    assert (legacy.n_input, legacy.n_predicted, legacy.n_within, legacy.share_within) == (8, 6, 3, 0.5)


def test_leave_one_out_detail(t):
    rows = {r.title_id: r for r in cast.backtest_prediction_detail_of(t["movies"], t["ratings"]).collect()}
    expected = {"tt01": 6.15, "tt02": 8.3, "tt03": 6.15, "tt04": 5.5, "tt05": 4.0, "tt06": None, "tt07": None,
                "tt12": None}
    assert set(rows) == set(expected)
    for title, want in expected.items():
        got = rows[title].prediction
        assert (got is None and want is None) or math.isclose(got, want)
    # 8.3 against 7.3 is a hit when tested exactly.
    assert rows["tt02"].within_one is True
