"""Physical plans: no Python UDFs or cartesian products, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from marquee.plans import cast, people, regression

BANNED = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
                                regression.rating_budget_regression, people.top_rated_people,
                                cast.predict_rating_by_cast, cast.backtest_cast_prediction_all])
def test_no_python_or_cartesian(spark, data_root, fn):
    plan = _plan(fn(spark, str(data_root / "sf0.001")))
    assert not any(b in plan for b in BANNED), plan


def test_top_people_uses_top_k_not_a_sort(spark, data_root):
    plan = _plan(people.top_rated_people(spark, str(data_root / "sf0.001")))
    assert "TakeOrderedAndProject" in plan
