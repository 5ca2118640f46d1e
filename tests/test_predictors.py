"""Predictors compared on unseen films."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators import neighbours as N
from marquee.plans import predictors


def test_each_film_is_listed_once_for_all_groups(spark, monkeypatch):
    """Made-up films with one cast: each meets those of the four other groups, without a copy of its names for each."""
    listed, search = [], N.search

    def counted(entries, queries, settings):
        listed.append(entries.count())
        return search(entries, queries, settings)

    monkeypatch.setattr(N, "search", counted)
    rows = spark.createDataFrame([(f"tt{i}", "Ann, Bo", float(i + 1), 1) for i in range(9)] + [("tt9", None, 5.0, 1)],
                                 "title_id string, cast_raw string, rating double, n bigint")
    found = predictors.folded_neighbours(rows.withColumn("rating", F.col("rating").cast("decimal(3,1)"))).collect()
    groups = [{0, 1}, {2, 3}, {4, 5}, {6, 7}, {8}]
    assert {r.qid.title_id: (r.n_neighbours, int(r.rating_sum)) for r in found} == {
        f"tt{i}": (9 - len(g), 45 - sum(g) - len(g)) for g in groups for i in g}
    assert listed == [10]
