"""The best scores of every query against a full matrix product."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import bit_sliced as B


def expected(rows: list[tuple], k: int) -> list[tuple]:
    usable = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
              if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, q in sorted(usable):
        if i % 5 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i)[:k]
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scored, 1)]
    return sorted(out)


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("block", F.lit("extra"))


def test_best_scores_match_brute_force(spark):
    rng = random.Random(16)
    rows = [(i, [rng.choice([rng.uniform(-1, 1), 0.5, -0.25, 0.0]) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(40)]  # ties across the boundary
    rows += [(2000, None), (2005, [None] * 6), (2010, [math.nan] * 6), (2015, [math.inf] + [0.0] * 5), (2020, [0.0] * 6)]
    small = B.IndexSettings(block_rows=100, chunk_rows=16, spread=3)
    for settings in (B.IndexSettings(), small):
        assert sorted(map(tuple, B.top_scores(vectors(spark, rows), F.col("vec_id") % 5 == 0, 20, settings).collect())) == expected(rows, 20)


def test_too_large_components_are_an_error(spark):
    rows = [(5, [1.0, 2.0]), (6, [300_000.0, 0.5])]
    with pytest.raises(Exception, match="too large for 64-bit scores"):
        B.top_scores(vectors(spark, rows), F.col("vec_id") % 5 == 0).collect()


def test_few_rows_and_missing_ids(spark):
    rows = [(5, [1.0, 2.0]), (6, [0.5, 0.5]), (None, [1.0, 1.0])]
    table = vectors(spark, rows)
    assert [tuple(r) for r in B.top_scores(table, F.col("vec_id") % 5 == 0).collect()] == [(5, 1, 6, 64 * 32 + 128 * 32)]
    assert B.top_scores(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert B.top_scores(vectors(spark, [(0, []), (1, [])]), F.col("vec_id") % 5 == 0).collect()[0].score == 0
