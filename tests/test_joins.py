"""Balanced joins: the rows of a plain join, with the work of common keys spread over the tasks."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from marquee.operators.joins import balanced_join, heavy_keys, key_counts


def _skewed(spark, n_left: int, n_right: int):
    """Made-up rows: a third of each side has one key, and a tenth of the left has a key that is once on the right."""
    rng = random.Random(3)
    def keys(n, extra):
        return [None if rng.random() < 0.01 else "everywhere" if rng.random() < 0.33 else "left" if extra and rng.random() < 0.15
                else f"k{rng.randint(0, 3000)}" for _ in range(n)]
    left, right = keys(n_left, True), [*keys(n_right, False), "left"]
    return (spark.createDataFrame(list(enumerate(left)), "a long, key string").repartition(5),
            spark.createDataFrame(list(enumerate(right)), "b long, key string").repartition(3), left, right)


def test_same_rows_as_a_plain_join(spark):
    left, right, *_ = _skewed(spark, 2000, 700)
    def rows(df):
        return sorted(map(tuple, df.select("a", "b", "key").collect()))
    assert rows(balanced_join(left, right, "key")) == rows(left.join(right, "key"))
    assert balanced_join(left.limit(0), right, "key").count() == 0


def test_no_task_has_more_than_twice_the_mean(spark):
    left, right, left_keys, right_keys = _skewed(spark, 30_000, 3000)
    parts = 64
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled",
                                                      "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for name, value in zip(before, [parts, "false", "-1"]):
            spark.conf.set(name, value)
        joined = balanced_join(left, right, "key")
        made = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        heavy = heavy_keys(key_counts(left, right, "key"), "key", 8 * parts).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    on_right = Counter(right_keys)
    total = sum(on_right[k] for k in left_keys if k is not None)
    assert sum(made) == total and max(made) <= 2 * total / parts
    assert {r.key for r in heavy} == {"everywhere"} and heavy[0].n_left > 1 and heavy[0].n_right > 1
