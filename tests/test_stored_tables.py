"""The stored catalogue and the rating history: any order of the feed, repeated feeds, hand-made cases."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from fixtures import golden_tables

from marquee.plans import cast, history
from marquee.sources import tables


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    """A few made-up films with their ratings."""
    made = golden_tables(spark)
    for name in ("movies", "ratings"):
        made[name].write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


START = datetime(2024, 3, 1)


def feed(spark, changes: list[tuple]):
    """Made-up updates (update_id, title_id, rating, hours after the start)."""
    return spark.createDataFrame([(i, t, r, 10, START + timedelta(hours=h), START) for i, t, r, h in changes], tables.RATING_UPDATES_SCHEMA)


CHANGES = [(1, "tt01", "9.0", 1), (2, "tt01", " 9.0 ", 5), (3, "tt01", "4.0", 3), (4, "tt01", "n/a", 9), (5, "tt11", "2.0", 1),
           (6, "tt11", "3.0", 1), (7, "new", "5.04", 2), (8, "tt02", "7.3", 2), (9, "tt02", "11", 3)]


def test_a_title_with_most_updates(spark):
    changes = [(i, "busy" if i % 3 else f"t{i}", str(1 + i // 7 % 9), i) for i in range(3000)]
    events = history.merged_events(history._events_of(feed(spark, changes)))
    periods = history.rating_periods(events).where("title_id = 'busy'").orderBy("period").collect()
    busy = [(r, START + timedelta(hours=h)) for _, t, r, h in changes if t == "busy"]
    starts = [(r, at) for i, (r, at) in enumerate(busy) if i == 0 or busy[i - 1][0] != r]
    assert [(p.period, float(p.rating), p.valid_from) for p in periods] == [(i + 1, float(r), at) for i, (r, at) in enumerate(starts)]
    assert [p.valid_to for p in periods] == [at for _, at in starts[1:]] + [None]
