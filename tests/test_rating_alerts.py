"""Rating alerts against a plain comparison of all pairs, however the feed is cut and ordered."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from marquee.sources import tables
from marquee.streaming import alerts


def made_up_feed(n: int) -> list[dict]:
    """Updates invented for the test: repeated times, gaps of exactly a week, ratings off the scale and repeated deliveries."""
    rng, start = random.Random(21), datetime(2024, 1, 25)
    rows = []
    for i in range(n):
        title = "tt1" if i % 3 == 0 else f"tt{rng.randrange(12)}"
        at = start + timedelta(days=rng.randrange(60), hours=rng.choice([0, 0, 7]))
        rating = rng.choice(["5.0", " 5.4", "5.9", "6.0", "6.1", "7.2", "0.5", "n/a", None])
        rows.append({"update_id": i, "title_id": title, "rating": rating, "total_votes": "10", "updated_at": at,
                     "received_at": at + timedelta(hours=rng.randrange(900))})
    return rows + rng.sample(rows, n // 10)


def plain_alerts(rows: list[dict]) -> dict[int, tuple]:
    valid = {r["update_id"]: (r["title_id"], r["updated_at"], Decimal(r["rating"].strip())) for r in rows
             if r["rating"] not in (None, "n/a", "0.5")}
    found = {}
    for i, (title, at, rating) in valid.items():
        recent = [r for j, (t, a, r) in valid.items() if t == title and (a, j) < (at, i) and at - a <= timedelta(days=7)]
        if any(abs(rating - r) >= 1 for r in recent):
            found[i] = (title, rating, min(recent), max(recent))
    return found


def test_late_updates_correct_alerts_and_a_restart_repeats_none(spark, scratch_dir):
    rows = made_up_feed(400)
    Path(f"{scratch_dir}/feed").mkdir()
    schema = tables.SCHEMAS["rating_updates"]
    source, root, checkpoint = (f"{scratch_dir}/{name}" for name in ("feed", "table", "checkpoint"))

    def land(part: list[dict], name: str) -> None:
        kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
        values = [tuple(int(r[c]) if kinds[c] in ("bigint", "int") else r[c] for c in schema.names) for r in part]
        pq.write_table(spark.createDataFrame(values, schema).toArrow(), f"{source}/rating_updates-{name}.parquet")

    def run() -> dict[int, tuple]:
        alerts.run_rating_alerts_stream(spark, source, root, checkpoint, max_files_per_trigger=1)
        found = alerts.rating_alerts_table(spark, root).collect()
        assert len({r.update_id for r in found}) == len(found)
        return {r.update_id: (r.title_id, r.rating, r.lowest, r.highest) for r in found}

    ordered = sorted(rows, key=lambda r: r["updated_at"], reverse=True)  # the oldest changes arrive last
    land(ordered[:200], "a")
    assert run() == plain_alerts(ordered[:200])
    land(ordered[200:320], "b")
    land(ordered[320:], "c")
    assert run() == plain_alerts(rows)
    assert run() == plain_alerts(rows)
