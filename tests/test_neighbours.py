"""Cast neighbour search: exact against brute force, the same on every code path."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.operators import neighbours as N
from marquee.operators import shared_tokens


def _brute(entries, queries, k):
    out = {}
    for qid, names, exclude in queries:
        qc = Counter(n for n in names if n is not None)
        cands = []
        for title, rating, cast, mult in entries:
            if exclude is not None and title == exclude:
                continue
            ov = sum(min(c, Counter(cast)[n]) for n, c in qc.items())
            if ov > 0:
                cands.extend([(-ov, title, rating)] * mult)
        top = sorted(cands)[:k]
        out[qid] = (len(top), round(sum(r for _, _, r in top), 6))
    return out


def _random_case(seed: int, hot_names: int = 3):
    rng = random.Random(seed)
    # Made-up names; a few are placed on most films to create hot keys.
    pool = [f"name{i}" for i in range(40)]
    hot = pool[:hot_names]
    entries = []
    for i in range(60):
        cast = rng.sample(pool[hot_names:], rng.randint(0, 5))
        cast += [h for h in hot if rng.random() < 0.7]
        if rng.random() < 0.2 and cast:
            cast.append(cast[0])  # a namesake: the same name twice
        rng.shuffle(cast)
        entries.append((f"tt{i % 45:03d}", round(rng.uniform(1, 10), 1), cast, 1 + (i % 7 == 0)))
    queries = [(q, rng.sample(pool, rng.randint(0, 6)) + ([None] if q % 5 == 0 else []),
                None if q % 3 == 0 else f"tt{rng.randint(0, 44):03d}") for q in range(30)]
    return entries, queries


def _frames(spark, entries, queries):
    e = spark.createDataFrame(
        [(t, r, ", ".join(c), c, m) for t, r, c, m in entries],
        "title_id string, rating double, cast_raw string, names array<string>, mult bigint")
    e = e.withColumn("rating", F.col("rating").cast("decimal(3,1)")).withColumn(
        "ekey", F.xxhash64("title_id", "rating", "cast_raw", F.monotonically_increasing_id()))
    e = e.withColumn("tokens", N.name_tokens(F.col("names")))
    q = spark.createDataFrame(queries, "qid int, names array<string>, exclude string").withColumn("tokens", N.name_tokens(F.col("names")))
    return e, q


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("threshold", [1000, 4, 1])
def test_search_matches_brute_force(spark, seed, threshold):
    entries, queries = _random_case(seed)
    e, q = _frames(spark, entries, queries)
    settings = N.SearchSettings(k=5, wide=threshold)
    got = {r.qid: (r.n_neighbours, round(float(r.rating_sum), 6))
           for r in N.predictions(N.search(e, q, settings)).collect()}
    want = {qid: v for qid, v in _brute(entries, queries, 5).items() if v[0] > 0}
    assert got == want


@pytest.mark.parametrize("wide", [1000, 4, 1])
def test_queries_meet_only_films_of_other_parts(spark, wide):
    entries, _ = _random_case(6)
    entries = [(t, r, c, m) for t, r, c, m in entries if c]
    part = {t: int(t[2:]) // 12 for t, *_ in entries}  # most first titles of a name are in one part
    e, q = _frames(spark, entries, [(i, c, t) for i, (t, _, c, _) in enumerate(entries)])
    e, q = (rows.withColumn("part", F.floor(F.substring(of, 3, 3).cast("int") / 12)) for rows, of in ((e, "title_id"), (q, "exclude")))
    got = {r.qid: (r.n_neighbours, round(float(r.rating_sum), 6)) for r in N.predictions(N.search(e, q, N.SearchSettings(k=5, wide=wide))).collect()}
    want = {}
    for i, (title, _, cast, _) in enumerate(entries):
        want |= _brute([x for x in entries if part[x[0]] != part[title]], [(i, cast, title)], 5)
    assert got == {qid: v for qid, v in want.items() if v[0] > 0}


def test_a_repeated_query_shares_its_places(spark):
    """Made-up requests, two of them with one id: their neighbours are ranked together."""
    e, q = _frames(spark, [(f"tt{i:03d}", 1.0 + i, ["a", "b"][:1 + i % 2], 1) for i in range(6)], [(1, ["a", "b"], None)] * 2 + [(2, ["b"], None), (3, [], None)])
    rows = N.neighbour_rows(N.search(e, q, N.SearchSettings(k=4))).select("qid", "rank", "title_id", "overlap").collect()
    assert sorted(map(tuple, rows)) == [(1, 1, "tt001", 2), (1, 2, "tt001", 2), (1, 3, "tt003", 2), (1, 4, "tt003", 2),
                                        (2, 1, "tt001", 1), (2, 2, "tt003", 1), (2, 3, "tt005", 1)]


def test_a_pair_of_names_is_sent_once(spark, monkeypatch):
    """Made-up casts of six names: under each name go only those after it, so 15 of the 30 ordered pairs."""
    sent, best = [], N._best_under_keys

    def counted(asked, listed, k, others, *level):
        sent.extend(rows.agg(F.sum(F.size(others))).first()[0] for rows in (asked, listed))
        return best(asked, listed, k, others, *level)

    monkeypatch.setattr(N, "_best_under_keys", counted)
    cast = [f"name{i}" for i in range(6)]
    e, q = _frames(spark, [("tt001", 5.0, cast, 1)], [(1, cast, None)])
    assert N.search(e, q).first().overlap == 6
    assert sent == [15, 15]


def test_no_film_is_its_own_neighbour(spark):
    entries, _ = _random_case(7)
    e, _ = _frames(spark, entries, [])
    q = e.select(F.col("title_id").alias("qid"), "tokens", F.col("title_id").alias("exclude"))
    rows = N.search(e, q, N.SearchSettings(k=10, wide=3)).collect()
    assert rows and all(r.qid != r.title_id for r in rows)


def test_repartitioning_changes_nothing(spark):
    entries, queries = _random_case(11)
    e, q = _frames(spark, entries, queries)
    a = sorted(map(tuple, N.predictions(N.search(e, q)).collect()))
    b = sorted(map(tuple, N.predictions(N.search(e.repartition(7), q.repartition(3))).collect()))
    assert a == b


def test_name_on_a_third_of_all_films(spark):
    """A name on a third of the catalogue and a row copied many times, with default settings."""
    rng = random.Random(5)
    # Made-up catalogue: 3300 films, every third one billing the same widely cast name.
    pool = [f"actor{i}" for i in range(400)]
    entries = []
    for i in range(3300):
        cast = rng.sample(pool, 4) + (["everywhere"] if i % 3 == 0 else [])
        entries.append((f"tt{i:05d}", round(rng.uniform(1, 10), 1), cast, 1))
    entries.append(("tt99999", 5.5, ["everywhere", "actor1"], 500))  # one row copied 500 times
    queries = [(q, ["everywhere"] + rng.sample(pool, 3), None if q % 2 else f"tt{q * 3:05d}") for q in range(40)]
    e, q = _frames(spark, entries, queries)
    assert N.SearchSettings().wide < 1100
    got = {r.qid: (r.n_neighbours, round(float(r.rating_sum), 6))
           for r in N.predictions(N.search(e, q)).collect()}
    want = {qid: v for qid, v in _brute(entries, queries, 10).items() if v[0] > 0}
    assert got == want


def test_approximate_search_finds_every_film_with_a_rarer_name(spark):
    # Made-up casts: all choices of four from eight names, so each name is on half of the films.
    casts = [list(c) for c in combinations([f"name{i}" for i in range(8)], 4)]
    casts = [[*c, *(f"own{i // 2}-{n}" for n in range(4))] for i, c in enumerate(casts)]
    e, q = _frames(spark, [(f"tt{i:03d}", 5.0, c, 1) for i, c in enumerate(casts)],
                   [(i, c, f"tt{i:03d}") for i, c in enumerate(casts)])
    top = N.approximate_search(e, q, k=1, wide=5).collect()
    assert {r.qid: r.title_id for r in top} == {i: f"tt{i ^ 1:03d}" for i in range(len(casts))}


def test_a_query_keeps_no_more_than_k_films_of_a_name(spark):
    """Made-up catalogue of 120 films with one cast: pairs must be dropped before they are sorted or sent."""
    e, q = _frames(spark, [(f"tt{i:03d}", 5.0, ["a", "b"], 1) for i in range(120)], [(i, ["a", "b"], None) for i in range(20)])
    assert N.candidate_pairs(e, q, N.SearchSettings(k=3)).groupBy("qid").count().agg(F.max("count")).first()[0] == 3


def test_only_common_names_lead_on_to_longer_keys(spark):
    """Made-up casts of one name on all films and nine that are on a single one each."""
    e, _ = _frames(spark, [(f"tt{i:03d}", 5.0, ["all", *(f"own{i}-{n}" for n in range(9))], 1) for i in range(30)], [])
    wide = N._wide_keys(N.first_keys(e), N.SearchSettings(wide=10))
    assert wide.count() == 1
    listed = N.first_keys(N._wide_last(e, wide, *N.ENTRY_COLUMNS), *N.ENTRY_COLUMNS)
    common = wide.select(N._marked(F.col("key"), F.lit(True)).alias("key"))
    assert N._longer_keys(listed.join(common, "key", "left_semi")).isEmpty()


def test_names_on_a_small_part_of_all_films_lead_on_to_no_longer_keys(spark, monkeypatch):
    """Made-up catalogue of 500 names on four films each: every one has more than ``wide`` entries, none a large share."""
    casts = [[f"name{(i * 5 + n) % 500}" for n in range(5)] for i in range(400)]
    e, q = _frames(spark, [(f"tt{i:03d}", 5.0, c, 1) for i, c in enumerate(casts)], [(i, c, f"tt{i:03d}") for i, c in enumerate(casts)])
    longer, sizes = N._longer_keys, []

    def counted(rows):
        sizes.append(longer(rows).count())
        return longer(rows)

    monkeypatch.setattr(N, "_longer_keys", counted)
    top = N.search(e, q, N.SearchSettings(k=3, wide=1)).groupBy("qid").agg(F.count("*").alias("n"), F.min("overlap").alias("low"))
    assert {tuple(r) for r in top.select("n", "low").collect()} == {(3, 5)}
    assert sum(sizes) == 0


def test_queries_of_one_name_are_divided(spark, monkeypatch):
    monkeypatch.setattr(N, "BATCH", 7)
    entries, queries = _random_case(4)
    got = {r.qid: (r.n_neighbours, round(float(r.rating_sum), 6))
           for r in N.predictions(N.search(*_frames(spark, entries, queries), N.SearchSettings(k=5))).collect()}
    assert got == {qid: v for qid, v in _brute(entries, queries, 5).items() if v[0] > 0}


def test_pairs_are_ranked_in_parts(monkeypatch):
    """Made-up tokens 0 to 11 under three keys; two entries to each title."""
    monkeypatch.setattr(shared_tokens, "PAIRS", 40)
    rng = np.random.default_rng(3)
    tokens = [sorted(rng.choice(12, rng.integers(0, 6), replace=False).tolist()) for _ in range(130)]
    rows = [(int(rng.integers(3)), i, i // 2, t) for i, t in enumerate(tokens)]
    listed, asked = rows[:90], [(key, i, i - 90, t) for key, i, _, t in rows[90:]]

    def table(of, *names):
        return pa.table({name: pa.array([r[i] for r in of], pa.list_(pa.int64()) if name == "others" else pa.int64())
                         for i, name in enumerate(names)})

    got = shared_tokens.best_entries(table(asked, "key", "query", "exclude", "others"), table(listed, "key", "place", "title", "others"), 4, 1)
    want = {q: sorted(place - ((1 + len({*others} & {*t})) << shared_tokens.PLACES) for k, place, title, t in listed
                      if k == key and title != exclude)[:4] for key, q, exclude, others in asked}
    assert dict(zip(got["query"].to_pylist(), got["best"].to_pylist())) == want
