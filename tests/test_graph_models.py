"""Graph algorithms and fitted models on small made-up inputs with known answers."""

from __future__ import annotations

import math

import numpy as np

from marquee.operators import graph as G
from marquee.operators import links
from marquee.operators.models import ridge_person_effects

# Made-up credits: two separate groups and one person credited alone.
EDGES = [("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "c"), ("t3", "c"), ("t3", "d"),
         ("t4", "x"), ("t4", "y"), ("t5", "z")]


def _edges(spark):
    return spark.createDataFrame(EDGES, "title_id string, person_id string")


def test_components(spark):
    got = {r.person_id: (r.component_id, r.component_size) for r in G.connected_components(_edges(spark)).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "x": ("x", 2), "y": ("x", 2),
                   "z": ("z", 1)}


def test_separation(spark):
    got = {r.person_id: r.distance for r in G.separation(_edges(spark), "a").collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3}
    assert G.separation(_edges(spark), "nobody").count() == 0


def test_rank_is_the_fixed_point(spark):
    got = {r.person_id: r.rank for r in G.weighted_rank(_edges(spark), tol=1e-12).collect()}
    people = sorted(got)
    idx = {p: i for i, p in enumerate(people)}
    n = len(people)
    w = np.zeros((n, n))
    by_title: dict[str, list[str]] = {}
    for t, p in EDGES:
        by_title.setdefault(t, []).append(p)
    for ps in by_title.values():
        for u in ps:
            for v in ps:
                if u != v:
                    w[idx[u], idx[v]] += 1
    r = np.full(n, 1 / n)
    for _ in range(2000):
        out = w.sum(1)
        flow = np.zeros(n)
        for u in range(n):
            flow += r[u] * w[u] / out[u] if out[u] > 0 else r[u] / n
        r = 0.15 / n + 0.85 * flow
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for p in people:
        assert math.isclose(got[p], r[idx[p]], rel_tol=1e-6)


def _made_up_credits(n_titles: int):
    """Made-up credits: a person on a third of all titles, a long chain of pairs, and people credited alone."""
    rng = np.random.default_rng(4)
    edges = {(f"t{t}", f"p{p}") for t in range(n_titles) for p in rng.integers(0, n_titles, 4)}
    edges |= {(f"t{t}", "everywhere") for t in range(0, n_titles, 3)}
    edges |= {(f"c{i}", f"chain{i + j}") for i in range(60) for j in (0, 1)} | {(f"a{i}", f"alone{i}") for i in range(5)}
    return sorted(edges)


def test_rank_over_many_blocks_in_few_rounds(spark, monkeypatch):
    """Passing ranks on until they stop moving takes more than 25 rounds here."""
    edges = _made_up_credits(300)
    monkeypatch.setattr(G, "LINKS_PER_BLOCK", 250, raising=False)
    got = {r.person_id: r.rank for r in G.weighted_rank(
        spark.createDataFrame(edges, "title_id string, person_id string"), max_rounds=25).collect()}
    titles, people = ({x: i for i, x in enumerate(sorted({e[side] for e in edges}))} for side in (0, 1))
    b = np.zeros((len(titles), len(people)))
    for t, p in edges:
        b[titles[t], people[p]] = 1
    w = b.T @ b
    np.fill_diagonal(w, 0)
    n, out = len(people), w.sum(1)
    walk = np.where(out[:, None] > 0, w / np.maximum(out, 1)[:, None], 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * walk.T, np.full(n, 0.15 / n))
    assert got.keys() == people.keys()
    assert max(abs(got[p] / want[i] - 1) for p, i in people.items()) < 1.2e-5


def test_people_send_one_number_to_each_block_of_titles(spark):
    edges = spark.createDataFrame([(t, p) for t in range(200) for p in (0, 1000 + t)], "title long, person long")
    titles = links.title_blocks(edges, 4)
    people = links.people_blocks(titles, 4)
    asked = people.map(lambda x: sum(len(places) for _, places in x[1]["asked"])).sum()
    assert asked == 200 + 4  # the person on every title counts once for each block


def test_ridge_effects(spark):
    films = spark.createDataFrame([("t1", 8.0), ("t2", 5.0), ("t3", 6.5), ("t4", 7.0)], "film string, y double")
    edges = spark.createDataFrame(EDGES[:8], "film string, person_id string")
    got = {r.person_id: r.effect for r in ridge_person_effects(films, edges, ridge=10.0).collect()}
    people = sorted(got)
    films_list = ["t1", "t2", "t3", "t4"]
    y = np.array([8.0, 5.0, 6.5, 7.0])
    a = np.zeros((4, len(people)))
    for f, p in EDGES[:8]:
        a[films_list.index(f), people.index(p)] = 1.0
    a = a / a.sum(1, keepdims=True)
    b = np.linalg.solve(a.T @ a + 10 * np.eye(len(people)), a.T @ (y - y.mean()))
    for i, p in enumerate(people):
        assert abs(got[p] - b[i]) < 1e-8


def test_ridge_effects_take_no_more_rounds_for_people_on_many_films(spark):
    """Made-up credits: eight people alone on 1 to 400 films each, so each has an equation of its own scale."""
    counts = [1, 3, 8, 20, 50, 100, 200, 400]
    rows = [(f"t{p}-{i}", f"nm{p}", float((p + i) % 9)) for p, n in enumerate(counts) for i in range(n)]
    data = spark.createDataFrame(rows, "film string, person_id string, y double")
    got = {r.person_id: r.effect for r in ridge_person_effects(
        data.select("film", "y"), data.select("film", "person_id"), ridge=10.0, max_rounds=4).collect()}
    mu = sum(y for _, _, y in rows) / len(rows)
    for p, n in enumerate(counts):
        assert math.isclose(got[f"nm{p}"], sum(y - mu for _, who, y in rows if who == f"nm{p}") / (n + 10), abs_tol=1e-9)


def test_graph_queries_on_real_credits(spark, data_root):
    """Components and separations of the smallest credits table against a plain Python search."""
    import duckdb
    from collections import defaultdict, deque

    from marquee.plans import graph as plans

    folder = data_root / "sf0.001"
    edges = duckdb.connect().execute(
        f"SELECT DISTINCT title_id, person_id FROM read_parquet('{folder}/credits.parquet')").fetchall()
    by_title: dict[str, list[str]] = defaultdict(list)
    adj: dict[str, set[str]] = defaultdict(set)
    for t, p in edges:
        by_title[t].append(p)
    for ps in by_title.values():
        for p in ps:
            adj[p].update(ps)
    component: dict[str, str] = {}
    for start in sorted(adj):
        if start in component:
            continue
        members, queue = {start}, deque([start])
        while queue:
            for v in adj[queue.popleft()]:
                if v not in members:
                    members.add(v)
                    queue.append(v)
        for m in members:
            component[m] = min(members)
    sizes = defaultdict(int)
    for c in component.values():
        sizes[c] += 1
    got = {r.person_id: (r.component_id, r.component_size)
           for r in plans.collaboration_components(spark, str(folder)).collect()}
    assert got == {p: (c, sizes[c]) for p, c in component.items()}

    source = plans.busiest_person(plans.tables.credits(spark, str(folder)), plans.tables.people(spark, str(folder)))
    dist, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got_dist = {r.person_id: r.distance for r in plans.separation_from_person(spark, str(folder)).collect()}
    assert got_dist == dist


def test_rank_top_is_the_head_of_the_rank(spark, data_root):
    from marquee.plans import graph as plans

    folder = str(data_root / "sf0.001")
    ranks = sorted((r.rank for r in plans.person_rank(spark, folder).collect()), reverse=True)
    top = plans.person_rank_top(spark, folder).collect()
    assert len(top) == min(20, len(ranks))
    # Separate runs may differ in the last bits, so compare with the 20th rank up to a tolerance.
    assert all(r.rank >= ranks[len(top) - 1] * (1 - 1e-4) for r in top)
    assert all(r.n_credits >= 1 for r in top)
