"""Source targets, the words taken against them, and the rounding of single documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from made_up import as_rows, documents, odd_documents, sentence

from marquee.llm import mixing as M


def targets(sizes: dict[str, int], weights=(3, 1, 2), growth=1.5, most=2.0) -> dict[str, float]:
    """Share by weight; what exceeds a cap is shared again among the others."""
    order = sorted(sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, full = growth * sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if share[s] > most * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


@pytest.mark.parametrize("leaf_rows", [2048, 8])
def test_sources_come_near_their_targets(spark, monkeypatch, leaf_rows):
    monkeypatch.setattr(M, "LEAF_ROWS", leaf_rows)  # small groups make the tree of reductions deep
    rng = random.Random(8)
    rows = [(i, rng.choice(["hot"] * 6 + ["a", "b", "c", "d"]), rng.choice([1, 5, 20, 300])) for i in range(4000)]
    units = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = M.choose_copies(units).collect()
    sizes = Counter()
    taken = defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.copies * r["size"]
        assert 0 <= r.copies <= 2
    assert len(got) == len(rows)
    for source, target in targets(sizes).items():
        assert abs(taken[source] - target) <= 300
        assert {round(r.target, 3) for r in got if r.source == source} == {round(target, 3)}
    assert as_rows(M.choose_copies(units.repartition(7))) == sorted(map(tuple, got), key=repr)


def test_rounding_is_fair():
    rng = random.Random(9)
    size = [3, 7, 1, 12, 5]
    share = [0.2, 0.5, 0.9, 0.3, 0.6]
    total = [0.0] * 5
    for _ in range(20_000):
        got = M.pivot(share, size, [rng.random() for _ in size])
        assert sum(a * b for a, b in zip(got, size)) == pytest.approx(sum(a * b for a, b in zip(share, size)))
        assert sum(0 < x < 1 for x in got) <= 1
        total = [t + x for t, x in zip(total, got)]
    assert [t / 20_000 for t in total] == pytest.approx(share, abs=0.02)


def test_mixed_documents(spark):
    rng = random.Random(10)
    docs = documents(spark, [(i, sentence(rng, 50), "en", "only") for i in range(400)])
    assert M.mix_documents(docs).count() == 600


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    mixed = M.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}
    assert M.choose_copies(M.document_sizes(docs)).count() == docs.count()
    assert M.mix_documents(docs.limit(0)).count() == 0
    wordless = documents(spark, [(1, None, "en", "a"), (2, " ", "en", None)])
    assert M.mix_documents(wordless).count() == 0
