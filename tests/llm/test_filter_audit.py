"""Filter interactions against counting every order document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from made_up import documents, odd_documents, odd_rows, sentence
from pyspark.sql import functions as F

from marquee.llm import filter_audit as A

FILTERS = ["A", "B", "C"]


def test_merges_match_sets():
    rng = random.Random(1)
    for _ in range(500):
        lists = [sorted(rng.sample(range(200), rng.choice([0, 1, 5, 60, 150]))) for _ in range(rng.randint(0, 5))]
        assert A.union(lists) == sorted(set().union(*lists))
        first = sorted(rng.sample(range(200), rng.choice([0, 3, 90])))
        assert A.difference(first, lists) == sorted(set(first) - set().union(*lists))
        value, at = rng.randint(0, 200), rng.randint(0, len(first))
        assert A.gallop(first, value, at) == next((i for i in range(at, len(first)) if first[i] >= value), len(first))


def plain_audit(rows: list[tuple]) -> dict[tuple, tuple]:
    """rows: (part, set of failed filters, marked)"""
    out = {}
    totals: Counter = Counter()
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in permutations(FILTERS):
            left = own
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                totals[part, name] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), sum(name in r[1] for r in own) - len(removed),
                                                   sum(r[1] == {name} for r in own), sum(r[2] for r in removed)]
    return {key: (*found, totals[key[0], key[1][key[2] - 1]]) for key, found in out.items()}


def test_every_order_matches_plain_counting(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["", "web", "web", "books"]), {f for f in FILTERS if rng.random() < 0.4}, rng.random() < 0.3) for _ in range(700)]
    rows += [("clean", set(), False)]
    ids = [rng.choice([None, i // 2]) for i in range(len(rows))]
    table = spark.createDataFrame([(i, r[0], *[f in r[1] or None for f in FILTERS], r[2]) for i, r in zip(ids, rows)],
                                  "doc_id long, part string, A boolean, B boolean, C boolean, marked boolean").repartition(4)
    found = A.audit_filters(table, FILTERS, ["marked"]).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(rows)
    assert len(found) == 4 * 6 * 3
    assert A.audit_filters(table.limit(0), FILTERS, ["marked"]).count() == 0


def test_failed_filters_match_plain_rules(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.choice([3, 199, 200, 400])) + rng.choice(["", " #", " A B C", " É x\x1cy"]), "en", None) for i in range(40)]
    rows += [(100 + i, rows[i][1], "en", "web") for i in range(10)] + [(5000, None, None, None), (5001, "", None, None)]
    got = {r.doc_id: tuple(r)[2:] for r in A.failed_filters(documents(spark, rows)).collect()}
    for i, text, *_ in rows:
        text = text or ""
        ws = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert got[i] == (len(ws) < 200, 100 * len(set(ws)) < 50 * len(ws), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                          bool(re.search("[#$%&*|]", text)), any(r[0] < i and (r[1] or "") == text for r in rows))


def test_odd_documents(spark):
    docs = odd_documents(spark)
    failed = A.failed_filters(docs)
    assert failed.count() == len(odd_rows())
    copied = {r.doc_id for r in failed.where("copied").collect()}
    assert copied == {2, 7}  # an empty text after a null one, and one text under two ids
    audit = A.audit_filters(failed.withColumn("part", F.coalesce("source", F.lit(""))), ["few_words", "copied"], [])
    assert audit.where("step = 2").groupBy("filter_order").agg(F.sum("kept")).count() == 2
    assert A.failed_filters(docs.limit(0)).count() == 0
