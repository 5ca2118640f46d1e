"""Fingerprints against a bit-by-bit count and groups against all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from made_up import as_rows, documents, odd_documents, odd_rows, sentence

from marquee.llm import simhash as S
from marquee.llm.components import component_roots


def fingerprint(text: str | None) -> int:
    ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not ws:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(ws[i:i + 3]).encode(), 42) for i in range(max(1, len(ws) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int]) -> dict[int, int]:
    """The least id reachable from each id over fingerprints at most two bits apart."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a] = root[b]
                    changed = True
    return root


def test_fingerprints_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(0, 30)).title() for _ in range(100)] + [r[1] for r in odd_rows()] + ["ÀB\x1cC\u0085D İ e"]
    docs = documents(spark, [(i, text, "en", "web") for i, text in enumerate(texts)])
    assert {r.doc_id: r.bits % (1 << 64) for r in S.fingerprints(docs).collect()} == {
        i: fingerprint(text) for i, text in enumerate(texts)}


def test_links_reach_everything_within_two_bits(spark):
    rng = random.Random(6)
    bits = {0, (1 << 64) - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(20):  # chains and crowds of close fingerprints
            bits.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 2, 3])))
    prints = dict(enumerate(rng.sample(sorted(bits), len(bits))))
    table = spark.createDataFrame([(b - (b >> 63 << 64), i) for i, b in prints.items()], "bits long, node long")
    roots = {r.node: r.root for r in component_roots(S.linked_fingerprints(table)).collect()}
    assert {i: roots.get(i, i) for i in prints} == groups(prints)


def test_groups_of_documents(spark):
    rng = random.Random(7)
    base = sentence(rng, 2000)
    rows = [(9, base, "en", "a"), (4, base.upper(), "en", "b"), (7, base + " end", "en", "a"), (5, sentence(rng, 80), "en", "a"),
            (3, None, "en", "a"), (8, "  ", "en", "a")]
    docs = documents(spark, rows)
    got = {r.doc_id: r.component_id for r in S.near_duplicates(docs).collect()}
    assert got == groups({r[0]: fingerprint(r[1]) for r in rows})
    assert got[9] == got[4] == 4 and got[8] == 3
    assert {r.doc_id for r in S.keep_one_of_each(docs).collect()} == set(got.values())


def test_an_id_with_two_texts_loses_only_the_copy(spark):
    rng = random.Random(8)
    copied, unique = sentence(rng, 90), sentence(rng, 90)
    docs = documents(spark, [(1, copied, "en", "a"), (5, copied, "en", "a"), (5, unique, "en", "a")])
    assert sorted((r.doc_id, r.text) for r in S.keep_one_of_each(docs).collect()) == [(1, copied), (5, unique)]


def test_a_fingerprint_without_ids_carries_links(spark, monkeypatch):
    prints = [(1, 0), (None, 3), (2, 15), (3, 1 << 40 | 1 << 41 | 1 << 42)]
    table = spark.createDataFrame([(i, n, bits) for n, (i, bits) in enumerate(prints)], "doc_id long, text_key long, bits long")
    monkeypatch.setattr(S, "fingerprints", lambda docs, shingle_words: docs)
    assert {r.fingerprint[-1] + str(r.doc_id): r.component_id for r in S.near_duplicates(table).collect()} == {
        "01": 1, "3None": 1, "f2": 1, "03": 3}


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = S.near_duplicates(docs)
    assert found.count() == docs.count()
    left = S.keep_one_of_each(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert ids.count(6) == 1 and 7 not in ids and 2 not in ids and 1 in ids
    assert S.keep_one_of_each(docs.limit(0)).count() == 0
    assert as_rows(left) == as_rows(S.keep_one_of_each(docs))
