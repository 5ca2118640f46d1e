"""Queries over the document tables, column by column, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from itertools import permutations
from pathlib import Path

import pytest
import tokenizers

from marquee.llm import queries as Q


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def rows_of(spark, folder: str, name: str) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def test_token_totals(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    tokenizer = tokenizers.Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json"))
    expected = []
    for row in rows_of(spark, folder, "documents"):
        n = len(tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        expected.append((row.doc_id, len((row.text or "").encode()), n, n > 512))
    assert sorted(map(tuple, Q.token_totals(spark, folder).collect())) == sorted(expected)


def test_manifest_proofs(spark, folder):
    def leaf(row, text):
        values = [row.doc_id, row.source, row.lang, row.n_chars, text]
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def grow(nodes: list[tuple[str, list]]) -> tuple[str, list]:
        """One root from (digest, leaves below) nodes; siblings are added to the proof of every leaf below."""
        while len(nodes) > 1:
            above = []
            for i in range(0, len(nodes), 8):
                run = nodes[i:i + 8]
                for place, (_, below) in enumerate(run):
                    for proof in below:
                        proof.append(([d for d, _ in run[:place]], [d for d, _ in run[place + 1:]]))
                above.append((sha("".join(d for d, _ in run)), [proof for _, below in run for proof in below]))
            nodes = above
        return nodes[0]

    docs = sorted(rows_of(spark, folder, "documents"), key=lambda r: r.doc_id)
    proofs = {r.doc_id: [] for r in docs}
    langs = sorted({r.lang for r in docs}, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: grow([(leaf(r, r.text), [proofs[r.doc_id]]) for r in docs if r.lang == lang]) for lang in langs}
    root, _ = grow(list(subroots.values()))
    expected = {}
    for r in docs:
        changed = r.text is not None and zlib.crc32(str(r.doc_id).encode()) % 3 == 0
        folded = leaf(r, lower(r.text) if changed else r.text)
        for before, after in proofs[r.doc_id]:
            folded = sha("".join([*before, folded, *after]))
        siblings = sha("".join(d for segment in proofs[r.doc_id] for side in segment for d in side))
        expected[r.doc_id] = (leaf(r, r.text), subroots[r.lang][0], root, siblings, folded, folded == root)
    got = Q.manifest_proofs(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected and len(got) == len(docs)
    assert {r.verified for r in got} == {True, False}


def test_filter_interactions(spark, folder):
    labels = {r.doc_id: r for r in rows_of(spark, folder, "labels")}
    first: dict[str, int] = {}
    docs = sorted(rows_of(spark, folder, "documents"), key=lambda r: r.doc_id)
    failed = {}
    for r in docs:
        text = r.text or ""
        ws = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [len(ws) < 200, 100 * len(set(ws)) < 50 * len(ws), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 bool(re.search("[#$%&*|]", text)), first.setdefault(text, r.doc_id) < r.doc_id]
        failed[r.doc_id] = {letter for letter, fails in zip("ABCDE", tests) if fails}
    expected = {}
    for part in {r.source or "" for r in docs}:
        own = [r.doc_id for r in docs if (r.source or "") == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                totals[letter] += len(removed)
                expected[part, order, step] = [
                    len(left), len(removed), sum(letter in failed[i] for i in own) - len(removed),
                    sum(failed[i] == {letter} for i in own), sum(i in labels and labels[i].quality == 1 for i in removed),
                    sum(i in labels and labels[i].toxic == 1 for i in removed)]
        for (found, order, step), counts in expected.items():
            if found == part:
                counts.append(totals[order[step - 1]])
    result = Q.filter_interactions(spark, folder).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in result} == expected and len(result) == len(expected)
