"""Roots and proofs of the manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib
import random

import pytest
from made_up import documents, odd_documents, sentence
from pyspark.sql import functions as F

from marquee.llm import manifest as M


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings of every level."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for leaf, place in enumerate(at):
            run = runs[place // 8]
            proofs[leaf].append("".join(run[:place % 8] + run[place % 8 + 1:]))
        nodes, at = [h(*run) for run in runs], [place // 8 for place in at]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> dict[int, tuple[str, str, str]]:
    groups: dict[str | None, list[tuple]] = {}
    for row in sorted(rows):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([r[2] for r in groups[name]]) for name in names]
    root, above = plain_tree([subroot for subroot, _ in trees])
    return {r[0]: (subroot, root, h(*proof, *up)) for name, (subroot, proofs), up in zip(names, trees, above)
            for r, proof in zip(groups[name], proofs)}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 600, "ä": 64, "z": 65, None: 3, "": 2},
                                   {f"g{i}": 1 + i % 3 for i in range(70)}])
def test_proofs_match_a_plain_tree(spark, sizes):
    rng = random.Random(2)
    groups = [name for name, n in sizes.items() for _ in range(n)]
    rows = [(i, name, h(str(i))) for i, name in zip(rng.sample(range(10**6), len(groups)), groups)]
    table = spark.createDataFrame(rows, "id long, group string, digest string").repartition(5)
    manifest = M.build_manifest(table)
    proved = M.prove(manifest).select("item.id", "subroot", "root", M.proof_digest(F.col("proof")).alias("proof"),
                                      M.fold(F.col("item.digest"), F.col("proof")).alias("folded"),
                                      M.fold(F.lit(h("other")), F.col("proof")).alias("tampered")).collect()
    assert {r.id: (r.subroot, r.root, r.proof) for r in proved} == plain_manifest(rows) and len(proved) == len(rows)
    assert all(r.folded == r.root for r in proved)
    assert len(rows) == 1 or all(r.tampered != r.root for r in proved)
    records = {r.digest: r.children for r in manifest.records().collect()}
    assert all(h(*children) == digest for digest, children in records.items())
    assert manifest.root in records or len(rows) == 1


def test_rows_are_told_apart(spark):
    rng = random.Random(3)
    text = sentence(rng, 20)
    docs = documents(spark, [(1, text, "en", "web"), (2, None, None, None), (3, "é:-", "en", "")])
    got = [r[0] for r in docs.orderBy("doc_id").select(M.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))).collect()]
    assert got == [h(f"1:13:web{len(text)}:{text}"), h("1:2--"), h("1:30:4:é:-")]


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"),
                       M.row_digest(F.col("doc_id"), F.col("text")).alias("digest"))
    proved = M.prove(M.build_manifest(rows)).select("root", M.fold(F.col("item.digest"), F.col("proof")).alias("folded")).collect()
    assert len(proved) == docs.count() and all(r.folded == r.root for r in proved)
    assert M.prove(M.build_manifest(rows.limit(0))).count() == 0
