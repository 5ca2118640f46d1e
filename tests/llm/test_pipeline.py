"""All stages of the corpus pipeline over a small folder of made-up documents."""

from __future__ import annotations

import os
import random

import pytest
from made_up import SCHEMA, documents, odd_rows, sentence

import corpus_pipeline


@pytest.fixture()
def folder(spark, scratch_dir) -> str:
    rng = random.Random(19)
    shared = "this notice stands at the end of many pages"
    rows = odd_rows() + [(100 + i, f"{sentence(rng, 80)}\n{shared}", "en", rng.choice(["web", "books", "wiki"])) for i in range(60)]
    rows += [(1000 + i, rows[20][1], "en", "web") for i in range(5)]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(100, 1, 0), (101, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


def test_every_stage_takes_effect(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer models")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
        kept[name] = docs.collect()
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == [field.split()[0] for field in SCHEMA.split(", ")]
    assert {r.doc_id for r in kept["quality rules"]}.isdisjoint({1, 2, 3, 4})
    assert {100 + i for i in range(60)} <= {r.doc_id for r in kept["quality rules"]}
    assert sum("notice stands" in r.text for r in kept["line dedup"]) == 1
    ids = [r.doc_id for r in kept["near duplicates"] if r.doc_id not in (None, 8)]  # 8 stands for two different texts
    assert len(ids) == len(set(ids)) and not set(ids) & set(range(1000, 1005))
    assert len(kept["source mix"]) > len(ids)
    assert len(kept["tokens"]) == len(kept["source mix"]) and all(r.ids[-1] == 2 for r in kept["tokens"])


def test_copies_leave_no_scraps(spark, folder):
    rng = random.Random(23)
    lines = [sentence(rng, 12) for _ in range(8)]
    text = "Contents\n" + "\n".join(lines) + "\n\nThe end."
    near = text.replace(lines[2], lines[2] + " indeed").replace("Contents", "Overview")
    more = text + "\n" + sentence(rng, 60)
    rows = [(1, text, "en", "web"), (2, text, "en", "web"), (3, f"{text}\nNotes", "en", "web"), (4, near, "en", "web"),
            (5, more, "en", "web"), (6, "only nine words that no other document here has", "en", "web")]
    docs = documents(spark, rows)
    left = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_lines(spark, docs, folder).collect()}
    # What is new in the fifth document stays; short documents that lost nothing do too.
    assert left == {1: text, 5: "\n" + more.removeprefix(text + "\n"), 6: rows[5][1]}


def test_no_documents(spark, folder, scratch_dir):
    empty = f"{scratch_dir}/empty"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    if "TOKENIZER_DIR" in os.environ:
        assert corpus_pipeline.run(spark, empty).count() == 0
