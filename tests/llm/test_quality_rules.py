"""Counts against plain Python, the exactness of the binomial test and the promise of the cutoffs."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from made_up import as_rows, documents, odd_documents, odd_rows, sentence
from pyspark.sql import functions as F

from marquee.llm import quality_rules as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple[int, ...]:
    ws = WORD.findall(text or "")
    windows = [tuple(ws[i:i + 5]) for i in range(len(ws) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    rng = random.Random(3)
    texts = [sentence(rng, rng.randint(0, 60), ["a", "b", "#c", "d|", "E"][:rng.randint(2, 5)]).replace("b a", "b\na")
             for _ in range(300)] + [row[1] for row in odd_rows()]
    docs = documents(spark, [(i, text, "en", "web") for i, text in enumerate(texts)])
    for row in Q.measure(docs).collect():
        expected = counts(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


@pytest.mark.parametrize(("k", "n", "p"), [(0, 300, 0.02), (3, 500, 0.01), (40, 90, 0.4), (7, 7, 0.5)])
def test_binomial_tail_is_exact(spark, k, n, p):
    expected = sum(math.comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1))
    got = spark.range(1).select(Q.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("double"), p)).collect()[0][0]
    assert got == pytest.approx(expected, rel=1e-6)


def test_cutoffs_reject_bad_documents_and_spare_good_ones(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 60) if i % 4 else sentence(rng, 30, ["$$$", "gold", "<b>", "now", "luck", "win", "***", "free"]),
             "en", "web") for i in range(4000)]
    # Few labelled documents in a second language: too few for a guarantee, so no learned rule applies there.
    rows += [(10_000 + i, row[1], "de", "web") for i, row in enumerate(rows[:40])]
    docs = documents(spark, rows)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 0).otherwise(1).alias("quality"))
    kept = {r.doc_id for r in Q.judge_documents(docs, labels).where("kept").collect()}
    failed = {r.doc_id for r in Q.measure(docs).where("base_failed").collect()}
    good = {i for i in range(4000) if i % 4} - failed
    assert len(good - kept) <= 0.02 * len(good)
    assert not {i for i in range(0, 4000, 4)} & kept
    assert {i for i in range(10_000, 10_040)} - failed <= kept


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(6, 1), (6, 0), (7, None), (None, 1)], "doc_id long, quality int")
    kept = Q.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns
    wanted = [r for r in docs.collect() if counts(r.text)[0] >= 10 and 5 * counts(r.text)[4] <= counts(r.text)[0]]
    assert as_rows(kept) == sorted(map(tuple, wanted), key=repr)
    assert Q.judge_documents(docs.limit(0), labels.limit(0)).count() == 0
    assert Q.keep_good_documents(docs.limit(0), labels).count() == 0
