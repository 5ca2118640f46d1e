"""Line removal against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random
import re

import pytest
from made_up import as_rows, documents, odd_documents, sentence

from marquee.llm import line_dedup as L

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def alike(a: list[str], b: list[str]) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(rows: list[tuple]) -> dict[int, list[int]]:
    seen, gone = [], {}
    for doc_id, text, *_ in sorted(rows):
        for i, line in enumerate(text.split("\n")):
            ws = WORD.findall(line)
            if not ws:
                continue
            if any(ws == other or min(len(ws), len(other)) >= 5 and alike(ws, other) for other in seen):
                gone.setdefault(doc_id, []).append(i)
            seen.append(ws)
    return gone


# Few different words make lines that hold the same neighbouring pairs in another order.
@pytest.mark.parametrize(("n_words", "longest"), [(20, 12), (3, 8), (2, 12)])
def test_removed_lines_match_brute_force(spark, n_words, longest):
    rng = random.Random(n_words)
    lines = [sentence(rng, rng.randint(1, longest), [f"w{i}" for i in range(n_words)]) for _ in range(150)]
    for line in lines[:60]:  # one word changed, added or left out
        ws = line.split()
        at = rng.randrange(len(ws))
        lines.append(" ".join(rng.choice([ws[:at] + ws[at + 1:], ws[:at] + ["new"] + ws[at:], ws[:at] + ["new"] + ws[at + 1:]])))
    rng.shuffle(lines)
    rows = [(i, "\n".join(lines[i * 5:i * 5 + 5]), "en", "web") for i in range(42)]
    got = {r.doc_id: r.lines for r in L.repeated_lines(documents(spark, rows)).collect()}
    assert got == expected(rows)


def test_texts_keep_their_other_lines(spark):
    docs = documents(spark, [(1, "a line of exactly six words\nshort\n\nshort", "en", "web"),
                             (2, "before\na line of just six words\nafter\n", "en", "web")])
    assert [r.text for r in L.remove_repeated_lines(docs).orderBy("doc_id").collect()] == [
        "a line of exactly six words\nshort\n", "before\nafter\n"]
    shuffled = L.remove_repeated_lines(docs, L.LineSettings(broadcast_rows=0))
    assert as_rows(shuffled) == as_rows(L.remove_repeated_lines(docs))


def test_short_lines_go_only_if_all_their_words_repeat(spark):
    docs = documents(spark, [(1, "Home\nAbout us\nTerms of use", "en", "web"), (2, "Home\n\nAbout them\n Terms  of use ", "en", "web")])
    assert [tuple(r) for r in L.repeated_lines(docs).select("doc_id", "lines").collect()] == [(2, [0, 3])]


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    left = L.remove_repeated_lines(docs)
    assert left.columns == docs.columns and left.count() == docs.count()
    texts = {(r.doc_id, r.lang, r.text) for r in left.collect()}
    assert (1, "en", None) in texts and (2, "en", "") in texts and (7, "de", "") in texts
    assert L.remove_repeated_lines(docs.limit(0)).count() == 0
