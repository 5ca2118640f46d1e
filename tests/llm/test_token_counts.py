"""Counts of split and remembered texts against whole texts given to the tokenizer."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest
import tokenizers
from made_up import documents, odd_documents, odd_rows, sentence

from marquee.llm import token_counts as C

# Made-up text with the white space, separators and special strings that could upset a split.
ALPHABET = ["a", "Bc", "'s", "'", "1", "22", ".", "!?", " ", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", " ", " ", "　",
            "é", "ź", "漢字", "😀", "<|endoftext|>", "<|", "\x00", "don't"]


@pytest.fixture(params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def spec(request) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer files")
    return (Path(os.environ["TOKENIZER_DIR"]) / request.param).read_text()


def whole(spec: str, texts: list[str | None]) -> list[int]:
    tokenizer = tokenizers.Tokenizer.from_str(spec)
    return [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_parts_add_up(spec):
    rng = random.Random(3)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 40))) for _ in range(3000)]
    counter = C.TokenCounter(spec)
    assert counter.count(texts) == whole(spec, texts)
    for length in (1, 7):
        split = [counter.split(text, length) for text in texts]
        assert ["".join(parts) for parts in split] == texts
        assert [sum(counter.count(parts)) for parts in split] == whole(spec, texts)
    assert counter.safe == any(len(parts) > 1 for parts in split)


def test_batches_hold_nearly_equal_sizes():
    rng = random.Random(4)
    texts = ["x" * rng.choice([0, 1, 10, 99]) for _ in range(2000)]
    batches = list(C.balanced_batches(enumerate(texts), 1000))
    assert [text for _, part in batches for text in part] == texts
    assert all(1000 <= sum(map(len, part)) < 1100 for _, part in batches[:-1])


def test_odd_documents(spark, spec):
    rows = [*odd_rows(), (20, "y" * 30_000, "en", "web"), (21, sentence(random.Random(5), 20_000), "en", "web")]
    docs = documents(spark, rows)
    got = sorted((map(tuple, C.count_tokens(docs, spec, batch_size=5000).collect())), key=repr)
    assert got == sorted(((r[0], len((r[1] or "").encode()), n) for r, n in zip(rows, whole(spec, [r[1] for r in rows]))), key=repr)
    odd = odd_documents(spark)
    assert C.count_tokens(odd, spec).count() == odd.count()
    assert C.count_tokens(odd.limit(0), spec).count() == 0
