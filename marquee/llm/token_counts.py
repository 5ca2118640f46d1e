"""Token counts of whole texts, without keeping any token.

Texts are counted in batches of nearly equal bytes, whatever their number and length: short ones share a
batch, and long ones are split over several. Splits stand before white space that follows
another character. A byte-level tokenizer always starts a new token there, so the counts of the parts add up to that of
the text. For the same reason each distinct stretch between two such places has one count, which a task remembers.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame

#: White space with the characters after it, and white space at the end of a text.
STRETCH = re.compile(r"\s*\S+|\s+")
SAFE_PLACE = re.compile(r"(?<=\S)(?=[ \n])")
#: Characters that count as white space for Python but not for tokenizers.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Longest stretch that is remembered, and their number; past it a task starts afresh.
REMEMBERED_LENGTH, REMEMBERED = 64, 500_000


def splits_are_safe(spec: dict) -> bool:
    """True if the tokenizer always starts a new token at white space after another character."""
    before = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens") or []
    return (spec.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not any(t["lstrip"] or t["rstrip"] or t["single_word"]
                                                               or re.search(r"\s", t["content"]) for t in added))


class TokenCounter:
    """Counts tokens for one tokenizer, given as the content of its file.

    Special strings inside a text count as the tokenizer reads them by default; nothing is added,
    cut off or padded.
    """

    def __init__(self, spec: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.safe = splits_are_safe(json.loads(spec))
        self.known: dict[str, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(found) for found in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def split(self, text: str, length: int) -> list[str]:
        """Parts of about ``length`` characters; longer where no split is safe."""
        if len(text) <= length or not self.safe or SEPARATORS.search(text):
            return [text]
        parts, start = [], 0
        while found := SAFE_PLACE.search(text, start + length):
            parts.append(text[start:found.start()])
            start = found.start()
        return [*parts, text[start:]]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text of a batch."""
        if not self.safe:
            return self._encode(texts)
        stretches = [[text] if SEPARATORS.search(text) else STRETCH.findall(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({s for s in chain.from_iterable(stretches) if s not in self.known})
        counts = dict(zip(new, self._encode(new)))
        self.known.update((s, n) for s, n in counts.items() if len(s) <= REMEMBERED_LENGTH)
        return [sum(self.known[s] if s in self.known else counts[s] for s in found) for found in stretches]


def balanced_batches(parts: Iterator[tuple[int, str]], size: int) -> Iterator[tuple[list[int], list[str]]]:
    """Consecutive (row, text) pairs in batches that end once they hold ``size`` characters."""
    rows, texts, held = [], [], 0
    for row, text in parts:
        rows.append(row)
        texts.append(text)
        held += len(text)
        if held >= size:
            yield rows, texts
            rows, texts, held = [], [], 0
    if rows:
        yield rows, texts


def count_tokens(docs: DataFrame, spec: str, batch_size: int = 1_000_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs``, in UTF-8 bytes and tokens of the whole text.

    Null and empty texts have none of either. Repeated rows are counted each; other columns are
    ignored. ``spec`` is the content of a tokenizer's file, sent to the tasks with the code, and
    ``batch_size`` the number of characters encoded at a time.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core for each task
        counter = TokenCounter(spec)
        for batch in batches:
            n_bytes, n_tokens = np.zeros((2, batch.num_rows), np.int64)

            def parts() -> Iterator[tuple[int, str]]:
                for row, text in enumerate(batch.column(1)):
                    text = text.as_py() or ""
                    n_bytes[row] = len(text.encode())
                    for part in counter.split(text, batch_size):
                        yield row, part

            for rows, texts in balanced_batches(parts(), batch_size):
                np.add.at(n_tokens, rows, counter.count(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_bytes), pa.array(n_tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    return docs.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
