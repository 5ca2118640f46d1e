"""SentencePiece encoding that knows which bytes of the text every piece came from.

Texts are normalised by the model's own compiled character map, always taking the longest
matching prefix, while recording for each normalised byte the source byte it stems from. Merging
works inside stretches that begin with a space, since no piece crosses from a word into the next
space; each distinct stretch is encoded once per task and then looked up. The running length
of the pieces leads back through the recorded places to their spans in the source.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: Distinct stretches remembered by a task; past this many it starts afresh.
REMEMBERED = 500_000
#: Rows encoded at a time within an Arrow batch.
BATCH_ROWS = 256
#: A stretch after its leading space: further spaces, then anything but spaces. The sign that
#: stands for a space in pieces is one.
STRETCH = re.compile(f"[ {SPACE}]([ {SPACE}]*[^ {SPACE}]*)")


class CharacterMap:
    """A compiled character map: a double-array trie of source prefixes and their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.replacements = blob[4 + size:]

    def longest(self, source: bytes, start: int) -> tuple[bytes, int] | None:
        """The replacement of the longest mapped prefix at ``start``, and the prefix's length."""
        found = None
        node = 0
        unit = self.units[0]
        for i in range(start, len(source)):
            node ^= self._offset(unit) ^ source[i]
            unit = self.units[node]
            if unit & 0x800000FF != source[i]:
                break
            if unit >> 8 & 1:
                value = self.units[node ^ self._offset(unit)] & 0x7FFFFFFF
                found = self.replacements[value:self.replacements.index(b"\0", value)], i + 1 - start
        return found

    @staticmethod
    def _offset(unit: int) -> int:
        return unit >> 10 << ((unit & 0x200) >> 6)

    def normalise(self, text: str) -> tuple[bytes, list[int]]:
        """The normalised bytes and, for every boundary between them, the source byte offset."""
        source = text.encode()
        if not self.units:
            return source, list(range(len(source) + 1))
        out, origin, at = bytearray(), [], 0
        while at < len(source):
            found = self.longest(source, at)
            if found is None:
                length = next((n for n in range(1, 5) if at + n == len(source) or source[at + n] & 0xC0 != 0x80), 1)
                found = source[at:at + length], length
            out += found[0]
            origin += [at] * len(found[0])
            at += found[1]
        return bytes(out), origin + [at]


class PieceEncoder:
    """Ids and source spans of whole texts, for one model."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.map = CharacterMap(spec.normalizer_spec.precompiled_charsmap)
        spec.normalizer_spec.precompiled_charsmap = b""  # texts reach the merges normalised
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        names = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        if spec.normalizer_spec.remove_extra_whitespaces or not spec.normalizer_spec.add_dummy_prefix:
            raise ValueError("the model must keep repeated spaces and add a space before the text")
        if not spec.trainer_spec.byte_fallback or any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("the model must spell unknown characters in bytes and have no pieces across words")
        #: Bytes of each piece, with three for the sign that stands for a space.
        self.sizes = np.array([1 if self.processor.is_byte(i) else len(name.encode()) for i, name in enumerate(names)])
        self.space = array("i", [self.processor.piece_to_id(SPACE)]).tobytes()
        #: Source bytes of each piece where the text is taken as it is and spaces alone are rewritten.
        self.plain = np.array([1 if self.processor.is_byte(i) else len(name.replace(SPACE, " ").encode())
                               for i, name in enumerate(names)], np.int32)
        self.known: dict[str, bytes] = {}

    def _learn(self, stretches: list[str]) -> None:
        """Remember the ids of a space followed by each stretch."""
        found = self.processor.encode(stretches, num_threads=1)
        self.known.update(zip(stretches, [array("i", ids).tobytes() or self.space for ids in found]))

    def _aligned(self, ids: np.ndarray, normalised: bytes, origin: list[int]) -> np.ndarray:
        """Source bytes under each piece of a text whose characters were rewritten."""
        widths = np.where(np.frombuffer(normalised, np.uint8) == 0x20, 3, 1)
        # Source offset at each byte of the text as pieces spell it, after the space added before it.
        places = np.concatenate([[0, 0, 0], np.repeat(origin[:-1], widths), origin[-1:]]).astype(np.int64)
        return np.diff(places[np.cumsum(self.sizes[ids])], prepend=0).astype(np.int32)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids and the number of source bytes that each of them covers."""
        rewritten = [self.map.normalise(text) if self.map.units or SPACE in text else None for text in texts]
        split = [STRETCH.findall(" " + (new[0].decode() if new else text)) if text else []
                 for text, new in zip(texts, rewritten)]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn([s for s in set(chain.from_iterable(split)) if s not in self.known])
        out = []
        for new, stretches in zip(rewritten, split):
            ids = np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32)
            if new:
                lengths = self._aligned(ids, *new)
            else:
                lengths = self.plain[ids]
                lengths[:1] -= 1  # the space before the text is not in the source
            out.append((ids, lengths))
        return out


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.empty(0, np.int32)]).astype(np.int32))


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, starts, ends): the pieces of each text, an end id last, with their byte spans.

    Ids are those of the sentencepiece library. Spans follow one another, ends exclusive, and
    cover the UTF-8 bytes of the source text; a piece that only stands for the space added before
    the text, and the end id, have empty spans. Null and empty texts have the end id alone. Other
    columns are ignored. ``model`` is the content of a model file, sent to the tasks with the code.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        end = np.asarray([encoder.processor.eos_id()], np.int32)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                ids, starts, ends = [], [], []
                for found, lengths in encoder.encode([text or "" for text in part.column(1).to_pylist()]):
                    covered = np.append(np.cumsum(lengths), np.sum(lengths))
                    ids.append(np.append(found, end))
                    ends.append(covered)
                    starts.append(np.append(covered[:-1] - lengths, covered[-1]))
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(ids), _lists(starts), _lists(ends)],
                                                 ["doc_id", "ids", "starts", "ends"])

    return docs.mapInArrow(encode, f"doc_id {kind}, ids array<int>, starts array<int>, ends array<int>")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that each row's ``ids`` stand for."""
    column = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                texts = [processor.decode(ids or []) for ids in part.column(column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*encoded_names, "text"])

    encoded_names = encoded.columns
    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("text", T.StringType())]))


def digests(decoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of decoded rows, for comparing runs."""
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(numbers.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
