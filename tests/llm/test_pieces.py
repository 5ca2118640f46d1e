"""Ids against the sentencepiece library, spans against the source, and the character map against its own normaliser."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from made_up import odd_documents, odd_rows, sentence
from sentencepiece import sentencepiece_model_pb2

from marquee.llm import pieces as P
from marquee.llm.queries import tokenizer_model

TEXTS = [r[1] or "" for r in odd_rows()] + [
    " lead", "trail ", "two  spaces   three", "▁ already ▁▁ escaped▁", "tab\tline\n\nend", "日本語のテキスト", "ﬁne ① Ａｂｃ e\u0301 \u3000 x",
    "</s> <unk> <s>", "<0x41>", "\u200b zero", "x" * 5000, " " * 3000, "🙂🙂 naïve"]


@pytest.fixture(scope="module")
def model() -> bytes:
    import os
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of tokenizer models")
    return tokenizer_model()


def check(model: bytes, texts: list[str]) -> None:
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    encoder = P.PieceEncoder(model)
    for text, (ids, lengths) in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == library.encode(text), text[:50]
        assert lengths.sum() == len(text.encode()) and (lengths >= 0).all(), text[:50]


def test_ids_match_the_library_and_spans_cover_the_text(model):
    rng = random.Random(17)
    bits = [" ", "  ", "\n", "▁", "a", "the", "é", "ß", "日", "1", ".", "\u0301", "😀", "ing"]
    check(model, TEXTS + ["".join(rng.choice(bits) for _ in range(rng.randint(1, 30))) for _ in range(3000)])


def test_pieces_stand_for_the_bytes_under_them(model):
    encoder = P.PieceEncoder(model)
    text = "The harbour café\nopens  at nine"
    ids, lengths = encoder.encode([text])[0]
    at = 0
    for i, n in zip(ids.tolist(), lengths.tolist()):
        if not encoder.processor.is_byte(i):
            piece = encoder.processor.id_to_piece(i).replace("▁", " ")
            assert (piece if at else piece[1:]).encode() == text.encode()[at:at + n]
        at += n


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc", "nfkc_cf"])
def test_rewritten_characters_keep_their_source(model, rule):
    made = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.ModelProto.FromString(made.serialized_model_proto()).normalizer_spec
    table = P.CharacterMap(spec.precompiled_charsmap)
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=False, escape_whitespaces=False,
                                                    remove_extra_whitespaces=False)
    for text in TEXTS:
        out, origin = table.normalise(text)
        assert out.decode() == library.normalize(text)
        assert origin == sorted(origin) and len(origin) == len(out) + 1 and origin[-1] == len(text.encode())
    changed = sentencepiece_model_pb2.ModelProto.FromString(model)
    changed.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    check(changed.SerializeToString(), TEXTS)


def test_round_trip_of_documents(spark, model):
    docs = odd_documents(spark)
    encoded = P.encode_documents(docs, model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = sorted([(r.doc_id, r.text or "") for r in docs.collect()], key=repr)
    back = P.decode_documents(encoded, model).collect()
    assert sorted([(r.doc_id, r.text) for r in back], key=repr) == sorted(
        [(i, library.decode(library.encode(t, add_eos=True))) for i, t in texts], key=repr)
    assert all(r.starts[-1] == r.ends[-1] and r.starts[1:] == r.ends[:-1] for r in back)
    assert P.digests(P.decode_documents(encoded.limit(0), model)).count() == 0


def test_long_documents_are_encoded_whole(model):
    text = sentence(random.Random(18), 200_000)
    check(model, [text])
