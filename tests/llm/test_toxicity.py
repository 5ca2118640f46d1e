"""Held-out accuracy on made-up texts, the gradients, and odd rows. The insults are invented words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from made_up import odd_documents, sentence
from pyspark.sql import functions as F

from marquee.llm import toxicity as T

INSULTS = ["grubbelish", "snotwicker", "plonkard", "vilescum"]


def made_up(rng: random.Random, n: int) -> tuple[list[str], list[int]]:
    texts, labels = [], []
    for i in range(n):
        ws = sentence(rng, rng.randint(5, 200)).split()
        if i % 3 == 0:
            at = rng.randrange(len(ws))
            ws[at:at] = ["you", rng.choice(INSULTS) + rng.choice(["", "s", "!"]), "and", rng.choice(INSULTS)]
        texts.append(" ".join(ws))
        labels.append(int(i % 3 == 0))
    return texts, labels


@pytest.fixture(scope="module")
def model():
    return T.train(*made_up(random.Random(13), 600))


def test_held_out_accuracy(model):
    texts, labels = made_up(random.Random(14), 600)
    right = (model.scorer.scores(texts) >= 0.5) == np.array(labels, bool)
    assert right.mean() > 0.97


def test_one_insult_late_in_a_long_text_counts(model):
    calm = sentence(random.Random(15), 20_000)
    assert model.scorer.scores([calm])[0] < 0.5 < model.scorer.scores([calm + " you vilescum and plonkard " + calm])[0]


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    network = T.Network({k: w.astype(np.float64) for k, w in T.Network.fresh(2).weights.items()})
    x, labels, importance = rng.normal(size=(6, 4, T.INPUTS)), np.array([1.0, 0, 1, 0]), np.array([0.3, 0.2, 0.1, 0.4])

    def loss() -> float:
        logits = network.forward(*network.project(x))[0]
        return float((importance * (np.log1p(np.exp(logits)) - labels * logits)).sum())

    found_all, of_x = network.gradients(x, labels, importance)
    for name, found, weight in [*((k, g, network.weights[k]) for k, g in found_all.items()), ("inputs", of_x, x)]:
        at = tuple(int(rng.integers(0, n)) for n in weight.shape)
        kept = weight[at]
        weight[at] = kept + 1e-2
        above = loss()
        weight[at] = kept - 1e-2
        below = loss()
        weight[at] = kept
        assert found[at] == pytest.approx((above - below) / 2e-2, abs=2e-4), name


def test_gradients_of_the_learned_vectors():
    vocabulary = T.Vocabulary(sorted(T.items_of("harbour") | T.items_of("anchor") | T.items_of("ember")))
    spelled = vocabulary.spell(["harbour", "anchor!", "arbour", "unknown", "", "ember", "ember"]).take(np.array([0, 1, 2, 4, 6]))
    rng = np.random.default_rng(3)
    learned, pull = rng.normal(size=(len(vocabulary), T.VECTOR)), rng.normal(size=(5, 2 * T.VECTOR))
    learned[0] = 0
    found = spelled.spread(pull, len(vocabulary))
    assert not found[0].any()
    for item in range(1, len(vocabulary)):
        moved = learned.copy()
        moved[item, 1] += 1.0
        assert found[item, 1] == pytest.approx(float(((spelled.vectors(moved) - spelled.vectors(learned)) * pull).sum()))


def plain_score(model: T.ToxicityModel, text: str) -> float:
    """The score by the formulas alone: one window, one word and one gate vector at a time."""
    sigmoid, w = (lambda x: 1 / (1 + np.exp(-x))), model.network.weights
    learned = w["vectors"].astype(np.float64)
    number, ws = model.vocabulary.numbers, text.lower().split()
    ws += [""] * (T.WINDOW - len(ws))

    def given(word: str) -> np.ndarray:
        word = word.strip(T.PUNCTUATION)
        own, parts = number.get("=" + word, 0), [number.get(s, 0) for s in T.sequences(word)]
        odds = [float(model.odds[p]) for p in parts]
        figures = [model.odds[own], max(odds), min(odds), sum(odds) / len(odds), min(len(word), 20) / 20]
        return np.concatenate([figures, learned[own], np.mean([learned[p] for p in parts], axis=0)])

    def states(side: str, inputs: list[np.ndarray]) -> list[np.ndarray]:
        n, h, out = T.HIDDEN, np.zeros(T.HIDDEN), []
        for x in inputs:
            a, b = x @ w[f"{side}_in"] + w[f"{side}_bias"], h @ w[f"{side}_state"]
            reset, keep = sigmoid(a[:n] + b[:n]), sigmoid(a[n:2 * n] + b[n:2 * n])
            h = keep * h + (1 - keep) * np.tanh(a[2 * n:] + reset * b[2 * n:])
            out.append(h)
        return out

    logits = []
    for at in sorted({*range(0, len(ws) - T.WINDOW, T.STRIDE), len(ws) - T.WINDOW}):
        inputs = [given(word) for word in ws[at:at + T.WINDOW]]
        both = np.array([np.concatenate(pair) for pair in zip(states("ahead", inputs), states("back", inputs[::-1])[::-1])])
        weight = np.exp(both @ w["attend"])
        logits.append(weight @ both / weight.sum() @ w["out"] + w["bias"][0])
    return float(sigmoid(model.scale[0] * max(logits) + model.scale[1]))


def test_scores_match_a_plain_scorer(model):
    texts = [*made_up(random.Random(16), 30)[0], "", "one", "You VILESCUM!", sentence(random.Random(17), 17)]
    assert model.scorer.scores(texts) == pytest.approx([plain_score(model, text) for text in texts], abs=1e-3)


def test_texts_without_spaces_enter_in_overlapping_pieces():
    text = "".join(random.Random(18).choices("abcdefgh", k=5000))
    ws = T.split_words(text)
    assert max(map(len, ws)) == T.LONGEST and ws[0] == text[:T.LONGEST]
    assert all(any(text[i:i + T.OVERLAP] in w for w in ws) for i in range(0, len(text) - T.OVERLAP))
    assert T.split_words("Short words stay") == ["short", "words", "stay"]


def test_windows_cover_every_word():
    for n in (0, 1, 15, 16, 17, 24, 25, 100):
        starts = T.window_starts(n)
        assert {p for s in starts for p in range(s, s + T.WINDOW)} >= set(range(n)) and starts.max() + T.WINDOW <= max(n, T.WINDOW)


def test_odd_rows_and_empty_tables(spark, model):
    docs = odd_documents(spark)
    scores = T.score_documents(docs, model).collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    labels = spark.createDataFrame([(6, 1), (6, 0), (7, None), (None, 1), (8, 0)], "doc_id long, toxic int")
    texts, toxic = T.sample_labelled(docs, labels)
    assert len(texts) == 3 and sorted(toxic) == [0, 0, 1]
    nothing = T.train(*T.sample_labelled(docs.limit(0), labels))
    assert T.score_documents(docs, nothing).where(F.col("score") < 0.5).count() == docs.count()
    assert T.score_documents(docs.limit(0), model).count() == 0
