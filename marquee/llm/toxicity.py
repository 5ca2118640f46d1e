"""Toxicity scores from a small bidirectional recurrent network, trained in numpy.

A word enters as a learned vector of its own, the mean of the learned vectors of its character
sequences, and a few numbers: how much more often toxic than clean training documents hold the word, and the same for
its sequences, so that unseen forms of known insults are recognised. Windows of words run through
gated recurrent units in both directions; attention pools a window's states into one score. Windows overlap by half
and cover the whole text, and the highest window decides a document, scaled by a logistic fit.

Labels belong to documents. Training therefore alternates between picking the window of each
document that looks most toxic so far and fitting the network to these windows. The evidence of
a training document's words comes from the other half of the training documents, so that the
network learns how far to trust it. Some training documents only serve to fit the scale of the scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 16
STRIDE = 8
HIDDEN = 8
FIGURES = 5
#: Length of the learned vectors, one for the word and one for its character sequences.
VECTOR = 4
INPUTS = FIGURES + 2 * VECTOR
#: Words and sequences in fewer training documents have no vector of their own.
LEAST_DOCUMENTS = 2
#: One training document in so many only serves to fit the scale of the scores.
HELD_BACK = 5
#: Longer words, as in texts without spaces, enter in pieces that overlap.
LONGEST, OVERLAP = 64, 16
PUNCTUATION = ".,;:!?…*&%$#|\"'()[]{}<>-_/\\"
#: Distinct words remembered by a task; past this many it starts afresh.
REMEMBERED = 400_000
#: Windows scored at a time.
SCORED = 4096


@dataclass(frozen=True)
class TrainingSettings:
    """At most this many labelled documents of each class are used for training, chosen by a hash
    of their ids, and none longer than ``most_chars``, which bounds the driver's memory."""

    toxic_documents: int = 800
    clean_documents: int = 1600
    most_chars: int = 20_000
    rounds: int = 3
    passes: int = 5
    vector_step: float = 0.01
    seed: int = 5


def sequences(word: str) -> list[str]:
    """Runs of four characters, the ends of the word marked; shorter words are one run."""
    marked = f"<{word}>"
    return [marked[i:i + 4] for i in range(max(1, len(word) - 1))]


def split_words(text: str | None) -> list[str]:
    words = (text or "").lower().split()
    if max(map(len, words), default=0) > LONGEST:
        words = [w[i:i + LONGEST] for w in words for i in range(0, max(1, len(w) - OVERLAP), LONGEST - OVERLAP)]
    return words


@dataclass
class Spelled:
    """Words by the numbers of their items: ``own`` for the whole word, ``parts`` for its character sequences.

    The parts of all words stand in one array, ``sizes`` of them for each word.
    """

    own: np.ndarray
    parts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, at: np.ndarray) -> Spelled:
        sizes = self.sizes[at]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return Spelled(self.own[at], self.parts[np.repeat(self.starts[at], sizes) + within], sizes, self.lengths[at])

    def figures(self, odds: np.ndarray) -> np.ndarray:
        """The evidence for each word: its own, and the highest, lowest and mean of its sequences; and its length."""
        of = odds[self.parts]
        return np.stack([odds[self.own], np.maximum.reduceat(of, self.starts), np.minimum.reduceat(of, self.starts),
                         np.add.reduceat(of, self.starts) / self.sizes, np.minimum(self.lengths, 20) / 20], axis=1).astype(np.float32)

    def vectors(self, learned: np.ndarray) -> np.ndarray:
        """The learned vector of each word, then the mean of those of its sequences."""
        return np.concatenate([learned[self.own], np.add.reduceat(learned[self.parts], self.starts) / self.sizes[:, None]], axis=1).astype(
            learned.dtype)

    def spread(self, pull: np.ndarray, items: int) -> np.ndarray:
        """Gradients of the learned vectors, from those of ``vectors``; item 0, which stands for all unknown ones, stays zero."""
        out = np.zeros((items, VECTOR), pull.dtype)
        np.add.at(out, self.own, pull[:, :VECTOR])
        np.add.at(out, self.parts, np.repeat(pull[:, VECTOR:] / self.sizes[:, None], self.sizes, axis=0))
        out[0] = 0
        return out


def items_of(word: str) -> set[str]:
    """A word without its outer punctuation, marked as a whole, and its character sequences."""
    return {f"={word}", *sequences(word)}


class Vocabulary:
    """Numbers of known words and character sequences, from 1."""

    def __init__(self, items: list[str]):
        self.numbers = {item: i for i, item in enumerate(items, 1)}

    def __len__(self) -> int:
        return len(self.numbers) + 1

    def spell(self, words: list[str]) -> Spelled:
        plain = [w.strip(PUNCTUATION) for w in words]
        runs = list(map(sequences, plain))

        def number(items) -> np.ndarray:
            return np.fromiter(map(self.numbers.get, items, repeat(0)), np.int64)

        return Spelled(number("=" + w for w in plain), number(chain.from_iterable(runs)),
                       np.fromiter(map(len, runs), np.int64), np.fromiter(map(len, plain), np.int64))

    def odds(self, toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> np.ndarray:
        """Log-odds of toxic against clean documents for each item; weak evidence counts as none."""
        a, b = (np.array([0, *map(of.__getitem__, self.numbers)], np.float64) for of in (toxic, clean))
        found = np.log((a + 0.5) / (n_toxic + 1)) - np.log((b + 0.5) / (n_clean + 1))
        known = (a + b > 1) & (np.abs(found) > 0.5)
        return np.where(known, np.clip(found * (a + b) / (a + b + 2), -5, 5) / 3, 0).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    """Weights by name: learned vectors of words and sequences; input, recurrent and bias of the units of each
    direction; attention; output."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int, items: int = 1) -> Network:
        rng = np.random.default_rng(seed)
        weights = {"attend": rng.normal(0, 0.3, 2 * HIDDEN), "out": rng.normal(0, 0.3, 2 * HIDDEN), "bias": np.zeros(1),
                   "vectors": rng.normal(0, 0.1, (items, VECTOR)) * (np.arange(items) > 0)[:, None]}
        for side in ("ahead", "back"):
            weights[f"{side}_in"] = rng.normal(0, 0.5, (INPUTS, 3 * HIDDEN))
            weights[f"{side}_state"] = rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))
            weights[f"{side}_bias"] = np.zeros(3 * HIDDEN)
        return cls({k: w.astype(np.float32) for k, w in weights.items()})

    def project(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What words add to the gates in both directions, computed once for each distinct word."""
        return tuple(inputs @ self.weights[f"{s}_in"] + self.weights[f"{s}_bias"] for s in ("ahead", "back"))

    def _run(self, side: str, given: np.ndarray, trace: list | None) -> np.ndarray:
        """States after every step; given: (steps, windows, 3 * HIDDEN)."""
        weight, h = self.weights[f"{side}_state"], np.zeros((given.shape[1], HIDDEN), np.float32)
        states = np.empty((len(given), given.shape[1], HIDDEN), np.float32)
        for t in range(len(given)) if side == "ahead" else reversed(range(len(given))):
            own = h @ weight
            gates = _sigmoid(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            if trace is not None:
                trace.append((t, h, own, reset, keep, new))
            h = new + keep * (h - new)
            states[t] = h
        return states

    def forward(self, ahead: np.ndarray, back: np.ndarray, traces: tuple[list, list] | None = None):
        """Window logits, with what ``gradients`` needs."""
        states = np.concatenate([self._run("ahead", ahead, traces and traces[0]), self._run("back", back, traces and traces[1])], axis=2)
        attention = np.exp(np.clip(states @ self.weights["attend"], -30, 30))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", attention, states)
        return pooled @ self.weights["out"] + self.weights["bias"], states, attention, pooled

    def gradients(self, inputs: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the weighted logistic loss, by the weights of the units and by ``inputs``: (steps, windows, INPUTS)."""
        traces: tuple[list, list] = ([], [])
        logits, states, attention, pooled = self.forward(*self.project(inputs), traces)
        wrong = (_sigmoid(logits) - labels) * importance
        of_inputs = np.zeros_like(inputs)
        out = {"bias": wrong.sum(keepdims=True), "out": pooled.T @ wrong}
        pull = wrong[:, None] * self.weights["out"]
        felt = np.einsum("tnh,nh->tn", states, pull)
        energy = attention * (felt - (attention * felt).sum(axis=0))
        out["attend"] = np.einsum("tn,tnh->h", energy, states)
        of_states = attention[:, :, None] * pull + energy[:, :, None] * self.weights["attend"]
        for side, trace, part in (("ahead", traces[0], slice(0, HIDDEN)), ("back", traces[1], slice(HIDDEN, None))):
            weight = self.weights[f"{side}_state"]
            of_weight, of_given = np.zeros_like(weight), np.zeros((*inputs.shape[:2], 3 * HIDDEN), inputs.dtype)
            later = np.zeros_like(trace[0][1])
            for t, h, own, reset, keep, new in reversed(trace):
                now = of_states[t, :, part] + later
                of_new = now * (1 - keep) * (1 - new ** 2)
                of_gates = np.concatenate([of_new * own[:, 2 * HIDDEN:] * reset * (1 - reset), now * (h - new) * keep * (1 - keep)], axis=1)
                of_given[t] = np.concatenate([of_gates, of_new], axis=1)
                of_own = np.concatenate([of_gates, of_new * reset], axis=1)
                of_weight += h.T @ of_own
                later = now * keep + of_own @ weight.T
            out[f"{side}_state"], out[f"{side}_bias"] = of_weight, of_given.sum(axis=(0, 1))
            out[f"{side}_in"] = np.einsum("tnf,tng->fg", inputs, of_given)
            of_inputs += of_given @ self.weights[f"{side}_in"].T
        return out, of_inputs


def window_starts(n_words: int) -> np.ndarray:
    """Starts of overlapping windows that cover all words; the last one ends with the text."""
    last = max(0, n_words - WINDOW)
    return np.append(np.arange(0, last, STRIDE), last)


@dataclass
class ToxicityModel:
    """Known words with their evidence and the network, with the logistic scale that turns a highest window logit into a score."""

    vocabulary: Vocabulary
    odds: np.ndarray
    network: Network
    scale: tuple[float, float] = (1.0, 0.0)

    @cached_property
    def scorer(self) -> Scorer:
        """Kept with the model, so that the tasks of one worker share what they learned about words."""
        return Scorer(self)

    def inputs(self, words: list[str]) -> np.ndarray:
        """What the network is given for each word."""
        spelled = self.vocabulary.spell(words)
        return np.concatenate([spelled.figures(self.odds), spelled.vectors(self.network.weights["vectors"])], axis=1)


class Scorer:
    """Scores texts and remembers what words add to the network's gates."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}  # the empty word fills up short texts
        #: Gate inputs by word number, ahead and back; rows past the known words are spare.
        self.gates = [np.repeat(g, 1024, axis=0) for g in self.model.network.project(self.model.inputs([""]))]

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        start, end = len(self.known), len(self.known) + len(words)
        if end > len(self.gates[0]):
            self.gates = [np.concatenate([g, np.empty((end, g.shape[1]), np.float32)]) for g in self.gates]
        for gates, new in zip(self.gates, self.model.network.project(self.model.inputs(words))):
            gates[start:end] = new
        self.known.update(zip(words, range(start, end)))

    def highest(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The highest window logit of each text, given as words, and where that window starts."""
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn([w for w in set().union(*texts) if w not in self.known])
        rows, starts = [], [window_starts(len(ws)) for ws in texts]
        for ws, at in zip(texts, starts):
            ids = np.zeros(max(len(ws), WINDOW), np.int64)
            ids[:len(ws)] = np.fromiter(map(self.known.__getitem__, ws), np.int64, len(ws))
            rows.append(ids[at[:, None] + np.arange(WINDOW)])
        windows = np.concatenate(rows).T
        logits = np.concatenate([self.model.network.forward(*[g[windows[:, i:i + SCORED]] for g in self.gates])[0]
                                 for i in range(0, windows.shape[1], SCORED)])
        ends = np.cumsum([len(at) for at in starts])
        best = [int(np.argmax(logits[end - len(at):end])) for at, end in zip(starts, ends)]
        return (np.array([logits[end - len(at) + b] for at, end, b in zip(starts, ends, best)]),
                np.array([at[b] for at, b in zip(starts, best)]))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        slope, shift = self.model.scale
        return _sigmoid(slope * self.highest([split_words(t) for t in texts])[0].astype(np.float64) + shift)


def _fit_scale(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on one number, with a slight pull of the slope towards zero."""
    spread = float(logits.std()) or 1.0
    x, weights = np.stack([logits / spread, np.ones_like(logits)], axis=1).astype(float), np.zeros(2)
    for _ in range(100):
        p = _sigmoid(x @ weights)
        slope = x.T @ (p - labels) + 0.1 * weights
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), slope)
        weights = weights - step / max(1.0, np.abs(step).max())  # short steps, as whole ones can overshoot
    return float(max(weights[0] / spread, 1e-3)), float(weights[1])


def train(texts: list[str], labels: list[int], settings: TrainingSettings = TrainingSettings()) -> ToxicityModel:
    """Fit a model to labelled texts; without both classes, every text gets their one label's rate."""
    truth = np.array(labels, np.float32)
    if not 0 < truth.sum() < len(truth):
        shift = 4.0 if len(truth) and truth.all() else -4.0
        return ToxicityModel(Vocabulary([]), np.zeros(1, np.float32), Network.fresh(settings.seed), (0.0, shift))
    words = [split_words(t) for t in texts]
    counts = [[Counter(), Counter()] for _ in range(2)]
    for i, ws in enumerate(words):
        counts[i % 2][int(labels[i])].update(set().union(*map(items_of, {w.strip(PUNCTUATION) for w in set(ws)} - {""})))
    n = [[int((truth[half::2] == label).sum()) for label in (0, 1)] for half in range(2)]
    every = sum((of for half in counts for of in half), Counter())
    vocabulary = Vocabulary(sorted(item for item, seen in every.items() if seen >= LEAST_DOCUMENTS))
    network = Network.fresh(settings.seed, len(vocabulary))
    # The evidence for the documents of one half is that of the other.
    other = [ToxicityModel(vocabulary, vocabulary.odds(counts[1 - h][1], counts[1 - h][0], n[1 - h][1], n[1 - h][0]), network)
             for h in range(2)]
    half = np.arange(len(words)) % 2
    importance = np.where(truth == 1, 0.5 / truth.sum(), 0.5 / (len(truth) - truth.sum())).astype(np.float32) * len(truth)

    distinct = sorted(set().union([""], *words))
    number, spelled = {w: i for i, w in enumerate(distinct)}, vocabulary.spell(distinct)
    figures = np.stack([spelled.figures(model.odds) for model in other])
    numbered = [np.array([number[w] for w in ws] + [number[""]] * (WINDOW - len(ws))) for ws in words]
    # The first windows are those with the strongest single word.
    start = np.array([max(0, min(int(figures[h, ws, :2].max(axis=1).argmax()) - WINDOW // 2, len(ws) - WINDOW))
                      for h, ws in zip(half, numbered)])
    rng = np.random.default_rng(settings.seed)
    fitted = np.flatnonzero(np.arange(len(words)) % HELD_BACK != HELD_BACK - 1)
    mean = {k: np.zeros_like(w) for k, w in network.weights.items()}
    square = {k: np.zeros_like(w) for k, w in network.weights.items()}
    summed = np.zeros_like(network.weights["vectors"])
    step, logits = 0, np.zeros(len(words), np.float32)
    for _ in range(settings.rounds):
        chosen = np.array([ws[at:at + WINDOW] for at, ws in zip(start, numbered)])
        for _ in range(settings.passes):
            for part in np.array_split(rng.permutation(fitted), max(1, len(fitted) // 64)):
                step += 1
                met, place = np.unique(chosen[part].T, return_inverse=True)
                place, given = place.reshape(WINDOW, len(part)), spelled.take(met)
                # Half of the words come without their vectors, as unknown words do.
                shown = (rng.random(len(met)) < 0.5).astype(np.float32)[:, None]
                vectors = given.vectors(network.weights["vectors"]) * shown
                inputs = np.concatenate([figures[half[part], chosen[part].T], vectors[place]], axis=2).astype(np.float32)
                found, of_inputs = network.gradients(inputs, truth[part], importance[part] / len(part))
                pull = np.zeros_like(vectors)
                np.add.at(pull, place, of_inputs[:, :, FIGURES:])
                summed += (of_vectors := given.spread(pull * shown, len(vocabulary))) ** 2
                network.weights["vectors"] -= settings.vector_step * of_vectors / (np.sqrt(summed) + 1e-6)
                for k, g in found.items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    network.weights[k] -= 0.01 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
        for h in range(2):
            mine = np.flatnonzero(half == h)
            logits[mine], start[mine] = Scorer(other[h]).highest([words[i] for i in mine])
    unseen = np.setdiff1d(np.arange(len(words)), fitted)
    both = [counts[0][label] + counts[1][label] for label in (0, 1)]
    return ToxicityModel(vocabulary, vocabulary.odds(both[1], both[0], n[0][1] + n[1][1], n[0][0] + n[1][0]), network,
                         _fit_scale(logits[unseen], truth[unseen]))


def sample_labelled(docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()) -> tuple[list[str], list[int]]:
    """Texts and labels of a bounded sample of both classes; ``labels`` holds (doc_id, toxic).

    A document labelled twice counts as toxic if any label says so.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id").limit(most)
              for label, most in ((1, settings.toxic_documents), (0, settings.clean_documents))]
    # The hint is safe: the sample has a fixed most number of rows.
    texts = docs.where(F.length("text") <= settings.most_chars).select("doc_id", "text").join(
        F.broadcast(picked[0].union(picked[1])), "doc_id").collect()
    texts = sorted({(row["doc_id"], row["text"], row["toxic"]) for row in texts})
    return [text for _, text, _ in texts], [toxic for _, _, toxic in texts]


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) from 0 to 1 for every row of ``docs``; null counts as empty. Only texts are looked at."""
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value.scorer
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scorer.scores(part.column(1).to_pylist()))], ["doc_id", "score"])

    return docs.mapInArrow(score, f"doc_id {kind}, score double")
