"""Language identification by a small bidirectional recurrent network over bytes.

A text is cut into windows. Two gated recurrent layers read every window, one
forwards and one backwards; at each byte their states together give a
probability per language, and the mean over all bytes of the text decides. The
network is trained here, in numpy, by backpropagation through time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.samples import share, text_slices
from celltrace.llm.words import text_bytes

WINDOW = 64
HIDDEN = 8
BATCH = 1024
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, true lengths, text numbers) of the windows of all texts; short windows end in spaces."""
    raw, offsets = text_bytes(column)
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW)
    owner = np.repeat(np.arange(len(lengths)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + inner * WINDOW
    sizes = np.minimum(offsets[owner + 1] - starts, WINDOW)
    codes = np.concatenate([raw, np.full(WINDOW, 32, np.uint8)])[starts[:, None] + np.arange(WINDOW)]
    codes[np.arange(WINDOW) >= sizes[:, None]] = 32
    return codes, sizes, owner


@dataclass
class Layer:
    """One direction: gate inputs per byte (3h x 256: update, reset, candidate), recurrent weights (3h x h), outputs."""

    table: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    def step(self, codes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state (h x windows) for one byte of every window, and what the gradient needs."""
        h = len(state)
        given, fed = np.take(self.table, codes, axis=1, mode="clip"), self.recurrent @ state
        gates = given[:2 * h]
        gates += fed[:2 * h]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate = given[2 * h:]
        candidate += gates[h:] * fed[2 * h:]
        np.tanh(candidate, out=candidate)
        after = state - candidate
        after *= gates[:h]
        after += candidate
        return after, gates[:h], gates[h:], candidate, fed[2 * h:]

    def parts(self) -> list[np.ndarray]:
        return [self.table, self.recurrent, self.output]


@dataclass
class Network:
    forward: Layer
    backward: Layer
    bias: np.ndarray

    @classmethod
    def new(cls, languages: int, hidden: int = HIDDEN, seed: int = 0) -> Network:
        random = np.random.default_rng(seed)

        def layer() -> Layer:
            return Layer(*(random.normal(0, 0.3, shape).astype(np.float32)
                           for shape in ((3 * hidden, 256), (3 * hidden, hidden), (languages, hidden))))

        return cls(layer(), layer(), np.zeros(languages, np.float32))

    def _directions(self, steps: int) -> tuple[tuple[Layer, range], tuple[Layer, range]]:
        return (self.forward, range(steps)), (self.backward, range(steps - 1, -1, -1))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities at every byte: bytes of a window x languages x windows."""
        steps = np.ascontiguousarray(codes.T)
        logits = np.zeros((len(steps), len(self.bias), len(codes)), np.float32) + self.bias[:, None]
        for layer, order in self._directions(len(steps)):
            state = np.zeros((layer.recurrent.shape[1], len(codes)), np.float32)
            for t in order:
                state = layer.step(steps[t], state)[0]
                logits[t] += layer.output @ state
        logits -= logits.max(axis=1, keepdims=True)
        np.exp(logits, out=logits)
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def gradients(self, codes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradient of the weighted cross-entropy over all bytes, for `parts`."""
        steps = np.ascontiguousarray(codes.T)
        error = self.probabilities(codes)
        error[:, labels, np.arange(len(labels))] -= 1
        error *= weight.T[:, None, :] / weight.sum()
        result = []
        for layer, order in self._directions(len(steps)):
            result += self._through_time(layer, steps, order, error)
        return [*result, error.sum(axis=(0, 2))]

    @staticmethod
    def _through_time(layer: Layer, steps: np.ndarray, order: range, error: np.ndarray) -> list[np.ndarray]:
        h = layer.recurrent.shape[1]
        states, kept = [np.zeros((h, steps.shape[1]), np.float32)], []
        for t in order:
            state, *rest = layer.step(steps[t], states[-1])
            states.append(state)
            kept.append(rest)
        recurrent, output = np.zeros_like(layer.recurrent), np.zeros_like(layer.output)
        inputs = np.empty((len(steps), 3 * h, steps.shape[1]), np.float32)
        back = np.zeros_like(states[0])
        for i in range(len(order) - 1, -1, -1):
            t, before, (update, reset, candidate, fed) = order[i], states[i], kept[i]
            output += error[t] @ states[i + 1].T
            back = back + layer.output.T @ error[t]
            inner = back * (1 - update) * (1 - candidate ** 2)
            inputs[t] = np.concatenate([back * (before - candidate) * update * (1 - update),
                                        inner * fed * reset * (1 - reset), inner])
            through = inputs[t].copy()
            through[2 * h:] *= reset
            recurrent += through @ before.T
            back = back * update + layer.recurrent.T @ through
        flat = steps.reshape(-1)
        table = np.stack([np.bincount(flat, inputs[:, k].reshape(-1), minlength=256) for k in range(3 * h)])
        return [table.astype(np.float32), recurrent, output]

    def parts(self) -> list[np.ndarray]:
        return [*self.forward.parts(), *self.backward.parts(), self.bias]


def train(codes: np.ndarray, sizes: np.ndarray, labels: np.ndarray, languages: int, steps: int = 300,
          batch: int = 256, rate: float = 0.02) -> Network:
    """Fit a network to windows with the language number of each, by Adam; every language is drawn equally often."""
    network = Network.new(languages)
    random = np.random.default_rng(1)
    by_language = [np.flatnonzero(labels == k) for k in range(languages)]
    first = [np.zeros_like(p) for p in network.parts()]
    second = [np.zeros_like(p) for p in network.parts()]
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(own, -(-batch // languages)) for own in by_language])
        weight = (np.arange(WINDOW) < sizes[rows, None]).astype(np.float32)
        for p, g, m, v in zip(network.parts(), network.gradients(codes[rows], labels[rows], weight), first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return network


def identify_language(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      lang_col: str = "lang", examples: int = 400) -> DataFrame:
    """(id, lang_pred, score) per row of `docs`; the score is the mean probability of the predicted language.

    The network learns from about `examples` texts of each language in `labelled`; rows with a null language or text do
    not count. A text that is null or has no letter is `und` with score 0, and so is every text if nothing was learned.
    Repeated rows are predicted each; other columns are ignored.
    """
    known = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}  # as many rows as there are languages
    languages = sorted(counts)
    drawn = F.lit(False)
    for language in languages:
        drawn |= (F.col(lang_col) == language) & (share(id_col) < examples / counts[language])
    rows = known.filter(drawn).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).toArrow()
    network = None
    if languages:
        codes, sizes, owner = windows(rows["text"])
        number = {language: i for i, language in enumerate(languages)}
        network = train(codes, sizes, np.array([number[x.as_py()] for x in rows["lang"]])[owner], len(languages))

    def predict(batches):
        for batch in text_slices(batches, limit=1 << 20):
            best, score = _predict(network, languages, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = texts.select("id", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return texts.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def _predict(network: Network | None, languages: list[str], column: pa.Array) -> tuple[list[str], np.ndarray]:
    lettered = np.array([bool(x and _LETTER.search(x)) for x in column.to_pylist()], bool)
    if network is None or not lettered.any():
        return [UNKNOWN] * len(column), np.zeros(len(column))
    codes, sizes, owner = windows(column)
    sums = np.zeros((len(column), len(languages)))
    for at in range(0, len(codes), BATCH):
        part = slice(at, at + BATCH)
        chances = network.probabilities(codes[part])
        chances *= (np.arange(WINDOW)[:, None] < sizes[part])[:, None, :]
        np.add.at(sums, owner[part], chances.sum(axis=0).T)
    lengths = np.maximum(np.bincount(owner, sizes, minlength=len(column)), 1)
    best = sums.argmax(axis=1)
    score = np.where(lettered, sums[np.arange(len(best)), best] / lengths, 0.0)
    return [languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], np.clip(score, 0, 1)
