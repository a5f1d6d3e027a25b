"""Toxicity by the nearest labelled examples.

Texts are TF-IDF vectors over all words of the examples. Words that toxic examples
have more often than chance weigh more, so they decide wherever they occur; texts
without them are compared by their other words. A search works out the cosines with
all examples, frequent words by matrix product and the others by their lists of
examples, so the neighbours are exact. Their distance-weighted votes, set against the
examples' own labels, give the score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.samples import fit_calibration, sample_labels, sigmoid, text_slices
from celltrace.llm.words import LETTERS, hash_words

#: Texts that are compared with the examples at a time.
BATCH = 64

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the examples' words, ascending, the weight of each, and the weight of a word that no example has."""

    words: np.ndarray
    weights: np.ndarray
    unknown: float

    def vector(self, hashes: np.ndarray) -> Vector:
        """(word numbers, weights) of a text given by its word hashes; with its unknown words, the weights have length one."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0)
        words, counts = np.unique(hashes, return_counts=True)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        weights = (1 + np.log(counts)) * np.where(known, self.weights[at], self.unknown)
        return at[known], weights[known] / max(np.sqrt(weights @ weights), 1e-12)


def weigh_words(texts: list[np.ndarray], labels: np.ndarray) -> Vocabulary:
    """All words of the texts: inverse document frequency, times a factor that grows with the word's excess in toxic texts."""
    found = [np.unique(x) for x in texts]
    words, number = np.unique(np.concatenate([*found, np.zeros(0, np.uint64)]), return_inverse=True)
    toxic = np.repeat(labels, [len(x) for x in found]).astype(float)
    n, positives = len(labels), labels.sum()
    df = np.bincount(number, minlength=len(words))
    expected = df * positives / max(n, 1)
    spread = expected * (1 - df / max(n, 1)) * (1 - positives / max(n, 1))
    # One more in the variance keeps words of one or two texts from counting as toxic.
    excess = np.maximum(np.bincount(number, toxic, minlength=len(words)) - expected, 0) / np.sqrt(spread + 1)
    return Vocabulary(words, (np.log((n + 1) / (df + 1)) + 1) * (1 + excess ** 4), float(np.log(n + 1) + 1))


class ExampleIndex:
    """Examples as distinct vectors with their label counts, to be looked up by word.

    `population` has the numbers of labelled texts without and with toxicity that the examples were drawn from.
    """

    def __init__(self, vocabulary: Vocabulary, ids: list[int], texts: list[np.ndarray], labels: np.ndarray,
                 population: tuple[int, int], nearest: int = 16):
        self.vocabulary, self.nearest = vocabulary, nearest
        merged: dict[bytes, list] = {}
        own = []
        for i in np.argsort(ids, kind="stable"):
            terms, weights = vocabulary.vector(texts[i])
            if len(terms):
                key = hashlib.sha256(terms.tobytes() + weights.round(12).tobytes()).digest()
                entry = merged.setdefault(key, [(terms, weights), 0, 0, ids[i], len(merged)])
                entry[1] += 1
                entry[2] += int(labels[i])
                own.append((entry[4], int(labels[i])))
        entries = list(merged.values())
        vectors = [e[0] for e in entries]
        self.votes = np.array([[e[1], e[2]] for e in entries], float).reshape(-1, 2)
        self.ids = np.array([e[3] for e in entries], np.int64)
        self._by_word(vectors)
        self.share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = (population[1] + 1) / (sum(population) + 2)
        self.slope, self.offset = self._calibrate(vectors, own)
        # The examples may hold another share of toxic texts than those they were drawn from.
        self.offset += float(np.log(self.base / (1 - self.base)) - np.log(self.share / (1 - self.share)))

    def _by_word(self, vectors: list[Vector]) -> None:
        """Matrix of the words that a tenth of the examples have; for the others, the examples of each word."""
        terms = np.concatenate([*(t for t, _ in vectors), np.zeros(0, np.int64)])
        weights = np.concatenate([*(w for _, w in vectors), np.zeros(0)])
        owner = np.repeat(np.arange(len(vectors)), [len(t) for t, _ in vectors])
        size = np.bincount(terms, minlength=len(self.vocabulary.words))
        frequent = size * 10 > len(vectors)
        self.column = np.where(frequent, np.cumsum(frequent) - 1, -1)
        column = self.column[terms]
        self.matrix = np.zeros((frequent.sum(), len(vectors)))
        self.matrix[column[column >= 0], owner[column >= 0]] = weights[column >= 0]
        order = np.argsort(terms, kind="stable")
        order = order[column[order] < 0]
        self.owners, self.shares = owner[order], weights[order]
        self.bounds = np.concatenate([[0], np.cumsum(np.where(frequent, 0, size))])

    def search(self, vectors: list[Vector]) -> Iterator[Vector]:
        """(entries, cosines) of the nearest examples of each vector, nearest first; equal cosines by id."""
        for at in range(0, len(vectors), BATCH):
            part = vectors[at:at + BATCH]
            frequent = np.zeros((len(part), len(self.matrix)))
            for row, (terms, weights) in zip(frequent, part, strict=True):
                column = self.column[terms]
                row[column[column >= 0]] = weights[column >= 0]
            for cosines, (terms, weights) in zip(frequent @ self.matrix, part, strict=True):
                first, last = self.bounds[terms], self.bounds[terms + 1]
                spans = [slice(a, b) for a, b in zip(first.tolist(), last.tolist()) if a < b]
                if spans:
                    shares = np.concatenate([self.shares[x] for x in spans]) * np.repeat(weights, last - first)
                    cosines += np.bincount(np.concatenate([self.owners[x] for x in spans]), shares, len(cosines))
                least = np.partition(cosines, -self.nearest)[-self.nearest] if len(cosines) > self.nearest else 0
                found = np.flatnonzero(cosines >= least)
                found = found[cosines[found] > 0]
                found = found[np.lexsort((found, -cosines[found]))[:self.nearest]]
                yield found, cosines[found]

    def vote(self, found: np.ndarray, cosines: np.ndarray, own: tuple[int, int] | None = None) -> float:
        """Share of toxic examples among the neighbours, nearer ones counting more; `own` (entry, label) is left out."""
        votes = self.votes[found]
        if own is not None:
            votes[found == own[0]] -= [1, own[1]]
        near = 1 / (1.05 - np.minimum(cosines, 1.0)) ** 2
        return float((near @ votes[:, 1] + self.share) / (near @ votes[:, 0] + 1))

    def _calibrate(self, vectors: list[Vector], own: list[tuple[int, int]]) -> tuple[float, float]:
        if len({y for _, y in own}) < 2:
            return 4.0, -2.0
        near = list(self.search(vectors))
        return fit_calibration(np.array([self.vote(*near[x[0]], own=x) for x in own]), np.array([y for _, y in own]))

    def score(self, texts: list[np.ndarray]) -> Iterator[tuple[float, list[int]]]:
        """Per text, given by its word hashes: the probability of being toxic, and the ids of the three nearest examples."""
        for found, cosines in self.search([self.vocabulary.vector(x) for x in texts]):
            if len(found):
                yield float(sigmoid(np.array(self.slope * self.vote(found, cosines) + self.offset))), self.ids[found[:3]].tolist()
            else:
                yield float(self.base), []


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", examples: int = 12_000) -> DataFrame:
    """(id, score, evidence) per row of `docs`: the probability that the label is 1, and ids of the nearest examples.

    `labelled` has the columns id (an integer) and label (0 or 1; others are
    ignored); the index holds `examples` of them, give or take a tenth, and of the rarer label all up to half of that. A
    text without any word of the examples, also a null or empty one, gets the share of toxic labels, and no evidence.
    """
    chosen, population = sample_labels(labelled.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")), "id", "label", examples)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def extract(batches):
        for batch in text_slices(batches):
            words = hash_words(batch.column("text"), LETTERS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([words.of(i).tobytes() for i in range(len(words))], pa.binary())],
                names=["id", "label", "words"])

    # The sample is bounded by `examples`, so it may be sent to every task.
    rows = (texts.join(F.broadcast(chosen), "id").select("id", "text", "label")
            .mapInArrow(extract, "id long, label int, words binary").toArrow())
    found = [np.frombuffer(x.as_py(), np.uint64) for x in rows["words"]]
    labels = rows["label"].to_numpy().astype(int)
    index = ExampleIndex(weigh_words(found, labels), rows["id"].to_pylist(), found, labels, population)

    def score(batches):
        for batch in text_slices(batches):
            words = hash_words(batch.column("text"), LETTERS)
            scores, evidence = zip(*index.score([words.of(i) for i in range(len(words))]), strict=True) if len(words) else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                names=["id", "score", "evidence"])

    return texts.mapInArrow(score, "id long, score double, evidence array<long>").withColumnRenamed("id", id_col)
