"""Text quality by Naive Bayes support vectors.

A text is the set of n-grams that occur in it: runs of three bytes, and runs of
up to three word shapes (case, punctuation, length, and whether a word repeats
the one before). Each indicator is scaled by the logarithm of how much more
often good texts have it than bad ones; a linear model with hinge loss is then
fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.samples import fit_calibration, sample_rows, sigmoid, text_slices
from celltrace.llm.words import EXACT, hash_words, text_bytes

#: Slots for byte n-grams, and as many again for shape n-grams.
SLOTS = 1 << 16


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, 5, np.uint32)
    for i in range(128):
        c = chr(i)
        kinds[i] = 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 4 if c in ".,;:!?'\"()-" else 0
    return kinds


_CLASSES = _byte_classes()


def ngrams(column: pa.Array) -> list[np.ndarray]:
    """The n-gram slots that occur in each text, ascending."""
    raw, offsets = text_bytes(column)
    wide = raw.astype(np.uint32)
    grams = (wide[:-2] * np.uint32(0x9E3779B1) + wide[1:-1] * np.uint32(0x85EBCA6B) + wide[2:] * np.uint32(0xC2B2AE35))
    grams = (grams ^ grams >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    words = hash_words(column, EXACT)
    shapes = _shapes(raw, words)
    result = []
    present = np.zeros(2 * SLOTS, bool)
    for i in range(len(offsets) - 1):
        present[:] = False
        present[grams[offsets[i]:max(offsets[i], offsets[i + 1] - 2)]] = True
        own = shapes[words.bounds[i]:words.bounds[i + 1]]
        run = np.zeros(len(own), np.uint32)
        for n in range(1, 4):
            run = run[:len(own) - n + 1] * np.uint32(0x01000193) + own[n - 1:]
            present[SLOTS + ((run * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(16))] = True
        result.append(np.flatnonzero(present).astype(np.uint32))
    return result


def _shapes(raw: np.ndarray, words) -> np.ndarray:
    first, last = _CLASSES[raw[words.starts]], _CLASSES[raw[words.ends - 1]]
    length = words.ends - words.starts
    middle = _CLASSES[raw[words.starts + length // 2]]
    repeats = np.zeros(len(first), np.uint32)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    return ((first * 6 + middle) * 6 + last) * 2 + repeats + 432 * np.minimum(length, 15).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """`ratios` scales the indicators, `weights` is the linear model over them; both have a last entry that every text has."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float

    def raw(self, present: np.ndarray) -> float:
        scale = self.ratios[present]
        return float((scale @ self.weights[present] + self.weights[-1]) / np.sqrt(scale @ scale + 1))

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        return sigmoid(self.slope * np.array([self.raw(x) for x in texts]) + self.offset)


def fit(texts: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit the model to texts given as n-gram slots; a quarter of them only sets the probabilities.

    With labels of one value, or none, every score is the smoothed share of label 1.
    """
    ratios, weights = np.zeros(2 * SLOTS), np.zeros(2 * SLOTS + 1)
    if len(np.unique(labels)) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(ratios, weights, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(labels)) % 4 == 3
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        held[:] = False
    rows = np.flatnonzero(~held)
    counts = np.ones((2, 2 * SLOTS))
    for i in rows:
        counts[labels[i], texts[i]] += 1
    sizes = np.array([(labels[rows] == y).sum() for y in (0, 1)])
    ratios = np.log(counts[1] / (sizes[1] + 2)) - np.log(counts[0] / (sizes[0] + 2))
    signs, dual = 2.0 * labels - 1, np.zeros(len(labels))
    norms = [np.sqrt(ratios[x] @ ratios[x] + 1) for x in texts]
    limit = cost * len(rows) / (2 * sizes[labels])  # both classes weigh the same
    random = np.random.default_rng(0)
    for _ in range(passes):
        for i in random.permutation(rows):
            x = ratios[texts[i]] / norms[i]
            margin = signs[i] * (x @ weights[texts[i]] + weights[-1] / norms[i])
            after = min(max(dual[i] + 1 - margin, 0.0), limit[i])  # a scaled text has length one
            if after != dual[i]:
                change = signs[i] * (after - dual[i])
                weights[texts[i]] += change * x
                weights[-1] += change / norms[i]
                dual[i] = after
    model = QualityModel(ratios, weights, 1.0, 0.0)
    fitted = np.flatnonzero(held) if held.any() else rows
    slope, offset = fit_calibration(np.array([model.raw(texts[i]) for i in fitted]), labels[fitted])
    return QualityModel(ratios, weights, slope, offset)


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", examples: int = 12_000) -> DataFrame:
    """(id, score) per row of `docs`: the probability that the text's label is 1.

    `labelled` has the columns id and label (0 or 1; rows with other labels are ignored); the model is fitted to the texts of
    `examples` of them, give or take a tenth. Null and empty texts have no n-gram and get the score that
    follows from that. Repeated rows are scored each; other columns are ignored.
    """
    chosen = sample_rows(labelled.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")), "id", examples)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def extract(batches):
        for batch in text_slices(batches):
            found = [x.tobytes() for x in ngrams(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.binary())], names=["label", "grams"])

    # The sample is bounded by `examples`, so it may be sent to every task.
    rows = (texts.join(F.broadcast(chosen), "id").select("text", "label")
            .mapInArrow(extract, "label int, grams binary").toArrow())
    model = fit([np.frombuffer(x.as_py(), np.uint32) for x in rows["grams"]], rows["label"].to_numpy().astype(int))

    def score(batches):
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(model.score(ngrams(batch.column("text"))))], names=["id", "score"])

    schema = texts.select("id").withColumn("score", F.lit(0.0)).schema
    return texts.mapInArrow(score, schema).withColumnRenamed("id", id_col)
