"""Bounded training samples, slices of text columns, and the calibration that classifiers share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share(id_col: str) -> Column:
    """A fixed pseudo-random number from 0 to 1 for each id."""
    return F.xxhash64(id_col).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)


def sample_rows(rows: DataFrame, id_col: str, size: int) -> DataFrame:
    """About `size` rows, `1.1 * size` at most: the same ones whenever the rows are the same."""
    count = rows.count()
    if count <= size:
        return rows
    return rows.filter(share(id_col) < size / count).limit(size + size // 10)


def sample_labels(rows: DataFrame, id_col: str, label_col: str, size: int) -> tuple[DataFrame, tuple[int, int]]:
    """About `size` rows labelled 0 or 1, of the rarer label all up to half of that, and how many rows each label has."""
    counts = {r[0]: r[1] for r in rows.groupBy(label_col).count().collect()}
    population = counts.get(0, 0), counts.get(1, 0)
    rarer = min(*population, size // 2)
    parts = [sample_rows(rows.filter(F.col(label_col) == label), id_col, max(size - rarer, size // 2) if n > rarer else n)
             for label, n in enumerate(population)]
    return parts[0].union(parts[1]), population


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in slices of about `limit` bytes of text, one row at least."""
    for batch in batches:
        if batch.get_total_buffer_size() <= limit:
            yield batch
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ends):
            full = (ends[at - 1] if at else 0) + limit
            end = max(at + 1, int(np.searchsorted(ends, full, side="right")))
            yield batch.slice(at, end - at)
            at = end


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def fit_calibration(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, offset) of the logistic curve that turns raw scores into probabilities."""
    y = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    x = np.stack([raw, np.ones_like(raw)], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        gradient = x.T @ (p - y) + 1e-3 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])
