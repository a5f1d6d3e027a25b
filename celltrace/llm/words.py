"""Hashes of the words of whole texts, computed for a column at a time.

A word is a longest run of bytes outside `SPACES`. Each word gets a 64-bit
polynomial hash over random byte values, so equal words always have equal
hashes and different words practically never do. Texts are worked through in
slices cut between words, so memory does not grow with the length of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_BASE = 0x5851F42D4C957F2D  # 5 modulo 8: its powers spread over all 64 bits
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Alphabet:
    """Value of each byte in word hashes; bytes that separate words have the value 0."""

    values: np.ndarray

    @classmethod
    def of(cls, separators: bytes = SPACES, fold_ascii_case: bool = False) -> Alphabet:
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        if fold_ascii_case:
            values[65:91] = values[97:123]
        values[list(separators)] = 0
        return cls(values)


EXACT = Alphabet.of()
FOLDED = Alphabet.of(fold_ascii_case=True)
#: Letters and digits only: punctuation and markup separate words.
LETTERS = Alphabet.of(bytes(b for b in range(128) if not chr(b).isalnum()), fold_ascii_case=True)


@dataclass(frozen=True)
class Words:
    """Words of several texts, one after the other: hash and byte span of each, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(cls.up) < n:
            k = len(cls.up)
            cls.up = np.concatenate([cls.up, cls.up * np.uint64(pow(_BASE, k, 1 << 64))])
            cls.down = np.concatenate([cls.down, cls.down * np.uint64(pow(_INVERSE, k, 1 << 64))])
        return cls.up, cls.down


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and the offset of each text in them (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def hash_words(column: pa.Array, alphabet: Alphabet = EXACT) -> Words:
    """Hash every word of every text of a string column."""
    raw, offsets = text_bytes(column)
    space = alphabet.values == 0
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(raw):
        end = _cut(raw, offsets, space, at)
        parts.append(_hash_slice(raw, offsets, alphabet.values, at, end))
        at = end
    hashes, starts, ends = (
        (np.concatenate(x) for x in zip(*parts, strict=True)) if parts
        else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    )
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets, side="left"))


def _cut(raw: np.ndarray, offsets: np.ndarray, space: np.ndarray, at: int) -> int:
    """End of the slice that begins at `at`: between texts or after a separator."""
    size = SLICE_BYTES
    while at + size < len(raw):
        bound = offsets[np.searchsorted(offsets, at + size, side="right") - 1]
        if bound > at:
            return int(bound)
        gaps = np.flatnonzero(space[raw[at + size // 2:at + size]])
        if len(gaps):
            return at + size // 2 + int(gaps[-1]) + 1
        size *= 2
    return len(raw)


def _hash_slice(raw, offsets, values, at, end):
    value = values[raw[at:end]]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
    begins[first] = inside[first]  # a text never continues the word before it
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    up, down = _Powers.to(end - at)
    hashes = mix(np.add.reduceat(value * up[:end - at], starts) * down[starts])
    lengths = np.add.reduceat(inside, starts, dtype=np.int64)
    return hashes, starts + at, starts + lengths + at


def runs(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `k` words, and where each text's runs begin."""
    n = np.diff(words.bounds)
    bounds = np.concatenate([[0], np.cumsum(np.maximum(n - k + 1, 0))])
    total = len(words.hashes) - k + 1
    if total <= 0:
        return np.zeros(0, np.uint64), bounds
    value, length = words.hashes, 1
    for bit in bin(k)[3:]:  # doubles the length, and adds a word where the binary digit asks for it
        value = value[:-length] * np.uint64(pow(_BASE, length, 1 << 64)) + value[length:]
        length *= 2
        if bit == "1":
            value = value[:-1] * np.uint64(_BASE) + words.hashes[length:]
            length += 1
    inside = np.ones(total, bool)
    for end in words.bounds[1:-1]:
        inside[max(0, end - k + 1):end] = False
    return mix(value[inside]), bounds
