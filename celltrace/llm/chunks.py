"""Texts as numbered chunks, so that a tokenizer works on each distinct chunk once.

Neither tokenizer here ever joins a character with a space that follows it, so a
text can be cut before every single space and its chunks tokenized on their own.
Chunks are told apart by 64-bit hashes; only new ones are decoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from celltrace.llm.words import Alphabet, hash_words, text_bytes

#: Chunks that one Python process remembers, at most.
REMEMBERED = 1_000_000
_BY_SPACE = Alphabet.of(b" ")


class ChunkNumbers:
    """Numbers the distinct chunks of texts from 0 in order of appearance.

    `learn` gets the texts of new chunks (without their space), `forget` is called when the memory is full and
    numbering starts again.
    """

    def __init__(self, learn: Callable[[list[str]], None], forget: Callable[[], None]):
        self.learn, self.forget = learn, forget
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def of(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(number of each chunk, where each text's chunks begin, which texts have other than single spaces between chunks)."""
        words = hash_words(column, _BY_SPACE)
        raw, offsets = text_bytes(column)
        spaces = np.concatenate([[0], np.cumsum(raw == 32)])
        uneven = spaces[offsets[1:]] - spaces[offsets[:-1]] != np.maximum(np.diff(words.bounds) - 1, 0)
        distinct, first, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        at, missing = self._find(distinct)
        if missing.any():
            if len(self.hashes) > REMEMBERED:
                self._clear()
                self.forget()
                missing[:] = True
            where = first[missing]
            self.learn([raw[a:b].tobytes().decode() for a, b in zip(words.starts[where], words.ends[where], strict=True)])
            hashes = np.concatenate([self.hashes, distinct[missing]])
            numbers = np.concatenate([self.numbers, len(self.hashes) + np.arange(len(where))])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.numbers = hashes[order], numbers[order]
            at, _ = self._find(distinct)
        return self.numbers[at][number], words.bounds, uneven

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.ones(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] != hashes


def texts_with(chosen: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which texts hold a chunk that is chosen."""
    before = np.concatenate([[0], np.cumsum(chosen)])
    return before[bounds[1:]] > before[bounds[:-1]]
