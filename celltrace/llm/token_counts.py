"""Token counts of a sentence-piece vocabulary without producing tokens.

Byte-pair merging starts from characters and keeps joining the neighbouring pair
whose piece has the lowest rank. A heap yields that pair, a linked list keeps the
neighbours. Every merge makes one token fewer, so the count is the number of
starting symbols less the number of merges, and no identifier is looked up.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.chunks import ChunkNumbers, texts_with
from celltrace.llm.samples import text_slices

SPACE = "▁"
_CHUNK = re.compile(f"{SPACE}*[^{SPACE}]*")


class PieceCounter:
    """Counts the tokens of a text by the ranks of a vocabulary's pieces.

    `ranks` gives the rank of every piece, the piece merged first being lowest. A
    character without a piece of its own counts as its UTF-8 bytes.
    """

    def __init__(self, ranks: dict[str, int]):
        self.ranks = ranks
        self.chunks = ChunkNumbers(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.tokens, self.odd = np.zeros(0, np.int64), np.zeros(0, bool)

    def _learn(self, chunks: list[str]) -> None:
        self.tokens = np.concatenate([self.tokens, [self.merge(SPACE + c) for c in chunks]])
        self.odd = np.concatenate([self.odd, [SPACE in c for c in chunks]])

    @classmethod
    def load(cls, path: str) -> PieceCounter:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_unused, model.is_byte)
        plain = [i for i in range(model.get_piece_size()) if not any(f(i) for f in special)]
        plain.sort(key=lambda i: -model.get_score(i))
        return cls({model.id_to_piece(i): rank for rank, i in enumerate(plain)})

    def merge(self, chunk: str) -> int:
        """Tokens of one chunk: starting symbols less merges."""
        ranks, n = self.ranks, len(chunk)
        count = sum(1 if c in ranks else len(c.encode()) for c in chunk)
        if chunk in ranks and n < 3:
            return 1
        ends = list(range(1, n + 1))  # a symbol is chunk[i:ends[i]]; the next one begins at its end
        before = list(range(-1, n))
        pairs = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(chunk[i:i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, i, end = heapq.heappop(pairs)
            middle = ends[i]
            if not i < middle < end or ends[middle] != end:
                continue  # one of the two symbols has been merged since
            count -= 1
            ends[i], ends[middle] = end, 0
            if end < n:
                before[end] = i
                if (r := ranks.get(chunk[i:ends[end]])) is not None:
                    heapq.heappush(pairs, (r, i, ends[end]))
            if (left := before[i]) >= 0 and (r := ranks.get(chunk[left:end])) is not None:
                heapq.heappush(pairs, (r, left, end))
        return count

    def count(self, column: pa.Array) -> np.ndarray:
        """Tokens of every text; null and empty texts have none."""
        column = column.fill_null("")
        numbers, bounds, uneven = self.chunks.of(column)
        sums = np.concatenate([[0], np.cumsum(self.tokens[numbers])])
        result = sums[bounds[1:]] - sums[bounds[:-1]]
        # Runs of spaces merge with each other, so texts that have them are cut before each run instead.
        for i in np.flatnonzero(uneven | texts_with(self.odd[numbers], bounds)):
            text = column[int(i)].as_py()
            result[i] = sum(map(self.merge, _CHUNK.findall(SPACE + text.replace(" ", SPACE))[:-1]))
        return result


@lru_cache(maxsize=2)
def counter(path: str) -> PieceCounter:
    """The counter of a vocabulary file, loaded once in each Python process."""
    return PieceCounter.load(path)


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) per row of `docs`, as the library for the `vocabulary` file (.model) gives them.

    No begin, end or other special token is added, and nothing is cut off. Null texts count as empty ones, with 0 tokens;
    repeated rows are counted each; other columns are ignored. All executors must be able to read the file.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches):
        for batch in text_slices(batches):
            text = batch.column("text")
            size = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, pa.array(counter(vocabulary).count(text))],
                                             names=["id", "n_bytes", "n_tokens"])

    schema = texts.select("id", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema
    return texts.mapInArrow(count, schema).withColumnRenamed("id", id_col)
