"""Best-fit packing of tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a remainder. Then
rounds follow, the longest pieces first: all pieces of one length look up the
tightest gaps that take them, pieces that want the same gap go by rank, and the
gaps shrink before the next round. Pieces of equal length are interchangeable, so
a round moves ranges of pieces and gaps; there are at most as many rounds as token
lengths, whatever the size of the corpus. Each piece then finds its place from its
length and its rank among the pieces of that length, in parallel.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.llm.chunks import ChunkNumbers, texts_with
from celltrace.llm.samples import text_slices
from celltrace.session import SavedTables

#: Pieces of one length are ranked in so many separate groups, so that no length lands in one task.
RANK_GROUPS = 128


#: How byte-level vocabularies cut text into the parts that merges stay within.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ChunkTokenizer:
    """Token ids of whole texts for a byte-level vocabulary (a tokenizers .json file, without normalizer)."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        byte_of = _byte_letters()
        ranks = {bytes(byte_of[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        #: Tokens that begin with a space, and so begin a chunk.
        self.begins = np.zeros(max(*ranks.values(), *special.values(), 0) + 1, bool)
        self.begins[[i for piece, i in ranks.items() if piece.startswith(b" ")]] = True
        self.chunks = ChunkNumbers(self._learn, self._forget)
        self._forget()

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all")

    def _forget(self) -> None:
        self.tokens, self.starts, self.odd = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, bool)

    def _learn(self, chunks: list[str]) -> None:
        tokens = self.encode(" " + " ".join(chunks))
        self.starts = np.concatenate([self.starts[:-1], len(self.tokens) + np.append(np.flatnonzero(self.begins[tokens]), len(tokens))])
        self.tokens = np.concatenate([self.tokens, tokens])
        # Neighbouring white space forms one token, so texts that have it beside a space are not cut.
        self.odd = np.concatenate([self.odd, [c[0].isspace() or c[-1].isspace() for c in chunks]])

    def ids(self, column: pa.Array) -> list[np.ndarray]:
        column = column.fill_null("")
        numbers, bounds, uneven = self.chunks.of(column)
        whole = uneven | texts_with(self.odd[numbers], bounds)
        result = []
        for i in range(len(column)):
            text = column[i].as_py()
            if whole[i] or " " not in text:
                result.append(self.encode(text))
                continue
            rest = numbers[bounds[i] + 1:bounds[i + 1]]
            size = self.starts[rest + 1] - self.starts[rest]
            at = np.repeat(self.starts[rest] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            result.append(np.concatenate([self.encode(text[:text.index(" ")]), self.tokens[at]]))
        return result


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ChunkTokenizer:
    """The tokenizer of a vocabulary file, loaded once in each Python process."""
    return ChunkTokenizer(path)


def best_fit(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Places for `counts[length]` pieces of each length, as (length, first rank, pieces, first sequence, offset)."""
    placed: list[tuple[int, int, int, int, int]] = []
    left = {n: c for n, c in counts.items() if c}
    rank = dict.fromkeys(left, 0)
    gaps: list[tuple[int, int, int]] = []  # (room, first sequence, sequences), ascending
    opened = 0

    def place(length: int, count: int, sequence: int, offset: int) -> tuple[int, int, int]:
        placed.append((length, rank[length], count, sequence, offset))
        rank[length] += count
        left[length] -= count
        if not left[length]:
            del left[length]
        return size - offset - length, sequence, count

    for length in sorted(left, reverse=True):
        while length in left:
            at = bisect_left(gaps, (length, -1, 0))
            if at == len(gaps):
                new = -(-left[length] // (size // length))
                gaps.append((size, opened, new))
                opened += new
            room, sequence, same = gaps.pop(at)
            count = min(same, left[length])
            shrunk = place(length, count, sequence, size - room)
            if shrunk[0]:
                insort(gaps, shrunk)
            if count < same:
                insort(gaps, (room, sequence + count, same - count))
    return placed


def pack_documents(docs: DataFrame, vocabulary: str, end_token: int, size: int = 1024, id_col: str = "doc_id",
                   text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of at most `size` tokens.

    Each text gets `end_token` at its end; a null text counts as empty, so it is that token alone. Returns per piece: id,
    piece (from 0), start (the document's tokens before it), length, ids_crc32 (of the little-endian 32-bit ids), sequence_id and offset, and
    with `with_ids` the token ids themselves. Repeated rows are packed each; other columns are ignored. All executors
    must be able to read the `vocabulary` file.
    """
    tables = SavedTables(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def cut(batches):
        for batch in text_slices(batches):
            rows, pieces = [], []
            for i, ids in enumerate(tokenizer(vocabulary).ids(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_token)).astype("<u4")
                first = (len(ids) - 1) % size + 1
                cuts = [0, *range(first, len(ids) + 1, size)]
                rows += [i] * (len(cuts) - 1)
                pieces += [(k, a, b - a, zlib.crc32(ids[a:b]), ids[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            number, start, length, crc, ids = zip(*pieces, strict=True) if pieces else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                + [pa.array(ids, pa.list_(pa.int32()))] * with_ids,
                names=["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    schema = texts.select("id", F.expr("0 as piece"), *(F.expr(f"0L as {c}") for c in ("start", "length", "ids_crc32")),
                          *[F.expr("array(0) as ids")] * with_ids).schema
    group = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")
    pieces = tables.save(texts.mapInArrow(cut, schema).withColumn("grp", group), "pieces")

    sizes = sorted(tuple(r) for r in pieces.groupBy("length", "grp").count().collect())  # size * RANK_GROUPS rows at most
    counts: dict[int, int] = {}
    first_rank = np.zeros((size + 1, RANK_GROUPS), np.int64)
    for length, grp, count in sizes:
        first_rank[length, grp] = counts.get(length, 0)
        counts[length] = counts.get(length, 0) + count
    places = np.array(sorted(best_fit(counts, size)), np.int64).reshape(-1, 5)

    def place(batches):
        for batch in batches:
            length, grp, rank = (batch.column(c).to_numpy() for c in ("length", "grp", "rank"))
            rank = rank + first_rank[length, grp]
            at = np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                low, high = np.searchsorted(places[:, 0], [n, n + 1])
                own = length == n
                at[own] = low + np.searchsorted(places[low:high, 1], rank[own], side="right") - 1
            spots = places[at]
            kept = batch.drop_columns(["grp", "rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(spots[:, 3] + rank - spots[:, 1]), pa.array(spots[:, 4])],
                names=[*kept.schema.names, "sequence_id", "offset"])

    order = Window.partitionBy("length", "grp").orderBy("id", "piece", "ids_crc32")
    ranked = pieces.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    placed = ranked.drop("grp", "rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    return ranked.mapInArrow(place, placed.schema).withColumnRenamed("id", id_col)
