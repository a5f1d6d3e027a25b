"""Benchmark items inside documents, with a few words changed.

If an item occurs with at most k words changed, dropped or added, then of k + 1
pieces of the item one occurs unchanged. Documents are searched for all pieces
at once, by hash; around each hit, Myers' bit-parallel algorithm finds the
smallest number of changes that turns the item into a passage there. Short items
are looked for unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.samples import text_slices
from celltrace.llm.words import LETTERS, Words, hash_words, runs

#: Words of benchmark items that are searched at a time; more items take another pass over the documents.
BLOCK_WORDS = 2_000_000

#: Beyond ASCII, what is neither letter nor digit; and the letters of scripts that put no spaces between words.
SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def split_words(texts: pa.Array) -> Words:
    """Hashes of the runs of letters and digits; in scripts without spaces, each letter is a word."""
    spaced = pc.replace_substring_regex(texts, SEPARATORS, " ")
    return hash_words(pc.replace_substring_regex(spaced, UNSPACED, r" \1 "), LETTERS)


@dataclass(frozen=True)
class Item:
    """An item: its id, how many changed words it may have, its number of words, whether it is short, and each word's places."""

    id: int
    budget: int
    length: int
    short: bool
    places: dict[int, int]

    @classmethod
    def of(cls, item_id: int, words: np.ndarray, budget: int, short: bool) -> Item:
        places: dict[int, int] = {}
        for i, word in enumerate(words.tolist()):
            places[word] = places.get(word, 0) | 1 << i
        return cls(item_id, budget, len(words), short, places)

    def closest(self, words: np.ndarray) -> tuple[int, int]:
        """(changes, end) of the passage nearest to the item; of equally near ones the first."""
        full, last = (1 << self.length) - 1, 1 << (self.length - 1)
        up, down, distance = full, 0, self.length
        best = (distance, 0)
        for i, word in enumerate(words.tolist()):
            equal = self.places.get(word, 0)
            across = (((equal & up) + up) ^ up) | equal | down
            rise, fall = down | ~(across | up) & full, up & across
            distance += bool(rise & last) - bool(fall & last)
            rise, fall = rise << 1, fall << 1  # a passage may begin anywhere
            vertical = equal | down
            up, down = (fall | ~(vertical | rise)) & full, rise & vertical & full
            best = min(best, (distance, i + 1))
        return best


class Pieces:
    """All pieces of a block of items, by length, to be looked up in documents."""

    def __init__(self, ids: list[int], words: Words, changed_percent: int, least_words: int,
                 least_letters: int):
        self.items: list[Item] = []
        found: dict[int, list[tuple[int, int, int]]] = {}
        for i, item_id in enumerate(ids):
            own = words.of(i)
            if not len(own):
                continue
            span = slice(words.bounds[i], words.bounds[i + 1])
            short = len(own) < least_words or int((words.ends[span] - words.starts[span]).sum()) < least_letters
            budget = 0 if short else len(own) * changed_percent // 100
            cuts = np.linspace(0, len(own), budget + 2).astype(int)
            for a, b in zip(cuts, cuts[1:]):
                piece = Words(own[a:b], own, own, np.array([0, b - a]))
                found.setdefault(int(b - a), []).append((int(runs(piece, int(b - a))[0][0]), len(self.items), int(a)))
            self.items.append(Item.of(item_id, own, budget, short))
        self.by_length = {n: (np.array([x[0] for x in sorted(rows)], np.uint64), [x[1:] for x in sorted(rows)])
                          for n, rows in found.items()}

    def search(self, words: Words) -> list[tuple[int, int, int, int, bool]]:
        """(text number, item id, changes, end word, short) of the nearest passage of each item in each text that has it."""
        near: dict[tuple[int, int], set[int]] = {}
        for n, (hashes, pieces) in self.by_length.items():
            seen, bounds = runs(words, n)
            low = np.searchsorted(hashes, seen)
            for hit in np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == seen):
                text = int(np.searchsorted(bounds, hit, side="right")) - 1
                at = int(low[hit])
                while at < len(hashes) and hashes[at] == seen[hit]:
                    item, offset = pieces[at]
                    near.setdefault((text, item), set()).add(int(hit - bounds[text]) - offset)
                    at += 1
        result = []
        for (text, number), starts in sorted(near.items()):
            item, own = self.items[number], words.of(text)
            if not item.budget:  # its only piece is the whole item
                result.append((text, item.id, 0, min(starts) + item.length, item.short))
                continue
            best = (item.budget + 1, 0)
            for start in sorted(starts):
                first = max(0, start - item.budget)
                changes, end = item.closest(own[first:start + item.length + item.budget])
                best = min(best, (changes, first + end))
            if best[0] <= item.budget:
                result.append((text, item.id, *best, item.short))
        return result


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text", changed_percent: int = 15,
                         least_words: int = 8, least_letters: int = 20) -> DataFrame:
    """(id, item, changes, end_word, short) for every document and benchmark item that occurs in it.

    Words are runs of letters and digits, compared without ASCII case; in scripts without spaces each letter is one. An item
    occurs if at most `changed_percent` of its words are changed, dropped or added; the row tells the fewest changes and where
    that passage ends. Items of fewer than `least_words` words or `least_letters` bytes of letters are `short`: they are found
    unchanged only, and may well occur by chance. Items without words are not looked for. Repeated documents or items give a
    row each. Integer item ids; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = texts.select("id", *(F.expr(f"0L as {c}") for c in ("item", "changes", "end_word")), F.lit(False).alias("short")).schema
    result = None
    for block in _blocks(benchmark.select(F.col(item_id_col).cast("long"), F.col(item_text_col).cast("string"))):
        pieces = Pieces([x[0] for x in block], split_words(pa.array([x[1] for x in block], pa.string())),
                        changed_percent, least_words, least_letters)
        found = texts.mapInArrow(_searching(pieces), schema)
        result = found if result is None else result.union(found)
    return result.withColumnRenamed("id", id_col)


def _blocks(items: DataFrame):
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        size += len(row[1].encode()) // 3 if row[1] else 0  # a letter of a script without spaces has three bytes
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def _searching(pieces: Pieces):
    def search(batches):
        for batch in text_slices(batches):
            rows = pieces.search(split_words(batch.column("text")))
            text, *rest, short = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text, pa.int64())), *(pa.array(c, pa.int64()) for c in rest), pa.array(short, pa.bool_())],
                names=["id", "item", "changes", "end_word", "short"])

    return search
