"""Removal of passages that an earlier document already has.

Every window of so many words has a minimiser, the smallest hash of a few
neighbouring words in it; equal windows have equal minimisers. Neighbouring
windows mostly share theirs and form a run. A first pass notes the runs as a few
numbers each. Only runs whose minimiser occurs in several documents go on: those
with equal words are settled by their numbers alone, and of the others each
distinct one travels once, as one packed string, to the bucket of its minimiser,
where its windows are sorted and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.samples import text_slices
from celltrace.llm.words import EXACT, Words, hash_words, mix, runs, text_bytes
from celltrace.session import SavedTables

#: Words whose hash competes to be a window's minimiser.
ANCHOR = 10
#: Packed words that one task compares at a time; a minimiser with more distinct runs than this allows is compared window by window.
BUCKET_WORDS = 2_000_000
HOT_RUNS = 20_000


def _window_runs(words: Words, window: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring windows with one minimiser: text number, first window, windows, minimiser, hash of all words."""
    hashes, bounds = runs(words, window)
    if not len(hashes):
        return {c: np.zeros(0, np.int64) for c in ("text", "first", "n", "anchor", "words")}
    anchors, at = runs(words, ANCHOR)
    width = window - ANCHOR + 1
    span, lowest = 1, anchors
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[:len(lowest) - (width - span)], lowest[width - span:])
    text = np.repeat(np.arange(len(words)), np.diff(bounds))
    inner = np.arange(len(hashes)) - bounds[text]
    lowest = lowest[at[text] + inner]
    begins = np.ones(len(hashes), bool)
    begins[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(begins)
    n = np.diff(np.append(first, len(hashes)))
    place = np.arange(len(hashes)) - np.repeat(first, n)
    return {"text": text[first], "first": inner[first], "n": n, "anchor": lowest[first].view(np.int64),
            "words": np.add.reduceat(mix(hashes + place.astype(np.uint64)), first).view(np.int64)}


def _find_runs(window: int):
    def find(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = _window_runs(hash_words(batch.column("text"), EXACT), window)
            rows = pa.array(found["text"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("same").take(rows), pa.array(found["first"].astype(np.int32)),
                 pa.array(found["n"].astype(np.int32)), pa.array(found["anchor"]), pa.array(found["words"])],
                names=["id", "same", "first", "n", "anchor", "words"])

    return find


def _pack(window: int):
    """The words of each asked run as one string, taken from its text."""
    def pack(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = hash_words(batch.column("text"), EXACT)
            raw, _ = text_bytes(batch.column("text"))
            asked = batch.column("asked")
            owner = np.repeat(np.arange(len(batch)), asked.value_lengths().to_numpy())
            first, n, anchor = (asked.flatten().field(i).to_numpy() for i in range(3))
            begin = words.bounds[owner] + first
            strings = [raw[words.starts[a]:words.ends[b]].tobytes() for a, b in zip(begin, begin + n + window - 2, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner)), batch.column("same").take(pa.array(owner)), pa.array(first),
                 pa.array(anchor), pa.array(strings, pa.binary()).cast(pa.string())],
                names=["id", "same", "first", "anchor", "packed"])

    return pack


def _windows_of(packed: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, string number, place in the string) of every window of the packed strings."""
    hashes, bounds = runs(hash_words(packed, EXACT), window)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return hashes, owner, np.arange(len(hashes)) - bounds[owner]


def _compare(window: int):
    """Windows of a bucket that a smaller id also has, as spans."""
    def compare(table: pa.Table) -> pa.Table:
        ids, first = table["id"].to_numpy(), table["first"].to_numpy()
        hashes, owner, place = _windows_of(table["packed"], window)
        order = np.lexsort((ids[owner], hashes))
        hashes, owner, place = hashes[order], owner[order], place[order]
        leads = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, np.int64)
        earliest = np.repeat(ids[owner[leads]], np.diff(np.append(leads, len(hashes))))
        owner, place = owner[earliest < ids[owner]], place[earliest < ids[owner]]
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        begins = np.ones(len(owner), bool)
        begins[1:] = (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)
        at = np.flatnonzero(begins)
        return pa.table({"id": ids[owner[at]], "same": table["same"].to_numpy()[owner[at]],
                         "first": (first[owner[at]] + place[at]).astype(np.int32),
                         "n": np.diff(np.append(at, len(owner))).astype(np.int32)})

    return compare


def _spread_windows(window: int):
    def spread(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "packed"):
            hashes, owner, place = _windows_of(batch.column("packed"), window)
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("same").take(rows),
                 pa.array((batch.column("first").to_numpy()[owner] + place).astype(np.int32)), pa.array(hashes.view(np.int64))],
                names=["id", "same", "first", "words"])

    return spread


def _cut(window: int):
    """Each text without the words that its spans of windows cover."""
    def cut(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            column, spans = batch.column("text"), batch.column("spans")
            words = hash_words(column, EXACT)
            raw, offsets = text_bytes(column)
            depth = np.zeros(len(words.hashes) + 1, np.int64)
            owner = np.repeat(np.arange(len(batch)), spans.fill_null([]).value_lengths().to_numpy())
            first, n = (spans.flatten().field(i).to_numpy() for i in range(2))
            np.add.at(depth, words.bounds[owner] + first, 1)
            np.add.at(depth, words.bounds[owner] + first + n + window - 1, -1)
            gone = np.cumsum(depth)[:-1] > 0
            removed = np.concatenate([[0], np.cumsum(gone)])[words.bounds]
            texts = column.to_pylist()
            for i in np.flatnonzero(np.diff(removed)):
                a, b = words.bounds[i], words.bounds[i + 1]
                ends = np.append(words.starts[a + 1:b], offsets[i + 1])  # a word goes with the white space after it
                out = np.repeat(gone[a:b], ends - words.starts[a:b])
                texts[i] = raw[words.starts[a]:offsets[i + 1]][~out].tobytes().decode()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.string()), pa.array(np.diff(words.bounds)), pa.array(np.diff(removed))],
                names=["id", "text", "n_words", "n_removed"])

    return cut


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_words, n_removed) per row of `docs`, the text without passages that a smaller id already has.

    Words are split at ASCII white space and compared unchanged. A word goes if any `window` neighbouring words around
    it also stand in a document with a smaller id, judged on the texts as given. Kept words keep the white space after
    them; a text that loses nothing is unchanged, null included. The id is an integer; rows that repeat an id do not
    affect each other, and rows without id neither lose words nor count. `window` is `2 * ANCHOR` at least.
    """
    if window < 2 * ANCHOR:
        raise ValueError(f"window must be {2 * ANCHOR} words at least")
    tables = SavedTables(docs.sparkSession)
    every = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = every.filter("id is not null").withColumn("same", F.crc32(F.coalesce("text", F.lit(""))))

    found = texts.mapInArrow(_find_runs(window), "id long, same long, first int, n int, anchor long, words long")
    found = tables.save(found, "runs")
    several = found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    shared = tables.save(found.join(several.select("anchor"), "anchor"), "shared")
    tables.drop("runs")

    distinct = shared.groupBy("anchor", "words", "n").agg(F.min("id").alias("owner"))
    known = shared.join(distinct, ["anchor", "words", "n"])
    copies = known.filter("id > owner").select("id", "same", "first", "n")
    rivals = distinct.groupBy("anchor").agg(F.count("*").alias("strings"), F.sum(F.col("n") + window).alias("size")).filter("strings > 1")
    size = rivals.agg(F.sum("size")).first()[0] or 0
    buckets = 1 + size // BUCKET_WORDS
    asked = (known.filter("id = owner").join(rivals, "anchor").groupBy("id", "same")
             .agg(F.collect_list(F.struct("first", "n", "anchor")).alias("asked")))
    packed = texts.join(asked, ["id", "same"]).select("id", "same", "text", "asked").mapInArrow(
        _pack(window), "id long, same long, first int, anchor long, packed string")
    hot = rivals.filter(F.col("strings") > HOT_RUNS).select("anchor")
    spans = copies
    if hot.isEmpty():
        cold = packed
    else:
        packed = tables.save(packed, "packed")
        cold = packed.join(hot, "anchor", "left_anti")
        windows = packed.join(hot, "anchor", "left_semi").select("id", "same", "first", "packed").mapInArrow(
            _spread_windows(window), "id long, same long, first int, words long")
        earliest = windows.groupBy("words").agg(F.min("id").alias("earliest"))
        spans = spans.union(windows.join(earliest, "words").filter("earliest < id").select("id", "same", "first", F.lit(1).alias("n")))
    spans = spans.union(cold.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket")).applyInArrow(
        _compare(window), "id long, same long, first int, n int"))

    by_text = spans.groupBy("id", "same").agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    shape = "id long, text string, n_words long, n_removed long"
    whole = every.filter("id is null").select("id", "text", F.expr("cast(null as array<struct<first:int,n:int>>) as spans"))
    return (texts.join(by_text, ["id", "same"], "left").select("id", "text", "spans").union(whole)
            .mapInArrow(_cut(window), shape).withColumnsRenamed({"id": id_col, "text": text_col}))
