"""The best documents for each of many search items, ranked by BM25 in whole numbers.

The documents are indexed once, in shards. The terms are then shared out to successive
owners, the rarest terms first. The items travel from owner to owner with the scores
that documents have gathered so far; each owner adds what its own terms contribute.
A document gets a score only when it holds a term, and the frequent terms, which most
documents hold, come last, so few scores travel. The last owner keeps the best
documents of each item in a shard, and a ranking over all shards ends the search.

All steps work per shard, so no task ever holds the postings of a term in all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celltrace.llm.samples import text_slices
from celltrace.llm.words import LETTERS, hash_words
from celltrace.session import SavedTables

#: Bytes of text whose documents form a shard.
SHARD_BYTES = 32 << 20
#: Owners that the terms are shared out to; each has about as many postings as all before it.
OWNERS = 4
#: Terms of all items that are searched for in one pass over the documents.
BLOCK_TERMS = 500_000


@dataclass(frozen=True)
class Items:
    """The items of one pass: number of each, the distinct terms of all, and the places of each item's own among them."""

    numbers: np.ndarray
    terms: np.ndarray
    own: list[np.ndarray]

    @classmethod
    def of(cls, rows: list) -> Items:
        hashes = [np.array(r.terms, np.int64).view(np.uint64) for r in rows]
        terms = np.unique(np.concatenate(hashes))
        return cls(np.array([r.item for r in rows], np.int64), terms, [np.searchsorted(terms, h) for h in hashes])


@dataclass(frozen=True)
class Weights:
    """What the whole corpus says about the terms: weight and owner of each, and how document lengths count."""

    documents: int
    length: int
    terms: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, documents: int, length: int, holding: np.ndarray) -> Weights:
        """`holding` counts the documents with each term."""
        terms = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        order = np.argsort(holding, kind="stable")
        share = np.cumsum(holding[order]) / max(1, holding.sum())
        owners = np.zeros(len(holding), np.int64)
        owners[order] = np.searchsorted([0.5 ** (OWNERS - 1 - k) for k in range(OWNERS - 1)], share)
        return cls(documents, length, terms, owners)

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds per unit of its weight, by its count in a document of that many terms."""
        dampening = 10 + 90 * lengths * self.documents // max(1, self.length)
        return 1_000_000_000 * counts // (1000 * counts + 8 * dampening)


def index_shards(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """One row per shard: its document ids in order, and the postings (term, document, count) of the `terms` in it."""

    def postings(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = hash_words(batch.column("text"), LETTERS)
        lengths = np.diff(words.bounds)
        at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
        known = terms[at] == words.hashes
        pairs, counts = np.unique(at[known] * len(batch) + np.repeat(np.arange(len(batch)), lengths)[known], return_counts=True)
        return lengths, pairs // len(batch), pairs % len(batch), counts

    def shard(number: int, ids: list[pa.Array], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        all_ids = pa.chunked_array(ids).combine_chunks()
        order = pc.sort_indices(all_ids, null_placement="at_end")
        place = np.empty(len(order), np.int64)
        place[order.to_numpy()] = np.arange(len(order))
        first = np.cumsum([0, *(len(p[0]) for p in parts)])
        lengths, term, doc, count = (np.concatenate(c) for c in zip(
            *((n, t, place[d + at], c) for at, (n, t, d, c) in zip(first, parts)), strict=True))
        by_term = np.lexsort((doc, term))
        return pa.RecordBatch.from_pydict({
            "shard": [(TaskContext.get().partitionId() << 32) + number],
            "ids": pa.ListArray.from_arrays(pa.array([0, len(all_ids)], pa.int32()), all_ids.take(order)),
            "documents": [int((lengths > 0).sum())], "length": [int(lengths.sum())],
            "lengths": [lengths[order.to_numpy()].tobytes()], "terms": [_pack(term[by_term])],
            "docs": [_pack(doc[by_term])], "counts": [_pack(count[by_term])]})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, size, ids, parts = 0, 0, [], []
        for batch in text_slices(batches):
            ids.append(batch.column("id"))
            parts.append(postings(batch))
            size += batch.get_total_buffer_size()
            if size >= SHARD_BYTES:
                yield shard(number, ids, parts)
                number, size, ids, parts = number + 1, 0, [], []
        if ids:
            yield shard(number, ids, parts)

    empty = [F.lit(b"").alias(c) for c in ("lengths", "terms", "docs", "counts")]
    schema = docs.select(F.lit(0).cast("long").alias("shard"), F.array("id").alias("ids"), F.lit(0).cast("long").alias("documents"),
                         F.lit(0).cast("long").alias("length"), *empty).schema
    return docs.mapInArrow(index, schema)


def _pack(values: np.ndarray) -> bytes:
    return values.astype(np.int32).tobytes()


def _unpack(value: bytes) -> np.ndarray:
    return np.frombuffer(value, np.int32).astype(np.int64)


def weigh(shards: DataFrame, terms: int) -> Weights:
    """Weights of the terms by all documents of the index."""

    def count(batches):
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for postings in batch.column("terms"):
                total += np.bincount(np.frombuffer(postings.as_buffer(), np.int32), minlength=terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "n"])

    documents, length = shards.agg(F.sum("documents"), F.sum("length")).first()
    counted = shards.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(terms, np.int64)
    holding[counted["term"].to_numpy()] = counted["n"].to_numpy()  # a row per term of the block at most
    return Weights.of(documents or 0, length or 0, holding)


def owned_postings(shards: DataFrame, weights: Weights, owner: int) -> DataFrame:
    """The postings of one owner's terms, per shard; only the last owner gets the document ids."""
    last = owner == OWNERS - 1

    def pick(batches):
        for batch in batches:
            for row in batch.select(["shard", "lengths", "terms", "docs", "counts"]).to_pylist():
                term = _unpack(row["terms"])
                mine = weights.owners[term] == owner
                doc = _unpack(row["docs"])[mine]
                impact = weights.impacts(_unpack(row["counts"])[mine], np.frombuffer(row["lengths"], np.int64)[doc])
                yield pa.RecordBatch.from_pydict({"shard": [row["shard"]], "terms": [_pack(term[mine])], "docs": [_pack(doc)],
                                                  "impacts": [_pack(impact)]})

    found = shards.select("shard", "lengths", "terms", "docs", "counts").mapInArrow(
        pick, "shard long, terms binary, docs binary, impacts binary")
    return found.join(shards.select("shard", "ids"), "shard") if last else found


def pass_on(bundles: DataFrame, shards: DataFrame, items: Items, weights: Weights, owner: int, top: int) -> DataFrame:
    """The items with the scores of an owner's terms added; from the last owner, the `top` documents per item and shard."""
    last = owner == OWNERS - 1
    own = [terms[weights.owners[terms] == owner] for terms in items.own]

    def add(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        terms, docs, impacts = (_unpack(postings[c][0].as_py()) for c in ("terms", "docs", "impacts"))
        held, held_docs = (_unpack(bundle[c][0].as_py()) for c in ("items", "docs"))
        held_scores = np.frombuffer(bundle["scores"][0].as_py(), np.int64)
        bounds = np.searchsorted(held, np.arange(len(own) + 1))
        scores = np.zeros(1 + max(docs.max(initial=-1), held_docs.max(initial=-1)), np.int64)
        found: list[np.ndarray] = []
        gathered: list[np.ndarray] = []
        for i, mine in enumerate(own):
            scores[:] = 0
            scores[held_docs[bounds[i]:bounds[i + 1]]] = held_scores[bounds[i]:bounds[i + 1]]
            for term, a, b in zip(mine, np.searchsorted(terms, mine), np.searchsorted(terms, mine, side="right")):
                scores[docs[a:b]] += weights.terms[term] * impacts[a:b]
            hits = np.flatnonzero(scores)
            if last and len(hits) > top:  # documents are in order of id, so ties keep the smallest ids
                hits = hits[np.argsort(-scores[hits], kind="stable")[:top]]
            found.append(hits)
            gathered.append(scores[hits])
        numbers = np.repeat(np.arange(len(own)), [len(x) for x in found])
        docs, scores = np.concatenate(found), np.concatenate(gathered)
        if not last:
            return pa.table({"shard": bundle["shard"], "items": [_pack(numbers)], "docs": [_pack(docs)], "scores": [scores.tobytes()]})
        return pa.table({"item": items.numbers[numbers], "id": postings["ids"][0].values.take(pa.array(docs)), "score": scores})

    schema = bundles.schema if not last else shards.select(
        F.lit(0).cast("long").alias("item"), F.get("ids", 0).alias("id"), F.lit(0).cast("long").alias("score")).schema
    return bundles.groupBy("shard").cogroup(owned_postings(shards, weights, owner).groupBy("shard")).applyInArrow(add, schema)


def item_terms(items: DataFrame) -> DataFrame:
    """(item, id, terms) per distinct item id, with the hashes of its distinct terms; items without terms are left out."""

    def split(batches):
        for batch in text_slices(batches):
            words = hash_words(batch.column("text"), LETTERS)
            terms = pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), pa.array(words.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), terms], names=["id", "terms"])

    schema = items.select("id", F.array(F.lit(0).cast("long")).alias("terms")).schema
    merged = items.mapInArrow(split, schema).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    return merged.filter(F.size("terms") > 0).withColumn("item", F.monotonically_increasing_id())


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(item id, rank, id, score) of the `top` documents with a score above 0 for each item, the best first, ties by id.

    Terms are runs of letters and digits, compared without ASCII case; an item's terms count once each. Rows that share an
    item id are one item. Repeated documents are ranked each, those without id after others of the same score. Null and empty
    texts have no terms. Ids must have an order; other columns are ignored. The documents are read once per
    `BLOCK_TERMS` terms of the items.
    """
    tables = SavedTables(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    queries = tables.save(item_terms(items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))), "items")
    found = [_search(texts, block, top, tables, i) for i, block in enumerate(_blocks(queries.select("item", "terms")))]
    if not found:
        found = [texts.select(F.lit(0).cast("long").alias("item"), "id", F.lit(0).cast("long").alias("score")).limit(0)]
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    ranked = reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    names = queries.select("item", F.col("id").alias("_item"))
    return ranked.join(names, "item").select(F.col("_item").alias(item_id_col), "rank", F.col("id").alias(id_col), "score")


def _search(texts: DataFrame, items: Items, top: int, tables: SavedTables, number: int) -> DataFrame:
    shards = tables.save(index_shards(texts, items.terms), f"shards-{number}")
    weights = weigh(shards, len(items.terms))
    bundles = shards.select("shard", *(F.lit(b"").alias(c) for c in ("items", "docs", "scores")))
    for owner in range(OWNERS):
        bundles = pass_on(bundles, shards, items, weights, owner, top)
    return bundles


def _blocks(queries: DataFrame) -> Iterator[Items]:
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append(row)
        size += len(row.terms)
        if size >= BLOCK_TERMS:
            yield Items.of(block)
            block, size = [], 0
    if block:
        yield Items.of(block)
