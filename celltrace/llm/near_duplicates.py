"""Groups of documents whose word shingles largely agree.

Sets of shingles become SuperMinHash signatures; documents that share a band of
their signature are candidates and form candidate groups. Inside each group all
shared shingles are counted exactly over the full sets, and union-find joins the
documents whose similarity reaches the threshold. Documents with equal sets are
represented by one of them until the end, so exact copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.components import connected_components
from celltrace.llm.minhash import band_keys, bands_for, signatures
from celltrace.llm.samples import text_slices
from celltrace.llm.words import FOLDED, hash_words, mix, runs
from celltrace.session import SavedTables

BAND_ROWS = 5
#: Largest block of a candidate group that one task compares: documents, and shingles over all of them.
BLOCK_DOCUMENTS = 1024
BLOCK_SHINGLES = 2_000_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    similarity_percent: int = 80) -> DataFrame:
    """Per row of `docs`: id, n_shingles, component_id (smallest id reachable over links) and kept.

    Words are split at ASCII white space and compared without ASCII case. A text of
    fewer than `shingle_words` words is one shingle; without words it has none and
    links with nothing. Two documents are linked if 100 * shared shingles >=
    `similarity_percent` * shingles of either. The id is an integer. Rows that
    repeat an id are one document whose texts are each compared; a row without id
    is compared with nothing, and is kept with a null component. Other columns are ignored.
    """
    tables = SavedTables(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    bands = bands_for(similarity_percent / 100, BAND_ROWS)

    def sketch(batches):
        for batch in text_slices(batches):
            yield _sketch(batch, shingle_words, bands)

    sketched = tables.save(texts.mapInArrow(
        sketch, "id long, n_shingles long, f1 long, f2 long, bands array<long>"), "sketches")
    sets = tables.save(sketched.filter("n_shingles > 0 and id is not null").groupBy("f1", "f2").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands")), "sets")

    keyed = sets.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    candidates = connected_components(
        keyed.join(shared, "band").select(F.col("id").alias("a"), F.col("first").alias("b")), tables, "candidates")
    links = _links(texts, sets, candidates, shingle_words, similarity_percent)
    copies = (sketched.filter("n_shingles > 0").join(sets.select("f1", "f2", F.col("id").alias("b")), ["f1", "f2"])
                .filter("id > b").select(F.col("id").alias("a"), "b"))
    component = connected_components(links.union(copies), tables, "components")

    result = (sketched.join(component, sketched.id == component.node, "left")
              .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return result.select(F.col("id").alias(id_col), "n_shingles", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def shingle_sets(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, and where each text's set begins."""
    words = hash_words(column, FOLDED)
    shingles, bounds = runs(words, k)
    sets = []
    for i in range(len(words)):
        own = words.of(i)
        if 0 < len(own) < k:
            value = np.zeros(1, np.uint64) + np.uint64(len(own))
            for w in own:
                value = mix(value) + w
            sets.append(value)
        else:
            own = np.sort(shingles[bounds[i]:bounds[i + 1]])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64),
            np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64))


def _sketch(batch: pa.RecordBatch, k: int, bands: int) -> pa.RecordBatch:
    elements, bounds = shingle_sets(batch.column("text"), k)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(elements ^ np.uint64(seed)))]) for seed in (1, 2)]
    prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
    keys = band_keys(signatures(elements, bounds, bands * BAND_ROWS), BAND_ROWS)
    return pa.RecordBatch.from_arrays(
        [batch.column("id"), pa.array(np.diff(bounds)), *map(pa.array, prints),
         pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.reshape(-1).view(np.int64))],
        names=["id", "n_shingles", "f1", "f2", "bands"])


def _links(texts: DataFrame, sets: DataFrame, candidates: DataFrame, k: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the same documents as all links of the candidate groups do.

    A group beyond one block is dealt into chunks, and every pair of chunks is one
    block: each pair of its documents still meets, in tasks of bounded size.
    """
    grouped = candidates.union(candidates.select("component", "component").distinct()).toDF("id", "grp")
    grouped = grouped.join(sets.groupBy("id").agg(F.sum("n").alias("n")), "id")
    size = grouped.groupBy("grp").agg(F.ceil(F.greatest(
        F.count("*") * 2 / BLOCK_DOCUMENTS, F.sum("n") * 2 / BLOCK_SHINGLES)).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    other = F.explode(F.expr("sequence(0, chunks - 1)"))
    blocks = (grouped.join(size.withColumn("chunks", F.when(F.col("chunks") <= 2, 1).otherwise(F.col("chunks"))), "grp")
              .select("id", "grp", chunk.alias("own"), other.alias("other"))
              .select("id", "grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    rows = texts.join(blocks, "id").select("grp", "i", "j", "id", "text")

    def link(table: pa.Table) -> pa.Table:
        a, b = _joined(table.column("id").to_numpy(), *shingle_sets(table.column("text"), k), percent)
        return pa.table({"a": a, "b": b})

    return rows.groupBy("grp", "i", "j").applyInArrow(link, "a long, b long")


def _joined(ids: np.ndarray, elements: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document with the smallest one that links lead to, where that is another."""
    n = len(ids)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(elements, return_inverse=True, return_counts=True)
    several = count > 1
    number = np.cumsum(several) - 1
    owner, column = owner[several[column]], number[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float64)
    total = int(several.sum())
    width = max(1, min(total, (4 << 20) // n))
    for first in range(0, total, width):
        at, end = np.searchsorted(column, [first, first + width])
        has = np.zeros((n, width), np.float32)
        has[owner[at:end], column[at:end] - first] = 1
        shared += has @ has.T
    linked = (100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)) & (sizes > 0)[:, None]
    linked |= ids[:, None] == ids[None, :]
    least = ids.copy()
    while True:
        lower = np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        lower = np.minimum(lower, least)
        if (lower == least).all():
            return ids[least < ids], least[least < ids]
        least = lower
