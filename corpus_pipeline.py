"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder) and returns documents again, the last
one their pieces. The result of every stage is written to the shared folder and
read from there, so a lost executor never repeats an earlier stage. Documents are told
apart by `row_key`, so different texts with the same id, or without one, all count.
A stage begins by deleting the tables that the stage before worked with, so its result
must be written by then.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.contamination import find_benchmark_items
from celltrace.llm.language import UNKNOWN, identify_language
from celltrace.llm.near_duplicates import near_duplicates
from celltrace.llm.packing import pack_documents
from celltrace.llm.queries import vocabulary
from celltrace.llm.repeated_passages import remove_repeated_passages
from celltrace.session import SavedTables, note_saved_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left: ContextVar[tuple[SavedTables, ...]] = ContextVar("left", default=())


def after_written(stage: Stage) -> Stage:
    """The stage, which first deletes what the stage before it saved for itself."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        for tables in _left.get():
            tables.drop_all()
        with note_saved_tables() as made:
            result = stage(spark, docs, folder)
        _left.set(tuple(made))
        return result

    return run_stage


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Adds `row_key`, unique and ascending with doc_id; rows without id come last."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    keyed = docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row_key", F.monotonically_increasing_id())
    return SavedTables(spark).save(keyed, "rows")  # worked out again, the rows could get other keys


@after_written
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops rows that repeat both id and text, and documents without letters or a clear language; fills in missing languages."""
    docs = number_rows(spark, docs)
    first = docs.groupBy("doc_id", F.sha2("text", 256)).agg(F.min("row_key").alias("row_key")).select("row_key")
    found = identify_language(docs, docs, id_col="row_key").filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.35))
    kept = found.join(first, "row_key").select("row_key", F.col("lang_pred").alias("_found"))
    return docs.join(kept, "row_key").withColumn("lang", F.coalesce("lang", "_found")).select(*docs.columns)


@after_written
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that largely share their five-word shingles, the one with the smallest id stays."""
    return docs.join(near_duplicates(docs, id_col="row_key").filter("not kept").select("row_key"), "row_key", "left_anti")


@after_written
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 50 words and more that an earlier document has; documents that lose every word go."""
    cut = remove_repeated_passages(docs, id_col="row_key").filter("n_removed = 0 or n_removed < n_words").select("row_key", "text")
    return (docs.drop("text").join(cut, "row_key").withColumn("n_chars", F.char_length("text").cast("long"))
            .select(*docs.columns))


@after_written
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark table, other than short ones, which occur by chance."""
    leaks = find_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="row_key")
    return docs.join(leaks.filter("not short").select("row_key").distinct(), "row_key", "left_anti")


@after_written
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into sequences of 1024 tokens."""
    packed = pack_documents(docs.select(F.struct("doc_id", "row_key").alias("id"), "text"), vocabulary("byte_bpe_50k.json"),
                            end_token=2, id_col="id")
    return packed.select("id.doc_id", *(c for c in packed.columns if c != "id"), "id.row_key")


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of `folder`."""
    tables = SavedTables(spark)
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for title, stage in STAGES:
        name = title.replace(" ", "-")
        docs = tables.save(stage(spark, docs, folder), name)
        if before:
            tables.drop(before)
        before = name
    for inner in _left.get():
        inner.drop_all()
    return docs
