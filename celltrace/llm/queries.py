"""The corpus operators applied to whole tables in a folder.

Each function takes (spark, folder), where the folder holds the tables as
<name>.parquet, and returns one row per document, page or piece. Vocabulary files
are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celltrace.llm.contamination import find_benchmark_items
from celltrace.llm.language import identify_language
from celltrace.llm.near_duplicates import near_duplicates
from celltrace.llm.packing import pack_documents
from celltrace.llm.quality import score_quality
from celltrace.llm.quality_rules import apply_quality_rules
from celltrace.llm.ranked_search import rank_documents
from celltrace.llm.repeated_passages import remove_repeated_passages
from celltrace.llm.spelling import count_words, group_spellings
from celltrace.llm.token_counts import count_tokens
from celltrace.llm.token_files import read_token_files, write_token_files
from celltrace.llm.toxicity import score_toxicity
from celltrace.llm.warc import read_archive, write_archive
from celltrace.session import SavedTables


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    """Fixed split of documents into parts to learn from and to test on."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, storing equal payloads once, and list the records as read back."""
    tables = SavedTables(spark)
    archive = tables.path("archive")
    files = tables.save(write_archive(_table(spark, folder, "pages"), archive), "files")
    return read_archive(spark, files, archive).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their three-word shingles, directly or through others."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=3, similarity_percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, learned from labels of two thirds of the documents."""
    held_out = _remainder(3) == 1
    scored = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of those with a known one."""
    held_out = _remainder(5) == 0
    documents = _table(spark, folder, "documents")
    return identify_language(documents, documents.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, with the labelled examples nearest to it."""
    held_out = _remainder(4) == 2
    scored = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of 50 words from earlier ones, and a digest of the rest."""
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end_token=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, also with a few words changed."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        "doc_id", F.col("item").alias("item_id"), "changes", "end_word", "short")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass quality rules whose limits follow their language and source."""
    judged = apply_quality_rules(_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in tokens, and whether it exceeds 4096 of them."""
    return count_tokens(_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model")).withColumn(
        "over_limit", F.col("n_tokens") > 4096)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and list size and checksum of each document as read back."""
    tables = SavedTables(spark)
    target = tables.path("tokens")
    files = tables.save(write_token_files(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), 2, target), "files")
    return read_token_files(spark, files, target).select(
        F.col("id").alias("doc_id"), "start", F.shiftright(F.octet_length("ids"), 2).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of the documents with their usual spelling, after a letter is dropped from one word in 199."""
    return group_spellings(count_words(_table(spark, folder, "documents"), drop_one_in=199)).select(
        "word", "form", "root", "n", "n_near", "form_n")
