"""Groups of words that differ by one letter, such as misspellings and their usual form.

The letters of a word, each told apart from its repeats, are a set; one letter put in,
left out or changed alters at most two members. So if the members are dealt over three
parts, one part is equal in both words. A word is therefore looked up by each of its
parts. One half of the word is equal as well, and that half belongs to the signature,
so that large vocabularies do not meet in few buckets. Pairs with a common signature
are then checked letter by letter.
"""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltrace.llm.samples import text_slices
from celltrace.session import SavedTables

#: Distinct words that one task counts before it hands them on.
COUNTED_WORDS = 500_000
#: Letters changed at most in a set when one letter of the word changes, and one more: the parts of a set.
PARTS = 3
#: Latin letters up to U+00FF as bytes, A to Z in lower case; everything else is a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The runs of Latin letters of a text, in Latin-1, with only A to Z lower-cased."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def drop_letters(words: Counter[bytes], doc_id: object, one_in: int) -> Counter[bytes]:
    """The words with a letter left out of about one in `one_in`, chosen by a checksum of document id and word."""
    seed = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    result: Counter[bytes] = Counter()
    for word, n in words.items():
        number = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
        if number % one_in == 0:
            at = number % len(word)
            word = word[:at] + word[at + 1:]
        result[word] += n
    return result


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_letters: int = 6,
                least_count: int = 5, drop_one_in: int | None = None) -> DataFrame:
    """(word, n) for every word of enough letters that occurs often enough; a null text has no words.

    With `drop_one_in`, misspellings are made by `drop_letters` first.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def count(batches):
        total: Counter[str] = Counter()
        for batch in text_slices(batches):
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = Counter(w for w in words_of(text or "") if len(w) >= least_letters)
                total.update(drop_letters(words, doc_id, drop_one_in) if drop_one_in else words)
            if len(total) > COUNTED_WORDS:
                yield _count_batch(total)
                total.clear()
        yield _count_batch(total)

    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.filter((F.col("n") >= least_count) & (F.char_length("word") >= least_letters))


def _count_batch(total: Counter[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in total], pa.string()), pa.array(total.values(), pa.int64())],
                                      names=["word", "n"])


def letter_parts(word: str) -> list[str]:
    """The letters of a word dealt over the parts, a letter and its repeats each by its own rule, in order."""
    parts, seen = [""] * PARTS, Counter[str]()
    for letter in sorted(word):
        parts[(ord(letter) + seen[letter]) % PARTS] += letter
        seen[letter] += 1
    return parts


def signatures(word: str, length: int) -> list[str]:
    """What the word has in common with every near word if the shorter of the two has `length` letters."""
    front = length // 2
    halves = f"{length}<{word[:front]}", f"{length}>{word[len(word) - length + front:]}"
    return [f"{half} {i} {part}" for half in halves for i, part in enumerate(letter_parts(word))]


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b) for every two words that differ by one letter put in, left out or changed, once each."""

    def sign(batches):
        for batch in batches:
            rows = [(word, n, longer, s) for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for longer in (False, True) for s in signatures(word, len(word) - longer)]
            columns = zip(*rows, strict=True) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.string()))],
                                             names=["word", "n", "longer", "signature"])

    signed = words.select("word", "n").mapInArrow(sign, "word string, n long, longer boolean, signature string")
    signed = signed.select("word", "n", "longer", F.xxhash64("signature").alias("key"))
    a = signed.filter("not longer").select("key", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = signed.select("key", "longer", F.col("word").alias("b"), F.col("n").alias("n_b"))
    met = a.join(b, "key").filter((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "n_a", "b", "n_b").distinct()


def group_spellings(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every row of `words` (word, n), whose words are distinct.

    `n_near` counts the words one letter away. `form` is the most frequent of them (ties: the first in code-point order)
    if it occurs `times` as often as the word. `root` is where following the forms ends, the word itself without a form.
    """
    tables = SavedTables(words.sparkSession)
    words = tables.save(words.select("word", "n"), "words")
    pairs = tables.save(near_words(words), "pairs")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("less"), F.col("b").alias("w")).alias("near")).unionAll(
        pairs.select(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("less"), F.col("a").alias("w")).alias("near")))
    nearest = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near")).select(
        "word", "n_near", F.col("near.w").alias("near"), (-F.col("near.less")).alias("near_n"))
    usual = F.col("near_n") >= times * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"))
    found = tables.save(found, "forms")
    return found.join(_roots(found, tables), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(found: DataFrame, tables: SavedTables) -> DataFrame:
    """(word, root) of every word with a form. Each round doubles the steps taken; counts grow along them, so they end."""
    steps = tables.save(found.filter("form is not null").select("word", F.col("form").alias("root")), "steps-0")
    number = 0
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                          F.col("next").isNotNull().alias("moved"))
        number += 1
        moved = tables.save(moved, f"steps-{number}")
        tables.drop(f"steps-{number - 1}")
        steps = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return steps
