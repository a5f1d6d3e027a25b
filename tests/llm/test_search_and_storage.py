"""Token files, ranked search and spelling groups against the libraries and brute force, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from celltrace.llm import ranked_search, token_files
from celltrace.llm.queries import vocabulary
from celltrace.llm.ranked_search import rank_documents
from celltrace.llm.spelling import count_words, group_spellings
from celltrace.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.test_operators import SCHEMA, prose, texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def table(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", 7, "b", "g", "n") for i, t in rows], SCHEMA)


@pytest.mark.parametrize("file_tokens", [token_files.FILE_TOKENS, 500])
def test_token_files_round_trip(spark, tmp_path, monkeypatch, file_tokens):
    monkeypatch.setattr(token_files, "FILE_TOKENS", file_tokens)
    rows = [*texts().items(), (20, "a second text with this id"), (None, "no id")]
    folder = str(tmp_path / "files")
    write_token_files(table(spark, rows), vocabulary("byte_bpe_50k.json"), 2, folder).write.parquet(str(tmp_path / "list"))
    files = spark.read.parquet(str(tmp_path / "list"))
    read = read_token_files(spark, files, folder).orderBy("start").collect()
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    expected = Counter((i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for i, t in rows)
    assert Counter((r.id, bytes(r.ids)) for r in read) == expected
    assert [r.id for r in read] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in read] == np.cumsum([0, *(len(r.ids) // 4 for r in read)])[:-1].tolist()
    for name in [r.name for r in files.collect()]:
        with TokenFile(folder, name) as file:  # single documents, in any order
            for i in reversed(range(len(file))):
                assert (file.index.column("id")[i].as_py(), file[i].tobytes()) in expected


def test_no_documents_no_token_files(spark, tmp_path):
    files = write_token_files(table(spark, []), vocabulary("byte_bpe_50k.json"), 2, str(tmp_path / "files"))
    assert files.count() == 0
    assert read_token_files(spark, files, str(tmp_path / "files")).count() == 0


def test_damaged_dictionary_is_refused(spark, tmp_path):
    folder = str(tmp_path / "files")
    name = write_token_files(table(spark, [(1, "some words")]), vocabulary("byte_bpe_50k.json"), 2, folder).first().name
    dictionary = next(f for f in os.listdir(folder) if f.startswith("dictionary"))
    (tmp_path / "files" / dictionary).write_bytes(b"other content")
    token_files.load_dictionary.cache_clear()
    with pytest.raises(ValueError, match="damaged"):
        TokenFile(folder, name)


def terms_of(text):
    return [w.translate(LOWER) for w in TERM.findall(text or "")]


def rank_by_hand(docs, items, top=10):
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms_of(text))
    result = set()
    for item, words in wanted.items():
        scores = []
        for doc_id, c in counted:
            m = 10 + 90 * c.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (1_000_000_000 * c[w] // (1000 * c[w] + 8 * m))
                        for w in words if c[w])
            scores += [(-score, doc_id is None, doc_id)] * (score > 0)
        result |= {(item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return result


@pytest.mark.parametrize("shard_bytes, block_terms", [(ranked_search.SHARD_BYTES, ranked_search.BLOCK_TERMS), (1, 20)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, shard_bytes, block_terms):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    base = texts()
    docs = [*base.items(), *((100 + i, prose(i % 25, 40 + i, "aei nr")) for i in range(60)), (None, prose(3, 40, "aei nr"))]
    items = [(1, base[20]), (2, prose(5, 12, "aei nr")), (2, "One two É"), (3, None), (4, " - "), (5, "absent"), (6, "AGAIN and again"), (6, "AGAIN and again")]
    found = rank_documents(table(spark, docs), table(spark, items).select(F.col("doc_id").alias("item_id"), "text", "id", "n"))
    assert {tuple(r) for r in found.collect()} == rank_by_hand(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]


def test_ranked_search_of_empty_tables(spark):
    docs, none = table(spark, texts().items()), table(spark, [])
    for a, b in ((docs, none), (none, docs), (none, none)):
        assert rank_documents(a, b.withColumnRenamed("doc_id", "item_id")).count() == 0


def near(a, b):
    """Whether one letter put in, left out or changed turns `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def test_spelling_groups_equal_brute_force(spark):
    words = [w for w in prose(9, 150, "aeinrté").split() if len(w) > 4]
    rows = [(i, " ".join(w.upper() if i % 3 else f"{w}漢" for w in words[i % 7:] * (1 + 4 * (i % 2)))) for i in range(40)]
    rows += [(90 + i, t) for i, t in enumerate([None, "", "short xx", "÷×÷×÷× ÷×÷×÷×ÿ " * 8, "é" * 9000])]
    count = Counter()
    for i, text in rows:
        for run in LETTERS.findall(text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{i}:{run}".encode())
            at = h % len(run) if h % 19 == 0 else len(run)
            count[run[:at] + run[at + 1:]] += 1
    count = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    assert any(near(a, b) and count[b] >= 5 * count[a] for a in count for b in count)
    forms = {}
    expected = set()
    for w, n in count.items():
        others = sorted((-count[x], x) for x in count if near(w, x))
        usual = bool(others) and -others[0][0] >= 5 * n
        forms[w] = others[0][1] if usual else None
        expected.add((w, n, len(others), forms[w], count[forms[w]] if usual else None))
    found = group_spellings(count_words(table(spark, rows), drop_one_in=19)).collect()
    assert {(r.word, r.n, r.n_near, r.form, r.form_n) for r in found} == expected
    assert len(found) == len(expected)
    for r in found:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert r.root == root


def test_long_chains_of_forms_end_at_one_root(spark):
    chain = [("abcdefgh"[:7 - i] + "z" * i, 5 ** (i + 1)) for i in range(7)]
    found = group_spellings(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.root for r in found} == {chain[-1][0]}
    assert group_spellings(spark.createDataFrame([], "word string, n long")).count() == 0
