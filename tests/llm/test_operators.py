"""Corpus operators against brute force, on small tables with odd rows made up for the tests."""

from __future__ import annotations

import glob
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from celltrace.llm import repeated_passages
from celltrace.llm.contamination import find_benchmark_items
from celltrace.llm.language import WINDOW, Network, identify_language
from celltrace.llm.near_duplicates import near_duplicates
from celltrace.llm.packing import best_fit, pack_documents
from celltrace.llm.quality import score_quality
from celltrace.llm.quality_rules import apply_quality_rules
from celltrace.llm.repeated_passages import remove_repeated_passages
from celltrace.llm.token_counts import PieceCounter, count_tokens
from celltrace.llm.toxicity import ExampleIndex, score_toxicity, weigh_words
from celltrace.llm.warc import read_archive, write_archive
from celltrace.session import shared_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id int, bands string, grp string, n string"
VOCABULARIES = os.environ["TOKENIZER_DIR"]


def prose(seed: int, words: int, stems: str = "aeioulmnrst") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(stems) for _ in range(draw.randint(2, 7))) for _ in range(words))


def texts() -> dict[int, str | None]:
    shared, base = prose(1, 70), prose(2, 120).split()
    rows: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "one", 4: "One", 5: "one two", 6: "é 漢字  <s>\t😀 ▁"}
    rows |= {10 + i: " ".join([*base[:20 * i], f"changed{i}", *base[20 * i + 1:]]) for i in range(5)}
    rows |= {20 + i: f"{prose(100 + i, 30)}\n{shared} {prose(200 + i, 30)}" for i in range(6)}
    rows |= {30: rows[20], 31: rows[20], 40: "again and again " * 400, 41: prose(3, 30_000), 42: "x" * 50_000}
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "aa" if i % 2 else None, "s", 7, "b", "g", "n") for i, t in texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for i, text in texts().items():
        w = WORD.findall((text or "").lower())
        sets[i] = set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} - {()}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    least[a] = min(least[a], least[b])
    rows = near_duplicates(docs, shingle_words=3, similarity_percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_duplicates(empty).count() == 0
    assert near_duplicates(docs.union(docs)).count() == 2 * len(sets)


@pytest.mark.parametrize("hot_runs", [repeated_passages.HOT_RUNS, 1])
def test_repeated_passages_equal_brute_force(docs, empty, monkeypatch, hot_runs):
    monkeypatch.setattr(repeated_passages, "HOT_RUNS", hot_runs)
    first: dict[tuple, int] = {}
    expected = {}
    for i, text in sorted(texts().items()):
        w = WORD.findall(text or "")
        gone = set()
        for a in range(len(w) - 49):
            if first.setdefault(tuple(w[a:a + 50]), i) < i:
                gone |= set(range(a, a + 50))
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    rows = remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in rows} == expected
    assert remove_repeated_passages(empty).count() == 0


def test_packing_is_gapless_and_keeps_every_token(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    rows = pack_documents(docs, path, end_token=2, size=64, with_ids=True).collect()
    library = Tokenizer.from_file(path)
    for i, text in texts().items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(r.length == 64 for r in own[1:])
    places: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert pack_documents(empty, path, end_token=2).count() == 0


def test_best_fit_wastes_little():
    counts = {n: random.Random(n).randint(0, 50) for n in range(1, 129)}
    used = max(first + count for _, _, count, first, _ in best_fit(counts, 128))
    assert used <= 1.02 * sum(n * c for n, c in counts.items()) / 128 + 1


def test_token_counts_equal_the_library(docs, empty):
    import sentencepiece

    path = os.path.join(VOCABULARIES, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = count_tokens(docs, path).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(library.encode(t or "")) for i, t in texts().items()}
    assert count_tokens(empty, path).count() == 0
    odd = ["  a", "a  ", " ", "\n\n b", "▁▁ a", "<unk> </s>", "a b"]
    assert PieceCounter.load(path).count(pa.array(odd)).tolist() == [len(library.encode(t)) for t in odd]


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 100_000, "<p>a</p>"]
    pages = spark.createDataFrame([(5 - i, None if i == 1 else f"http://x/{i}\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    files = write_archive(pages, str(tmp_path)).cache()
    rows = {r.key: r for r in read_archive(spark, files, str(tmp_path), with_payload=True).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        0: ("response", None), 2: ("revisit", 0), 5: ("revisit", 0), 3: ("response", None), 4: ("revisit", 3), 1: ("response", None)}
    assert rows[1].payload == html[4].encode() and rows[5].payload_bytes == 8 and rows[0].payload == b"<p>a</p>"


def test_benchmark_items_with_changed_words(spark, docs):
    words = texts()[20].split()
    items = [(1, " ".join(words[5:45])), (2, " ".join([*words[5:20], "other", *words[21:45]]).upper()), (3, prose(9, 40)), (4, None), (5, "one")]
    found = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item, r.changes) for r in found if not r.short} == {(d, i, i - 1) for d in (20, 30, 31) for i in (1, 2)}
    assert {(r.doc_id, r.item, r.changes, r.end_word) for r in found if r.short} == {
        (d, 5, 0, w.index("one") + 1) for d, t in texts().items() if "one" in (w := (t or "").lower().split())}


def test_benchmark_items_in_scripts_without_spaces(spark):
    item = "水は百度で沸騰し、零度で凍る。では、高い山の上では何度で沸騰するか。"
    docs = spark.createDataFrame([(1, f"問題：{item}答えは次の頁。"), (2, f"問題：{item.replace('高', '低')}"), (3, "水は冷たい。")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "冷たい"), (3, "、。")], "item_id long, text string")
    rows = find_benchmark_items(docs, items).collect()
    assert {(r.doc_id, r.item, r.changes, r.short) for r in rows} == {(1, 1, 0, False), (2, 1, 1, False), (3, 2, 0, True)}


def test_quality_rule_measures_equal_brute_force(docs, empty):
    for r in apply_quality_rules(docs).collect():
        text = texts()[r.doc_id] or ""
        w = WORD.findall(text)
        windows = list(zip(w, w[1:], w[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
        assert r.kept <= (not r.base_failed)
    assert apply_quality_rules(empty).count() == 0


def test_quality_limits_follow_the_group(spark):
    """The same ten texts with some symbols are outliers among plain texts, but not where most texts have such symbols."""
    rows = []
    for source in "plain", "code":
        for i in range(150):
            marked = prose(i, 100).split()
            step = 2 if i < 10 else 3 if source == "code" else 1000
            marked[::step] = ["#" + w for w in marked[::step]]
            rows.append((len(rows), " ".join(marked), "aa", source))
    rows += [(1000, rows[20][1], "aa", "rare"), (1001, rows[20][1] + " ###" * 90, None, None)]
    found = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert {i for i, r in found.items() if not r.kept} == {*range(10), 1001}
    assert found[150].max_symbol_share > 2 * found[0].max_symbol_share
    assert found[0].max_symbol_share < found[1000].max_symbol_share < found[150].max_symbol_share


def test_classifiers_on_held_out_rows(spark, empty):
    rows = []
    for i in range(400):
        bad, rude = i % 4 == 0, i % 5 == 0
        text = prose(i, 60, "aeioulmnrst" if i % 2 else "öäükzwpf")
        text = text.replace(" ", " ### ") if bad else text
        rows.append((i, text + " nitwit" * rude, "aa" if i % 2 else "bb", int(not bad), int(rude)))  # a made-up insult marks the rude rows
    rows += [(1000, None, None, None, None), (1001, "", None, 1, 0), (1002, "12 34", None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int")
    docs, labels, known = table.select("doc_id", "text", "lang"), table.filter("doc_id % 3 != 1").drop("text"), table.filter("doc_id % 3 != 1")
    truth = {r[0]: r for r in rows if r[0] < 1000 and r[0] % 3 == 1}
    quality = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    toxic = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    language = {r.doc_id: r for r in identify_language(docs, known).collect()}
    assert np.mean([(quality[i] >= 0.5) == r[3] for i, r in truth.items()]) > 0.95
    assert np.mean([(toxic[i] >= 0.3) == r[4] for i, r in truth.items()]) > 0.95
    assert np.mean([language[i].lang_pred == r[2] for i, r in truth.items()]) > 0.95
    assert {language[i].lang_pred for i in (1000, 1001, 1002)} == {"und"}
    assert all(0 <= x <= 1 for x in [*quality.values(), *toxic.values()]) and len(quality) == len(toxic) == len(rows)
    none = labels.filter("doc_id < 0")
    assert score_quality(docs, none).count() == score_toxicity(docs, none).count() == len(rows)
    assert score_quality(empty, labels).count() == 0


def test_toxicity_finds_copies_and_rare_labels(spark):
    rows = [(i, prose(i, 40), 0) for i in range(300)]
    rows += [(500 + i, prose(500 + i, 40) + " nitwit", 1) for i in range(4)]  # a made-up insult marks the rude rows
    copies = [(1000 + i, rows[i][1]) for i in range(5)]
    docs = spark.createDataFrame([*(r[:2] for r in rows), *copies, (2000, prose(2000, 40) + " nitwit")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert [found[i].evidence[0] for i, _ in copies] == [i - 1000 for i, _ in copies]
    few = {r.doc_id: r for r in score_toxicity(docs, labels, examples=40).collect()}
    for scored in found, few:
        assert set(scored[2000].evidence) < {500, 501, 502, 503}
        assert scored[2000].score > max(scored[i].score for i, _ in copies)


def test_nearest_examples_equal_brute_force():
    draw = np.random.default_rng(1)
    texts = [(draw.zipf(1.3, draw.integers(1, 80)) % 500).astype(np.uint64) for _ in range(300)]
    texts += [texts[7], texts[7], np.zeros(0, np.uint64)]
    labels = draw.integers(0, 2, len(texts))
    vocabulary = weigh_words(texts, labels)
    index = ExampleIndex(vocabulary, list(range(len(texts))), texts, labels, (150, 150))

    def dense(text: np.ndarray) -> np.ndarray:
        row = np.zeros(len(vocabulary.words))
        words, weights = vocabulary.vector(text)
        row[words] = weights
        return row

    examples = np.array([dense(texts[i]) for i in index.ids])
    queries = [*texts[:40], texts[-1], np.array([1, 2, 10_000], np.uint64)]
    for text, (found, cosines) in zip(queries, index.search([vocabulary.vector(x) for x in queries]), strict=True):
        every = examples @ dense(text)
        expected = np.sort(every[every > 0])[::-1][:index.nearest]
        assert cosines == pytest.approx(expected) and every[found] == pytest.approx(cosines)
        assert len(set(found.tolist())) == len(found)


def test_network_gradient_equals_differences():
    network, draw = Network.new(3, 4), np.random.default_rng(0)
    codes, labels = draw.integers(90, 96, (5, WINDOW)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    weight = np.ones((5, WINDOW))

    def loss() -> float:
        return float(-np.log(network.probabilities(codes)[:, labels, np.arange(5)].astype(float)).mean())

    for part, gradient in zip(network.parts(), network.gradients(codes, labels, weight), strict=True):
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        value = part[at]
        part[at] = value + 0.01
        above = loss()
        part[at] = value - 0.01
        below = loss()
        part[at] = value
        assert (above - below) / 0.02 == pytest.approx(gradient[at], rel=0.05, abs=1e-4)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    before = saved_tables(spark)
    rows = [(i, prose(i, 100), "aa", "s", 0) for i in range(20)] + [(50, prose(3, 100), "aa", "s", 0), (51, None, None, None, None)]
    rows += [(3, prose(60, 100), "aa", "s", 0), (None, prose(61, 100), "aa", "s", 0), (None, prose(62, 100), "aa", "s", 0)]
    spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long").selectExpr(
        "*", "lang as lang_pred", "1 as id", "2 as score").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(prose(5, 100).split()[10:40]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(20), None} - {5}
    documents = Counter(doc_id for doc_id, _ in {(r.doc_id, r.row_key) for r in packed})
    assert documents == Counter([*range(20), 3, None, None]) - Counter([5])
    assert {os.path.basename(path) for path in saved_tables(spark) - before} == {"packing"}


def saved_tables(spark) -> set[str]:
    """The tables that jobs have left in the shared folder."""
    return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/tables-*/*"))
