"""Near copies, repeated passages, benchmark leaks and text scores against brute force on small made-up corpora."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotestream.llm import byte_tree, components, context_tree
from quotestream.llm import near_duplicates as N
from quotestream.llm.context_tree import score_texts
from quotestream.llm.decontamination import benchmark_hits, hit_words, without_leaks
from quotestream.llm.repeated_passages import repeated_passages, without_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id long, text string, cuts string, _row string"  # the last two clash with names used inside


def corpus(seed=5, n=60):
    """Made-up texts: near copies with a few words changed, shared passages, odd rows."""
    draw = random.Random(seed)
    vocabulary = ["a", "The", "é", "日本", "x1", "don't", *(f"w{i}" for i in range(300))]
    def text(k):
        return [draw.choice(vocabulary) for _ in range(k)]

    base, passage, texts = text(200), text(60), []
    for i in range(n):
        words = list(base) if i % 3 == 0 else text(draw.randint(1, 150))
        for _ in range(draw.randint(0, 6) if i % 3 == 0 else 0):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        if i % 5 == 1:
            at = draw.randrange(len(words))
            words[at:at] = passage
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    odd = [None, "", "  \n", "one", "One", "a b c", texts[0].upper(), texts[1], " ".join(text(5000))]
    return [(i, t, "x", None) for i, t in enumerate([*texts, *odd])]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [1024, 4])  # groups in one task, and dealt over many
def test_groups_equal_all_pairs(docs, rows, monkeypatch, block):
    monkeypatch.setattr(N, "BLOCK", block)
    sets = {i: shingles(t) for i, t, *_ in rows}
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            for j in sets:
                if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    low = min(component[i], component[j])
                    changed |= component[i] != low or component[j] != low
                    component[i] = component[j] = low
    found = {r["doc_id"]: tuple(r)[1:] for r in N.near_duplicates(docs, 85).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert len(set(component.values())) < len(sets) - 5


def test_components_equal_a_walk_and_few_links_are_left_of_a_dense_group(spark):
    draw = random.Random(3)
    dense = [(draw.randrange(100), draw.randrange(100)) for _ in range(3000)]
    chain = [(i, i + 1) for i in range(200, 260)]
    links = dense + chain + [(300, 300), (400, 150), (150, 400)]
    label = {x: x for link in links if link[0] != link[1] for x in link}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    assert {tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()} == set(label.items())
    merged = spark.createDataFrame([(x, min([x, *(sum(link) - x for link in dense if x in link)])) for x in range(100)], "node long, component long")
    assert components.links_between(spark.createDataFrame(dense, "a long, b long"), merged).count() < 100


def test_kept_documents_have_all_their_columns(docs):
    for kept in (N.without_near_duplicates(docs), without_repeats(docs)):
        assert kept.schema == docs.schema and {(r["cuts"], r["_row"]) for r in kept.collect()} == {("x", None)}
    assert 0 < N.without_near_duplicates(docs).count() < docs.count()


def test_repeats_equal_all_windows(docs, rows):
    windows = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        for at in range(len(words) - 49):
            windows.setdefault(tuple(words[at : at + 50]), []).append((i, at))
    expected = set()
    for places in windows.values():
        if len(places) > 1:
            for i, at in places:
                expected.update((i, word, (i, at) != min(places)) for word in range(at, at + 50))
    found = repeated_passages(docs).collect()
    assert {(r[0], w, r["later"]) for r in found for w in range(r["first_word"], r["end_word"])} == expected


def test_one_copy_of_each_passage_stays(docs):
    once = without_repeats(docs)
    assert once.columns == docs.columns and once.count() == docs.count()
    assert repeated_passages(once).where("later").join(docs.where("length(text) < 50"), "doc_id").isEmpty()
    first = once.where("doc_id = 0").first()["text"]
    assert first == docs.where("doc_id = 0").first()["text"]


def test_rows_that_share_a_doc_id_are_cut_each_by_its_own_spans(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    texts = [(1, passage), (1, passage), (2, f"short {other}"), (2, f"{other} {other} end"), (2, "few words"), (None, f"{passage} tail")]
    once = without_repeats(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1))
    found = sorted((r["doc_id"] or 9, " ".join(r["text"].split())) for r in once.collect())
    assert found == sorted([(1, passage), (1, ""), (2, f"short {other}"), (2, "end"), (2, "few words"), (9, "tail")])


def test_rows_that_share_a_doc_id_are_linked_each_by_its_own_text(spark):
    one, two = ([f"{c}{i}" for i in range(100)] for c in "ab")
    near = [" ".join([*x[:-1], "changed"]) for x in (one, two)]
    rows = [(5, " ".join(one)), (5, " ".join(two)), (3, near[0]), (4, near[1]), (7, near[1])]
    rows += [(8, " \n"), (8, " \n"), (8, None), (8, None), (None, near[0]), (None, near[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = N.near_duplicates(docs).where("doc_id < 8").collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(3, 3), (4, 4), (5, 3), (5, 4), (7, 4)]
    kept = [tuple(r) for r in N.without_near_duplicates(docs).collect()]
    assert len(kept) == 5 and set(kept) == {(3, near[0]), (4, near[1]), (8, " \n"), (8, None), (None, near[0])}


@pytest.mark.parametrize("part", [4 << 20, 300])  # the benchmark at once, and in several parts
def test_leaks_equal_search_of_all_windows(spark, docs, rows, monkeypatch, part):
    monkeypatch.setattr("quotestream.llm.decontamination.PART_BYTES", part)
    texts = [t for _, t, *_ in rows if t]
    items = [(1, texts[2]), (2, " ".join(texts[4].split()[:12])), (10, "a b c"), (3, None), (4, "!!"), (None, texts[5]), (2, "x1 x1 x1 x1")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = LETTERS.findall((text or "").translate(LOWER))
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    expected = {}
    for i, text, *_ in rows:
        words, hit, named = LETTERS.findall((text or "").translate(LOWER)), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    named |= owners
        expected[i] = len(words), len(hit), sorted(str(x) for x in named if x is not None)
    found = benchmark_hits(docs, benchmark).select("doc_id", "n_words", hit_words(), "items")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == expected
    clean = without_leaks(docs, benchmark)
    assert clean.columns == docs.columns and {r["doc_id"] for r in clean.collect()} == {i for i, e in expected.items() if not e[1]}


def test_leaks_go_row_by_row(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(None, f"a {item}", 1), (None, "clean", 2), (3, item, 3), (3, "clean too", 4), (4, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits int")
    clean = without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert clean.columns == docs.columns and sorted(r["hits"] for r in clean.collect()) == [2, 4, 5]


def test_base_scores_equal_counting_and_bytes_are_predicted(docs, rows):
    found = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 4 == 1).collect()}
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 4 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert found[i]["base_score"] == pytest.approx(base)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
    held_out = [r for r in found.values() if r["held_out"] and r["n_tokens"] > 50]
    assert held_out and all(0 < r["bits_per_byte"] < 4 for r in held_out)


def weighted_tree(learned, asked, depth):
    """The log10 chance of each asked text, node by node as context-tree weighting is defined."""
    def decisions(text):
        data = b"\xff" * depth + text.translate(LOWER).encode() + b"\xff"
        for i in range(depth, len(data)):
            for bit in range(8):
                yield data[i - depth : i][::-1], (bit, data[i] >> (8 - bit)), data[i] >> (7 - bit) & 1

    seen, below = {}, {}
    for text, n in [*((t, 1) for t in learned), *((t, 0) for t in asked)]:
        for context, settled, bit in decisions(text):
            for d in range(depth + 1):
                seen.setdefault((context[:d], settled), [0, 0])[bit] += n
                if d:
                    below.setdefault((context[: d - 1], settled), set()).add((context[:d], settled))
    weighted, share = {}, {}
    for node in sorted(seen, key=lambda x: -len(x[0])):
        zeros, ones = seen[node]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        longer = sum(weighted[x] for x in below[node]) if len(node[0]) < depth else own
        most = max(own, longer)
        weighted[node] = most + math.log((math.exp(own - most) + math.exp(longer - most)) / 2)
        share[node] = math.exp(own - weighted[node]) / 2 if len(node[0]) < depth else 1.0
    for text in asked:
        score = 0.0
        for context, settled, bit in decisions(text):
            chance, left = 0.0, 1.0
            for d in range(depth + 1):
                node = context[:d], settled
                chance += left * share[node] * (seen[node][bit] + 0.5) / (sum(seen[node]) + 1)
                left *= 1 - share[node]
            score += math.log10(chance)
        yield score


def test_scores_equal_a_weighted_tree_built_node_by_node(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "PART_BYTES", 500)  # several parts of the model
    texts = [t or "" for t in ["", "The cat sat.", "the cat\nsat", "été 日本", None, "zzz" * 30] * 2 + ["A cat sat on the mat. "] * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = sorted(context_tree.score_texts(docs, F.col("doc_id") < 4).collect())
    expected = list(weighted_tree(texts[4:], texts, byte_tree.DEPTH))
    assert [r["score"] for r in found] == pytest.approx(expected, rel=1e-5)


def test_scores_heed_line_breaks_and_the_seventh_byte_back(spark):
    learned = ["a------1", "b------2", "one\ntwo"] * 20
    asked = ["a------1", "a------2", "one\ntwo", "one two"]
    docs = spark.createDataFrame(list(enumerate([*asked, *learned])), "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < len(asked)).collect()}
    assert score[0] > score[1] + 0.5 and score[2] > score[3] + 0.5


def test_blocks_of_texts_need_little_memory_beside_them(monkeypatch):
    monkeypatch.setattr(context_tree.words, "PIECE_BYTES", 1 << 16)
    letters = np.random.default_rng(1).choice(np.frombuffer(b"abcdefgh \n", np.uint8), (2000, 1000))  # made up for the test
    texts = pa.table({"doc_id": range(2000), "text": [bytes(x).decode() for x in letters], "held_out": [i % 7 == 2 for i in range(2000)]})
    blocks = [b["texts"][0].as_py() for b in context_tree._blocks(iter(texts.to_batches()))]
    batch = pa.RecordBatch.from_pydict({"block": range(len(blocks)), "texts": blocks})
    tracemalloc.start()
    try:
        asked = sum(b.num_rows for b in context_tree._asked(iter([batch]), 64))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert asked > 64 and peak < 20 * letters.size


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert N.near_duplicates(none).isEmpty()
    assert repeated_passages(none).isEmpty()
    assert benchmark_hits(none, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    assert benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string")).where("size(hits) > 0").isEmpty()
    assert score_texts(none, F.lit(False)).isEmpty()
