"""Quality cutoffs, filter overlaps and conversation repair against brute force on small made-up tables."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotestream.llm import filter_audit as A
from quotestream.llm import quality_rules as Q
from quotestream.llm.conversation_repair import cheapest_edits, repair_conversations
from quotestream.llm.edit_paths import Path, comes_first
from quotestream.llm.text_trie import TextTrie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed=3, n=80):
    """Made-up texts: copies, repeated lines and phrases, capitals, symbols and odd rows."""
    draw = random.Random(seed)
    vocabulary = ["a", "The", "é", "日本", "#x|", "SHOUT", "don't", *(f"w{i}" for i in range(200))]
    found = [None, "", " \n\t", "one", "a b c", "x y z x y z x", "a a a a a", "same\nsame\n same\nsame", "é\x0b é"]
    for _ in range(n):
        words = [draw.choice(vocabulary[: draw.choice([3, 20, 207])]) for _ in range(draw.choice([5, 60, 120, 400]))]
        found.append(draw.choice([" ", "\n", "  "]).join(words))
    return found + draw.sample(found, 30)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, ["en", None, "fr"][i % 3], "x") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, words string").repartition(3).cache()


def test_measures_equal_counting(docs):
    rows = {r["doc_id"]: r for r in Q.text_measures(docs, F.col("doc_id")).collect()}
    for r in docs.collect():
        text = r["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
        got = rows[r["doc_id"]]
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"]) == (len(words), sum(map(len, words)), len(again)), text
        assert (got["n_lines"], got["n_dup_lines"]) == (len(lines), len(lines) - len(set(lines)))
        assert (got["n_symbols"], got["n_capitals"]) == (len(re.findall("[#*$%&|<>]", text)), len(re.findall("[A-Z]", text)))


def test_binomial_chances_are_exact(spark):
    cases = [(0, 10), (3, 100), (0, 5), (9, 1000), (25, 3000), (700, 70_000), (50, 100)]
    found = spark.createDataFrame(cases, "k long, n long").select("k", "n", Q.chance_of_at_most(F.col("k"), F.col("n"), 0.011)).collect()
    for k, n, chance in found:
        p, q = 0.011, 1 - 0.011
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(q)) for i in range(k + 1))
        assert chance == pytest.approx(1.0 if k >= n * p else exact, rel=1e-9)


def test_proven_cutoffs_reject_bad_texts_and_few_good_ones(spark):
    """Bad texts have many symbols. In the second stratum good ones do too, in the third too few are labelled."""
    draw, rows = random.Random(1), []
    for i in range(6000):
        lang = ["en", "de", "fr"][0 if i % 20 else 2] if i % 2 else "de"
        good = draw.random() < 0.8
        words = [f"w{draw.randrange(5000)}" + ("#" if (not good or lang == "de") and draw.random() < 0.6 else "") for _ in range(60)]
        rows.append((i, " ".join(words), lang, int(good)))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = Q.quality_verdicts(made.drop("quality"), made.select("doc_id", "quality"), risk=0.05)
    shares = {(r["lang"], r["quality"]): r["kept"] for r in found.join(made.select("doc_id", "lang", "quality"), "doc_id").groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares["en", 0] == 0 and shares["en", 1] > 0.95 and shares["de", 1] > 0.95
    none = Q.quality_verdicts(made.drop("quality"), made.select("doc_id", "quality").limit(0))
    assert none.where("kept").count() == len(rows)
    assert Q.quality_verdicts(made.limit(0), made.limit(0).select("doc_id", "quality")).isEmpty()


def failed(rows):
    """The filters that each text fails, by plain search."""
    found = {}
    for number, text in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), any((t or "") == text and n < number for n, t in rows),
        ]
        found[number] = {f for f, bad in zip("ABCDE", fails, strict=True) if bad}
    return found


@pytest.mark.parametrize("task_bytes", [48 << 20, 3000])  # one range, and many
def test_filter_overlaps_equal_every_order_by_hand(spark, docs, monkeypatch, task_bytes):
    monkeypatch.setattr(A, "TASK_BYTES", task_bytes)
    rows = [(r["doc_id"], r["text"], r["lang"] or "") for r in docs.collect()]
    fails = failed([r[:2] for r in rows])
    labels = {n: (i % 2, i % 5 == 0) for i, (n, *_) in enumerate(rows) if i % 3}
    table = spark.createDataFrame([(n, q, int(t)) for n, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    expected = {}
    for part in {r[2] for r in rows}:
        removed = Counter()
        for order in itertools.permutations("ABCDE"):
            left, before = [n for n, _, p in rows if p == part], set()
            everything = list(left)
            for step, name in enumerate(order, 1):
                out = [n for n in left if name in fails[n]]
                left = [n for n in left if name not in fails[n]]
                removed[name] += len(out)
                expected[part, "".join(order), step] = [
                    len(left), len(out), sum(name in fails[n] and bool(fails[n] & before) for n in everything),
                    sum(fails[n] == {name} for n in everything), sum(labels.get(n, (0, 0))[0] for n in out), sum(labels.get(n, (0, 0))[1] for n in out),
                ]
                before.add(name)
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(removed[order[step - 1]])
    found = {tuple(r)[:3]: list(r)[3:] for r in A.filter_interactions(docs, table).collect()}
    assert found == expected
    assert A.filter_interactions(docs.limit(0), table).isEmpty()


def test_equal_ids_and_nulls_are_no_smaller_copies(spark):
    rows = [(5, "t", 1), (5, "t", 2), (3, "u", 3), (None, "t", 4), (None, "v", 5), (None, "v", 6), (9, None, 7), (2, "", 8)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang int")
    copies = {r["part"] for r in A.failed_filters(made).where(f"mask >= {A.COPY}").collect()}
    assert copies == {"4", "7"}


def test_trie_knows_the_least_id_of_each_text():
    draw, trie, least, ends = random.Random(2), TextTrie(), {}, {}
    for i in draw.sample(range(3000), 3000):
        text = bytes(draw.choice(b"ab") for _ in range(draw.randrange(12))) * draw.choice([1, 1, 9])
        ends[text] = trie.add(text, i)
        least[text] = min(i, least.get(text, i))
    assert {text: node.least for text, node in ends.items()} == least


def every_repair(initials, found):
    """All edits of a few turns with up to two insertions in a row, as (cost, letters)."""
    def go(i, roles, cost, letters, free):
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, letters
        if free:
            for new in "ua":
                yield from go(i, roles + new, cost + 3, letters + "I", free - 1)
        if i < len(initials):
            yield from go(i + 1, roles, cost + 4, letters + "D", 2)
            if found[i] in ("", "truncated"):
                stay = cost + 3 * (found[i] == "truncated")
                yield from go(i + 1, roles + initials[i], stay, letters + "K", 2)
                for new in "ua":
                    yield from go(i + 1, roles + new, stay + 3, letters + "R", 2)

    return min(go(0, "", 0, "", 2))


def test_repairs_are_the_cheapest_and_first():
    draw = random.Random(4)
    for _ in range(400):
        n = draw.randrange(5)
        initials = [draw.choice("suuaat") for _ in range(n)]
        found = [draw.choice(["", "", "", "truncated", "blank", "duplicate"]) for _ in range(n)]
        assert cheapest_edits(initials, found) == every_repair(initials, found), (initials, found)


def test_paths_compare_as_their_letters():
    draw, paths = random.Random(6), [Path()]
    for _ in range(400):
        paths.append(Path(draw.choice(paths[-30:]), draw.choice("KKKD")))
    for a, b in (draw.sample(paths, 2) for _ in range(3000)):
        assert comes_first(a, b) == (a.letters() < b.letters())


def test_conversations_are_repaired_whole(spark):
    """The turns are made up for the test."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "And"),
        (2, None, "tool", None), (2, None, None, "x."), (3, 1, "user", "Why?"), (None, 1, "user", "a."), (None, 2, "assistant", "b."),
    ]
    made = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, audit int").repartition(3)
    every = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (None,)], "conv_id long")
    found = {r["conv_id"]: r for r in repair_conversations(made, every).collect()}
    assert tuple(found[1])[1:8] == (2, 0, 1, 1, 1, 8, "KKKDD")
    assert [tuple(t) for t in found[1]["repaired"]] == [(r[2], r[3]) for r in rows[:3]]
    assert tuple(found[2])[1:8] == (0, 1, 0, 0, 1, 8, "DD") and found[3]["audit"] == "KI" and found[None]["audit"] == "KK"
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 0, "", [])
    assert repair_conversations(made.limit(0)).isEmpty()
