"""Tokenizers against their libraries, exact round trips, language accuracy and vector search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quotestream.llm.chat_format import format_conversations, read_learned, read_turns
from quotestream.llm.language_id import fit_language_models, identify_languages, in_known_language
from quotestream.llm.nearest_vectors import top_inner_products
from quotestream.llm.queries import tokenizer_file
from quotestream.llm.record_files import read_index, read_record, write_records
from quotestream.llm.sentencepiece_bpe import encode_and_decode
from quotestream.llm.token_counts import count_huge, token_counts
from quotestream.llm.word_tokens import WordTokenizer

PARTS = [" ", "\n", "  ", "'", "'s", "'re", "a", "B", "é", "́", "9", "٣", "<|endoftext|>", "<|", "|>", "<s>", "▁", "!", "日", "the", "\x00", "ß", "İ", "x1", "😀"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    return [None, "", " ", "\n", "the " * 30_000, "a" * 3000, *("".join(draw.choices(PARTS, k=draw.randint(1, 40))) for _ in range(1500))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def test_pieces_equal_the_library(docs, texts):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in encode_and_decode(docs, model).collect():
        ids = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["decoded"] == library.decode(ids)
        assert row["n_tokens"] == len(ids)


def test_a_word_of_many_letters_equals_the_library(spark):
    """Made-up words without a place to cut them, one of them between others."""
    import random

    import sentencepiece

    draw = random.Random(3)
    words = ["".join(draw.choice(letters) for _ in range(n)) for letters, n in (("abcdefghijklmnopqrstuvwxyz", 120_000), ("aé😀z1日本", 3000), ("ab", 700))]
    rows = [(0, words[0]), (1, f"one {words[1]} two {words[2]}"), (2, words[2])]
    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in encode_and_decode(spark.createDataFrame(rows, "doc_id long, text string"), model).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(rows[row["doc_id"]][1], add_bos=True, add_eos=True)


@pytest.fixture(scope="module")
def tokenizer():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        return WordTokenizer(file.read())


def test_counts_equal_the_library(docs, texts, tokenizer):
    expected = [len(e) for e in tokenizer.library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for row in token_counts(docs, tokenizer_file("word_bpe_49k.json"), chunk=2000).collect():
        assert (row["n_bytes"], row["n_tokens"]) == (len((texts[row["doc_id"]] or "").encode()), expected[row["doc_id"]])


def test_chunks_are_spliced_where_both_agree(tokenizer):
    draw = random.Random(3)
    long = ["".join(draw.choices(PARTS, k=draw.randint(100, 600))) for _ in range(300)]
    long.append("a" * 900 + "́" * 300 + "ab" * 900)  # no stable boundary for long
    for text in long:
        assert count_huge(tokenizer, text, 100, 80) == len(tokenizer.library.encode(text, add_special_tokens=False))


def test_records_read_back(spark, docs, texts, tokenizer, tmp_path):
    write_records(docs, tokenizer_file("word_bpe_49k.json"), str(tmp_path / "out"), end_id=2)
    start = 0
    for row in read_index(spark, str(tmp_path / "out")).orderBy("doc_id").collect():
        with open(row["file"].removeprefix("file:"), "rb") as file:
            file.seek(row["offset"])
            doc_id, ids, end = read_record(file.read(row["length"]))
        expected = tokenizer.library.encode(texts[doc_id] or "", add_special_tokens=False).ids
        assert (doc_id, ids.tolist(), end) == (row["doc_id"], [*expected, 2], row["length"])
        assert row["start"] == start
        start += row["n_tokens"]
    damaged = bytearray(open(row["file"].removeprefix("file:"), "rb").read())
    damaged[row["offset"] + 15] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        read_record(damaged, row["offset"])


def test_conversations_read_back(spark):
    # Made-up turns, some of which look like the format's own marks.
    marks = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x", "<\\\\|", "<n", "a\nb", "", None, "<|", "é<"]
    draw = random.Random(1)
    turns = [(c, t, draw.choice(["user", "assistant", "system", None, "a\nb", "<n<\\n|"]), draw.choice(marks)) for c in range(60) for t in range(draw.randint(1, 7))]
    turns += [(None, 1, "assistant", "x"), (5, None, "user", "first")]
    df = spark.createDataFrame(draw.sample(turns, len(turns)), "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in format_conversations(df).collect()}
    assert set(found) == {c for c, *_ in turns}
    for conv, row in found.items():
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        assert read_turns(row["formatted"]) == [(r or "", x or "") for _, _, r, x in own]
        assert read_learned(row["formatted"], row["loss_spans"]) == [x or "" for _, _, r, x in own if r == "assistant"]


@pytest.mark.parametrize("shard", [16_384, 100])
def test_nearest_vectors_equal_all_products(spark, monkeypatch, shard):
    monkeypatch.setattr("quotestream.llm.nearest_vectors.SHARD_VECTORS", shard)
    draw = np.random.default_rng(4)
    vectors = [(i, draw.integers(-50, 50, 6).tolist()) for i in range(400)]
    vectors += [vectors[100], (100, [1] * 6), (500, [0] * 6), (501, None), (None, [1] * 6), (502, []), (600, [1, 2]), (601, [3, 4])]
    expected = []
    usable = [(i, np.array(v)) for i, v in vectors if i is not None and v]
    for n, (i, query) in enumerate(usable):
        if i % 100 == 0:
            best = sorted((-int(query @ v), j) for m, (j, v) in enumerate(usable) if m != n and len(v) == len(query))[:10]
            expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    found = top_inner_products(spark.createDataFrame(vectors, "id long, vector array<long>"), "id % 100 = 0")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    models = fit_language_models(docs.where("doc_id % 5 != 0"))
    found = identify_languages(docs, models).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 5 = 0").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %% --"), (None, "xq zzkq vvxz " * 40)], "doc_id long, text string")
    judged = {r["doc_id"]: r for r in identify_languages(odd, models).collect()}
    assert [judged[i]["lang_pred"] for i in (1, 2, 3)] == ["und"] * 3 and all(r["rejected"] for r in judged.values())
    kept = in_known_language(docs, models)
    assert kept.columns == docs.columns and kept.count() >= 0.99 * docs.count()


def test_nothing_learned_means_no_language(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    row = identify_languages(docs, fit_language_models(docs)).first()
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0.0, True)
