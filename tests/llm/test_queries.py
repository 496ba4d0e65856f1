"""The queries over stored tables, value by value against the tokenizers' libraries and brute force."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from quotestream.llm import queries

DOCUMENTS = "doc_id long, text string, lang string"


def tables(spark, folder, documents, embeddings):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(embeddings, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, one of them over 2048 tokens, with a special string inside another."""
    odd = [None, "", " \n", "One two.", "one <|endoftext|> two", "été 日本 😀", "many words here " * 900]
    return dict(zip(range(95, 95 + 3 * len(odd), 3), odd, strict=True))


@pytest.fixture(scope="module")
def vectors():
    draw = random.Random(2)
    rows = {i: [draw.choice([-1.5, -0.3001, 0.0, 0.25, 0.9999]) for _ in range(4)] for i in range(90, 330)}
    return {**rows, 91: None, 100: [1.0, None, 0.0, 0.0], 101: [math.nan] * 4, 102: [math.inf, 0.0, 0.0, 0.0]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts, vectors):
    return tables(spark, tmp_path_factory.mktemp("tables") / "full", [(i, t, "en") for i, t in texts.items()], list(vectors.items()))


def test_document_tokens_equal_the_library(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in queries.document_tokens(spark, folder).collect()}
    counts = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert found == {i: (len((t or "").encode()), counts[i], counts[i] > 2048) for i, t in texts.items()}
    assert {over for *_, over in found.values()} == {True, False}


def test_token_records_tell_starts_and_checksums(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    expected, start = [], 0
    for i, text in sorted(texts.items()):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_records(spark, folder).collect())) == expected


def test_piece_round_trips_have_the_librarys_checksums(spark, folder, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    expected = []
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        expected.append((i, len(ids), *digests))
    assert sorted(map(tuple, queries.piece_round_trips(spark, folder).collect())) == expected


def test_nearest_embeddings_equal_all_products_in_whole_steps(spark, folder, vectors):
    whole = {
        i: [math.floor(float(np.float32(x)) * 1024) for x in v]
        for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)
    }
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    found = queries.nearest_embeddings(spark, folder).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_texts_are_held_out_by_the_checksum_of_their_id(spark, folder, texts):
    found = {r["doc_id"]: r["held_out"] for r in queries.text_scores(spark, folder).collect()}
    assert found == {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}


def test_empty_tables_give_no_rows(spark, tmp_path):
    empty = tables(spark, tmp_path / "empty", [], [])
    jobs = (queries.document_tokens, queries.token_records, queries.piece_round_trips, queries.nearest_embeddings, queries.text_scores)
    assert all(job(spark, empty).isEmpty() for job in jobs)
