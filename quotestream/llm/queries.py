"""The operators over the stored tables, each as a function of a session and the tables' folder."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.decontamination import benchmark_hits, hit_words
from quotestream.llm.chat_format import format_conversations, read_learned, read_turns
from quotestream.llm.context_tree import score_texts
from quotestream.llm.conversation_repair import repair_conversations
from quotestream.llm.filter_audit import filter_interactions
from quotestream.llm.language_id import fit_language_models, identify_languages
from quotestream.llm.near_duplicates import near_duplicates
from quotestream.llm.nearest_vectors import top_inner_products
from quotestream.llm.quality_rules import quality_verdicts
from quotestream.llm.record_files import read_index, write_records
from quotestream.llm.repeated_passages import repeated_passages
from quotestream.llm.sentencepiece_bpe import encode_and_decode
from quotestream.llm.token_counts import token_counts
from quotestream.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked from a shingle similarity of 0.85 on."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of 50 words or more that documents share, or that one document repeats."""
    return repeated_passages(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in 10-word passages of benchmark items, and those items."""
    found = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    n_hit = hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def _fold(docs: DataFrame, folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 for each doc_id."""
    return F.crc32(docs["doc_id"].cast("string").cast("binary")) % folds


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model of six sevenths of the documents predicts every document."""
    docs = _table(spark, folder, "documents")
    return score_texts(docs, _fold(docs, 7) == 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    models = fit_language_models(docs.where(_fold(docs, 5) != 0))
    found = identify_languages(docs, models)
    held_out = F.coalesce(_fold(found, 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def tokenizer_file(name: str) -> str:
    """The path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's SentencePiece ids and of the text decoded from them."""
    found = encode_and_decode(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2048 tokens."""
    found = token_counts(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > 2048)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth embedding by inner product, in steps of 1/1024."""
    rows = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = rows.where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_inner_products(vectors, "id % 100 = 0")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to record files, and tell from these where each document's lie."""
    out = work_dir(spark, "token-records")
    write_records(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), out, end_id=2)
    return read_index(spark, out).select("doc_id", "start", "n_tokens", "ids_crc32")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, formatted, spans in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            turns, learned = read_turns(formatted), "".join(read_learned(formatted, spans))
            said = "".join(f"{role}\n{text}\n" for role, text in turns)
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
            rows.append((conv_id, len(turns), digests[0], len(learned), digests[1], len(formatted)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], _READ_BACK)


_READ_BACK = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format all conversations for training and read roles, texts and the loss mask back from the result."""
    return format_conversations(turns).mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules and the cutoffs proven on the labelled ones of their language."""
    return quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, its cheapest repair, and a checksum of the repaired turns."""
    said = F.transform("repaired", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"]))
    found = repair_conversations(turns, conversations)
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(said, "\n"), 256)).drop("repaired")


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
