"""Turn the documents table into token ids for training, stage by stage.

Documents in no known language go; one document of each group of near copies
stays; later copies of repeated passages are cut out; documents with benchmark
passages go; the rest is encoded. Each stage works on what the one before it
wrote. Run it with ``run(spark, folder)``, where the folder holds
``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.decontamination import without_leaks
from quotestream.llm.language_id import fit_language_models, in_known_language
from quotestream.llm.near_duplicates import without_near_duplicates
from quotestream.llm.queries import tokenizer_file
from quotestream.llm.repeated_passages import without_repeats
from quotestream.llm.sentencepiece_bpe import encode_and_decode
from quotestream.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Learn the languages of the labelled documents and keep the documents that fit one of them."""
    return in_known_language(docs, fit_language_models(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of all documents that share 80 % of their 5-word shingles."""
    return without_near_duplicates(docs)


def passages_once(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out every passage of 50 words or more that an earlier document, or place, has."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def no_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each text with begin and end ids, and decode them for comparison."""
    return encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", passages_once),
    ("decontamination", no_benchmark_items),
    ("sentencepiece", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents; each result is written as Parquet and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
