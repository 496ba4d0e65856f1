"""Token ids of a corpus as files of length-delimited binary records, with an index for shuffled reads.

A record is, all little-endian::

    8 bytes   length of the content
    4 bytes   masked CRC-32 of these 8 bytes
    n bytes   content: 1 byte for the width of an id (2 or 4), 8 bytes of doc_id, the ids
    4 bytes   masked CRC-32 of the content
    1 byte    line feed

The files hold the documents in ascending order of doc_id, and file names ascend
with it. Spark writes them (as text rows of raw bytes), so they can lie in any store
that Spark writes to, and a lost task leaves nothing behind. The index, a Parquet
table, says in which file and at which byte each document's record begins.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestream.llm import words
from quotestream.llm.word_tokens import word_tokenizer

#: Text that goes into one file, about.
FILE_BYTES = 32 << 20
_HEAD = struct.Struct("<QI")
_KEY = struct.Struct("<Bq")
_SUM = struct.Struct("<I")
_NO_ID = -(2**63)


def masked_crc(data: bytes | memoryview) -> int:
    """A CRC-32, rotated and shifted so that checksums of data that hold checksums stay sound."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record without its line feed, which ends each row that Spark writes; ``ids`` are 2 or 4 bytes wide."""
    content = _KEY.pack(ids.itemsize, _NO_ID if doc_id is None else doc_id) + ids.tobytes()
    length = struct.pack("<Q", len(content))
    return b"".join([length, _SUM.pack(masked_crc(length)), content, _SUM.pack(masked_crc(content))])


def read_record(data: bytes | memoryview, at: int = 0) -> tuple[int | None, np.ndarray, int]:
    """doc_id, ids and the end of the record at byte ``at``; ValueError if a checksum or the end is wrong."""
    view = memoryview(data)
    if len(view) < at + _HEAD.size:
        raise ValueError(f"the record at byte {at} is cut off")
    length, head_sum = _HEAD.unpack_from(view, at)
    if masked_crc(view[at : at + 8]) != head_sum:
        raise ValueError(f"the length at byte {at} is damaged")
    begin = at + _HEAD.size
    end = begin + length
    if len(view) < end + 5 or masked_crc(view[begin:end]) != _SUM.unpack_from(view, end)[0] or view[end + 4] != 10:
        raise ValueError(f"the record at byte {at} is damaged")
    width, doc_id = _KEY.unpack_from(view, begin)
    return None if doc_id == _NO_ID else doc_id, np.frombuffer(view[begin + _KEY.size : end], f"<u{width}"), end + 5


def _framed(batches: Iterator[pa.RecordBatch], content: bytes, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(content)
    width = "<u2" if max(tokenizer.library.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    for batch in words.small_batches(batches, 4 << 20):
        ids, at = tokenizer.encode(batch["text"])
        ids = np.insert(ids.astype(width), at[1:], end_id)
        at = at + np.arange(len(at))
        rows = zip(batch["doc_id"].to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True)
        yield pa.RecordBatch.from_arrays([pa.array([frame(d, ids[i:j]) for d, i, j in rows], pa.binary())], ["record"])


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read whole files back: place, size and checksum of each record."""
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            data, at, rows = memoryview(content.as_buffer()), 0, []
            while at < len(data):
                doc_id, ids, end = read_record(data, at)
                rows.append((doc_id, at, end - at, len(ids), zlib.crc32(ids.astype("<u4"))))
                at = end
            columns = list(zip(*rows, strict=True)) or [()] * 5
            total = np.cumsum([0, *columns[3]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([path.as_py()] * len(rows), pa.string()), *(pa.array(c, pa.int64()) for c in [*columns, total[:-1]])],
                ["file", "doc_id", "offset", "length", "n_tokens", "ids_crc32", "before"],
            )


def write_records(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encode all texts of ``docs`` (doc_id long, text) and write them to ``folder``, which must not exist yet.

    ``tokenizer`` is the path of a tokenizers file, read here and sent to the tasks;
    ``end_id`` closes each document. No other special tokens are added. A null text
    counts as empty and has the end id alone. Null doc_ids come first; repeated ones
    stay side by side. Writes ``folder/records`` and then, from what was written,
    ``folder/index``.
    """
    with open(tokenizer, "rb") as file:
        content = file.read()
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = texts.repartitionByRange(-(-size // FILE_BYTES) or 1, "doc_id").sortWithinPartitions("doc_id")
    framed = ordered.mapInArrow(lambda batches: _framed(batches, content, end_id), "record binary")
    framed.select(F.col("record").cast("string")).write.text(f"{folder}/records")
    files = spark.read.format("binaryFile").load(f"{folder}/records").select("path", "content")
    index = files.mapInArrow(
        _indexed, "file string, doc_id long, offset long, length long, n_tokens long, ids_crc32 long, before long"
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """For each document: file, offset and length (bytes) of its record, n_tokens, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers) and start, the number of ids of all documents before it."""
    index = spark.read.parquet(f"{folder}/index")
    # One row for each file.
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("first"))
    earlier = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    base = files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return index.join(base, "file").select(
        "doc_id", "file", "offset", "length", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
