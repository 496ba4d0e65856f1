"""How text filters overlap: what each removes, alone and behind others, in every order.

Whether a text came before under a smaller id is found with radix tries. Each
batch of documents first goes into a small trie, where all but the smallest id
of equal texts are settled; these travel on without their text, so a text with
any number of copies is sent once a batch. The rest is dealt by ranges of text
prefixes, which a sample makes narrow where texts are dense, and the tries of
the ranges give the smallest id in the whole table. The sample decides on
balance only, never on results.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from quotestream.llm import words
from quotestream.llm.text_columns import whole_text
from quotestream.llm.text_trie import TextTrie

#: The filters in alphabetical order; bit i of a mask is set for a text that fails filter i.
FILTERS = "ABCDE"
SHORT, REPETITIVE, LOUD, SYMBOLS, COPY = (1 << i for i in range(5))

PREFIX = 64
#: Prefixes in the sample and ranges made of them, whatever the size of the table.
SAMPLED, RANGES = 50_000, 500
#: Text, and what a trie adds for each document, that one task holds.
TASK_BYTES, DOCUMENT_BYTES = 48 << 20, 400
_LAST = 2**63 - 1
_ROWS = "doc_id long, part string, mask int"


def _class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CAPITAL, _SYMBOL = _class(bytes(range(65, 91))), _class(b"#$%&*|")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # first bytes of UTF-8 characters


def text_mask(texts: pa.Array) -> np.ndarray:
    """Which of the filters that need the text alone each text fails."""
    data, at = words.text_bytes(texts)
    hashes, ends = words.words(texts, words.NOT_BLANK, words.AS_IT_IS)
    n_words = np.diff(ends)
    distinct = np.array([len(np.unique(hashes[i:j])) for i, j in zip(ends[:-1], ends[1:], strict=True)], np.int64)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(table[data]), at))

    mask = np.where(n_words < 100, SHORT, 0)
    mask |= np.where(100 * distinct < 80 * n_words, REPETITIVE, 0)
    mask |= np.where(100 * count(_CAPITAL) > 10 * (np.diff(at) - count(~_CHARACTER)), LOUD, 0)
    return mask | np.where(count(_SYMBOL) > 0, SYMBOLS, 0)


def _in_tries(batch: pa.RecordBatch, trie: TextTrie) -> list:
    """Put all texts that are there into the trie; the node of each row, or None."""
    texts = batch["text"].cast(pa.binary()).to_pylist()
    ids = batch["doc_id"].to_pylist()
    return [None if text is None else trie.add(text, number) for text, number in zip(texts, ids, strict=True)]


def _later(ids: np.ndarray, nodes: list) -> np.ndarray:
    """Which rows have a smaller id at the end of their text."""
    least = np.array([_LAST if node is None else node.least for node in nodes], np.int64)
    return ids > least


def _dealt(batches: Iterator[pa.RecordBatch], bounds: list[bytes], split: int) -> Iterator[pa.RecordBatch]:
    """Masks of all rows, later copies in a batch settled, and the range that each other text goes to."""
    for batch in words.small_batches(batches, 16 << 20):
        ids, mask = batch["doc_id"].to_numpy(), text_mask(batch["text"])
        later = _later(ids, _in_tries(batch, TextTrie()))
        route = np.abs(ids % ((len(bounds) + 1) * split))
        texts = batch["text"].cast(pa.binary())
        for i in np.flatnonzero(~later):
            text = texts[int(i)].as_py()
            low, high = bisect_left(bounds, text[:PREFIX]), bisect_right(bounds, text[:PREFIX])
            # A prefix that fills several ranges, and each range of a large table, is split by the whole text.
            route[i] = low * split + zlib.crc32(text) % ((high - low + 1) * split)
        kept = pa.array(np.arange(len(ids)), mask=later)
        yield pa.RecordBatch.from_arrays(
            [pa.array(route, pa.int32()), batch["doc_id"], batch["part"], pa.array(mask | np.where(later, COPY, 0), pa.int32()), batch["text"].take(kept)],
            ["route", "doc_id", "part", "mask", "text"],
        )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert all texts of some ranges into one trie, then mark the rows behind a smaller id."""
    trie, held = TextTrie(), []
    for batch in batches:
        nodes = _in_tries(batch, trie)
        held.append((batch.select(["doc_id", "part", "mask"]), nodes))
    for batch, nodes in held:
        later = _later(batch["doc_id"].to_numpy(), nodes) & np.array([node is not None for node in nodes], bool)
        mask = batch["mask"].to_numpy() | np.where(later, COPY, 0)
        yield batch.set_column(2, "mask", pa.array(mask, pa.int32()))


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """Rows (doc_id, part, mask): the filters that each text fails, as bits in the order of FILTERS.

    A: fewer than 100 words. B: under 80 % of the words are distinct. C: over 10 % of the characters are
    A-Z. D: it has one of ``#$%&*|``. E: it equals the text of a smaller doc_id. Words are runs of
    anything but white space, told apart by case and 64-bit hashes.

    Null texts are empty, a null part is ''. A null doc_id counts as the greatest. Rows that share
    text and doc_id are no copies of each other.
    """
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        whole_text().alias("text"),
    )
    size, n = rows.agg(F.sum(F.octet_length("text").cast("long") + DOCUMENT_BYTES), F.count("*")).first()
    tasks = 1 + (size or 0) // TASK_BYTES
    sample = rows.select(F.substring(F.col("text").cast("binary"), 1, PREFIX)).sample(min(1.0, SAMPLED / max(1, n)), seed=1)
    prefixes = sorted(bytes(r[0]) for r in sample.collect())
    ranges = min(tasks, RANGES, len(prefixes) + 1)
    bounds = [prefixes[i * len(prefixes) // ranges] for i in range(1, ranges)]
    split = -(-tasks // ranges)
    dealt = rows.mapInArrow(lambda batches: _dealt(batches, bounds, split), f"route int, {_ROWS}, text string")
    met = dealt.repartitionById(ranges * split, F.col("route")).drop("route")
    found = met.mapInArrow(_compared, _ROWS)
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))


def _bits(order: Column, wanted) -> Column:
    """The mask of all filters whose place in ``order`` is wanted."""
    return reduce(add, (F.when(wanted(F.instr(order, f)), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)))


def filter_interactions(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """For each part, order of the five filters and step: how many documents the step keeps and removes.

    Columns: part, filter_order, step (1-5), kept, removed, redundant (fail here, but were removed
    before), unique_fails (fail this filter alone), good_lost and toxic_lost (removed here, with
    quality or toxic 1 in ``labels``), shapley (removed by this filter, summed over all orders).

    See :func:`failed_filters` for the filters and odd rows. Of repeated labels of one document the greatest
    counts; a document without any is neither good nor toxic.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *(F.coalesce(F.max(c) == 1, F.lit(False)).alias(c) for c in ("quality", "toxic"))
    )
    masks = (
        failed_filters(docs, part)
        .join(marks, "doc_id", "left")
        .groupBy("part", "mask")  # at most 32 rows for each part
        .agg(F.count("*").alias("n"), F.count_if("quality").alias("good"), F.count_if("toxic").alias("bad"))
    )
    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = masks.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(5))))
    order, step, mask = F.col("filter_order"), F.col("step"), F.col("mask")
    here, before = _bits(order, lambda place: place == step), _bits(order, lambda place: place < step)
    steps = steps.withColumn("fails", mask.bitwiseAND(here) > 0).withColumn("gone", mask.bitwiseAND(before) > 0)

    def total(of: str, condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col(of)).otherwise(0))

    counted = steps.withColumn("alone", mask == here).groupBy("part", "filter_order", "step").agg(
        total("n", "not fails and not gone").alias("kept"),
        total("n", "fails and not gone").alias("removed"),
        total("n", "fails and gone").alias("redundant"),
        total("n", "alone").alias("unique_fails"),
        total("good", "fails and not gone").alias("good_lost"),
        total("bad", "fails and not gone").alias("toxic_lost"),
    )
    one_filter = Window.partitionBy("part", F.substring(order, step, F.lit(1)))
    return counted.withColumn("shapley", F.sum("removed").over(one_filter))
