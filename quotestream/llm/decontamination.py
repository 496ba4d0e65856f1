"""Find passages of benchmark items inside documents.

An item counts by its windows: each run of ``window`` words, or all its words if
it has fewer. A document holds a window if its words follow one another there.
For each window, the rarest of its shingles in the corpus is the one a match can't
do without, so only that shingle is looked up in the documents. Where it occurs,
its place in the window fixes where the whole window would have to begin; a match
that would leave the document is dropped and the rest compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.llm import words

#: Benchmark text that a task holds at once; a larger benchmark is taken in several parts.
PART_BYTES = 4 << 20
SHINGLE = 3


class ItemWindows:
    """The distinct windows of some items, as arrays small enough to send to every task."""

    def __init__(self, item_ids: list[str], texts: pa.Array, window: int):
        hashes, at = words.words(texts, words.LETTERS_DIGITS)
        count = np.diff(at)
        many = np.maximum(count - window + 1, np.minimum(count, 1))
        whole, _ = words.shingles(hashes, at, window)
        size = np.repeat(np.minimum(count, window), many)
        begin = words.repeat_ranges(at[:-1], many)
        owner = np.repeat(np.arange(len(count)), many)
        key = words.mix(whole + size.astype(np.uint64))
        distinct, first, number = np.unique(key, return_index=True, return_inverse=True)
        order = np.argsort(number, kind="stable")
        self.item_ids = item_ids
        self.owners = owner[order]  # the items of window i are owners[owned[i] : owned[i + 1]]
        self.owned = np.concatenate([[0], np.cumsum(np.bincount(number, minlength=len(distinct)))]).astype(np.int64)
        self.full, self.size, self.window = whole[first], size[first], window
        # Shingles of each window; one of fewer words is its own only shingle.
        self.part = np.minimum(self.size, SHINGLE)
        each = self.size - self.part + 1
        self.of = np.repeat(np.arange(len(distinct)), each)
        self.place = words.repeat_ranges(np.zeros(len(each), np.int64), each)
        self.shingle = _runs(hashes, words.repeat_ranges(begin[first], each), self.part[self.of])
        self.known = np.unique(self.shingle)

    def rarest(self, counts: np.ndarray) -> None:
        """Keep for each window the shingle that the corpus has least often, ties to the first."""
        often = counts[np.searchsorted(self.known, self.shingle)]
        order = np.lexsort((self.place, often, self.of))
        best = order[np.flatnonzero(np.diff(self.of[order], prepend=-1))]
        best = best[np.argsort(self.shingle[best], kind="stable")]
        self.of, self.place, self.shingle = self.of[best], self.place[best], self.shingle[best]
        self.known = np.unique(self.shingle)


def _runs(hashes: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The hashes of the runs of ``size`` words at ``begin``."""
    out = np.empty(len(begin), np.uint64)
    for n in np.unique(size):
        here = size == n
        rows = words.repeat_ranges(begin[here], np.full(here.sum(), n))
        out[here] = words.shingles(hashes[rows], np.arange(here.sum() + 1) * n, int(n))[0]
    return out


def _probe(hashes: np.ndarray, at: np.ndarray, items: ItemWindows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Where known shingles occur: their words' place, their number in ``items.known`` and their length."""
    ends = np.repeat(at[1:], np.diff(at))
    low = np.uint64((1 << max(16, len(items.known).bit_length() + 5)) - 1)
    bits = np.zeros(int(low) + 1, bool)
    bits[(items.known & low).astype(np.int64)] = True
    for n in np.unique(items.part):
        runs, to = words.shingles(hashes, np.array([0, len(hashes)]), int(n))
        place = np.flatnonzero(bits[(runs & low).astype(np.int64)]) if len(hashes) >= n else np.zeros(0, np.int64)
        place = place[place + n <= ends[place]]
        number = np.minimum(np.searchsorted(items.known, runs[place]), len(items.known) - 1)
        found = items.known[number] == runs[place]
        yield place[found], number[found], np.full(found.sum(), n)


def _counted(batches: Iterator[pa.RecordBatch], items: ItemWindows) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(items.known), np.int64)
    for batch in batches:
        hashes, at = words.words(batch["text"], words.LETTERS_DIGITS)
        for _, number, _ in _probe(hashes, at, items):
            total += np.bincount(number, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["number", "count"])


def _matches(hashes: np.ndarray, at: np.ndarray, items: ItemWindows) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of every occurrence of a window."""
    begins, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    low, high = (np.searchsorted(items.shingle, items.known, side) for side in ("left", "right"))
    for place, number, _ in _probe(hashes, at, items):
        many = high[number] - low[number]
        entry = words.repeat_ranges(low[number], many)
        document = row[np.repeat(place, many)]
        begin, window = np.repeat(place, many) - items.place[entry], items.of[entry]
        fits = (begin >= at[document]) & (begin + items.size[window] <= at[document + 1])
        begin, window = begin[fits], window[fits]
        if len(begin):
            equal = np.zeros(len(begin), bool)
            for n in np.unique(items.size[window]):
                here = np.flatnonzero(items.size[window] == n)
                distinct, back = np.unique(begin[here], return_inverse=True)
                equal[here] = _full(hashes, distinct, int(n), items.window)[back] == items.full[window[here]]
            begins.append(begin[equal])
            windows.append(window[equal])
    return np.concatenate(begins), np.concatenate(windows)


def _full(hashes: np.ndarray, begin: np.ndarray, n: int, window: int) -> np.ndarray:
    rows = words.repeat_ranges(begin, np.full(len(begin), n))
    return words.shingles(hashes[rows], np.arange(len(begin) + 1) * n, window)[0]


def _found(batches: Iterator[pa.RecordBatch], items: ItemWindows) -> Iterator[pa.RecordBatch]:
    """Add the runs of words inside any window (their begins and ends by turns) and the items' ids to each row."""
    for batch in batches:
        hashes, at = words.words(batch["text"], words.LETTERS_DIGITS)
        begin, window = _matches(hashes, at, items)
        document = np.searchsorted(at, begin, "right") - 1
        # Runs found with earlier parts of the benchmark count as matches too.
        old = batch["hits"].flatten().to_numpy().reshape(-1, 2)
        old_begin = old + np.repeat(at[:-1], np.diff(batch["hits"].offsets.to_numpy()) // 2)[:, None]
        depth = np.bincount(np.concatenate([begin, old_begin[:, 0]]), minlength=len(hashes) + 1)
        depth -= np.bincount(np.concatenate([begin + items.size[window], old_begin[:, 1]]), minlength=len(hashes) + 1)
        inside = np.cumsum(depth)[: len(hashes)] > 0
        start, end = words.word_spans(inside, at, inside)
        runs = np.searchsorted(start, at)
        row = np.repeat(at[:-1], np.diff(runs))
        hits = np.stack([start - row, end - row], 1).ravel()
        many = items.owned[window + 1] - items.owned[window]
        owner = items.owners[words.repeat_ranges(items.owned[window], many)]
        pairs = np.unique(np.repeat(document, many) * max(1, len(items.item_ids)) + owner)
        named: list[list[str]] = batch["items"].to_pylist()
        for pair in pairs.tolist():
            row_number, item = divmod(pair, len(items.item_ids))
            if items.item_ids[item] is not None:
                named[row_number].append(items.item_ids[item])
        out = {
            "n_words": pa.array(np.diff(at), pa.int64()),
            "hits": pa.ListArray.from_arrays(pa.array(runs * 2, pa.int32()), pa.array(hits, pa.int64())),
            "items": pa.array(named, pa.list_(pa.string())),
        }
        yield pa.RecordBatch.from_arrays([out.get(c, batch[c]) for c in batch.schema.names], batch.schema.names)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where each document holds ``window``-word passages of benchmark items.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text. Words are runs
    of ASCII letters and digits and of any non-ASCII characters; A-Z count as a-z.
    Returns a row for each document: doc_id, n_words, hits (begins and ends, by
    turns, of the runs of words that lie in an occurrence of any window) and
    items (the ids, as sorted strings, of the items that have an occurring window).

    A null text has no words; items without words occur nowhere; an item with a
    null id marks words but isn't listed; an id that several items share is
    listed once. A benchmark of any size is taken in parts of about PART_BYTES,
    each with its own pass over the documents.
    """
    found = _searched(docs.select("doc_id", F.col("text").cast("string")), benchmark, window)
    return found.select("doc_id", "n_words", "hits", F.array_sort(F.array_distinct("items")).alias("items"))


def _searched(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """The rows of ``docs``, with all columns, and n_words, hits and items of each."""
    benchmark = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    none = F.array().cast("array<bigint>"), F.array().cast("array<string>")
    found = docs.select("*", F.lit(0).cast("long").alias("n_words"), none[0].alias("hits"), none[1].alias("items"))
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).toArrow().combine_chunks()
        items = ItemWindows(rows["item_id"].to_pylist(), rows["text"], window)
        if len(items.size):
            counted = docs.select("text").mapInArrow(
                lambda batches, items=items: _counted(batches, items), "number long, count long"
            )
            counts = np.zeros(len(items.known), np.int64)
            total = counted.groupBy("number").agg(F.sum("count").alias("count")).toArrow()
            counts[total["number"].to_numpy()] = total["count"].to_numpy()
            items.rarest(counts)
        if len(items.size) or part == 0:
            found = found.mapInArrow(lambda batches, items=items: _found(batches, items), found.schema)
    return found


def hit_words(hits: str = "hits") -> Column:
    """How many words the runs of a ``hits`` column hold."""
    return F.aggregate(
        hits, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("sign")),
        lambda so_far, x: F.struct((so_far["n"] + so_far["sign"] * x).alias("n"), (-so_far["sign"]).alias("sign")),
        lambda so_far: so_far["n"],
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text holds no ``window``-word passage of an item.

    Each row is judged by its own text, whatever its doc_id.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").cast("string"))
    return _searched(rows, benchmark, window).where("size(hits) = 0").select("row.*")
