"""Words, shingles and their 64-bit identities for whole Arrow columns of text.

Texts are handled as bytes: a table says which bytes belong to words, runs of
them become words, and each word gets a multilinear hash (one fixed random
64-bit factor for each place in the word). Nothing here loops over rows, and
memory follows ``PIECE_BYTES`` (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20

# Only A-Z change; all other bytes, those of other alphabets too, stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IT_IS = np.arange(256, dtype=np.uint8)

# Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[0x20, *range(0x09, 0x0E)]] = False

# Words are runs of ASCII digits, ASCII lower-case letters and all bytes of non-ASCII characters.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[0x30:0x3A] = LETTERS_DIGITS[0x61:0x7B] = LETTERS_DIGITS[0x80:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all 64 bits; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def factors(n: int, stream: int = 0) -> np.ndarray:
    """The first ``n`` of a fixed sequence of random odd 64-bit numbers."""
    start = np.uint64((stream * 0x632BE59BD9B4E019 + 0x9E3779B97F4A7C15) % 2**64)
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start) | np.uint64(1)


_BYTE = factors(256, 1)
_SHINGLE = factors(64, 2)
_place = factors(64, 3)


def _places(n: int) -> np.ndarray:
    global _place
    if n > len(_place):
        if n > 1 << 20:  # not kept: one very long word
            return factors(n, 3)
        _place = factors(1 << int(n - 1).bit_length(), 3)
    return _place


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the n + 1 places where its rows begin and end; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def pieces(at: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows of about ``limit`` bytes; a longer row is a range of its own."""
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_spans(data: np.ndarray, at: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of word bytes; no run goes on from one row into the next."""
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    cuts = at[1:-1]
    start, end = after & ~before, before & ~after
    both = cuts[before[cuts] & after[cuts]]
    start[both] = end[both] = True
    return np.flatnonzero(start), np.flatnonzero(end)


def words(column: pa.Array, is_word: np.ndarray, fold: np.ndarray = LOWER) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text and the n + 1 places where the texts begin and end.

    ``fold`` says as which byte each byte counts; A-Z are a-z by default.
    """
    data, at = text_bytes(column)
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for i, j in pieces(at):
        rows = at[i : j + 1] - at[i]
        text = fold[data[at[i] : at[j]]]
        inside = is_word[text]
        start, end = word_spans(text, rows, inside)
        counts.append(np.diff(np.searchsorted(start, rows)))
        if len(start):
            size = end - start
            first = np.cumsum(size) - size
            place = np.arange(int(size.sum())) - np.repeat(first, size)
            terms = _BYTE[text[inside]]
            terms *= _places(int(size.max()))[place]
            found.append(mix(np.add.reduceat(terms, first) + size.astype(np.uint64)))
    return np.concatenate(found), np.cumsum(np.concatenate(counts))


def shingles(hashes: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``k`` words and the places where the texts begin and end.

    A text of fewer words, but not none, gives its whole sequence as one.
    """
    count = np.diff(at)
    many = np.maximum(count - k + 1, np.minimum(count, 1))
    to = np.concatenate([[0], np.cumsum(many)])
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    runs = np.zeros(len(hashes), np.uint64)
    for j in range(k):
        runs += padded[j : j + len(hashes)] * _SHINGLE[j]
    short = np.flatnonzero((count > 0) & (count < k))
    for j in range(k if len(short) else 0):
        beyond = short[count[short] <= j]
        runs[at[beyond]] -= padded[at[beyond] + j] * _SHINGLE[j]
    return mix(runs[repeat_ranges(at[:-1], many)]), to


def repeat_ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... for each range, one range after the other."""
    first = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - first, size)


def small_batches(batches: Iterator[pa.RecordBatch], limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``limit`` bytes of text or one longer text."""
    for batch in batches:
        for i, j in pieces(text_bytes(batch["text"])[1], limit):
            yield batch.slice(i, j - i)


def release_memory() -> None:
    """Give freed memory back to the system. Python workers wait for further tasks and would keep it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
