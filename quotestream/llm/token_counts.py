"""Count the tokens of texts of any length.

A huge text is never encoded at once. It is cut into chunks that overlap, and each
is encoded with the places of its tokens. Within the overlap, a place where a word
begins in both chunks, with an ASCII letter or digit, is a stable boundary: the
words of a text are found from left to right, so from there on both chunks go the
same way, and normalization never joins such a character to the one before. The
counts are spliced there. If an overlap has no such place, the left chunk grows
to twice its overlap, up to the end of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm import words
from quotestream.llm.word_tokens import WordTokenizer, word_tokenizer

#: Characters of a chunk, and of the first overlap.
CHUNK, OVERLAP = 1 << 16, 256
#: So near to its end, a chunk may hold a cut special string or word.
UNSURE = 64


def _word_starts(tokenizer: WordTokenizer, text: str, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Encode a part of a text: where its words begin, the number of tokens before each, and of all tokens."""
    found = tokenizer.library.encode(text[begin:end], add_special_tokens=False)
    if not len(found):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    word = np.array([-1 if w is None else w for w in found.word_ids])
    first = np.array([x for x, _ in found.offsets])
    new = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (first[1:] > first[:-1]) & (word[1:] < 0)))
    return first[new] + begin, new, len(found)


def count_huge(tokenizer: WordTokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The tokens of one text, from chunks of about ``chunk`` characters."""
    total, begin = 0, 0
    places, before, tokens = _word_starts(tokenizer, text, 0, min(len(text), chunk + overlap))
    end, skipped = min(len(text), chunk + overlap), 0
    while end < len(text):
        following = begin + chunk
        after = min(len(text), following + chunk + overlap)
        next_places, next_before, next_tokens = _word_starts(tokenizer, text, following, after)
        wider = end - following
        while True:
            common, left, right = np.intersect1d(places, next_places, return_indices=True)
            sure = [k for k, p in enumerate(common.tolist()) if p <= end - UNSURE and text[p].isascii() and text[p].isalnum()]
            if sure or end == len(text):
                break
            wider *= 2
            end = min(len(text), following + wider)
            places, before, tokens = _word_starts(tokenizer, text, begin, end)
            if end > after:
                after = min(len(text), end + chunk)
                next_places, next_before, next_tokens = _word_starts(tokenizer, text, following, after)
        if not sure:
            break  # the left chunk now goes to the end of the text
        k = sure[0]
        total += int(before[left[k]]) - skipped
        skipped = int(next_before[right[k]])
        begin, end, places, before, tokens = following, after, next_places, next_before, next_tokens
    return total + tokens - skipped


def _counted(batches: Iterator[pa.RecordBatch], content: bytes, chunk: int) -> Iterator[pa.RecordBatch]:
    tokenizer = word_tokenizer(content)
    for batch in words.small_batches(batches, 4 << 20):
        n_bytes = np.diff(words.text_bytes(batch["text"])[1])
        huge = np.flatnonzero(n_bytes > chunk)
        texts = batch["text"]
        if len(huge):
            texts = pa.array([None if n > chunk else t for n, t in zip(n_bytes.tolist(), texts.to_pylist(), strict=True)], pa.string())
        n_tokens = np.diff(tokenizer.encode(texts)[1])
        for i in huge.tolist():
            n_tokens[i] = count_huge(tokenizer, batch["text"][i].as_py(), chunk)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_bytes), pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"]
        )


def token_counts(docs: DataFrame, tokenizer: str, chunk: int = CHUNK) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each text, as the tokenizers library counts them.

    ``docs`` needs doc_id and text; ``tokenizer`` is the path of a tokenizers file,
    read here and sent to the tasks. No special tokens are added; their strings in
    a text count as one token. A null text counts as empty. Texts over ``chunk``
    bytes are taken in chunks.
    """
    with open(tokenizer, "rb") as file:
        content = file.read()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _counted(batches, content, chunk),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long",
    )
