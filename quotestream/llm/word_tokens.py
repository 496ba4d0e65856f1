"""Token ids of whole texts with a tokenizer that drops white space between words.

Such a tokenizer looks for words and signs from left to right, so a text can be
cut wherever one of these surely ends, and the library encodes each distinct part
once per worker. Tokenizers of another make get whole texts.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa

from quotestream.llm import words
from quotestream.llm.piece_cache import PieceCache

# The split pattern with which texts can be cut as below: contractions, words, single digits, other signs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _cuts() -> np.ndarray:
    """For each two bytes, at 256 * first + second: whether a word or sign surely ends between them.

    That is so around ASCII digits and between ASCII letters and signs, but not
    behind an apostrophe, which may begin a contraction, nor next to other alphabets.
    """
    kind = np.full(256, 9)  # beyond ASCII: never cut
    kind[:0x80] = 0
    kind[0x30:0x3A] = 1
    kind[0x41:0x5B] = kind[0x61:0x7B] = 2
    first, second = kind[:, None], kind[None, :]
    cut = (first != 9) & (second != 9) & ((first != second) | (first == 1))
    cut[ord("'")] = False
    return cut.ravel()


_CUTS = _cuts()


class WordTokenizer:
    """A tokenizers file, given by its content."""

    def __init__(self, content: bytes):
        # One thread: the tasks already use all cores.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(content.decode())
        self.library.no_truncation()
        self.library.no_padding()
        made = json.loads(content)
        first = ((made.get("pre_tokenizer") or {}).get("pretokenizers") or [{}])[0]
        self.divisible = (
            first.get("pattern") == {"Regex": WORD_PATTERN}
            and [n["type"] for n in (made["normalizer"] or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in made["added_tokens"])
        )
        self.special = [t["content"].encode() for t in made["added_tokens"]]
        self.cache = PieceCache(self._encode)

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, size = [], np.zeros(len(pieces), np.int64)
        for i in range(0, len(pieces), 10_000):
            found = [e.ids for e in self.library.encode_batch_fast(pieces[i : i + 10_000], add_special_tokens=False)]
            size[i : i + 10_000] = [len(x) for x in found]
            ids.append(np.fromiter((x for one in found for x in one), np.int32))
        return np.concatenate(ids), size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's begin and end; null is empty."""
        data, at = words.text_bytes(texts)
        if not self.divisible:
            ids, size = self._encode(["" if t is None else t for t in texts.to_pylist()])
            return ids, np.concatenate([[0], np.cumsum(size)])
        inside = words.NOT_BLANK[data]
        start, end = words.word_spans(data, at, inside)
        whole = data.tobytes()
        if not any(s in whole for s in self.special):
            # Without special strings, parts of words can be told apart, and A-Z are a-z.
            cut = np.flatnonzero(_CUTS[data[:-1].astype(np.uint16) * np.uint16(256) + data[1:]] & inside[:-1] & inside[1:]) + 1
            both = np.zeros(len(data) + 1, np.int8)
            both[start] = both[cut] = 1
            start = np.flatnonzero(both)
            both[start] = 0
            both[end] = both[cut] = 1
            end = np.flatnonzero(both)
            data = words.LOWER[data]
        return self.cache.texts(data, start, end, np.searchsorted(start, at))


@functools.lru_cache(maxsize=2)
def word_tokenizer(content: bytes) -> WordTokenizer:
    """One tokenizer, with the words that it has seen, for each file in a worker."""
    return WordTokenizer(content)
