"""Encode and decode texts with a merge-type SentencePiece vocabulary.

A text begins as single characters. The agenda holds each two neighbours that
together are a piece, the best score first and the leftmost of equals; the first
is merged, its new neighbours come on the agenda, until that is empty. Many
pieces of text are worked on at once, each with an agenda of its own, as arrays.

Where no piece has two characters side by side, such as the end of a word and a
space, no merge reaches over; a worker encodes each distinct part between such
places once. The sentencepiece library
encodes the same parts in each batch; its ids are compared with the agenda's.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm import words
from quotestream.llm.piece_cache import PieceCache

SPACE = "▁"
_NONE = np.int64(2**62)
_GONE = -(2**62)
#: Pieces of more characters are merged one by one, in n log n steps; the arrays take a round for each merge.
LONG_PIECE = 500


class MergeVocabulary:
    """Pieces, merges and byte pieces of a model, as arrays."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        plain = {
            lib.id_to_piece(i): i
            for i in range(lib.vocab_size())
            if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))
        }
        self.apart = _never_together(plain)
        # Characters that are no piece get symbols behind the vocabulary.
        symbols = dict(plain)
        for piece in plain:
            for char in piece:
                symbols.setdefault(char, lib.vocab_size() + len(symbols) - len(plain))
        self.of_char = np.full(0x110000, -1, np.int64)
        for piece, symbol in symbols.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = symbol
        self.of_char[0x20] = self.of_char[ord(SPACE)]
        self.scores = np.array([lib.get_score(i) for i in range(lib.vocab_size())])
        rank = np.unique(-self.scores, return_inverse=True)[1]
        merges = {}
        for piece, i in plain.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    merges[(left << 32) | right] = i
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)
        self.merges = merges
        self.rank_of = rank
        self.rank = rank[self.merged] if len(merges) else np.zeros(0, np.int64)
        self.extra = np.array([*(ord(c) for c, i in symbols.items() if i >= lib.vocab_size()), 0], np.int64)
        self.bytes = np.array([lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.by_bytes = lib.is_byte(int(self.bytes[0]))

    def agenda(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each two neighbours; rank _NONE if they are no piece."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        known = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[at], _NONE), self.merged[at]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and how many each has."""
        long = [i for i, piece in enumerate(pieces) if len(piece) > LONG_PIECE]
        whole, pieces = pieces, ["" if len(piece) > LONG_PIECE else piece for piece in pieces] if long else pieces
        char = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).astype(np.int64)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        owner = np.repeat(np.arange(len(pieces)), size)
        symbol = self.of_char[char]
        symbol = np.where(symbol < 0, -1 - char, symbol)  # unknown: the character itself, below 0
        done_owner, done_symbol = [], []
        last = np.append(owner[1:] != owner[:-1], True)[: len(owner)]
        rank, merged = self.agenda(symbol, np.append(symbol, -1)[1:])
        rank[last] = _NONE
        while len(symbol):
            # The best of each piece's agenda: smallest rank, then place.
            begin = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, begin)
            count = np.diff(np.append(begin, len(owner)))
            live = np.repeat(best < _NONE, count)
            done_owner.append(owner[~live])
            done_symbol.append(symbol[~live])
            hit = np.flatnonzero((rank == np.repeat(best, count)) & live)
            hit = hit[np.append(True, owner[hit][1:] != owner[hit][:-1])] if len(hit) else hit
            symbol[hit] = merged[hit]
            live[hit + 1] = False
            last[hit] = last[hit + 1]
            changed = np.zeros(len(symbol), bool)
            changed[hit] = True
            changed[hit - 1] = True  # of the piece before, at worst: looked up again in vain
            owner, symbol, last, rank, merged, changed = (x[live] for x in (owner, symbol, last, rank, merged, changed))
            at = np.flatnonzero(changed)
            rank[at], merged[at] = self.agenda(symbol[at], np.append(symbol, -1)[at + 1])
            rank[at[last[at]]] = _NONE
        for i in long:
            done_symbol.append(self._merge_long(whole[i]))
            done_owner.append(np.full(len(done_symbol[-1]), i))
        owner, symbol = np.concatenate([[], *done_owner]).astype(np.int64), np.concatenate([[], *done_symbol]).astype(np.int64)
        order = np.argsort(owner, kind="stable")
        owner, symbol = owner[order], symbol[order]
        strange = (symbol < 0) | (symbol >= len(self.scores))
        if strange.any():
            owner, symbol = self._spelled(owner, symbol, np.flatnonzero(strange))
        return symbol, np.bincount(owner, minlength=len(pieces))

    def _merge_long(self, piece: str) -> np.ndarray:
        """Symbols of one piece of any length, its agenda in a heap and its symbols linked to their neighbours."""
        char = np.frombuffer(piece.encode("utf-32-le"), np.uint32).astype(np.int64)
        symbol = self.of_char[char]
        symbol = np.where(symbol < 0, -1 - char, symbol).tolist()
        before, behind = list(range(-1, len(symbol) - 1)), [*range(1, len(symbol)), -1]
        agenda: list[tuple[int, int, int, int]] = []

        def look_up(i: int, j: int) -> None:
            if i >= 0 and j >= 0 and symbol[i] >= 0 and symbol[j] >= 0:
                merged = self.merges.get((symbol[i] << 32) | symbol[j])
                if merged is not None:
                    heapq.heappush(agenda, (int(self.rank_of[merged]), i, symbol[i], symbol[j]))

        for i, j in enumerate(behind):
            look_up(i, j)
        while agenda:
            _, i, left, right = heapq.heappop(agenda)
            j = behind[i]
            if symbol[i] != left or j < 0 or symbol[j] != right:
                continue  # one of the two has been merged since
            symbol[i], symbol[j] = self.merges[(left << 32) | right], _GONE
            behind[i] = behind[j]
            if behind[j] >= 0:
                before[behind[j]] = i
            look_up(before[i], i)
            look_up(i, behind[i])
        return np.array([s for s in symbol if s != _GONE], np.int64)

    def _spelled(self, owner: np.ndarray, symbol: np.ndarray, strange: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters outside the vocabulary as byte pieces, or each as the unknown id."""
        char = symbol[strange]
        char = np.where(char < 0, -1 - char, self.extra[np.maximum(char - len(self.scores), 0)])
        many = np.ones(len(symbol), np.int64)
        if self.by_bytes:
            many[strange] += (char >= 0x80).astype(np.int64) + (char >= 0x800) + (char >= 0x10000)
            text = char.astype("<u4").tobytes().decode("utf-32-le").encode()
            ids = self.bytes[np.frombuffer(text, np.uint8)]
        else:
            ids = np.full(len(strange), self.library.unk_id())
        out = np.repeat(symbol, many)
        out[words.repeat_ranges((np.cumsum(many) - many)[strange], many[strange])] = ids
        return np.repeat(owner, many), out

    def checked(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``encode``, compared with the library on every piece; an error says where they differ."""
        ids, size = self.encode(pieces)
        # A line feed ends all merges, so what follows it is encoded as it stands.
        before = self.library.encode("\n")
        theirs = self.library.encode(["\n" + p for p in pieces], num_threads=1)
        flat = np.fromiter((x for t in theirs for x in t[len(before) :]), np.int64)
        if len(flat) != len(ids) or (flat != ids).any():
            mine = np.split(ids, np.cumsum(size)[:-1])
            wrong = next(p for p, m, t in zip(pieces, mine, theirs, strict=True) if m.tolist() != t[len(before) :])
            raise ValueError(f"the library encodes {wrong!r} otherwise")
        return ids, size


def _never_together(pieces: Iterable[str]) -> np.ndarray:
    """For each two bytes, at 256 * first + second: whether no piece has their characters side by side.

    No merge reaches over such a place. Characters beyond ASCII count as one kind.
    """
    together = np.zeros((129, 129), bool)
    for piece in pieces:
        codes = [0x20 if c == SPACE else min(ord(c), 128) for c in piece]
        for a, b in zip(codes, codes[1:]):
            together[a, b] = True
    together[128, 128] = True  # two bytes of one character, perhaps
    kind = np.minimum(np.arange(256), 128)
    return ~together[np.ix_(kind, kind)].ravel()


class TextEncoder:
    """Whole texts to ids and back."""

    def __init__(self, model: bytes):
        self.vocabulary = MergeVocabulary(model)
        self.cache = PieceCache(self.vocabulary.checked)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts without begin and end, one after the other, and where each text's begin and end."""
        data, at = words.text_bytes(texts)
        # Each text but an empty one gets a space in front.
        full = np.flatnonzero(np.diff(at))
        text = np.insert(data, at[full], 0x20)
        at = at + np.searchsorted(full, np.arange(len(at)))
        if SPACE.encode() in text.tobytes():  # the same sign as a space
            plain = pa.array([t.replace(SPACE, " ") for t in _strings(text, at)], pa.large_string())
            text, at = words.text_bytes(plain)
        begins = np.zeros(len(text) + 1, bool)
        begins[at] = True
        begins[1:-1] |= self.vocabulary.apart[text[:-1].astype(np.uint16) * np.uint16(256) + text[1:]]
        start = np.flatnonzero(begins[:-1])
        return self.cache.texts(text, start, np.append(start[1:], len(text)), np.searchsorted(start, at))

    def decode(self, ids: np.ndarray) -> str:
        return self.vocabulary.library.decode(ids.tolist())


def _strings(data: np.ndarray, at: np.ndarray) -> list[str]:
    return [data[i:j].tobytes().decode() for i, j in zip(at[:-1], at[1:], strict=True)]


@functools.lru_cache(maxsize=2)
def text_encoder(model: bytes) -> TextEncoder:
    """One encoder, with the words that it has seen, for each model in a worker."""
    return TextEncoder(model)


def _round_trip(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(model)
    library = encoder.vocabulary.library
    for batch in words.small_batches(batches, 4 << 20):
        ids, at = encoder.encode(batch["text"])
        inner = np.full(len(ids) + 2 * (len(at) - 1), library.eos_id(), "<u4")
        begin = at[:-1] + 2 * np.arange(len(at) - 1)
        inner[begin] = library.bos_id()
        inner[words.repeat_ranges(begin + 1, np.diff(at))] = ids
        ends = ((at + 2 * np.arange(len(at))) * 4).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(np.diff(at) + 2),
                pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(inner)]),
                pa.array([encoder.decode(inner[i // 4 : j // 4]) for i, j in zip(ends[:-1], ends[1:], strict=True)]),
            ],
            ["doc_id", "n_tokens", "ids", "decoded"],
        )


def encode_and_decode(docs: DataFrame, model: str) -> DataFrame:
    """Encode each text with begin and end ids, and decode these ids again.

    ``docs`` needs doc_id and text; ``model`` is the path of a merge-type model,
    read here and sent to the tasks. Returns for each row: doc_id, n_tokens, ids
    (binary, little-endian unsigned 32-bit integers) and decoded. A null text
    counts as empty and has the begin and end ids alone.
    """
    with open(model, "rb") as file:
        content = file.read()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _round_trip(batches, content),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary, decoded string",
    )
