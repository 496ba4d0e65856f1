"""Encode each distinct piece of text once per worker and put the ids of whole texts together from them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from quotestream.llm.words import repeat_ranges

#: Pieces kept from one batch to the next in a worker; beyond, it starts anew.
KEPT_PIECES = 500_000

Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class PieceCache:
    """Ids of pieces by ``encode``, which gives all ids of some pieces one after the other and their counts."""

    def __init__(self, encode: Encode, kept: int = KEPT_PIECES):
        self.encode, self.kept = encode, kept
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.start, self.size = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def look_up(self, pieces: list[str]) -> np.ndarray:
        """The number of each of some distinct pieces; ``ids``, ``start`` and ``size`` go by it."""
        if len(self.number) + len(pieces) > self.kept:
            self._clear()
        new = [p for p in pieces if p not in self.number]
        if new:
            ids, size = self.encode(new)
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new)), strict=True))
            self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
            self.size = np.concatenate([self.size, size])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        return np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))

    def texts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts whose pieces lie at ``start`` to ``end`` in ``data``, and where each text's ids begin and end.

        ``at`` gives the pieces with which the texts begin, and their total.
        """
        numbers = self.pieces(data, start, end)
        size = self.size[numbers]
        return self.ids[repeat_ranges(self.start[numbers], size)], np.concatenate([[0], np.cumsum(size)])[at]

    def pieces(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The number of each piece."""
        if not len(start):
            return np.zeros(0, np.int64)
        size = end - start
        inside = np.zeros(len(data) + 1, np.int8)
        inside[start] += 1
        inside[end] -= 1
        kept = data[np.cumsum(inside[:-1]).astype(bool)] if int(size.sum()) < len(data) else data
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        column = pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(kept)))
        coded = column.dictionary_encode()
        return self.look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
