"""Conversations as training text, with marks of turns and a mask of what a model learns to say.

The format of a turn::

    <|im_start|>role
    text<|im_end|>

``<|`` inside a role or text would look like a mark, so it is written ``<\\|``; a
backslash that already stands between ``<`` and ``|`` gets one more. A line feed in
a role is written ``<n``. :func:`unescape` takes all that back.

The whole output column is put together at once: segment lengths give offsets,
and headers and texts are copied into one buffer by their places.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm import words

BEGIN, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)


def escape(texts: pa.Array) -> pa.Array:
    """Texts in which no mark can occur."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\\\1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escape_role(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring_regex(escape(roles), r"<(\\*)n", r"<\\\1n"), "\n", "<n")


def _unescape_role(role: str) -> str:
    return unescape(re.sub(r"<\\(\\*)n", r"<\1n", re.sub(r"<n", "\n", role)))


def assemble(columns: list[pa.Array | str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Join the given columns and constants row by row into one buffer.

    Returns the bytes and an array (n, columns + 1) of where each segment begins and the row ends.
    """
    parts = []
    for column in columns:
        if isinstance(column, str):
            text = np.frombuffer(column.encode(), np.uint8)
            parts.append((np.tile(text, n), np.arange(n + 1) * len(text)))
        else:
            parts.append(words.text_bytes(column))
    sizes = np.stack([np.diff(at) for _, at in parts], 1)
    ends = np.cumsum(sizes.ravel()).reshape(sizes.shape)
    begins = ends - sizes
    out = np.empty(int(ends[-1, -1]) if n else 0, np.uint8)
    for k, (data, _) in enumerate(parts):
        out[words.repeat_ranges(begins[:, k], sizes[:, k])] = data
    return out, np.concatenate([begins, ends[:, -1:]], 1)


def _formatted(batches: Iterator[pa.RecordBatch], learned: str) -> Iterator[pa.RecordBatch]:
    """Turns in order to conversations; the last conversation of a batch waits for the next one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        key = batch["group"].to_numpy()
        if len(key) and held and held[0]["group"][0].as_py() != key[0]:
            yield _conversations(held, learned)
            held = []
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut:
            yield _conversations([*held, batch.slice(0, cut)], learned)
            held = []
        if len(key):
            held.append(batch.slice(cut))
    if held:
        yield _conversations(held, learned)


def _conversations(turns: list[pa.RecordBatch], learned: str) -> pa.RecordBatch:
    table = pa.Table.from_batches(turns).combine_chunks()
    role, text = table["role"].combine_chunks(), table["text"].combine_chunks()
    out, at = assemble([BEGIN, _escape_role(role), BREAK, escape(text), END], len(table))
    key = table["group"].to_numpy()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    offsets = np.append(at[first, 0], len(out))
    said = np.flatnonzero(pc.fill_null(pc.equal(role, learned), False).to_numpy(zero_copy_only=False))
    owner = np.searchsorted(first, said, "right") - 1
    spans = np.stack([at[said, 3], at[said, 4]], 1) - offsets[owner, None]
    spans_at = 2 * np.searchsorted(owner, np.arange(len(first) + 1))
    return pa.RecordBatch.from_arrays(
        [
            table["conv_id"].combine_chunks().take(pa.array(first)),
            pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string()),
            pa.ListArray.from_arrays(pa.array(spans_at, pa.int32()), pa.array(spans.ravel(), pa.int64())),
        ],
        ["conv_id", "formatted", "loss_spans"],
    )


def format_conversations(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row for each conv_id: formatted, and loss_spans, the begins and ends by turns (bytes of its
    UTF-8) of the texts whose role is ``learned``.

    ``turns`` needs conv_id (long), turn, role and text, in any order. Turns go by
    ``turn``, nulls first; repeated turns by role and text. Null roles and texts count
    as empty. Rows with a null conv_id make up one conversation.
    """
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(-(2**63))).alias("group"),
        F.col("conv_id").cast("long"), "turn", F.col("role").cast("string"), F.col("text").cast("string"),
    )
    ordered = rows.repartition("group").sortWithinPartitions("group", "turn", "role", "text").drop("turn")
    return ordered.mapInArrow(
        lambda batches: _formatted(batches, learned), "conv_id long, formatted string, loss_spans array<long>"
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(_unescape_role(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_learned(formatted: str, loss_spans: list[int]) -> list[str]:
    """The texts under the loss mask."""
    data = formatted.encode()
    return [unescape(data[i:j].decode()) for i, j in zip(loss_spans[::2], loss_spans[1::2], strict=True)]
