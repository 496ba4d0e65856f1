"""Score texts by context-tree weighting over bytes.

Each byte is eight binary decisions. For every decision and every context of 0 to
seven bytes before it, the corpus gives two counts and with them a
Krichevsky-Trofimov estimate; a text's score mixes all depths, each weighted by
how well it has explained the corpus (:mod:`quotestream.llm.byte_tree`).

The model is a table of byte runs, as large as the corpus asks for, and never sent
anywhere whole. Texts are stored in blocks. Each block sends its distinct words and
runs, with counts, to the parts of the model that they belong to, one compressed row
for each part, and gets their values back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotestream.llm import words
from quotestream.llm.byte_tree import DEPTH, NEAR, log_chances, near_ranges, summed, top_nodes, upper_nodes
from quotestream.session import work_dir

#: Text that a task handles at once, about, and text for each part of the model.
BLOCK_BYTES, PART_BYTES = 12 << 20, 8 << 20
#: A block's words and runs are sorted and counted in so many shares, one after the other, to need less memory.
SHARES = 16
#: Stands before and behind each text; no UTF-8 text holds it.
_EDGE = 0xFF
_END_WORD = np.uint64(1)  # the end of a text as a token
WORD, RUN = 0, 1


def byte_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of each text and its end: its context, the nearest byte first, and itself, as one number.

    Also returns where the texts begin and end in these.
    """
    size = np.diff(at)
    text = np.full(len(data) + DEPTH * (len(size) + 1), _EDGE, np.uint8)
    begin = at[:-1] + DEPTH * np.arange(1, len(size) + 1)
    text[words.repeat_ranges(begin, size)] = words.LOWER[data]
    runs = np.zeros(len(text) - DEPTH, np.uint64)
    for back in [*range(1, DEPTH + 1), 0]:
        runs <<= np.uint64(8)
        runs |= text[DEPTH - back : len(text) - back]
    return runs[words.repeat_ranges(begin - DEPTH, size + 1)], at + np.arange(len(at))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end."""
    hashes, at = words.words(texts, words.NOT_BLANK)
    return np.insert(hashes, at[1:], _END_WORD), at + np.arange(len(at))


def _keys(kind: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return _tokens(texts) if kind == WORD else byte_runs(*words.text_bytes(texts))


def pack(values: np.ndarray) -> bytes:
    """Compress numbers of 8 or 4 bytes, all first bytes together, then all second ones, and so on."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), "zstd", asbytes=True)


def unpack(packed: bytes, n: int, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(dtype).ravel()


def _pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_sorted(packed: bytes, n: int) -> np.ndarray:
    return np.cumsum(unpack(packed, n, np.uint64), dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join texts to blocks of about BLOCK_BYTES, one compressed value each."""
    waiting, size = [], 0

    def block() -> pa.RecordBatch:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, waiting[0].schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as stream:
            for batch in waiting:
                stream.write_batch(batch)
        return pa.RecordBatch.from_arrays([pa.array([out.getvalue().to_pybytes()], pa.binary())], ["texts"])

    for batch in words.small_batches(batches, BLOCK_BYTES // 4):
        waiting.append(batch)
        size += batch.num_rows + len(words.text_bytes(batch["text"])[0])
        if size >= BLOCK_BYTES:
            yield block()
            waiting, size = [], 0
    if waiting:
        yield block()


def _read_block(packed: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks()


def _part(kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that each key belongs to."""
    # All runs with the same NEAR bytes before them belong together.
    near = keys if kind == WORD else keys >> (8 * (DEPTH + 1 - NEAR))
    return (words.mix(near) % np.uint64(parts)).astype(np.int64)


def _distinct(kind: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words or byte runs of these texts in order, and how often each comes."""
    data, at = words.text_bytes(texts)
    keys, used = np.empty(len(data) + len(texts), np.uint64), 0  # at most one for each byte and each end
    for i, j in words.pieces(at, words.PIECE_BYTES // 8):
        found = _keys(kind, texts[i:j])[0]
        keys[used : used + len(found)] = found
        used += len(found)
    keys = keys[:used]
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.diff(first, append=used)


def _shares(kind: int, taught: pa.Array, other: pa.Array, parts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each share: the distinct words or byte runs of all these texts in order, and how often each comes in ``taught``.

    A part of the model lies in one share.
    """
    dealt = [[(np.zeros(0, np.uint64), np.zeros(0, np.int64))] for _ in range(SHARES)]
    for texts, weight in ((taught, 1), (other, 0)):
        for i, j in words.pieces(words.text_bytes(texts)[1], words.PIECE_BYTES):
            keys, n = _distinct(kind, texts[i:j])
            number = (_part(kind, keys, parts) % SHARES).astype(np.uint8)
            order, ends = np.argsort(number, kind="stable"), np.cumsum(np.bincount(number, minlength=SHARES))
            for share, places in zip(dealt, np.split(order, ends[:-1]), strict=True):
                share.append((keys[places], (weight * n[places]).astype(np.uint32)))
    for share in dealt:
        keys, n = (np.concatenate(x) for x in zip(*share, strict=True))
        share.clear()
        yield summed(keys, n)


def _by_part(kind: int, keys: np.ndarray, parts: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The parts of the model that sorted keys belong to, and the places of each one's keys."""
    part = _part(kind, keys, parts)
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.diff(part[order], prepend=-1))
    return part[order[first]], np.split(order, first)[1:]


def _asked(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """For each block and part of the model: the distinct keys, and their counts in the texts to learn from."""
    for batch in batches:
        for block, packed in zip(batch["block"].to_pylist(), batch["texts"], strict=True):
            table = _read_block(packed)
            taught, other = (table.filter(x)["text"].combine_chunks() for x in (pa.compute.invert(table["held_out"]), table["held_out"]))
            del table
            words.release_memory()
            for kind in (WORD, RUN):
                for keys, n in _shares(kind, taught, other, parts):
                    part, rows = _by_part(kind, keys, parts)
                    yield pa.RecordBatch.from_pydict({
                        "kind": pa.array([kind] * len(rows), pa.int8()),
                        "part": pa.array(part),
                        "block": pa.array([block] * len(rows), pa.int64()),
                        "n": pa.array([len(r) for r in rows], pa.int64()),
                        "keys": pa.array([_pack_sorted(keys[r]) for r in rows], pa.binary()),
                        "counts": pa.array([pack(n[r]) for r in rows], pa.binary()),
                    })
            del taught, other, keys, n, rows
            words.release_memory()


def _merged(asked: list[dict]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys that each block asks one part for; all of them with their counts in the corpus."""
    keys = [_unpack_sorted(r["keys"], r["n"]) for r in asked]
    counts = [unpack(r["counts"], r["n"], np.int64) for r in asked]
    return keys, *summed(np.concatenate(keys), np.concatenate(counts))


def _known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for asked in batch["asked"]:
            counts = _merged(asked.as_py())[2]
            yield pa.RecordBatch.from_pydict({"total": [int(counts.sum())], "distinct": [int((counts > 0).sum())]})


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for asked in batch["asked"]:
            _, keys, counts = _merged(asked.as_py())
            for i, j in near_ranges(keys):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in top_nodes(keys[i:j], counts[i:j])], ["node", "zeros", "ones", "longer"])
        words.release_memory()


def _short(values: np.ndarray) -> np.ndarray:
    """Round to 17 significant bits (an error of 8 in a million at most), which pack better."""
    return ((values.astype(np.float32).view(np.uint32) + np.uint32(64)) & ~np.uint32(127)).view(np.float32)


def _answers(batches: Iterator[pa.RecordBatch], upper: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """To each block the values of its keys in their order: counts of words, log10 chances of byte runs."""
    for batch in batches:
        for kind, part, asked in zip(batch["kind"].to_pylist(), batch["part"].to_pylist(), batch["asked"], strict=True):
            asked = asked.as_py()
            wanted, keys, counts = _merged(asked)
            values = counts
            if kind == RUN:
                values = np.concatenate([_short(log_chances(keys[i:j], counts[i:j], upper)) for i, j in near_ranges(keys)])
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([r["block"] for r in asked], pa.int64()),
                "kind": pa.array([kind] * len(asked), pa.int8()),
                "part": pa.array([part] * len(asked), pa.int64()),
                "n": pa.array([r["n"] for r in asked], pa.int64()),
                "values": pa.array([pack(values[np.searchsorted(keys, w)]) for w in wanted], pa.binary()),
            })
            del asked, wanted, keys, counts, values
        words.release_memory()


def _look_up(known: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The value of each key; sorted first, as neighbours are then found near each other, and equal ones at once."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.append(True, keys[1:] != keys[:-1])
    found = np.empty(len(keys), known[1].dtype)
    found[order] = known[1][np.searchsorted(known[0], keys[new])][np.cumsum(new) - 1]
    return found


def _received(kind: int, texts: pa.Array, answers: pa.Table, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that a block asked for in order, and their values."""
    keys = np.concatenate([_distinct(kind, texts[i:j])[0] for i, j in words.pieces(words.text_bytes(texts)[1], words.PIECE_BYTES)])
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    part, rows = _by_part(kind, keys, parts)
    answers = answers.filter(pa.compute.equal(answers["kind"], kind)).sort_by("part")
    if answers["part"].to_pylist() != part.tolist():
        raise ValueError("a block's answers are not from the parts that it asked")
    values = np.empty(len(keys), np.float32 if kind == RUN else np.int64)
    for places, packed in zip(rows, answers["values"], strict=True):
        values[places] = unpack(packed.as_py(), len(places), values.dtype)
    return keys, values


def _scored(block: pa.Table, answers: pa.Table, parts: int, total: int, distinct: int) -> pa.Table:
    table = _read_block(block["texts"][0])
    texts, out = table["text"].combine_chunks(), []
    table = table.drop_columns("text")
    words.release_memory()
    known = {kind: _received(kind, texts, answers, parts) for kind in (WORD, RUN)}
    words.release_memory()
    for i, j in words.pieces(words.text_bytes(texts)[1], words.PIECE_BYTES // 2):
        token, at = _tokens(texts[i:j])
        count = _look_up(known[WORD], token)
        base = np.add.reduceat(np.log10((count + 1) / (total + distinct + 1)), at[:-1])
        n_known = np.add.reduceat((count > 0).astype(np.int64), at[:-1])
        run, run_at = byte_runs(*words.text_bytes(texts[i:j]))
        score = np.add.reduceat(_look_up(known[RUN], run).astype(np.float64), run_at[:-1])
        out.append((np.diff(at), n_known, base, score, -score / np.log10(2) / np.diff(run_at)))
    del known
    words.release_memory()
    columns = [np.concatenate(x) for x in zip(*out, strict=True)]
    names = ("n_tokens", "n_known", "base_score", "score", "bits_per_byte")
    return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"], **dict(zip(names, columns, strict=True))})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text with a model of those that are not ``held_out`` (a condition on ``docs``).

    ``docs`` needs doc_id (long) and text. Returns doc_id, held_out, n_tokens,
    n_known, train_tokens, base_score, score and bits_per_byte. ``score`` is the log10 chance of
    the text's bytes and its end, with A-Z lower-cased. ``base_score`` is that of its words (A-Z lower-cased) and its end
    as independent tokens with one added to each count; train_tokens is their number in the texts
    learned from, n_known how many of the text's own are among them.

    A null text counts as empty: its end alone. A null condition counts as learned.
    Without any text to learn from, every decision is even. Words are told apart by 64-bit hashes.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "text-scores")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    # Written once, so that a block is the same whenever a task reads it.
    texts.mapInArrow(_blocks, "texts binary").select(F.monotonically_increasing_id().alias("block"), "texts").write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    parts = -(-size // PART_BYTES) or 1
    asked = blocks.mapInArrow(lambda b: _asked(b, parts), "kind tinyint, part long, block long, n long, keys binary, counts binary")
    by_part = asked.groupBy("kind", "part").agg(F.collect_list(F.struct("block", "n", "keys", "counts")).alias("asked"))
    by_part.write.parquet(f"{folder}/parts")
    model = spark.read.parquet(f"{folder}/parts")

    known = model.where(F.col("kind") == WORD).select("asked").mapInArrow(_known_words, "total long, distinct long")
    total, distinct = (x or 0 for x in known.agg(F.sum("total"), F.sum("distinct")).first())
    tops = model.where(F.col("kind") == RUN).select("asked").mapInArrow(_tops, "node long, zeros double, ones double, longer double")
    # One row for each decision after two bytes: 2**24 at most, whatever the corpus.
    top = tops.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).toArrow()
    upper = upper_nodes(*(top[c].to_numpy() for c in ("node", "zeros", "ones", "longer")))
    answers = model.mapInArrow(lambda b: _answers(b, upper), "block long, kind tinyint, part long, n long, values binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda block, answers: _scored(block, answers, parts, total, distinct),
        "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double",
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score", "bits_per_byte"
    )
