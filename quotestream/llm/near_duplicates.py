"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with the same set of shingles form a class; only classes go on.
2. MinHash signatures are cut into bands, and classes that share a band are
   candidates.
3. Candidates' signatures are compared batch by batch. A pair is dropped as
   soon as the posterior chance that its similarity reaches the threshold is
   under ``MISS``. The pairs that survive join classes into families.
4. Within each family the full shingle sets decide which classes are linked.

Buckets and families of any size are split into blocks of at most
``BLOCK`` classes, and every two blocks of one group meet in a task of their
own. A task returns a spanning forest of the links that it found, never all pairs.

Two similar documents are lost only if no band is shared (chance
``(1 - s**ROWS)**BANDS``, 2e-8 at similarity s = 0.85) or by ``MISS``.
Shingles are told apart by 44 bits of their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotestream.llm import words
from quotestream.llm.components import connected_components, local_components
from quotestream.llm.row_numbers import ROW, numbered, restored, set_aside, stored, with_maybe

BANDS, ROWS = 24, 4
#: Signature values compared before each decision to drop or keep a pair.
BATCH = 16
#: Highest posterior chance of a link that is dropped unseen.
MISS = 1e-7
BLOCK = 1024
_ID_BITS = np.uint64(44)
_FACTORS = (words.factors(BANDS * ROWS, 11) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (words.factors(BANDS * ROWS, 12) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``k``-word shingles of each text, sorted, and where the texts begin and end."""
    every, at = words.shingles(*words.words(texts, words.NOT_BLANK), k)
    every >>= np.uint64(64) - _ID_BITS
    ids, starts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for i in range(0, len(texts), 1 << 19):  # as many rows as fit beside an id
        rows = at[i : i + (1 << 19) + 1]
        row = np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows))
        keys = np.sort((row << _ID_BITS) | every[rows[0] : rows[-1]])
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        ids.append(keys & np.uint64(2**44 - 1))
        starts.append(np.bincount((keys >> _ID_BITS).astype(np.int64), minlength=len(rows) - 1))
    return np.concatenate(ids), np.cumsum(np.concatenate(starts))


def _signed(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, at = shingle_sets(batch["text"], k)
        size = np.diff(at)
        full = np.flatnonzero(size)
        sums = np.zeros((2, len(size)), np.uint64)
        values = np.zeros((len(full), BANDS * ROWS), np.uint32)
        if len(full):
            spread = words.mix(ids + np.uint64(1))
            sums[0, full] = np.add.reduceat(spread, at[full])
            sums[1, full] = np.bitwise_xor.reduceat(words.mix(spread), at[full])
            low = spread.astype(np.uint32)
            for j in range(BANDS * ROWS):
                values[:, j] = np.minimum.reduceat((low ^ _SHIFTS[j]) * _FACTORS[j], at[full])
        bands = np.zeros((len(size), BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(len(full), band, np.uint64)
            for j in range(band * ROWS, (band + 1) * ROWS):
                key = words.mix(key + values[:, j])
            bands[full, band] = key
        short = np.zeros((len(size), BANDS * ROWS), np.uint16)
        short[full] = values
        ends = np.arange(len(size) + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch[ROW],
                batch["doc_id"],
                pa.array(size, pa.int64()),
                *(pa.array(x.view(np.int64)) for x in sums),
                pa.ListArray.from_arrays(pa.array(ends * BANDS), pa.array(bands.view(np.int64).ravel())),
                pa.Array.from_buffers(
                    pa.binary(), len(size), [None, pa.py_buffer(ends * short.itemsize * BANDS * ROWS), pa.py_buffer(short)]
                ),
            ],
            [ROW, "doc_id", "n_shingles", "set_a", "set_b", "bands", "signature"],
        )


def matches_needed(compared: int, threshold: float, miss: float = MISS) -> int:
    """The fewest equal values among ``compared`` that leave at least a chance of ``miss`` that the
    similarity reaches ``threshold``, if all similarities are as likely beforehand."""
    s = (np.arange(20_000) + 0.5) / 20_000
    for m in range(compared + 1):
        density = m * np.log(s) + (compared - m) * np.log1p(-s)
        density = np.exp(density - density.max())
        if density[s >= threshold].sum() >= miss * density.sum():
            return m
    return compared + 1


def _maybe_linked(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Rows (group, node, signature) sorted by group: a spanning forest of the pairs that survive."""
    need = [(n, matches_needed(n, threshold)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]
    for table in whole_groups(batches):
        group, node = table["group"].to_numpy(), table["node"].to_numpy()
        _, data = table["signature"].combine_chunks().buffers()[1:]
        begin = np.frombuffer(table["signature"].combine_chunks().buffers()[1], np.int32)[0]
        values = np.frombuffer(data, np.uint8)[begin : begin + len(node) * BANDS * ROWS * 2].view(np.uint16)
        values = values.reshape(len(node), BANDS * ROWS)
        label, apart = np.arange(len(node)), 1
        first = np.flatnonzero(group[1:] == group[:-1])
        while len(first):
            ask = first[label[first] != label[first + apart]]
            same = np.zeros(len(ask), np.int64)
            for compared, least in need:
                part = slice(compared - BATCH, compared)
                same += (values[ask, part] == values[ask + apart, part]).sum(1)
                keep = same >= least
                ask, same = ask[keep], same[keep]
            if len(ask):
                old = np.flatnonzero(label != np.arange(len(node)))
                label = local_components(len(node), np.concatenate([ask, old]), np.concatenate([ask + apart, label[old]]))
            apart += 1
            first = first[first + apart < len(node)]
            first = first[group[first] == group[first + apart]]
        to = np.flatnonzero(label != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(node[to]), pa.array(node[label[to]])], ["a", "b"])


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches that are sorted by ``group`` so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch["group"].to_numpy()
        cut = int(np.searchsorted(group, group[-1]))
        if cut or (held and held[-1]["group"][-1].as_py() != group[0]):
            before = pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            if before.num_rows:
                yield before
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _linked(batches: Iterator[pa.RecordBatch], k: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Rows (group, node, text) sorted by group: a spanning forest of the exact links."""
    for table in whole_groups(batches):
        ids, at = shingle_sets(table["text"].combine_chunks(), k)
        group, node, size = table["group"].to_numpy(), table["node"].to_numpy(), np.diff(at)
        ends = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]]))
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, j in zip(ends[:-1], ends[1:], strict=True):
            shared = shared_counts(ids[at[i] : at[j]], at[i : j + 1] - at[i])
            x, y = np.nonzero(np.triu(100 * shared >= percent * (size[i:j, None] + size[None, i:j] - shared), 1))
            a.append(x + i)
            b.append(y + i)
        label = local_components(len(node), np.concatenate(a), np.concatenate(b))
        to = np.flatnonzero(label != np.arange(len(node)))
        yield pa.RecordBatch.from_arrays([pa.array(node[to]), pa.array(node[label[to]])], ["a", "b"])


def shared_counts(ids: np.ndarray, at: np.ndarray, columns: int = 4096) -> np.ndarray:
    """How many members each two of some sets share. ``at`` says where each set begins and ends in ``ids``."""
    n = len(at) - 1
    owner = np.repeat(np.arange(n), np.diff(at))
    order = np.argsort(ids, kind="stable")
    new = np.concatenate([[True], ids[order][1:] != ids[order][:-1]])
    number = np.cumsum(new) - 1
    common = np.bincount(number) > 1  # a member of one set alone is shared with none
    column = (np.cumsum(common) - 1)[number]
    column, owner = column[common[number]], owner[order][common[number]]
    shared = np.zeros((n, n), np.int64)
    for first in range(0, int(common.sum()), columns):
        i, j = np.searchsorted(column, [first, first + columns])
        has = np.zeros((n, columns), np.float32)
        has[owner[i:j], column[i:j] - first] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def _meet(rows: DataFrame, key: str) -> DataFrame:
    """Give the members of each ``key`` to tasks in which every two of them meet, as a column ``group``.

    A key of up to BLOCK members is one group. The members of a larger one are
    dealt into blocks, and each two blocks are a group.
    """
    blocks = rows.groupBy(key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_n"), F.count("*").alias("_m"))
    mine = F.pmod(F.xxhash64("node"), F.col("_n")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    dealt = rows.join(blocks.where("_m > 1"), key).withColumn("_i", mine).withColumn("_j", other)
    group = F.xxhash64(key, F.least("_i", "_j"), F.greatest("_i", "_j"))
    return dealt.withColumn("group", group).drop("_n", "_m", "_i", "_j")


def _by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group")


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5) -> DataFrame:
    """Link documents whose shingle sets A and B have 100 * |A and B| >= ``percent`` * |A or B|.

    ``docs`` needs ``doc_id`` (long) and ``text``. Words are runs of anything
    but white space, A-Z lower-cased; a text of fewer words than a shingle is
    one shingle. Returns for each row: doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, its own included) and kept (it is that one).

    A text without words is linked with nothing. A null doc_id has a null
    component, names no component, and is kept. Repeated doc_ids stay as rows, each
    linked by its own text.
    """
    grouped = _grouped(numbered(docs.select("doc_id", "text")), percent, shingle_words)
    component = F.coalesce("first.doc_id", "doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def _grouped(rows: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """For numbered rows: number, doc_id, n_shingles and ``first``, the doc_id and number of their group's first row.

    ``first`` is null for a text without words and for a null doc_id.
    """
    texts = rows.select(ROW, F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = texts.mapInArrow(
        lambda batches: _signed(batches, shingle_words),
        f"{ROW} long, doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary",
    )
    found = found.checkpoint()
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = (
        found.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same_set)
        .agg(F.min(F.struct("doc_id", ROW)).alias("first"), F.first("bands").alias("bands"), F.first("signature").alias("signature"))
        .withColumn("node", F.col(f"first.{ROW}"))
        .checkpoint()
    )
    in_bands = classes.select("node", F.explode("bands").alias("band"))
    met = _meet(in_bands, "band").select("group", "node").join(classes.select("node", "signature"), "node")
    threshold = percent / 100
    maybe = _by_group(met.select("group", "node", "signature")).mapInArrow(
        lambda batches: _maybe_linked(batches, threshold), "a long, b long"
    )
    families = connected_components(maybe)
    # Few documents have a family: only their texts should travel.
    members = stored(_meet(families, "component").select("group", "node"))
    in_family = with_maybe(texts, members, "node").where("maybe").withColumnRenamed(ROW, "node")
    with_text = members.join(in_family, "node").select("group", "node", "text")
    links = _by_group(with_text).mapInArrow(lambda batches: _linked(batches, shingle_words, percent), "a long, b long")
    joined = connected_components(links)
    named = classes.join(joined, "node", "left").select(*same_set, "first", F.coalesce("component", "node").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    named = named.drop("first").join(firsts, "component").drop("component")
    whole = found.select(ROW, "doc_id", *same_set).join(named, same_set, "left")
    return whole.select(ROW, "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("first"))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all columns, less all but the first row (by doc_id) of each group.

    Rows with a null doc_id are in no group. Of rows with the same doc_id and text, one stays.
    """
    rows = numbered(set_aside(docs))
    copies = _grouped(rows, percent, 5).where(f"{ROW} != first.{ROW}").select(ROW)
    # Rows that no group takes in: only here can the same doc_id and text still come again.
    bare = rows.where(F.col("doc_id").isNull() | ~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)))
    again = bare.select(ROW).join(bare.groupBy("doc_id", "text").agg(F.min(ROW).alias(ROW)), ROW, "left_anti")
    gone = stored(copies.union(again))
    marked = with_maybe(rows, gone)
    met = marked.where("maybe").join(gone, ROW, "left_anti").select(*marked.columns)
    return restored(marked.where("not maybe").union(met), docs.schema)
