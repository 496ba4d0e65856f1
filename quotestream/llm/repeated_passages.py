"""Find passages that documents share, by the hashes of all their windows.

Every run of ``passage`` words in every text is hashed, and equal hashes are the
matches. The smallest hash of a short run of words within a window, its anchor,
says in which partition it is compared: it rests on content alone, so equal
windows have equal anchors, and neighbouring windows mostly share one and travel
together. There the hashes are sorted and neighbours compared; consecutive
windows that come again are joined into spans.

A passage that comes several times within a batch of documents travels once. An
anchor that is frequent in a sample of the corpus is not kept together: its
passages are dealt by their own hash. Neither changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm import words
from quotestream.llm.row_numbers import ROW, numbered, restored, set_aside, stored, with_maybe

ANCHOR_WORDS = 8
#: An anchor with over this share of a sample's retained suffixes is dealt passage by passage.
FREQUENT = 1e-3
SAMPLE_DOCS = 20_000
#: What a batch knows of a passage: it came once; it came again later; it is a later copy itself.
ALONE, AGAIN, LATER = 0, 1, 2
_LAST = 2**63 - 1


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``width`` values in a row, in linear time."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    padded = np.concatenate([values, np.full(-len(values) % width, values[-1])]).reshape(-1, width)
    ahead = pick.accumulate(padded, axis=1).ravel()
    back = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1 : width - 1 + n])


def anchored_passages(texts: pa.Array, passage: int) -> tuple[np.ndarray, ...]:
    """For every run of ``passage`` words in each text: row, first word, hash and anchor."""
    hashes, at = words.words(texts, words.NOT_BLANK)
    if len(hashes) < passage:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    first = np.flatnonzero(row[: len(row) - passage + 1] == row[passage - 1 :])
    whole = words.shingles(hashes, np.array([0, len(hashes)]), passage)[0]
    small = words.shingles(hashes, np.array([0, len(hashes)]), min(ANCHOR_WORDS, passage))[0]
    anchor = sliding(small, passage - min(ANCHOR_WORDS, passage) + 1, np.minimum)
    return row[first], first - at[row[first]], whole[first], anchor[first]


def _suffixes(batches: Iterator[pa.RecordBatch], passage: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each run of passages with one anchor; ``state`` says what is known of them so far."""
    for batch in words.small_batches(batches):
        batch = batch.sort_by([("doc_id", "ascending"), (ROW, "ascending")])
        row, first, whole, anchor = anchored_passages(batch["text"], passage)
        if not len(row):
            continue
        doc_id, number = batch["doc_id"].to_numpy(), batch[ROW].to_numpy()
        order = np.argsort(whole, kind="stable")  # equal passages stay in order of doc_id, row and place
        same = np.concatenate([[False], whole[order][1:] == whole[order][:-1], [False]])
        state = np.zeros(len(row), np.int8)
        state[order] = np.where(same[:-1], LATER, np.where(same[1:], AGAIN, ALONE))
        # Later copies are settled here and go anywhere, as whole runs.
        route = np.where(state == LATER, np.uint64(0), np.where(np.isin(anchor, frequent), whole, anchor))
        begin = _run_starts(row, first, route, state)
        head, n = begin[:-1], np.diff(begin)
        travels = np.where(state[head] == LATER, 0, n)
        body = whole[words.repeat_ranges(head, travels)]
        ends = np.concatenate([[0], np.cumsum(travels) * 8]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.where(state[head] == LATER, whole[head] + first[head].astype(np.uint64), route[head]).view(np.int64)),
                pa.array(doc_id[row[head]]),
                pa.array(number[row[head]]),
                pa.array(first[head]),
                pa.array(n),
                pa.array(state[head]),
                pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(ends), pa.py_buffer(body)]),
            ],
            ["route", "doc_id", ROW, "first", "n", "state", "hashes"],
        )


def _run_starts(row: np.ndarray, place: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Where runs of consecutive places begin in which all of ``same`` stay the same, and the end."""
    cut = np.ones(len(row) + 1, bool)
    if len(row):
        cut[1:-1] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
        for x in same:
            cut[1:-1] |= x[1:] != x[:-1]
    return np.flatnonzero(cut) if len(row) else np.zeros(1, np.int64)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the passages of one partition, compare neighbours, and join those that come again into runs."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).sort_by([(c, "ascending") for c in ("doc_id", ROW, "first")]).combine_chunks()
    doc_id, number, start, n, state = (table[c].to_numpy() for c in ("doc_id", ROW, "first", "n", "state"))
    data, at = words.text_bytes(table["hashes"])
    whole, travels = np.frombuffer(data, np.uint64), np.diff(at) // 8
    owner = np.repeat(np.arange(len(n)), travels)
    place = words.repeat_ranges(start, travels)
    order = np.argsort(whole, kind="stable")
    same = np.concatenate([[False], whole[order][1:] == whole[order][:-1], [False]])
    later, again = np.zeros(len(owner), bool), np.zeros(len(owner), bool)
    later[order], again[order] = same[:-1], same[:-1] | same[1:]
    again |= state[owner] == AGAIN
    owner, place, later = owner[again], place[again], later[again]
    begin = _run_starts(owner, place, later)
    head, settled = begin[:-1], state == LATER
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([doc_id[owner[head]], doc_id[settled]])),
            pa.array(np.concatenate([number[owner[head]], number[settled]])),
            pa.array(np.concatenate([place[head], start[settled]])),
            pa.array(np.concatenate([np.diff(begin), n[settled]])),
            pa.array(np.concatenate([later[head], np.ones(settled.sum(), bool)])),
        ],
        ["doc_id", ROW, "first", "n", "later"],
    )


def _anchors(batches: Iterator[pa.RecordBatch], passage: int) -> Iterator[pa.RecordBatch]:
    for batch in words.small_batches(batches):
        row, first, _, anchor = anchored_passages(batch["text"], passage)
        yield pa.RecordBatch.from_arrays([pa.array(anchor[_run_starts(row, first, anchor)[:-1]].view(np.int64))], ["anchor"])


def frequent_anchors(texts: DataFrame, passage: int) -> np.ndarray:
    """Anchors of over FREQUENT of the retained suffixes in a sample: 1 / FREQUENT of them at most."""
    share = min(1.0, SAMPLE_DOCS / max(1, texts.count()))
    sample = texts.sample(share, seed=1).select("text").mapInArrow(lambda b: _anchors(b, passage), "anchor long")
    counts = sample.groupBy("anchor").count()
    counts = counts.crossJoin(F.broadcast(counts.agg(F.sum("count").alias("total"))))
    often = counts.where((F.col("count") > 20) & (F.col("count") > FREQUENT * F.col("total")))
    return np.array([r.anchor for r in often.collect()], np.int64).view(np.uint64)


def repeated_passages(docs: DataFrame, passage: int = 50) -> DataFrame:
    """All spans of words that lie in a passage of ``passage`` words which comes again, there or elsewhere.

    ``docs`` needs ``doc_id`` (long) and ``text``. Words are runs of anything but
    white space; A-Z count as a-z. Returns rows (doc_id, first_word, end_word,
    later), words counted from 0 and the end not included. ``later`` tells spans
    that have an earlier copy (by doc_id, then row, then place) from the earliest
    copies; without the later ones, one copy of each passage stays. Rows that
    share a doc_id have spans of their own.

    Documents with fewer words, empty and null texts have no spans. Rows with a
    null doc_id count as the last ones and are returned with a null doc_id.
    Passages are compared by 64-bit hashes.
    """
    spans = _spans(numbered(docs.select("doc_id", "text")), passage)
    return spans.select(F.nullif("doc_id", F.lit(_LAST)).alias("doc_id"), "first_word", "end_word", "later")


def _spans(rows: DataFrame, passage: int) -> DataFrame:
    """The spans of numbered rows, with the number of the row that each lies in."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id")
    texts = rows.select(doc_id, ROW, F.col("text").cast("string"))
    frequent = frequent_anchors(texts, passage)
    suffixes = texts.mapInArrow(
        lambda batches: _suffixes(batches, passage, frequent),
        f"route long, doc_id long, {ROW} long, first long, n long, state tinyint, hashes binary",
    )
    runs = suffixes.repartition("route").mapInArrow(_compared, f"doc_id long, {ROW} long, first long, n long, later boolean")
    by_place = Window.partitionBy("doc_id", ROW, "later").orderBy("first")
    end = F.col("first") + F.col("n") + F.lit(passage - 1)
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    return (
        runs.select("doc_id", ROW, "later", "first", end.alias("end"))
        .withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", ROW, "later", "span")
        .agg(F.min("first").alias("first_word"), F.max("end").alias("end_word"))
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cuts = batch[-1].to_pylist()
        if any(cuts):
            texts = batch["text"].to_pylist()
            for i in [i for i, c in enumerate(cuts) if c and texts[i]]:
                data, at = words.text_bytes(batch["text"].slice(i, 1))
                start, end = words.word_spans(data, at, words.NOT_BLANK[data])
                kept, done = [], 0
                for first, last in sorted((c["first_word"], c["end_word"]) for c in cuts[i]):
                    if last > first and start[first] >= done:
                        kept.append(data[done : start[first]].tobytes())
                    done = max(done, int(start[last]) if last < len(start) else len(data))
                texts[i] = b"".join([*kept, data[done:].tobytes()]).decode()
            batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch["text"].type))
        yield batch.select(range(batch.num_columns - 1))


def without_repeats(docs: DataFrame, passage: int = 50) -> DataFrame:
    """``docs`` with every later copy of a repeated passage cut out of ``text``; all rows and columns stay.

    Every row is cut by its own spans, also where rows share a doc_id or have none.
    """
    rows = numbered(set_aside(docs))
    cuts = _spans(rows, passage).where("later").groupBy(ROW).agg(F.collect_list(F.struct("first_word", "end_word")).alias("cuts"))
    cuts = stored(cuts)
    marked = with_maybe(rows, cuts)
    whole = marked.where("not maybe").drop(ROW, "maybe")
    once = marked.where("maybe").join(cuts, ROW, "left").drop(ROW, "maybe")
    return restored(whole.union(once.mapInArrow(_cut, whole.schema)), docs.schema)
