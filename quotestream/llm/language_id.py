"""Tell the language of texts with character models, one for each language.

Each model is an interpolated Kneser-Ney model of the letters of words, with
contexts of up to ``ORDER`` - 1 letters. All models share one sorted array of n-gram hashes; beside it
stand, for each language, the discounted chance of the n-gram and the share
that it passes on to shorter contexts. The language with the lowest cross-entropy
per letter wins.

The models are fitted on a bounded sample of labelled texts: at most
``TEXTS`` for each language, of at most ``TEXT_CHARS`` characters each. A quarter of it
calibrates the score and the limits beyond which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm import words

ORDER = 5
TEXTS, TEXT_CHARS = 800, 20_000
UNKNOWN = "und"
#: Share of the calibration texts of a language that its limit must keep.
KEPT = 0.999
_EDGE = 1  # before and behind each word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For each character, its lower-case form and whether it is a letter."""
    chars = [chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x110000)]
    lower = np.array([ord(c.lower()[0]) for c in chars], np.int64)
    return lower, np.array([c.isalpha() for c in chars])


_LOWER, _LETTER = _tables()


def _grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (ORDER, places) of the n-grams that end at each letter of each word and at its end, and the places' word."""
    char = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(pieces)), np.fromiter(map(len, pieces), np.int64, len(pieces)))
    letter = _LETTER[char]
    char, owner = _LOWER[char[letter]], owner[letter]
    size = np.bincount(owner, minlength=len(pieces))
    full = np.flatnonzero(size)
    size = size[full]
    text = np.full(int(size.sum()) + ORDER * len(full) + ORDER, _EDGE, np.uint64)
    begin = np.cumsum(size) - size + ORDER * np.arange(1, len(full) + 1)
    text[words.repeat_ranges(begin, size)] = char
    places = words.repeat_ranges(begin, size + 1)
    sums, factor = np.zeros(len(places), np.uint64), words.factors(ORDER, 21)
    grams = np.empty((ORDER, len(places)), np.uint64)
    for n in range(ORDER):
        sums = sums + text[places - n] * factor[n]
        grams[n] = words.mix(sums + np.uint64(n))
    return grams, np.repeat(full, size + 1)


def _distinct_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each word in order, and where the texts begin and end."""
    data, at = words.text_bytes(texts)
    inside = words.NOT_BLANK[data]
    start, end = words.word_spans(data, at, inside)
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    column = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
    coded = column.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.searchsorted(start, at)


def _before(values: np.ndarray, owner: np.ndarray, edge: int) -> np.ndarray:
    """What stood at the place before each place of a word; ``edge`` for the first."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    if len(owner):
        out[np.append(True, owner[1:] != owner[:-1])] = edge
    return out


def _edges() -> np.ndarray:
    """The hashes of 1 to ORDER edges in a row."""
    return words.mix(np.cumsum(words.factors(ORDER, 21) * np.uint64(_EDGE)) + np.arange(ORDER, dtype=np.uint64))


def _fit_one(texts: pa.Array, discount: float = 0.75) -> tuple[list[np.ndarray], ...]:
    """Of one language: n-grams and their discounted chances, contexts and what they pass on."""
    pieces, number, _ = _distinct_words(texts)
    grams, owner = _grams(pieces)
    weight = np.bincount(number, minlength=len(pieces))[owner]
    out: tuple[list[np.ndarray], ...] = [], [], [], []
    chosen = np.arange(grams.shape[1])
    for n in range(ORDER - 1, -1, -1):
        context = _before(grams[n - 1], owner, _edges()[n - 1]) if n else np.zeros(grams.shape[1], np.uint64)
        keys, first, of = np.unique(grams[n][chosen], return_index=True, return_inverse=True)
        # The longest n-grams count as often as they stand; shorter ones once for each letter before them.
        counts = np.bincount(of, weight[chosen] if n == ORDER - 1 else None, len(keys))
        chosen = chosen[first]
        contexts, of = np.unique(context[chosen], return_inverse=True)
        total = np.bincount(of, counts)
        for part, values in zip(
            out, (keys, np.maximum(counts - discount, 0) / total[of], contexts, discount * np.bincount(of) / total), strict=True
        ):
            part.append(values)
    return out


@dataclass
class LanguageModels:
    """One sorted array of n-gram hashes with each language's ``chance`` and ``passed`` on, and the calibration.

    The last row stands for all n-grams never seen.
    """

    languages: list[str]
    hashes: np.ndarray
    chance: np.ndarray
    passed: np.ndarray
    power: float = 0.5
    mean: np.ndarray | None = None
    limit: np.ndarray | None = None

    def _find(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, grams)
        return np.where(self.hashes[np.minimum(at, len(self.hashes) - 1)] == grams, at, len(self.hashes))

    def log_chances(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each word: its log chance in each language, and the number of its letters and end."""
        grams, owner = _grams(pieces)
        chance = np.full((grams.shape[1], len(self.languages)), 1e-4, np.float32)  # of a letter never seen
        at, edges = self._find(np.zeros(grams.shape[1], np.uint64)), self._find(_edges())
        for n in range(ORDER):
            passed = self.passed[_before(at, owner, edges[n - 1]) if n else at]
            at = self._find(grams[n])
            chance = self.chance[at] + passed * chance
        total = np.zeros((len(pieces), len(self.languages)))
        if len(owner):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            total[owner[first]] = np.add.reduceat(np.log(chance.astype(np.float64)), first)
        return total, np.bincount(owner, minlength=len(pieces))

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter of each text in each language, and its letters and ends of words."""
        pieces, number, at = _distinct_words(texts)
        chance, size = self.log_chances(pieces)
        filled = np.flatnonzero(np.diff(at))
        total, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        if len(filled):
            letters[filled] = np.add.reduceat(size[number], at[filled])
            for i in range(len(self.languages)):
                total[filled, i] = np.add.reduceat(chance[number, i], at[filled])
        return -total / np.maximum(letters, 1)[:, None], letters

    def shares(self, entropy: np.ndarray, letters: np.ndarray, power: float) -> np.ndarray:
        """How likely each language is: longer texts count for more, by a calibrated power of their length."""
        worth = (entropy.min(1, keepdims=True) - entropy) * (letters**power)[:, None]
        return np.exp(worth) / np.exp(worth).sum(1, keepdims=True)

    def calibrate(self, texts: pa.Array, truth: np.ndarray) -> None:
        entropy, letters = self.entropies(texts)
        truth, entropy, letters = truth[letters > 0], entropy[letters > 0], letters[letters > 0]
        rows = np.arange(len(truth))
        losses = {p: -np.log(self.shares(entropy, letters, p)[rows, truth] + 1e-9).sum() for p in np.arange(0.1, 1.01, 0.1)}
        self.power = min(losses, key=losses.get)
        self.mean, self.limit = np.zeros(len(self.languages)), np.full(len(self.languages), np.inf)
        for i in range(len(self.languages)):
            if (truth == i).sum() >= 20:
                own = entropy[truth == i, i]
                self.mean[i] = np.median(own)
                self.limit[i] = 2 * np.quantile(self.excess(own, self.mean[i], letters[truth == i]), KEPT)

    @staticmethod
    def excess(entropy: np.ndarray, mean: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """How far a text is over its language's usual entropy; short texts vary more."""
        return (entropy - mean) * np.sqrt(np.minimum(letters, 400))


def fit_language_models(labelled: DataFrame, texts: int = TEXTS) -> LanguageModels:
    """Fit models on a sample of ``labelled`` (doc_id, text, lang): at most ``texts`` for each language.

    Rows with a null text or lang and longer texts than TEXT_CHARS aren't taken.
    """
    usable = labelled.where(f"lang is not null and length(text) between 1 and {TEXT_CHARS}").select(
        F.col("lang").cast("string"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("order")
    )
    # A hash picks somewhat more than enough, so that the sort by language stays small.
    counts = usable.groupBy("lang").agg((F.lit(2.0 * texts) / F.count("*")).alias("share"))
    picked = usable.join(F.broadcast(counts), "lang").where(F.pmod("order", F.lit(1_000_003)) < F.col("share") * 1_000_003)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", "text"))
    sample = picked.withColumn("place", place).where(F.col("place") <= texts).select("lang", "text", "place").toArrow()
    lang, place = np.array(sample["lang"].to_pylist(), object), sample["place"].to_numpy()
    languages, text = sorted(set(lang)), sample["text"].combine_chunks()
    if not languages:
        return LanguageModels([], np.zeros(0, np.uint64), np.zeros((1, 0)), np.ones((1, 0)))
    later = place % 4 == 0
    fitted = [_fit_one(text.filter(pa.array((lang == x) & ~later))) for x in languages]
    hashes = np.unique(np.concatenate([part for one in fitted for part in (*one[0], *one[2])]))
    chance = np.zeros((len(hashes) + 1, len(languages)), np.float32)
    passed = np.ones_like(chance)
    for i, (grams, chances, contexts, shares) in enumerate(fitted):
        chance[np.searchsorted(hashes, np.concatenate(grams)), i] = np.concatenate(chances)
        passed[np.searchsorted(hashes, np.concatenate(contexts)), i] = np.concatenate(shares)
    models = LanguageModels(languages, hashes, chance, passed)
    models.calibrate(text.filter(pa.array(later)), np.searchsorted(languages, lang[later].astype(str)))
    return models


def _judge(texts: pa.Array, models: LanguageModels) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Language, score, entropy and rejection of each text."""
    n = len(texts)
    name, score, lowest, rejected = np.full(n, UNKNOWN, object), np.zeros(n), np.full(n, np.nan), np.ones(n, bool)
    if models.languages:
        entropy, letters = models.entropies(texts)
        known, best = letters > 0, entropy.argmin(1)
        name[known] = np.array(models.languages, object)[best[known]]
        score[known] = models.shares(entropy, letters, models.power).max(1)[known]
        lowest[known] = entropy.min(1)[known]
        rejected = ~known | (models.excess(entropy.min(1), models.mean[best], letters) > models.limit[best])
    return name, score, lowest, rejected


def _identified(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in words.small_batches(batches):
        name, score, lowest, rejected = _judge(batch["text"], models)
        found = [pa.array(name, pa.string()), pa.array(score), pa.array(lowest, from_pandas=True), pa.array(rejected)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], ["doc_id", "lang_pred", "score", "entropy", "rejected"])


def _accepted(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in words.small_batches(batches):
        yield batch.filter(pa.array(~_judge(batch["text"], models)[3]))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1), entropy (nats per letter) and rejected for each row of ``docs``.

    Only ``text`` is looked at. A text that is null or has no letter, or any text if no
    language was learned, is ``und`` with score 0, and rejected. Others are rejected if they
    fit their language far worse than all but 1 - KEPT of the calibration texts.
    """
    everywhere = docs.sparkSession.sparkContext.broadcast(models)  # bounded by the sample
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda batches: _identified(batches, everywhere.value),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, entropy double, rejected boolean",
    )


def in_known_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs``, with all columns, that aren't rejected."""
    everywhere = docs.sparkSession.sparkContext.broadcast(models)
    return docs.mapInArrow(lambda batches: _accepted(batches, everywhere.value), docs.schema)
