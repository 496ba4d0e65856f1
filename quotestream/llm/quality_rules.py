"""Reject low-quality texts by rules whose cutoffs are proven on labelled documents.

Every rule is a measure of the text with a ladder of cutoffs. For each stratum
(a language, say) and rule the ladder is climbed down from its highest cutoff.
At each step an exact binomial test on the labelled good documents asks whether
the rule rejects less than its share of ``risk`` of all good documents; the
first step that can't be proven ends the climb. Tests in such a fixed order
need no correction among themselves, and the level of error is divided by the
number of strata and rules, so all cutoffs hold together with a chance of at
least 1 - ``error``. Of the proven cutoffs the one that tells bad from good best
is used. A rule without a proven or useful cutoff rejects nothing.

All of it is built-in column expressions: no Python runs on the rows.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotestream.llm.text_columns import count_of, whole_text, word_characters, word_list
from quotestream.session import checkpoint_root

#: Measures (SQL over the columns of :func:`text_measures`) and their cutoffs; a text over a cutoff is rejected.
RULES = {
    "100 * n_symbols / n_words": (2, 5, 10, 20, 30, 50, 75, 100, 150, 200),
    "100 * n_capitals / word_chars": (10, 15, 20, 25, 30, 40, 50, 60, 80),
    "100 * n_repeat_words / n_words": (5, 10, 15, 20, 25, 30, 35, 40, 45),
    "100 * n_dup_lines / n_lines": (5, 10, 15, 20, 25, 30, 40, 50, 75),
    "word_chars / n_words": (6, 7, 8, 9, 10, 12, 15, 20, 30),
}


def text_measures(docs: DataFrame, *keep: Column) -> DataFrame:
    """The columns ``keep`` and counts of each text: n_words, word_chars (code points in words), n_symbols
    (of ``#*$%&|<>``), n_capitals (A-Z), n_lines (lines with a word), n_dup_lines (those equal to an earlier
    line), n_repeat_words (words in runs of three that the text has twice or more) and text_hash.

    Null counts as empty. Runs of words are told apart by 64-bit hashes.
    """
    kept = [c.alias(f"k{i}") for i, c in enumerate(keep)]
    names = {f"k{i}": docs.select(c).columns[0] for i, c in enumerate(keep)}
    text = F.col("text")
    texts = docs.select(*kept, whole_text().alias("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = texts.select(
        *names,
        F.transform(word_list(text), lambda word: F.xxhash64(word)).alias("words"),
        word_characters(text).alias("word_chars"),
        count_of(text, "#*$%&|<>").alias("n_symbols"),
        count_of(text, "A-Z").alias("n_capitals"),
        F.xxhash64(text).alias("text_hash"),
        lines.alias("lines"),
    )
    run = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    counted = counted.withColumn("runs", F.slice(run, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    # Only texts with a repeated run need its places.
    places = F.sort_array(F.transform("runs", lambda run, place: F.struct(run.alias("run"), place.alias("place"))))
    some = F.size(F.array_distinct("runs")) < F.size("runs")
    sorted_runs = counted.withColumn("places", F.when(some, places)).drop("runs")
    both = F.arrays_zip(
        F.slice("places", 1, F.size("places") - 1).alias("a"), F.slice("places", 2, F.size("places") - 1).alias("b")
    )
    equal = F.filter(both, lambda x: x["a"]["run"] == x["b"]["run"])
    again = F.sort_array(F.array_distinct(F.flatten(F.transform(equal, lambda x: F.array(x["a"]["place"], x["b"]["place"])))))
    found = sorted_runs.withColumn("again", again)
    # A run has three words, fewer where the next one begins inside it.
    steps = F.zip_with("again", F.slice("again", 2, F.size("again")), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return found.select(
        *(F.col(k).alias(name) for k, name in names.items()),
        F.size("words").cast("long").alias("n_words"),
        "word_chars", "n_symbols", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(steps, F.lit(0), lambda total, x: total + x), F.lit(0)).cast("long").alias("n_repeat_words"),
        "text_hash",
    )


def log_factorial(n: Column) -> Column:
    """ln n!, from Stirling's series beyond 20."""
    x = n.cast("double")
    series = x * F.ln(x) - x + F.ln(2 * math.pi * x) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(n <= 20, F.ln(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def chance_of_at_most(k: Column, n: Column, share: float) -> Column:
    """The exact chance of ``k`` or fewer hits in ``n`` draws that each hit with the chance ``share``.

    1 from the expected number of hits on. Terms further than 12 standard deviations
    under ``k`` are left out: together they are below 1e-25.
    """
    first = F.greatest(F.lit(0), k - 50 - F.ceil(12 * F.sqrt(n * share))).cast("long")

    def term(i: Column) -> Column:
        ways = log_factorial(n) - log_factorial(i) - log_factorial(n - i)
        return F.exp(ways + i * math.log(share) + (n - i) * math.log1p(-share))

    terms = F.aggregate(F.sequence(first, k.cast("long")), F.lit(0.0), lambda total, i: total + term(i))
    return F.when(k >= n * share, F.lit(1.0)).otherwise(terms)


def _level(measure: str, cutoffs: tuple[float, ...]) -> Column:
    """How many of the cutoffs the measure is over; 0 for a text without words."""
    value = F.coalesce(F.try_divide(*(F.expr(part) for part in measure.split(" / "))), F.lit(0.0))
    return reduce(add, ((value > c).cast("int") for c in cutoffs))


def proven_cutoffs(holdout: DataFrame, risk: float, error: float) -> DataFrame:
    """For rows (stratum, good, levels): the lowest level that each rule rejects, one row for each stratum.

    ``levels`` says how many of its cutoffs each rule's measure is over.
    """
    rules = len(RULES)
    counts = (
        holdout.select("stratum", "good", F.posexplode("levels").alias("rule", "level"))
        .groupBy("stratum", "rule", "level")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .checkpoint()  # some fifty rows for each stratum
    )
    tests = max(1, counts.select("stratum").distinct().count() * rules)
    ladder = Window.partitionBy("stratum", "rule")
    down = ladder.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    rejected = counts.select(
        "stratum", "rule", "level",
        *(F.sum(c).over(down).alias(f"{c}_over") for c in ("good", "bad")),
        *(F.sum(c).over(ladder).alias(f"{c}_all") for c in ("good", "bad")),
    )
    tested = rejected.withColumn("chance", chance_of_at_most(F.col("good_over"), F.col("good_all"), risk / rules))
    gain = F.try_divide("bad_over", "bad_all") - F.try_divide("good_over", "good_all")
    proven = tested.select("stratum", "rule", "level", F.max("chance").over(down).alias("chance"), gain.alias("gain"))
    best = proven.where((F.col("level") > 0) & (F.col("gain") > 0) & (F.col("chance") <= error / tests))
    chosen = best.groupBy("stratum", "rule").agg(F.max(F.struct("gain", "level"))["level"].alias("level"))
    return chosen.groupBy("stratum").agg(
        *(F.min(F.when(F.col("rule") == i, F.col("level"))).alias(f"limit{i}") for i in range(rules))
    )


def quality_verdicts(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    error: float = 0.05,
    min_words: int = 50,
    max_repeated: int = 50,
) -> DataFrame:
    """The measures of each text of ``docs``, base_failed and kept.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeated`` percent of them in repeated runs.
    ``kept``: not base_failed, nor over a cutoff of its stratum. With a chance of 1 - ``error``, the cutoffs
    reject at most ``risk`` of the good texts in every stratum that pass the base rules.

    ``docs`` needs doc_id, text and the column ``stratum``; ``labels`` needs doc_id and quality (1: good,
    0: bad, null: no label). Copies of a text count once among the labelled ones, as good if any is. Null
    texts are empty, a null stratum is one of its own, and documents without doc_id have no label. Without
    labels, or with too few to prove a cutoff, only the base rules reject.
    """
    checkpoint_root(docs.sparkSession)
    measured = text_measures(docs, F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    repeated = F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeated
    judged = measured.select(
        "*",
        ((F.col("n_words") < min_words) | repeated).alias("base_failed"),
        F.array(*(_level(measure, cutoffs) for measure, cutoffs in RULES.items())).alias("levels"),
    ).checkpoint()
    quality = labels.where("quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").alias("quality"))
    labelled = judged.where("not base_failed").join(quality, "doc_id")
    holdout = labelled.groupBy("stratum", "text_hash").agg(
        (F.max("quality") > 0).alias("good"), F.first("levels").alias("levels")
    )
    limits = proven_cutoffs(holdout, risk, error).checkpoint()
    over = reduce(or_, (F.coalesce(F.col("levels")[i] >= F.col(f"limit{i}"), F.lit(False)) for i in range(len(RULES))))
    # One row for each stratum, dealt to all tasks only if Spark finds it small enough.
    return judged.join(limits, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~over).alias("kept"),
    )
