"""Quality rules with a bounded risk of rejecting good documents.

Two kinds of rule decide. Fixed rules reject texts that are too short or
repeat themselves. A rule on a measured rate, here symbols per word, gets its
cutoff from labelled documents, one for each stratum (language): among the
cutoffs that provably reject at most a given share of good documents, the one
that rejects most bad ones.

The proof is the exact binomial test. If a cutoff rejected more than the share
``risk`` of all good documents, then seeing as few rejections among the labelled good ones
as were seen would have a probability under ``error``. The error is divided by
the number of strata, so all promises hold together with probability ``1 - error``.
Within a stratum cutoffs are tested from the highest down and a lower one
never rejects less, so the first failure ends the test and costs no further division.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.store import stored
from orderlake.llm.text import WHITE_SPACE
from orderlake.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
RISK = 0.01
ERROR = 0.05
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
STEPS = 20
HIGHEST_STEP = 2 * STEPS


def _occurrences(text: Column, characters: str) -> Column:
    """How often the given ASCII characters occur in a text."""
    counts = [F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in characters]
    return sum(counts[1:], counts[0]).cast("long")


def _words(text: Column) -> Column:
    """The words of a text that is not null."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def _numbered_windows(hashes: Column, bits: Column) -> Column:
    """One number per window of WINDOW words: its hash with the lowest ``bits``
    replaced by its position."""

    def number(at: Column) -> Column:
        window = F.xxhash64(*(F.get(hashes, at + i) for i in range(WINDOW)))
        return F.call_function("shiftleft", window, bits).bitwiseOR(at.cast("long"))

    return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW), number)


def _repeated_starts(numbers: Column, bits: Column) -> Column:
    """Positions, ascending, of the windows that share their hash with a
    neighbour in the sorted ``numbers``."""

    def window(at: Column) -> Column:
        return F.call_function("shiftright", F.get(numbers, at), bits)

    repeated = F.filter(numbers, lambda _, i: (window(i) == window(i - 1)) | (window(i) == window(i + 1)))
    positions = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    return F.sort_array(F.transform(repeated, lambda number: number.bitwiseAND(positions)))


def _covered_words(starts: Column) -> Column:
    """Words in the union of the windows at the given positions."""
    return F.aggregate(
        F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(s - F.get(starts, i - 1), F.lit(WINDOW)))),
        F.lit(0).cast("long"),
        lambda total, words: total + words,
    )


def with_measures(documents: DataFrame) -> DataFrame:
    """``documents`` with n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in WINDOW-word windows found twice or more in the text).

    A null text measures 0 everywhere. Columns of these names are replaced.
    Equal windows are found by sorting, in time n log n for any length of text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashed = (
        documents.withColumn("n_symbols", _occurrences(text, SYMBOLS))
        .withColumn("word_chars", F.char_length(text) - _occurrences(text, WHITE_SPACE))
        .withColumn("__lines", lines)
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("__hashes", F.transform(_words(text), lambda word: F.xxhash64(word)))
        .drop("__lines")
    )
    bits = F.floor(F.log2(F.size("__hashes"))).cast("int") + 1
    measured = (
        hashed.withColumn("n_words", F.size("__hashes").cast("long"))
        .withColumn("__bits", bits)
        .withColumn("__windows", F.when(F.col("n_words") >= WINDOW, _numbered_windows(F.col("__hashes"), F.col("__bits"))))
        .withColumn("__windows", F.sort_array("__windows"))
        .withColumn("__starts", _repeated_starts(F.col("__windows"), F.col("__bits")))
        .withColumn("n_repeat_words", F.coalesce(_covered_words(F.col("__starts")), F.lit(0).cast("long")))
    )
    # As a generator's output, the measures are computed once, below any filter on them.
    others = [c for c in documents.columns if c not in MEASURES]
    return measured.select(*others, F.inline(F.array(F.struct(*MEASURES))))


def _step(symbols: Column, words: Column) -> Column:
    """Symbols per word, in whole steps of the cutoff grid."""
    return F.least(F.floor(symbols * STEPS / F.greatest(words, F.lit(1))), F.lit(HIGHEST_STEP)).cast("int")


def _stratum(lang: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), lang.cast("string")), F.lit(""))


def _chance_of_at_most(seen: Column, trials: Column, risk: float) -> Column:
    """Exact binomial probability of ``seen`` or fewer rejections in
    ``trials`` at rate ``risk``; 1 where ``seen`` reaches the expected number.
    Terms are summed from their logarithms, which can't underflow together."""
    odds = math.log(risk / (1 - risk))
    none = trials * math.log1p(-risk)
    total = F.aggregate(
        F.sequence(F.lit(1).cast("long"), seen),
        F.struct(none.alias("term"), F.exp(none).alias("total")),
        lambda sums, i: F.struct(
            (sums["term"] + F.log((trials - i + 1) / i) + odds).alias("term"),
            (sums["total"] + F.exp(sums["term"] + F.log((trials - i + 1) / i) + odds)).alias("total"),
        ),
        lambda sums: sums["total"],
    )
    return F.when(seen >= trials * risk, 1.0).when(seen == 0, F.exp(none)).otherwise(total)


def choose_cutoffs(labelled: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """stratum and cutoff (in steps) from rows of (stratum, step, good).

    Rejecting steps at or above the cutoff rejects at most the share ``risk`` of a
    stratum's good documents; all strata's promises hold together with
    probability 1 - ``error``. Of the cutoffs that pass, the one that rejects most bad
    documents is taken, then the highest. A stratum with too few labels to
    prove any cutoff has none. Labels are first summed into at most
    HIGHEST_STEP + 1 rows per stratum."""
    counts = labelled.groupBy("stratum", "step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    above = Window.partitionBy("stratum").orderBy(F.desc("step"))
    all_strata = Window.partitionBy(F.lit(0))
    tried = (
        counts.withColumn("trials", F.sum("good").over(Window.partitionBy("stratum")))
        .withColumn("good", F.sum("good").over(above))
        .withColumn("bad", F.sum("bad").over(above))
        .withColumn("strata", F.size(F.collect_set("stratum").over(all_strata)))
    )
    allowed = F.lit(error) / F.col("strata")
    passed = tried.where((F.col("step") > 0) & (_chance_of_at_most(F.col("good"), F.col("trials"), risk) <= allowed))
    return passed.groupBy("stratum").agg(F.max_by("step", F.struct("bad", "step")).alias("cutoff"))


def judge(documents: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``documents`` with the measures of :func:`with_measures`, base_failed
    and kept.

    ``labels`` has doc_id and quality (1: good, 0: bad; null: unlabelled). Its
    documents set the cutoff on symbols per word of their language; a null
    language is a stratum of its own. Repeated labels and documents count once. A document under MIN_WORDS words, or with
    over MAX_REPEAT_PERCENT percent of its words in repeated windows, fails the fixed
    rules. Empty tables give no rows; without labels only the fixed rules
    apply. Columns of the added names are replaced. Texts are never shuffled."""
    text = F.coalesce(F.col("text"), F.lit(""))
    steps = documents.select(
        "doc_id",
        _stratum(F.col("lang")).alias("stratum"),
        _step(_occurrences(text, SYMBOLS), F.size(_words(text))).alias("step"),
    )
    marked = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = steps.join(marked, "doc_id").distinct()  # repeats would count as further trials
    cutoffs = stored(choose_cutoffs(labelled, risk, error), "cutoffs").select(
        F.col("stratum").alias("__stratum"), F.col("cutoff").alias("__cutoff")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    rejected = F.coalesce(_step(F.col("n_symbols"), F.col("n_words")) >= F.col("__cutoff"), F.lit(False))
    return (
        with_measures(documents)
        .withColumn("__stratum", _stratum(F.col("lang")))
        .join(cutoffs, "__stratum", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~rejected)
        .drop("__stratum", "__cutoff")
    )


def judge_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return judge(documents, read_table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
