"""Quality rules whose cutoffs keep good documents, with a stated risk.

A rule rejects a document when a measure of its text, such as the share of repeated
words, is above a cutoff. Labelled documents show how many good ones each cutoff would
lose. A cutoff is used only if an exact binomial bound proves, for its stratum and after
correcting for all the cutoffs tried, that it loses no more than the allowed share.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.llm.common import NOT_SPACE, SPACE, let, saved
from bizspark.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10

# Measures that grow as a text gets worse, and the cutoffs tried for each, strictest first.
RULES: dict[str, tuple[Column | str, tuple[float, ...]]] = {
    "symbols_per_word": ("n_symbols / n_words", (0.05, 0.1, 0.2, 0.4, 0.8)),
    "shouts_per_word": ("n_shouts / n_words", (0.05, 0.1, 0.2, 0.4, 0.8)),
    "repeated_lines": ("n_dup_lines / n_lines", (0.1, 0.2, 0.3, 0.5, 0.7)),
    "repeated_words": ("n_repeat_words / n_words", (0.05, 0.08, 0.11, 0.14, 0.17)),
}


def _covered(hashes: Column) -> Column:
    """Number of words in windows whose hash occurs more than once."""
    def starts(order: Column) -> Column:
        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size(order) - 1), lambda j: (
                F.coalesce(F.get(order, j - 1)["h"] == F.get(order, j)["h"], F.lit(False))
                | F.coalesce(F.get(order, j + 1)["h"] == F.get(order, j)["h"], F.lit(False)))),
            lambda j: F.get(order, j)["i"])

    order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.array_sort(let(order, starts)), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + WINDOW - F.greatest(a["end"] - i, F.lit(0))).alias("n")),
        lambda a: a["n"])


def repeated_words(words: Column) -> Column:
    """Words that lie in five-word windows found twice or more in the array, the first included.

    Windows are compared by 64-bit hash. Sorting the hashes keeps this near linear in the
    length of the text.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW),
                         lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered(h))))


def text_measures(text: Column) -> Column:
    """Counts of a text as a struct; null counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_shouts`` (exclamation marks), ``n_lines``
    (with a word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words``.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"{SPACE}+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE))
    less = lambda without: (F.octet_length(text) - F.octet_length(without)).cast("long")
    counted = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    lined = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return let(F.struct(counted.alias("w"), lined.alias("l")), lambda m: F.struct(
        *(m["w"][c].alias(c) for c in ("n_words", "word_chars", "n_repeat_words")),
        *(m["l"][c].alias(c) for c in ("n_lines", "n_dup_lines")),
        less(F.regexp_replace(text, r"[#*$%&|<>]+", "")).alias("n_symbols"),
        less(F.replace(text, F.lit("!"), F.lit(""))).alias("n_shouts")))


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Probability of at most ``successes`` in ``trials`` at ``rate``, summed exactly in logarithms.

    1.0 from the expected number on, where no bound below one half can hold.
    """
    odds = math.log(rate / (1 - rate))
    start = trials * math.log1p(-rate)

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((trials - i + 1) / i) + odds
        top = F.greatest(a["total"], term)
        return F.struct(term.alias("term"), (top + F.log(F.exp(a["total"] - top) + F.exp(term - top))).alias("total"))

    some = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>"))
    tail = F.aggregate(some, F.struct(start.alias("term"), start.alias("total")), add, lambda a: F.exp(a["total"]))
    return F.when(successes >= trials * rate, 1.0).otherwise(tail)


def safe_cutoffs(good: DataFrame, stratum: str, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """The strictest proven cutoff of every rule per stratum: ``stratum, rule, cutoff``.

    ``good`` has the measures of documents labelled good. With probability 1 - ``error``, all
    cutoffs together lose at most ``risk`` of the good documents of any stratum: each rule
    gets an equal part of the risk, and each of the cutoffs tried (rules, values, strata) an
    equal part of the error. A stratum with too few labels gets no cutoff and loses nothing.
    """
    tried = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"), F.expr(how).alias("value"))
                      for rule, (how, cuts) in RULES.items() for cut in cuts))
    counts = (good.where("n_words > 0 AND n_lines > 0").select(F.col(stratum), F.inline(tried))
              .groupBy(stratum, "rule", "cutoff")
              .agg(F.count("*").alias("trials"), F.count_if(F.col("value") > F.col("cutoff")).alias("lost")))
    strata = good.select(stratum).distinct().agg(F.count("*").alias("n"))
    tests = F.col("n") * sum(len(cuts) for _, cuts in RULES.values())
    chance = binomial_tail(F.col("lost"), F.col("trials"), risk / len(RULES))
    return (counts.crossJoin(F.broadcast(strata)).where(chance <= error / tests)
            .groupBy(stratum, "rule").agg(F.min("cutoff").alias("cutoff")))


def apply_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``base_failed``: fewer than ten words, or over a fifth of them in repeated windows.
    ``kept``: not ``base_failed`` and under every cutoff proven for the stratum (null is a
    stratum of its own). ``labels`` has ``key`` and ``quality`` (1 is good). Null and empty
    texts have no words and fail; repeated rows are kept; other columns aren't read.
    """
    measured = saved(docs.select(F.col(key), F.col(stratum).alias("stratum"), text_measures(F.col(text)).alias("m"))
                     .select(key, "stratum", "m.*").withColumn(
                         "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))))
    good = labels.where("quality = 1").select(key).distinct()
    cutoffs = (safe_cutoffs(measured.where("NOT base_failed").join(good, key, "left_semi"), "stratum")
               .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    over = [F.coalesce(F.expr(how) > F.col("cutoffs")[rule], F.lit(False)) for rule, (how, _) in RULES.items()]
    broken = F.when(~F.col("base_failed"), F.filter(
        F.array(*(F.when(o, F.lit(rule)) for rule, o in zip(RULES, over))), lambda r: r.isNotNull()))
    return (measured.join(F.broadcast(cutoffs), measured.stratum.eqNullSafe(cutoffs.stratum), "left")
            .select(key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    broken.alias("broken_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the rules' verdict for every document of a folder."""
    return apply_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"))
