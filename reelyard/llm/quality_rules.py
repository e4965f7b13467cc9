"""Quality rules whose thresholds come with a bound on false rejections.

Simple measures of a text (symbols, repetition, capitals) catch much junk, but
a threshold picked by eye may also reject good texts, often in one language
only. Here every candidate cutoff is tested on labelled texts: it may be used
in a stratum only if the exact binomial test shows, at the chosen confidence
and corrected for all cutoffs, rules and strata tried, that it rejects at most
the allowed share of good texts. Where the labels cannot show that, the rule
stays off.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Upper-case ASCII letters and exclamation marks.
SHOUTS = r"[A-Z!]"

#: Candidate cutoffs per measure: a text is rejected if its measure is above the cutoff.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.15, 0.2, 0.3),
    "repeat_share": (0.05, 0.1, 0.15, 0.2, 0.25, 0.3),
    "duplicate_line_share": (0.05, 0.1, 0.2, 0.3, 0.5, 0.7),
    "shout_share": (0.15, 0.2, 0.3, 0.4, 0.5, 0.7),
}


def _windows(hashes: Column, words: int) -> Column:
    """Hashes of all runs of ``words`` (a power of two) neighbours, built by doubling."""
    width = 1
    while width < words:
        hashes = F.zip_with(hashes, F.slice(hashes, width + 1, F.greatest(F.size(hashes), F.lit(1))),
                            lambda a, b: F.xxhash64(a, b))
        width *= 2
    return hashes


def _count(text: Column, characters: str) -> Column:
    """How many characters of a class a text has."""
    return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("long")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over each whole text; null counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_shouts``; ``n_lines`` with a word and ``n_dup_lines``, those equal to an
    earlier one; ``n_repeat_words``, the words inside runs of eight words that
    occur twice or more in the text. Existing columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return (
        docs.withColumn("_words", F.array_remove(F.split(body, SPACE), ""))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _count(body, SYMBOLS),
            "n_shouts": _count(body, SHOUTS),
            "_lines": lines,
            "_pairs": F.transform("_words", lambda word: F.xxhash64(word))})
        .withColumn("_pairs", _windows(F.col("_pairs"), 2))
        .withColumn("_pairs", F.zip_with("_pairs", F.slice("_pairs", 3, F.greatest(F.size("_pairs"), F.lit(1))),
                                         lambda a, b: F.xxhash64(a, b)))
        .withColumn("_runs", F.slice(
            F.zip_with("_pairs", F.slice("_pairs", 5, F.greatest(F.size("_pairs"), F.lit(1))),
                       lambda a, b: F.xxhash64(a, b)),
            F.lit(1), F.greatest(F.size("_pairs") - 7, F.lit(0))))
        # Only texts with a repeated run pay for the sort that finds where the repeats are.
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), F.sort_array(
            F.arrays_zip(F.col("_runs").alias("run"), F.sequence(F.lit(0), F.size("_runs") - 1).alias("at")))))
        .withColumn("_repeats", F.sort_array(F.filter(F.transform("_sorted", _place_if_repeated), F.isnotnull)))
        .withColumns({
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.aggregate(
                # Each run covers eight words, less what the next run covers too.
                F.zip_with("_repeats", F.slice("_repeats", 2, F.greatest(F.size("_repeats"), F.lit(1))),
                           lambda at, after: F.least(F.lit(8), F.coalesce(after - at, F.lit(8)))),
                F.lit(0), lambda total, words: total + words), F.lit(0)).cast("long")})
        .drop("_words", "_pairs", "_lines", "_runs", "_sorted", "_repeats"))


def _place_if_repeated(entry: Column, index: Column) -> Column:
    """Where a run starts, if its neighbour in sorted order is the same run; else null."""
    def same(other: Column) -> Column:
        return F.coalesce(F.get(F.col("_sorted"), other)["run"] == entry["run"], F.lit(False))
    return F.when(same(index - 1) | same(index + 1), entry["at"])


def fails_base(words: Column, repeated: Column, min_words: int = 20, most_repeated: int = 30) -> Column:
    """Too short, or more than ``most_repeated`` percent of the words in repeated runs."""
    return (words < min_words) | (100 * repeated > most_repeated * words)


def _shares() -> dict[str, Column]:
    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return {"symbol_share": share("n_symbols", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"), "shout_share": share("n_shouts", "word_chars")}


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n! by Stirling's series, shifted so that it is exact to ten digits from 0 on."""
    m = n + 8.0
    series = m * F.log(m) - m + 0.5 * F.log(m * 6.283185307179586) + 1 / (12 * m) - 1 / (360 * m * m * m)
    shift = F.lit(0.0)
    for i in range(1, 9):
        shift = shift + F.log(n + float(i))
    return series - shift


def binomial_tail(hits: Column, trials: Column, chance: float, terms: int = 2_000) -> Column:
    """Probability of at most ``hits`` successes in ``trials``, where ``hits`` is below the expected number.

    Summed downwards from ``hits``; what lies beyond ``terms`` terms is bounded
    by a geometric series, so the result is exact or slightly too large.
    """
    hits, trials = hits.cast("double"), trials.cast("double")
    top = F.exp(_log_factorial(trials) - _log_factorial(hits) - _log_factorial(trials - hits)
                + hits * F.log(F.lit(chance)) + (trials - hits) * F.log(F.lit(1 - chance)))
    odds = (1 - chance) / chance
    steps = F.sequence(F.lit(0), F.least(hits, F.lit(float(terms))).cast("int"))
    total = F.aggregate(steps, F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term")), lambda acc, k: F.struct(
        (acc["sum"] + acc["term"]).alias("sum"),
        (acc["term"] * (hits - k) / (trials - hits + k + 1) * odds).alias("term")))
    ratio = (hits - terms) / (trials - hits + terms + 1) * odds
    rest = F.when((total["term"] > 0) & (ratio < 1), total["term"] / (1 - ratio)).otherwise(0.0)
    return F.least(top * (total["sum"] + rest), F.lit(1.0))


def certified_cutoffs(labelled: DataFrame, stratum: str, label: str, allowed: float = 0.02,
                      risk: float = 0.05) -> DataFrame:
    """The cutoffs that may be used: columns ``stratum``, ``measure``, ``cutoff``.

    ``labelled`` has the measures' shares, the stratum and a 0/1 label (1: good).
    With probability 1 - ``risk`` no stratum loses more than ``allowed`` of its
    good texts: each rule gets an equal part of ``allowed``, and each test an
    equal part of ``risk``. Of a rule's certified cutoffs in a stratum, the one
    that rejects most bad texts for five times each good one is chosen (the
    mildest if equal); rules that reject no bad text stay off.
    """
    tried = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.lit(c).alias("cutoff"), (F.col(m) > c).alias("out"))
                                for m, cutoffs in CUTOFFS.items() for c in cutoffs)))
    good = F.col("good") == 1
    counts = (labelled.select(F.col(stratum).alias("stratum"), F.col(label).alias("good"), tried.alias("try"))
              .groupBy("stratum", "try.measure", "try.cutoff")
              .agg(F.count(F.when(good, 1)).alias("kept_labels"), F.count(F.when(good & F.col("try.out"), 1)).alias("lost"),
                   F.count(F.when(~good & F.col("try.out"), 1)).alias("caught")))
    strata = labelled.select(F.col(stratum).alias("s")).distinct().agg(F.count(F.lit(1)).alias("strata"))
    share = allowed / len(CUTOFFS)
    tests = sum(map(len, CUTOFFS.values()))
    below = F.col("lost") < F.col("kept_labels") * share
    gain = F.col("caught") - 5 * F.col("lost")
    return (counts.join(F.broadcast(strata))  # one row: how many strata were tried
            .filter(below & (gain > 0))
            .filter(binomial_tail(F.col("lost"), F.col("kept_labels"), share) <= risk / (tests * F.col("strata")))
            .groupBy("stratum", "measure").agg(F.max(F.struct(gain.alias("gain"), "cutoff"))["cutoff"].alias("cutoff")))


def judge(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          stratum: str = "lang", allowed: float = 0.02, risk: float = 0.05) -> DataFrame:
    """Measures and verdict per row: ``key``, the counts, ``base_failed`` and ``kept``.

    A text is kept if it passes the base rule and no certified rule of its
    stratum rejects it. Null strata form one of their own. Labels other than 0
    and 1 are ignored; a key labelled twice counts with its best label.
    """
    measured = text_measures(docs.select(F.col(key).alias("_key"), F.col(stratum).alias("_stratum"),
                                         F.col(text).alias("_text")), "_text").drop("_text")
    measured = cut_lineage(measured.withColumn("base_failed", fails_base(F.col("n_words"), F.col("n_repeat_words")))
                           .withColumns(_shares()))
    marks = labels.filter(F.col(label).isin(0, 1)).groupBy(F.col(key).alias("_key")).agg(F.max(label).alias("_label"))
    known = measured.filter(~F.col("base_failed")).join(marks, "_key")
    cutoffs = certified_cutoffs(known, "_stratum", "_label", allowed, risk)
    limits = cutoffs.groupBy("stratum").agg(*(
        F.max(F.when(F.col("measure") == m, F.col("cutoff"))).alias(f"_{m}") for m in CUTOFFS))
    rejected = F.lit(False)
    for m in CUTOFFS:
        rejected = rejected | F.coalesce(F.col(m) > F.col(f"_{m}"), F.lit(False))
    judged = measured.join(limits, F.col("_stratum").eqNullSafe(F.col("stratum")), "left")
    return judged.select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"),
                         *CUTOFFS)
