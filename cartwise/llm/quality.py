"""Quality rules for documents: one table of thresholds, compiled into a Spark projection.

Everything is a built-in Spark function. Words are runs of anything but ASCII
white space. Long intermediate arrays are columns of their own projection, so
that no rule works them out twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were which with "
    "als auf aus bei das dem den der des die ein eine einer er es für im ist mit nicht sich sie und von wird zu "
    "au aux avec ce dans de des du elle en est et il la le les par pas pour que qui se sur un une "
    "al como con de del el en es la las lo los más no para por que se su sus un una y"
).split()

#: Rule: (lowest value, highest value) of a measure; None where there is no bound.
#: A document is kept if every measure lies within its bounds.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "n_words": (10, None),
    "mean_word_chars": (2, 20),
    "symbols_per_word": (None, 0.3),
    "exclamations_per_word": (None, 0.5),
    "stop_word_share": (0.02, None),
    "duplicate_line_share": (None, 0.5),
    "repeated_word_share": (None, 0.2),
}


def _ratio(part: Column, whole: Column) -> Column:
    """0 where there is no whole."""
    return F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))


def _count_of(text: Column, pattern: str) -> Column:
    """How many characters of the class ``pattern`` the text has."""
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def _windows(words: Column) -> Column:
    """A hash of every window of ``WINDOW`` words; null where the text is shorter."""
    return F.transform(
        F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))),
    )


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures that the rules refer to, under names that start with ``q_``.

    ``q_n_repeat_words`` counts the words that lie in a window of five words
    found twice or more in the text, the first time included. Windows are
    compared by a 64-bit hash; only texts in which one comes twice are sorted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = docs.withColumns(
        {
            "_text": text,
            "_words": F.array_remove(F.split(text, SPACE), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    words, lines = F.col("_words"), F.col("_lines")
    out = out.withColumns(
        {
            "q_n_words": F.size(words).cast("long"),
            "q_word_chars": F.length(F.array_join(words, "")).cast("long"),
            "q_n_symbols": _count_of(F.col("_text"), SYMBOLS),
            "q_n_exclamations": _count_of(F.col("_text"), "!"),
            "q_n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"),
            "q_n_lines": F.size(lines).cast("long"),
            "q_n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "_windows": _windows(words),
        }
    ).drop("_text", "_words", "_lines")
    windows = F.col("_windows")
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_sorted", F.when(F.size(F.array_distinct(windows)) < F.size(windows), by_hash))
    ordered = F.col("_sorted")
    twice = F.filter(
        ordered,
        lambda w, i: (F.get(ordered, i - 1)["h"] == w["h"]) | (F.get(ordered, i + 1)["h"] == w["h"]),
    )
    out = out.withColumn("_starts", F.sort_array(F.transform(twice, lambda w: w["i"]))).drop("_windows", "_sorted")
    starts = F.col("_starts")
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda acc, i: F.struct(
            (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last")
        ),
        lambda acc: acc["n"],
    )
    return out.withColumn("q_n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_starts")


def _measure(name: str) -> Column:
    n_words = F.col("q_n_words")
    return {
        "n_words": n_words,
        "mean_word_chars": _ratio(F.col("q_word_chars"), n_words),
        "symbols_per_word": _ratio(F.col("q_n_symbols"), n_words),
        "exclamations_per_word": _ratio(F.col("q_n_exclamations"), n_words),
        # a handful of words can do without a stop word
        "stop_word_share": F.when(n_words < 30, 1.0).otherwise(_ratio(F.col("q_n_stop_words"), n_words)),
        "duplicate_line_share": _ratio(F.col("q_n_dup_lines"), F.col("q_n_lines")),
        "repeated_word_share": _ratio(F.col("q_n_repeat_words"), n_words),
    }[name]


def failed_rules(thresholds: dict[str, tuple[float | None, float | None]]) -> Column:
    """The names of the rules a measured row fails, in the order of the table."""
    checks = []
    for name, (low, high) in thresholds.items():
        value = _measure(name)
        outside = F.lit(False)
        if low is not None:
            outside = outside | (value < low)
        if high is not None:
            outside = outside | (value > high)
        checks.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*checks))


def judged(docs: DataFrame, text_col: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """``docs`` with its measures (``q_*``) and ``q_failed``, the names of the rules each text fails.

    Null and empty texts have no words and fail the word count. Repeated rows
    are judged each, and an empty table stays empty. Columns of ``docs`` whose
    names start with ``q_`` would be replaced; select what is needed first.
    """
    return measures(docs, text_col).withColumn("q_failed", failed_rules(thresholds))


def keep_good(docs: DataFrame, text_col: str = "text", thresholds=THRESHOLDS) -> DataFrame:
    """The rows of ``docs`` that fail no rule, with their own columns only."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    packed = docs.select(row, F.col(text_col).alias("text"))
    # A filter on plain columns would be pushed below the measures, and each rule would work them out again.
    numbered = judged(packed, "text", thresholds).withColumn("n", F.monotonically_increasing_id())
    return numbered.where((F.size("q_failed") == 0) & (F.col("n") >= 0)).select("row.*")
