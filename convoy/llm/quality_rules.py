"""Rule-based quality filter: a table of thresholds compiled into one projection of built-in expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space and the control characters 0x09 to 0x0D separate words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was with as on be at by this from or an are "
    "le la les de des du et un une en que est pour dans qui sur pas au aux ne se ce "
    "der die das und zu den von mit ist des ein eine nicht auf sich für dem im "
    "el los las y del que por con una su se lo como más o pero"
).split()


class Rule(NamedTuple):
    """A document passes when ``minimum <= metric <= maximum``; None leaves a side open."""

    metric: str
    minimum: float | None
    maximum: float | None


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.01, None),
    Rule("repeated_line_share", None, 0.3),
)


def _repeated_window_words(windows: Column, dated: Column) -> Column:
    """Words covered by windows that occur at least twice; ``dated`` holds (window hash, position), sorted."""
    repeated = F.filter(dated, lambda x, i: (x["h"] == F.get(dated, i - 1)["h"]) | (x["h"] == F.get(dated, i + 1)["h"]))
    return F.sort_array(F.transform(repeated, lambda x: x["i"]))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules are built on, without leaving the executors' JVM.

    A null text counts as an empty one: every count is 0.  Columns of the same
    names are replaced.  Windows of three words are compared by 64-bit hashes
    within one document.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(raw, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    lines = F.filter(F.split(raw, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    w = F.col("_words")
    hashes = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
                         lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
    h, dated, at = F.col("_windows"), F.col("_dated"), F.col("_at")
    pair = "array<struct<h:bigint,i:int>>"
    return (
        docs.withColumns({"_words": words, "_lines": lines})
        .withColumns({"_windows": hashes})
        # Most documents repeat no window, and then nothing has to be sorted.
        .withColumns({"_dated": F.when(F.size(F.array_distinct(h)) == F.size(h), F.array().cast(pair)).otherwise(
            F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))))})
        .withColumns({"_at": _repeated_window_words(h, dated)})
        .withColumns({
            "n_words": F.size(w).cast("long"),
            "word_chars": F.length(F.array_join(w, "")).cast("long"),
            "n_symbols": (F.length(raw) - F.length(F.translate(raw, SYMBOLS, ""))).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(3), F.get(at, i + 1) - x)),
                F.lit(0).cast("long"), lambda total, x: total + x),
            "n_stop_words": F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long"),
        })
        .drop("_words", "_lines", "_windows", "_dated", "_at")
    )


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that holds when every rule does."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    metrics = {
        "n_words": F.col("n_words"),
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "repeated_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
    }
    passed = F.lit(True)
    for rule in rules:
        if rule.minimum is not None:
            passed = passed & (metrics[rule.metric] >= rule.minimum)
        if rule.maximum is not None:
            passed = passed & (metrics[rule.metric] <= rule.maximum)
    return passed


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                max_repeat_percent: int = 50) -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept``.

    ``base_failed`` marks documents that are too short or mostly repetition;
    the rules decide on the others.  No row is removed.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return measure(docs, text).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))
