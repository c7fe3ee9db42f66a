"""Rule-based quality filter: a table of thresholds compiled into one projection of Spark expressions.

Measures are taken from the whole text. Words are runs of anything but
space, tab, line feed, vertical tab, form feed and carriage return. A null text
has no words and fails the length rule, as does an empty one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.llm.frames import free_name

SPACES = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "be", "by", "on", "are", "this",
    "de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "est", "que", "qui", "dans", "pour", "par",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "ist", "ein", "eine", "dem", "nicht",
    "el", "los", "las", "y", "se", "del", "con", "por", "su", "para", "al", "como",
]

# (measure, smallest value, largest value) of a text that stays; None leaves a side open.
DEFAULT_RULES = [
    ("n_words", 50, None),
    ("repeat_word_ratio", None, 0.5),
    ("mean_word_chars", 2, 15),
    ("symbol_ratio", None, 0.2),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.6),
]


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts and ratios of the text to every row; existing columns of the same names are replaced.

    Counts (long): n_words, word_chars (characters in words), n_symbols
    (characters of ``#*$%&|<>``), n_lines (lines with a word), n_dup_lines (those equal
    to an earlier line), n_stop_words, n_repeat_words (words inside a window of
    three words that occurs at least twice in the text). Ratios are per word or
    line and 0 where there is none.
    """
    text, words, lines, windows, starts = (free_name(docs, n) for n in ("body", "words", "lines", "windows", "starts"))
    count = lambda c: F.size(c).cast("long")
    removed = lambda c, chars: F.length(F.translate(c, chars, ""))
    ratio = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    df = docs.withColumn(text, F.coalesce(F.col(text_col), F.lit("")))
    df = df.withColumns({
        words: F.filter(F.split(F.col(text), r"[\x20\x09-\x0D]+"), lambda w: w != ""),
        lines: F.filter(F.split(F.col(text), "\n"), lambda line: F.translate(line, SPACES, "") != ""),
        "word_chars": removed(F.col(text), SPACES).cast("long"),
        "n_symbols": (F.length(text) - removed(F.col(text), SYMBOLS)).cast("long"),
    })
    hashed = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at"))))
    df = df.withColumns({
        "n_words": count(words), "n_lines": count(lines),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_stop_words": count(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        windows: F.sort_array(hashed),
    })
    # Equal windows are neighbours once sorted.
    same = lambda w, i: F.coalesce(F.get(windows, i)["h"] == w["h"], F.lit(False))
    repeated = F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1))
    df = df.withColumn(starts, F.sort_array(F.transform(repeated, lambda w: w["at"])))
    # Each repeated window covers three words, less those that the next one covers.
    covered = F.aggregate(
        F.transform(F.col(starts), lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    return df.withColumns({
        "mean_word_chars": ratio("word_chars", "n_words"), "symbol_ratio": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"), "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
    }).drop(text, words, lines, windows, starts)


def failed_rules(rules: list[tuple[str, float | None, float | None]]) -> Column:
    """The rules that a measured row breaks, as an array of measure names."""
    checks = []
    for measure, low, high in rules:
        bounds = ([F.col(measure) < low] if low is not None else []) + ([F.col(measure) > high] if high is not None else [])
        checks.append(F.when(reduce(Column.__or__, bounds, F.lit(False)), F.lit(measure)))
    return F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")


def judged(docs: DataFrame, text_col: str = "text", rules=None) -> DataFrame:
    """Add the measures, ``failed`` (names of broken rules) and ``kept`` (none is broken) to every row."""
    rules = DEFAULT_RULES if rules is None else rules
    return measured(docs, text_col).withColumn("failed", failed_rules(rules)).withColumn("kept", F.size("failed") == 0)
