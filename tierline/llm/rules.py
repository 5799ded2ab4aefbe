"""Quality rules for texts: a table of thresholds, compiled into one projection.

Every measure is a column expression over the whole text, so the rules run inside the scan
without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.common import SPACES

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Function words that running text of these languages cannot do without.
STOP_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "on", "with", "as", "was", "are", "be", "this"),
    "fr": ("de", "la", "le", "les", "et", "des", "en", "un", "une", "du", "que", "est", "pour", "qui", "dans", "au", "sur"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una", "su"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, also where lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, split at white space; none for null and blank texts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACES))


def count_of(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def repeated_words(words: Column) -> Column:
    """Words inside a window of three words that the text holds at least twice."""
    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda o: F.filter(o, lambda x, k: (
            (F.get(o, k - 1)["h"] == x["h"]) | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False)))))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        # Each window adds the words that the one before it has not covered.
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at")),
            lambda s, i: F.struct((s["n"] + F.least(i - s["at"], F.lit(3))).alias("n"), i.alias("at")),
            lambda s: s["n"])

    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    return F.when(F.size(words) < 4, 0).otherwise(let(let(words, hashes), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` lies within the bounds; None leaves a side open."""

    name: str
    measure: Callable[[], Column]
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        value = self.measure()
        tests = [value >= self.least] if self.least is not None else []
        tests += [value <= self.most] if self.most is not None else []
        return tests[0] if len(tests) == 1 else tests[0] & tests[1]


def _per_word(column: str) -> Callable[[], Column]:
    return lambda: F.col(column) / F.greatest(F.col("n_words"), F.lit(1))


#: Applied to texts that pass the base rules (50 words, at most half of them repeated).
RULES = (
    Rule("word_length", _per_word("word_chars"), 2.0, 16.0),
    Rule("symbols", _per_word("n_symbols"), most=0.25),
    Rule("shouting", _per_word("_marks"), most=0.25),
    Rule("stop_words", _per_word("_stop_words"), least=0.04),
    Rule("repeated_lines", lambda: F.col("n_dup_lines") / F.greatest(F.col("_lines"), F.lit(1)), most=0.6),
)


def apply_rules(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every whole text and decide whether the rules keep it.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``failed_rules`` for
    every row. Null texts count as empty and fail the base rules. Other columns are left out.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    stop = sorted({w for words in STOP_WORDS.values() for w in words})
    split = docs.select(F.col(doc_id).alias("_id"), whole.alias("_text"), words_of(F.col(text)).alias("_words"))
    measured = split.select(
        "_id",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", WHITE, "")).cast("long").alias("word_chars"),
        count_of(F.col("_text"), SYMBOLS).cast("long").alias("n_symbols"),
        repeated_lines(F.col("_text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        count_of(F.col("_text"), "!?").alias("_marks"),
        F.size(F.filter("_words", lambda w: w.isin(stop))).alias("_stop_words"),
        (count_of(F.col("_text"), "\n") + 1).alias("_lines"))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    failed = F.filter(F.array(*(F.when(~r.holds(), F.lit(r.name)) for r in rules)), lambda x: x.isNotNull())
    return (measured.withColumns({"base_failed": base, "failed_rules": failed})
            .select(F.col("_id").alias(doc_id), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"))
