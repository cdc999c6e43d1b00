"""Quality rules: a table of thresholds compiled into one projection.

Every measure is a built-in expression, so Spark evaluates all rules in the
scan of the texts, without user functions and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this",
    "to", "was", "with",
    "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich",
    "und", "von", "zu",
    "au", "avec", "ce", "dans", "de", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "par", "pour", "que",
    "qui", "sur", "un", "une",
    "como", "con", "del", "el", "es", "las", "los", "para", "por", "se", "su", "una", "y",
)


@dataclass(frozen=True)
class Rule:
    """``count`` over ``per`` must lie between ``low`` and ``high``, both included."""

    name: str
    count: str
    per: str
    low: float = float("-inf")
    high: float = float("inf")


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.06),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.3),
    Rule("marked_lines", "n_marked_lines", "n_lines", high=0.5),
)
LEAST_WORDS = 50
MOST_REPEATED = 50


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more.

    Windows are hashed and sorted with their places, so equal ones are
    neighbours.
    """
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - 2), lambda i: F.struct(
        F.xxhash64(F.element_at(words, i), F.element_at(words, i + 1), F.element_at(words, i + 2)).alias("w"), i.alias("i")))

    def again(w: Column) -> Column:
        same = lambda x, k: F.coalesce(F.get(w, k)["w"] == x["w"], F.lit(False))
        return F.sort_array(F.transform(F.filter(w, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - i, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    return F.when(F.size(words) < 4, 0).otherwise(bind(bind(F.sort_array(windows), again), covered))


def measures(text: Column) -> Column:
    """All counts that rules may use, as one struct."""
    def of(parts: Column) -> Column:
        text, words, lines = parts["text"], parts["words"], parts["lines"]
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(*STOP_WORDS))).cast("bigint").alias("n_stop_words"),
            F.size(lines).cast("bigint").alias("n_lines"),
            F.size(F.filter(lines, lambda x: x.rlike(r"^\s*[-*•|]") | x.endswith("..."))).cast("bigint").alias("n_marked_lines"))

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return bind(F.struct(text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines")), of)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every ``text`` and say which documents pass.

    Returns ``doc_id``, the counts, ``base_failed`` (under 50 words, or over
    half of them in repeated three-word windows), ``kept`` and
    ``failed_rules``, the names of the rules that a document breaks.  Lines
    without a word are not counted.

    A null or empty text has no words and fails the base rule.  Repeated rows
    get equal verdicts, and other columns are ignored.
    """
    counts = docs.select("doc_id", measures(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("m")).select("doc_id", "m.*")
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    broken = [F.when(~F.coalesce(F.try_divide(r.count, r.per).between(r.low, r.high), F.lit(True)), F.lit(r.name)) for r in rules]
    failed = F.array_compact(F.array(*broken))
    return counts.withColumn("base_failed", base).withColumn("failed_rules", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")
