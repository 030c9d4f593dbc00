"""Document quality rules, run as a short-circuit cascade.

A document is rejected as soon as one rule rejects it. The order of the rules
does not change which documents stay, only how much work is done, so the cost
and the selectivity of every rule are measured on a sample and the rules that
reject most per second run first.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm.tables import bind, read_table, words_of

# Rows on which the cost and selectivity of the rules are measured.
SAMPLE_ROWS = 2_000
# Length in words of the windows whose repetition inside a text is counted; a power of two.
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class Rule:
    """A named condition under which a document is rejected."""

    name: str
    rejects: Column


def count_matches(text: Column, character: str) -> Column:
    """How many characters of ``text`` match the one-character pattern ``character``."""
    return F.size(F.split(text, character)) - 1


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line of the same text."""
    return bind(lines_with_words(text),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``window`` words found twice or more in the text.

    Windows are compared by a 64-bit hash. Texts without a repeated window,
    by far the most, need only the distinct count.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(entries: Column) -> Column:
            return F.filter(entries, lambda e, i: e["h"].eqNullSafe(F.get(entries, i - 1)["h"])
                            | e["h"].eqNullSafe(F.get(entries, i + 1)["h"]))

        starts = F.sort_array(F.transform(bind(placed, again), lambda e: e["i"]))
        total = F.aggregate(
            starts,
            F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
            lambda acc, start: F.struct(
                start.alias("last"),
                (acc["n"] + F.least(F.lit(window), start - acc["last"])).alias("n")),
            lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total)

    def windows(hashes: Column, length: int) -> Column:
        """Hashes of all windows, built from the hashes of their two halves."""
        if length == 1:
            return hashes
        half = length // 2
        return bind(windows(hashes, half), lambda halves: F.transform(
            F.slice(halves, 1, F.size(halves) - half),
            lambda h, i: F.xxhash64(h, F.get(halves, i + half))))

    return bind(words, lambda w: F.when(F.size(w) <= window, 0).otherwise(
        bind(windows(F.transform(w, lambda word: F.xxhash64(word)), window), covered)))


def default_rules(text: Column) -> list[Rule]:
    """Rules for web prose in any language that puts spaces between words.

    Every limit is a share of the text's own length, so long and short texts
    are treated alike.
    """
    size = F.length(text)
    return [
        Rule("mark-up and filler symbols", 25 * count_matches(text, r"[#*$%&|<>{}\\~^=]") > size),
        Rule("shouting", 50 * count_matches(text, "!") > size),
        Rule("mostly capitals", 2 * count_matches(text, r"\p{Lu}") > size),
        Rule("mostly digits", 2 * count_matches(text, "[0-9]") > size),
        Rule("few letters", 2 * count_matches(text, r"[^\p{L}\p{M}]") > size),
        Rule("repeated lines", bind(lines_with_words(text), lambda lines: (F.size(lines) >= 4)
             & (2 * F.size(F.array_distinct(lines)) < F.size(lines)))),
        Rule("stuttering", bind(words_of(text), lambda words: 3 * F.size(F.filter(
            words, lambda word, i: word.eqNullSafe(F.get(words, i - 1)))) > F.size(words))),
        Rule("endless words", 40 * F.size(words_of(text)) < size),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejected rows per second, measured on at most ``sample_rows`` rows.

    Rules that reject nothing in the sample come last, cheapest first.
    """
    sample = docs.limit(sample_rows).persist()
    try:
        def seconds_and_rejected(condition: Column) -> tuple[float, int]:
            job = sample.agg(F.count_if(condition))
            took = []
            for _ in range(2):  # the first run also compiles the expression
                began = time.perf_counter()
                rejected = job.first()[0]
                took.append(time.perf_counter() - began)
            return min(took), rejected

        sample.count()
        idle, _ = seconds_and_rejected(F.lit(False))
        measured = []
        for rule in rules:
            took, rejected = seconds_and_rejected(rule.rejects)
            cost = max(took - idle, 1e-4)
            measured.append((-rejected / cost, cost, rule))
    finally:
        sample.unpersist()
    return [rule for *_, rule in sorted(measured, key=lambda m: m[:2])]


def passes(rules: list[Rule]) -> Column:
    """True when no rule rejects; a rule is evaluated only if all before it passed."""
    verdict = F
    for rule in rules:
        verdict = verdict.when(rule.rejects, False)
    return verdict.otherwise(True) if rules else F.lit(True)


def too_short_or_repetitive(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated windows."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and the counts on which the basic quality check rests, one row per row.

    A null text counts as empty. Repeated rows and null ids keep a row each.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    words = docs.select("doc_id", content.alias("text"), words_of(F.col(text)).alias("words"))
    return words.select(
        "doc_id", "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        count_matches(F.col("text"), "[#*$%&|<>]").cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
    )


def keep_good(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The rows of ``docs`` that pass the basic check and every rule, columns unchanged.

    Null and empty texts have too few words and go. Repeated rows are judged alike.
    """
    content = F.coalesce(docs[text], F.lit(""))
    rules = order_rules(docs, default_rules(content), sample_rows)
    words = words_of(content)
    basic = bind(words, lambda w: F.when(F.size(w) < 20, True).otherwise(
        too_short_or_repetitive(F.size(w), repeated_words(w))))
    return docs.where(F.when(~passes(rules), False).otherwise(~basic))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rules = order_rules(docs.select(F.coalesce("text", F.lit("")).alias("text")),
                        default_rules(F.col("text")))
    measured = measure(docs).withColumn(
        "base_failed", too_short_or_repetitive(F.col("n_words"), F.col("n_repeat_words")))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(passes(rules)).alias("kept"))
