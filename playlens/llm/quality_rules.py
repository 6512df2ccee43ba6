"""Document quality rules, evaluated cheapest rejection first.

A document is kept if it passes every rule.  The verdict does not depend on the order of the
rules, but the work does: each rule's cost and selectivity are measured on a sample of the
documents, the rules are ordered by rejections per second, and a document that fails one is
not put through the rest.  All measures are column expressions over the whole text.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.llm.columns import BLANK_RUN, BLANKS, blank_split, let

SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5
MAX_SYMBOLS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.5
MEAN_WORD_LENGTH = (3, 12)
#: Letters among the characters of words, and distinct words by the square root of all words, at least.
MIN_LETTERS, MIN_DISTINCT_WORDS = 0.5, 1.0
#: Documents on which costs and selectivities are measured, and how often each is put through a rule.
SAMPLE_DOCUMENTS, REPEATS = 256, 8


# Each measure takes the text and its words, which are split once for all of them.


def word_count(text: Column, words: Column) -> Column:
    return F.size(words).cast("bigint")


def word_chars(text: Column, words: Column) -> Column:
    """Code points in words."""
    return F.length(F.regexp_replace(text, BLANK_RUN, "")).cast("bigint")


def symbol_count(text: Column, words: Column) -> Column:
    """Characters of ``# * $ % & | < >``."""
    return F.length(F.regexp_replace(text, SYMBOLS, "")).cast("bigint")


def filled_lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def distinct(texts: Column) -> Column:
    """Number of different strings, by their hashes; Spark compares strings pair by pair."""
    return F.size(F.array_distinct(F.transform(texts, lambda t: F.xxhash64(t))))


def duplicate_lines(text: Column, words: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return let(filled_lines(text), lambda lines: F.size(lines) - distinct(lines)).cast("bigint")


def _covered_words(windows: Column, words: Column) -> Column:
    """Words inside three-word windows that occur more than once; ``windows`` has their hashes.

    The hashes are sorted with their positions in the low bits, so equal windows are neighbours.
    As that leaves fewer bits of hash in longer texts, the words themselves are compared too.
    """
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ceil(F.log2(F.size(windows) + F.lit(1))).cast("int")) - 1

    def positions(ordered: Column, mask: Column) -> Column:
        rest = F.bitwise_not(mask)

        def same(a: Column, b: Column) -> Column:
            i, j = (x.bitwiseAND(mask).cast("int") for x in (a, b))
            equal = a.bitwiseXOR(b).bitwiseAND(rest) == 0
            for k in range(3):
                equal &= F.get(words, i + k) == F.get(words, j + k)
            return F.coalesce(equal, F.lit(False))

        marked = F.transform(ordered, lambda x, i: F.when(
            same(x, F.get(ordered, i + 1)) | same(x, F.get(ordered, i - 1)), x.bitwiseAND(mask)))
        return F.array_sort(F.array_compact(marked))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, F.lit(2), F.size(at)), lambda a, b: F.least(F.lit(3), b - a))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    return let(low, lambda mask: let(
        F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("bigint")))),
        lambda ordered: let(positions(ordered, mask), covered)))


def repeated_words(text: Column, words: Column) -> Column:
    """Words in three-word windows found twice or more in the text, the first included."""
    def covered(words: Column) -> Column:
        windows = F.when(F.size(words) < 4, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
        return let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("bigint")).otherwise(_covered_words(w, words)))

    return let(words, covered)


def letter_count(text: Column, words: Column) -> Column:
    """Letters of any alphabet."""
    return F.length(F.regexp_replace(text, r"\P{L}+", ""))


def distinct_words(text: Column, words: Column) -> Column:
    return distinct(words)


#: What ``measure`` adds: name and expression.
MEASURES = {
    "n_words": word_count, "word_chars": word_chars, "n_symbols": symbol_count,
    "n_dup_lines": duplicate_lines, "n_repeat_words": repeated_words,
}
#: Measures that only rules ask for, so they are taken of no document that an earlier rule rejects.
RULE_MEASURES = {"n_letters": letter_count, "n_distinct": distinct_words}


@dataclass(frozen=True)
class Rule:
    """``fails`` takes a function from measure names to columns, and the text."""

    name: str
    fails: object

    def on_text(self, text: Column, words: Column, known: tuple[str, ...] = ()) -> Column:
        """Whether the rule fails; measures that are ``known`` have columns of their names."""
        def value(measure: str) -> Column:
            return F.col(measure) if measure in known else (MEASURES | RULE_MEASURES)[measure](text, words)
        return self.fails(value, text)


RULES = (
    Rule("few_words", lambda m, text: m("n_words") < MIN_WORDS),
    Rule("repeated_words", lambda m, text: m("n_repeat_words") > MAX_REPEATED_WORDS * m("n_words")),
    Rule("symbols", lambda m, text: m("n_symbols") > MAX_SYMBOLS_PER_WORD * m("n_words")),
    Rule("word_length", lambda m, text: ~m("word_chars").between(
        MEAN_WORD_LENGTH[0] * m("n_words"), MEAN_WORD_LENGTH[1] * m("n_words"))),
    Rule("duplicate_lines", lambda m, text: m("n_dup_lines") > MAX_DUPLICATE_LINES * F.size(filled_lines(text))),
    Rule("letters", lambda m, text: m("n_letters") < MIN_LETTERS * m("word_chars")),
    Rule("vocabulary", lambda m, text: m("n_distinct") < MIN_DISTINCT_WORDS * F.sqrt(m("n_words"))),
)


def order_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> list[Rule]:
    """``rules`` by falling rejections per second, measured on the first ``SAMPLE_DOCUMENTS`` documents.

    Only as many partitions are read as hold the sample, and the time of a job without a rule is
    taken off each rule's.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).limit(SAMPLE_DOCUMENTS).collect()
    copies = F.explode(F.sequence(F.lit(1), F.lit(REPEATS)))
    sample = docs.sparkSession.createDataFrame(texts, "text string").select("text", copies.alias("copy")).withColumn("words", blank_split(F.col("text"))).persist()
    total = sample.count()

    def timed(fails: Column) -> tuple[int, float]:
        began = time.perf_counter()
        return sample.where(fails).count(), time.perf_counter() - began

    timed(F.col("copy") < 0)
    idle = timed(F.col("copy") < 0)[1]

    def gain(rule: Rule) -> float:
        failed, seconds = timed(rule.on_text(F.col("text"), F.col("words")))
        return (failed + 0.5) / (total + 1) / max(seconds - idle, 0.001)

    ordered = sorted(rules, key=gain, reverse=True)
    sample.unpersist()
    return ordered


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's measures and whether it passes all rules (``kept``).

    Rules that need more than these measures run only on documents that passed the rules before.
    A null text counts as empty and fails; repeated rows are measured one by one; an empty table
    gives an empty result.  Only ``id_col`` and ``text_col`` of ``docs`` are looked at.
    """
    rules = order_rules(docs, text_col)
    text = F.col("text")
    measured = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                .withColumn("words", blank_split(text))
                .withColumns({name: of(text, F.col("words")) for name, of in MEASURES.items()}))
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.on_text(text, F.col("words"), tuple(MEASURES)), False).otherwise(verdict)
    return measured.select(F.col("id").alias(id_col), *MEASURES, verdict.alias("kept"))


def passing(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns; measures a document no
    further than its first failed rule.  Null and empty texts fail."""
    rules = order_rules(docs, text_col)

    def verdict(text: Column, words: Column) -> Column:
        keep = F.lit(True)
        for rule in reversed(rules):
            keep = F.when(rule.on_text(text, words), False).otherwise(keep)
        return keep

    return docs.where(let(F.coalesce(docs[text_col], F.lit("")),
                          lambda text: let(blank_split(text), lambda words: verdict(text, words))))
