"""Quality rules for documents as a short-circuit cascade, ordered by what a sample says about each rule."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm import text_counts as count
from crashlens.llm.common import materialize

#: Bound, in the mean, on the documents by which the rules are timed.
SAMPLE_DOCUMENTS = 2_000
#: Timed runs of each rule; the fastest one counts, as other work only ever adds time.
TIMED_RUNS = 2
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``fails`` is a condition over the columns of :func:`add_counts` and the text that is true for texts to reject."""

    name: str
    fails: Column


def quality_rules() -> list[Rule]:
    """Rules for prose in any language that separates words by spaces; clean texts stay far from each limit."""
    text, words, chars = F.col("text"), F.col("n_words"), F.col("word_chars")
    return [
        Rule("word length", ~chars.between(3 * words, 12 * words)),
        Rule("symbols", 10 * F.col("n_symbols") > words),
        Rule("repeated lines", 2 * F.col("n_dup_lines") > F.col("n_lines")),
        Rule("capitals", 10 * count.characters_in(text, r"\p{Lu}") > 3 * chars),
        Rule("few letters", 2 * count.characters_outside(text, r"\p{L}\x20\x09-\x0D") > chars),
        Rule("broken off lines", 2 * F.regexp_count(text, F.lit(r"(?m)(\.\.\.|…)$")) > F.col("n_lines")),
    ]


def add_counts(docs: DataFrame) -> DataFrame:
    """Add the COUNTS of each text; a null text becomes an empty one.

    Lines are those with a word; ``n_dup_lines`` equal an earlier one. ``n_repeat_words`` stand in windows of
    three words that the text repeats. Columns of the input with these names are replaced.
    """
    text, words, lines = F.col("text"), F.col("__words"), F.col("__lines")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("text", *COUNTS)]
    split = docs.select(*kept, count.text_or_empty(F.col("text")).alias("text"))
    split = split.withColumn("__words", count.words_of(text)).withColumn("__lines", count.lines_with_words(text))
    return count.add_repeated_window_words(split, "__words", "n_repeat_words").select(
        *kept,
        "text",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count.characters_in(text, "#*$%&|<>").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def order_rules(docs: DataFrame, rules: list[Rule], sample_documents: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """The rules by rejected documents per second of work, the most first.

    Both figures come from a random sample: each rule runs alone over it, and the time of a run without any rule is taken off.
    The order changes how fast a cascade is, never what it keeps.
    """
    sample = docs.select("text").sample(min(1.0, sample_documents / max(docs.count(), 1)), seed=5)
    sample = materialize(add_counts(sample), "quality-sample")

    def run(fails: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(fails)).first()[0]
        return time.perf_counter() - began, rejected

    idle = min(run(F.length("text") < 0)[0] for _ in range(TIMED_RUNS))
    worth = {}
    for rule in rules:
        times, rejected = zip(*(run(rule.fails) for _ in range(TIMED_RUNS)), strict=True)
        worth[rule.name] = rejected[0] / max(min(times) - idle, 1e-3)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first rule that a text fails, null if it passes all. Later rules are not computed."""
    chain = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        chain = chain.when(rule.fails, rule.name)
    return chain


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Add the counts of :func:`add_counts`, ``base_failed`` and ``kept`` to documents with a ``text``.

    A text fails the base rule if it has fewer than 50 words, or more than half of them stand in windows of three words
    that the text repeats. Others go through the cascade of ``rules``, the standard ones by default. Null and
    empty texts fail; repeated rows are judged alike.
    """
    counted = add_counts(docs)
    ordered = order_rules(docs, quality_rules() if rules is None else rules)
    words = F.col("n_words")
    base = (words < 50) | (100 * F.col("n_repeat_words") > 50 * words)
    failed = counted.withColumn("base_failed", base)
    verdict = F.when(F.col("base_failed"), False).otherwise(first_failure(ordered).isNull())
    return failed.withColumn("kept", verdict)
