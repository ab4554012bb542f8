"""Document quality rules, run as a cascade that stops at the first rejection."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.text import SPACES, bind, lines, word_count, words

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"
# Rows on which costs and rejections are estimated. They only set the order of the rules, never a verdict.
SAMPLE_ROWS = 500
SAMPLE_CHARS = 10_000
# Each rule runs once to compile it and then so many times; the fastest run counts. Short samples are repeated up to
# this many characters or copies, which is enough to tell costs apart.
TIMED_RUNS = 2
TIMED_CHARS = 2_000_000
MAX_COPIES = 8


@dataclass(frozen=True)
class Rule:
    """``rejects``: a condition on one document; null counts as no rejection."""

    name: str
    rejects: Column


def repeated_words(tokens: Column, window: int = WINDOW_WORDS) -> Column:
    """Number of words in runs of ``window`` words that occur twice or more in the text.

    Every occurrence counts, the first included. Runs are compared by hash.
    Only texts with an equal pair of hashes are sorted to find where they are,
    so the work grows with the length of the text, not with its square.
    """
    def covered(starts: Column) -> Column:
        steps = F.zip_with(F.slice(starts, 1, F.size(starts) - 1), F.slice(starts, 2, F.size(starts)),
                           lambda a, b: F.least(b - a, F.lit(window)))
        return F.aggregate(steps, F.lit(window), lambda total, step: total + step)

    def starts(runs: Column) -> Column:
        twins = F.zip_with(F.slice(runs, 1, F.size(runs) - 1), F.slice(runs, 2, F.size(runs)),
                           lambda a, b: F.when(a["digest"] == b["digest"], F.array(a["at"], b["at"]))
                           .otherwise(F.array().cast("array<int>")))
        return F.sort_array(F.array_distinct(F.flatten(twins)))

    def count(digests: Column) -> Column:
        placed = F.sort_array(F.transform(digests, lambda d, i: F.struct(d.alias("digest"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(digests)) == F.size(digests), F.lit(0))
                .otherwise(bind(bind(placed, starts), covered)))

    return bind(tokens, lambda w: F.when(F.size(w) <= window, F.lit(0)).otherwise(
        bind(F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)),
                         lambda i: F.xxhash64(F.slice(w, i, window))), count))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line of the text."""
    return bind(F.filter(lines(text), lambda line: F.btrim(line, F.lit(SPACES)) != ""),
                lambda full: F.size(full) - F.size(F.array_distinct(full))).cast("long")


def matches(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0)).cast("long")


def measures(text: Column) -> Column:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text, as a struct of longs."""
    return bind(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        matches(text, SYMBOLS).alias("n_symbols"),
        duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words")))


def base_rules(measured: Column | None = None, text: str = "text") -> list[Rule]:
    """Too short (under 20 words), or over 30% of the words in repeated runs.

    Give ``measured`` if the measures are computed anyway; otherwise each rule
    computes only what it needs from the text.
    """
    t = F.col(text)
    if measured is not None:
        n_words, repeats = measured["n_words"], measured["n_repeat_words"]
        return [Rule("too_short", n_words < 20), Rule("repetition", 100 * repeats > 30 * n_words)]
    return [Rule("too_short", word_count(t) < 20),
            Rule("repetition", bind(words(t), lambda w: 100 * repeated_words(w) > 30 * F.size(w)))]


def form_rules(text: str = "text") -> list[Rule]:
    """Text that is not prose by its form: tables and menus, decorated words, shouting, copied lines, no letters."""
    t = F.col(text)
    return [
        Rule("symbols", 10 * matches(t, SYMBOLS) > 2 * word_count(t)),
        Rule("exclamation", 10 * matches(t, "[!?]") > 5 * word_count(t)),
        Rule("capitals", 2 * matches(t, r"\p{Lu}") > matches(t, r"\p{L}")),
        Rule("copied_lines", 2 * duplicate_lines(t) > F.size(lines(t))),
        Rule("few_letters", 2 * matches(t, r"\p{L}") < F.char_length(t)),
    ]


def order_rules(texts: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejections per second on a sample of ``texts`` (one column), the highest first.

    The order sets how much work the cascade saves and has no effect on what is
    kept, so an unrepresentative sample costs time only. The first rows and
    their openings serve: taking them reads a few partitions, however large the
    table, and they fit in any driver.
    """
    (name,) = texts.columns
    taken = texts.select(F.substring(name, 1, SAMPLE_CHARS).alias(name)).take(SAMPLE_ROWS)
    chars = sum(len(row[0] or "") for row in taken)
    copies = F.explode(F.sequence(F.lit(1), F.lit(min(MAX_COPIES, 1 + TIMED_CHARS // (1 + chars))))).alias("_copy")
    sample = texts.sparkSession.createDataFrame(taken, f"`{name}` string").coalesce(1).persist()
    repeated = sample.select(name, copies)

    def measured(rejects: Column) -> tuple[int, float]:
        count = repeated.agg(F.count_if(F.coalesce(rejects, F.lit(False))))
        rejected, seconds = count.first()[0], []
        for _ in range(TIMED_RUNS):
            began = time.perf_counter()
            count.first()
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    _, overhead = measured(F.col(name).isNull())
    score = {}
    for rule in rules:
        rejected, seconds = measured(rule.rejects)
        score[rule.name] = rejected / max(seconds - overhead, 0.001)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -score[rule.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects. Rules after the first that rejects are not evaluated."""
    verdict = F.when(rules[0].rejects, False)
    for rule in rules[1:]:
        verdict = verdict.when(rule.rejects, False)
    return verdict.otherwise(True)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged.

    Null, empty and blank texts have no words and are rejected. Repeated rows
    are judged alike, and other columns take no part.
    """
    rules = base_rules(text=text_col) + form_rules(text_col)
    return docs.where(passes(order_rules(docs.select(text_col), rules)))


def judge(docs: DataFrame, text_col: str = "text", keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys``, the measures of every text, ``base_failed`` and ``kept``, for each row of ``docs``.

    ``kept`` says whether ``keep_good`` keeps the row. A null text has no words,
    all its counts are 0, and it fails.
    """
    rows = docs.select(*keys, F.col(text_col).alias("_text"))
    rules = order_rules(rows.select("_text"), form_rules("_text"))
    rows = rows.withColumn("_m", measures(F.col("_text")))
    failed = passes(base_rules(F.col("_m")))
    return rows.select(*keys, "_m.*", (~failed).alias("base_failed"),
                       F.when(~failed, False).otherwise(passes(rules)).alias("kept"))
