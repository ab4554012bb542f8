"""Order of the quality rules, and counts of a text against plain Python, on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from stakeflow.llm import quality


def _texts(spark, n=200):
    rng = random.Random(3)
    texts = ["\n".join(" ".join(rng.choice(["The", "sea", "é#", "rose|", "|", "10%", "and", "<b>"]) for _ in range(rng.randrange(9)))
                       for _ in range(12)) for _ in range(n)]
    return spark.createDataFrame(list(enumerate(texts + [None, "", " \n "])), "doc_id bigint, text string")


def test_of_rules_that_reject_alike_the_cheap_one_comes_first(spark):
    docs = _texts(spark)
    costly = quality.Rule("costly", quality.repeated_words(quality.words(F.col("text"))) >= 0)
    cheap = quality.Rule("cheap", F.char_length("text") >= 0)
    never = quality.Rule("never", F.col("text").isNull() & (F.char_length("text") > 0))
    assert [r.name for r in quality.order_rules(docs.select("text"), [never, costly, cheap])] == ["cheap", "costly", "never"]


def test_counts(spark):
    for row in quality.judge(_texts(spark), keys=("doc_id", "text")).collect():
        text = row.text or ""
        full = [line for line in text.split("\n") if line.strip()]
        assert (row.word_chars, row.n_symbols, row.n_dup_lines) == (
            sum(map(len, text.split())), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)))
