"""URL filtering by an allow and block list, with a learned verdict where the list says nothing."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from stakeflow.llm.text import ascii_lower
from stakeflow.session import shared_dir

ALLOW, BLOCK = "allow", "block"
# The trees are fitted on about so many labelled URLs, chosen by their hashes.
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 4
SEED = 42
# Without a rule, a URL is blocked only if the trees are this sure.
BLOCK_PROBABILITY = 0.8
# A suffix with few labelled URLs is drawn towards the share of all of them, as by so many average URLs.
SUFFIX_PRIOR = 20.0

FEATURES = ["url_chars", "host_chars", "path_chars", "labels", "depth", "digit_ratio", "hyphens", "entropy",
            "parameters", "query_chars", "suffix_labelled", "suffix_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of ``url``; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule is a host followed by the beginning of a path, such as ``org/`` or
    ``example.org/es/``. It fits the host and its subdomains. The list is part
    of the query, so it suits up to some thousand rules.
    """
    rule = verdict = None
    for name in sorted(rules, key=lambda r: (-len(r), r)):
        of, _, start = name.partition("/")
        fits = ((host == of) | F.endswith(host, F.lit("." + of))) & F.startswith(path, F.lit("/" + start))
        rule = F.when(fits, name) if rule is None else rule.when(fits, name)
        verdict = F.when(fits, rules[name]) if verdict is None else verdict.when(fits, rules[name])
    missing = F.lit(None).cast("string")
    return (missing, missing) if rule is None else (rule, verdict)


@F.pandas_udf(DoubleType())
def entropy(texts: pd.Series) -> pd.Series:
    """Bits per character, from the counts of the characters in each text."""
    def of(text: str) -> float:
        n = len(text)
        return -sum(c / n * math.log2(c / n) for c in Counter(text).values()) if n else 0.0

    return texts.fillna("").map(of).astype("float64")


def _lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (with a column ``url``) and what can be read off each URL."""
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(F.col("url"))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.select(
        "*", F.char_length(url).cast("double").alias("url_chars"), F.char_length(host).cast("double").alias("host_chars"),
        F.char_length(path).cast("double").alias("path_chars"), (count(host, r"\.") + 1).alias("labels"),
        count(path, "/[^/]").alias("depth"),
        F.when(url == "", 0.0).otherwise(count(url, "[0-9]") / F.char_length(url)).alias("digit_ratio"),
        count(host, "-").alias("hyphens"), entropy(url).alias("entropy"),
        F.when(query == "", 0.0).otherwise(count(query, "&") + 1).alias("parameters"),
        F.char_length(query).cast("double").alias("query_chars"),
        F.regexp_extract(host, r"[^.]*\.?[^.]*$", 0).alias("suffix"))


class UrlClassifier:
    """Gradient-boosted trees on lexical features, fitted on labelled URLs.

    ``labelled`` has ``url`` and ``blocked`` (boolean); nulls in either take no
    part. Half of the URLs, chosen by hash, give the statistics of host suffixes
    (the last two labels) and the other half trains the trees, so a suffix never
    knows the label that it helps to predict. With labels of one kind only, that
    kind is the verdict for every URL, and without labels all are allowed.
    """

    def __init__(self, labelled: DataFrame, training_rows: int = TRAINING_ROWS):
        shared_dir(labelled.sparkSession)
        rows = (labelled.where(F.col("url").isNotNull() & F.col("blocked").isNotNull())
                .select("url", F.col("blocked").cast("double").alias("label"), F.xxhash64("url").alias("_order")))
        counts = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
        self.only, self.model = None, None
        if not counts[0] or counts[1] in (0.0, 1.0):
            self.only = BLOCK if counts[1] else ALLOW
            return
        self.share = counts[1]
        half = F.pmod("_order", F.lit(2))
        self.suffixes = (_lexical(rows.where(half == 0).select("url", "label")).groupBy("suffix")
                         .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("blocked"))).checkpoint()
        # A threshold needs no sort, and equal URLs are chosen or left together.
        share = min(1.0, 2 * training_rows / counts[0])
        chosen = F.shiftright("_order", 1).bitwiseAND((1 << 30) - 1) < int(share * (1 << 30))
        training = (self._features(rows.where((half == 1) & chosen).select("url", "label"))
                    .select("features", "label")).checkpoint()
        kinds = [r[0] for r in training.select("label").distinct().collect()]
        if len(kinds) < 2:
            self.only = BLOCK if self.share >= 0.5 else ALLOW
            return
        trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=SEED)
        self.model = trees.fit(training)

    def _features(self, urls: DataFrame) -> DataFrame:
        rows = (_lexical(urls).join(self.suffixes, "suffix", "left")
                .withColumn("suffix_labelled", F.log1p(F.coalesce("n", F.lit(0))))
                .withColumn("suffix_blocked", (F.coalesce("blocked", F.lit(0.0)) + SUFFIX_PRIOR * self.share)
                            / (F.coalesce("n", F.lit(0)) + SUFFIX_PRIOR)))
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    def verdicts(self, urls: DataFrame) -> DataFrame:
        """``urls`` (``url`` and columns not named like a feature) with ``learned``: allow or block."""
        if self.only:
            return urls.withColumn("learned", F.lit(self.only))
        scored = self.model.transform(self._features(urls))
        sure = vector_to_array("probability")[1] >= BLOCK_PROBABILITY
        return scored.select(*urls.columns, F.when(sure, BLOCK).otherwise(ALLOW).alias("learned"))


def filter_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row of ``pages``.

    The verdict is that of the longest rule that fits, else the classifier's. It
    learns from ``labelled`` (``url, blocked``) or, if that is missing, from the
    URLs of ``pages`` on which the rules decide.

    A null URL, or one without ``://``, has an empty host and path, fits no rule
    and is judged by the classifier. Repeated rows are judged alike; other
    columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = (urls.withColumn("host", host).withColumn("path", path)
              .withColumn("rule", rule).withColumn("ruled", verdict))
    if labelled is None:
        labelled = judged.where("rule is not null").select("url", (F.col("ruled") == BLOCK).alias("blocked"))
    return (UrlClassifier(labelled).verdicts(judged)
            .select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", "learned").alias("verdict")))
