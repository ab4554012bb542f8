"""From raw documents to packed training sequences.

Every stage takes the documents its predecessor kept, stored as Parquet in the
shared folder, so a lost executor or a stopped run repeats one stage at most.

Null, empty and blank texts are rejected by the first stage. Of repeated rows,
and of documents with equal or nearly equal texts, the one with the smallest id
goes on; a null id counts as the largest. A null source is a source of its own.
Further columns, whatever their names, stay as they are up to the packing, which
returns the pieces of the sequences. Without documents there are no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm import line_dedup, mixing, packing, quality, simhash
from stakeflow.llm.queries import tokenizer_json
from stakeflow.session import new_output_dir


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that a quality rule rejects."""
    return quality.keep_good(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that many documents share from all but one of them, and updates the length."""
    # The counts of the operator must not replace columns of the documents.
    aside = {name: f"_own_{name}" for name in ("n_lines", "n_dropped")}
    cleaned = line_dedup.drop_shared_lines(docs.withColumnsRenamed(aside)).drop(*aside)
    return (cleaned.withColumnsRenamed({new: name for name, new in aside.items()})
            .withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources get their shares, and shuffles them."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the token ids of all documents into sequences of 2048."""
    return packing.pack(docs, tokenizer_json())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; returns the stored result of the last."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
