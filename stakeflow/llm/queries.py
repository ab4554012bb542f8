"""The text operators with production parameters, each on its whole table below a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeflow.llm import (hilbert_search, html_text, license_scan, line_dedup, minhash, mixing, packing, quality,
                           sharding, simhash, url_filter, vector_codes)
from stakeflow.operators.relational import broadcast_if_small

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8
URL_RULES = {"org/": url_filter.ALLOW, "example.org/es/": url_filter.BLOCK, "example.org/en/1": url_filter.BLOCK,
             "com/fr/": url_filter.ALLOW, "com/de/": url_filter.BLOCK}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The content of the tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles lie within 3 bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per document, how many of them were dropped as shared, and the digest of the text left."""
    docs = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page, by list or by the classifier trained on the listed URLs."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2048 tokens, with checksums of their ids."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its licence."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weight."""
    return mixing.mix_sizes(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document among 8, and among 9; ``law`` says that its key alone decides it."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), SHARDS).withColumn("law", F.lit("key"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by cosine."""
    vectors = _table(spark, data_dir, "embeddings")
    return hilbert_search.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return minhash.similar_documents(_table(spark, data_dir, "documents"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for every vector, its error and that of all vectors with its label, and the codebooks' digest."""
    codes, books = vector_codes.compress(_table(spark, data_dir, "embeddings"), keep=("label",))
    # Written once, so the sums and the rows they are joined with come from one encoding.
    codes = codes.checkpoint()
    labels = broadcast_if_small(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
