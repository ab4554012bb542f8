"""Packing tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.session import new_output_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
# Bytes per id in the ``ids`` column: unsigned, little-endian.
ID_BYTES = 4
# Byte-level tokenizers cut a text here first; merges never cross the cuts.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast tokenizer's pattern tries every way to cut white space and runs out of stack on very long runs.
_LONG_BLANK = re.compile(r"\s{10000}")


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a printable byte as itself and the others as letters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """A byte-level BPE tokenizer, given as the content of its ``tokenizers`` file.

    Texts are encoded by ``tiktoken``, which gives the same ids several times
    faster. A text that spells out a special token, or that ``tiktoken`` cannot
    take, goes to ``tokenizers``. Ids must ascend in the order of the merges, as
    they do in such vocabularies.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.fast = tiktoken.Encoding("pieces", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit little-endian numbers."""
        ids = None
        if not any(s in text for s in self.special) and not _LONG_BLANK.search(text):
            ids = self._fast_ids(text)
        if ids is None:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def _fast_ids(self, text: str) -> list[int] | None:
        try:
            return self.fast.encode_ordinary(text)
        except BaseException as error:
            # A crash inside of the library is no ordinary exception, but leaves it usable.
            if type(error).__name__ != "PanicException":
                raise
            return None


def tokenize(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``part, first, id, tokens, ids``: the token ids of each document, closed by ``end_id``.

    ``part`` is the task that wrote the row and ``first`` the number of ids that
    the task wrote before it.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches):
        encoder, part, first = Encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encoder.encode(text or "") + end for text in batch["text"]]
            tokens = np.array([len(x) // ID_BYTES for x in ids], dtype=np.int64)
            yield pd.DataFrame({"part": part, "first": first + tokens.cumsum() - tokens, "id": batch["id"],
                                "tokens": tokens, "ids": ids})
            first += int(tokens.sum())

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"part int, first bigint, id {kind}, tokens bigint, ids binary")


def pack(docs: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents as one stream of ids, cut into sequences of ``sequence_tokens``.

    One row per piece of a document that lies in one sequence: ``id_col``,
    ``start`` and ``length`` in the document, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` (unsigned 32-bit little-endian). Only
    the last sequence can be shorter than the others.

    The first pass tokenises and stores the ids, each task counting its own. The
    sums over the tasks before give every document its place in the stream, and
    the second pass cuts the stored ids where sequences end. The ids are stored
    in the shared folder, so a lost executor costs no second tokenisation; the
    result reads them and they stay there for as long as it is needed.

    A null or empty text consists of ``end_id`` alone. Repeated rows are packed
    repeatedly, null ids stay null, and other columns are ignored.
    """
    spark = docs.sparkSession
    path = new_output_dir(spark, "token-ids")
    tokenize(docs, tokenizer_json, end_id, id_col, text_col).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)

    # One row per task of the first pass.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    places = (stored.groupBy("part").agg(F.sum("tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")))
    begin = F.col("before") + F.col("first")
    size = F.lit(sequence_tokens).cast("long")
    rows = (stored.join(F.broadcast(places), "part").withColumn("begin", begin)
            .withColumn("sequence_id", F.explode(F.sequence(
                F.expr(f"begin div {sequence_tokens}"), F.expr(f"(begin + tokens - 1) div {sequence_tokens}")))))
    start = F.greatest(F.col("sequence_id") * size - F.col("begin"), F.lit(0))
    end = F.least((F.col("sequence_id") + 1) * size - F.col("begin"), F.col("tokens"))
    return (rows.withColumn("start", start).withColumn("length", end - start)
            .select(F.col("id").alias(id_col), "start", "length", F.col("tokens").alias("doc_tokens"), "sequence_id",
                    (F.col("begin") + F.col("start") - F.col("sequence_id") * size).alias("offset"),
                    F.substring("ids", F.col("start").cast("int") * ID_BYTES + 1,
                                F.col("length").cast("int") * ID_BYTES).alias("ids")))
