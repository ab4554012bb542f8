"""Lines that many documents share, dropped from all but one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.llm.text import SPACES, ascii_lower, bind, lines
from stakeflow.session import shared_dir

MIN_CHARS = 20
MIN_DOCS = 3


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from ``text_col``, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without the white space at their ends and without regard
    to the case of A-Z. One of at least ``min_chars`` characters that occurs in
    at least ``min_docs`` documents is dropped everywhere, all its repeats
    included, except in the document with the largest id that holds it. The
    remaining lines keep their order and form.

    Lines travel as 64-bit hashes with their position; a whole text moves once,
    to meet the positions that it loses. Counts per hash are combined within
    each task first, so a line that every document has is no hot key. The shared
    lines are stored before the join that finds their positions: only then can
    Spark split the partition of such a line at run time.

    Every row is a document of its own, so repeated rows count repeatedly; if
    the largest id is repeated, all its rows keep the line. A null text is one
    empty line and becomes an empty text. Rows with a null id count, and lose a
    line that a row with an id keeps. ``n_lines`` and ``n_dropped`` replace
    columns of these names.
    """
    shared_dir(docs.sparkSession)
    text, doc = F.col(text_col), F.col(id_col)
    digests = F.transform(lines(text), lambda line: bind(
        F.btrim(line, F.lit(SPACES)),
        lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(ascii_lower(key)))))

    held = docs.select(doc.alias("id"), F.explode(F.array_distinct(digests)).alias("digest"))
    shared = (held.where(F.col("digest").isNotNull()).groupBy("digest")
              .agg(F.count(F.lit(1)).alias("n_docs"), F.max("id").alias("keeper"))
              .where(F.col("n_docs") >= min_docs).select("digest", "keeper").checkpoint())

    # The text's own hash keeps different rows with one id apart.
    placed = docs.select(doc.alias("id"), F.xxhash64(text).alias("text_hash"),
                         F.posexplode(digests).alias("position", "digest"))
    dropped = (placed.where(F.col("digest").isNotNull()).join(shared, "digest")
               .where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy("id", "text_hash").agg(F.collect_set("position").alias("dropped")))

    def without(parts, positions):
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), positions)
        return F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")

    d, x = docs.alias("d"), dropped.alias("x")
    joined = d.join(x, F.col(f"d.{id_col}").eqNullSafe(F.col("x.id"))
                    & (F.xxhash64(F.col(f"d.{text_col}")) == F.col("x.text_hash")), "left")
    old = F.col(f"d.{text_col}")
    new = (F.when(F.col("x.dropped").isNull(), F.coalesce(old, F.lit("")))
           .otherwise(bind(lines(old), lambda parts: without(parts, F.col("x.dropped")))))
    others = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(
        *[new.alias(c) if c == text_col else F.col(f"d.`{c}`").alias(c) for c in others],
        F.size(lines(old)).cast("long").alias("n_lines"),
        F.coalesce(F.size("x.dropped"), F.lit(0)).cast("long").alias("n_dropped"))
