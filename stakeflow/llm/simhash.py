"""Near-duplicate documents by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.operators.components import connected_components
from stakeflow.session import new_output_dir, shared_dir

HASH_SEED = 42
FINGERPRINT_BITS = 64
# Fingerprints compared with each other in one call: 32 machine words per bit plane.
CELL_ROWS = 2048
_SHINGLES_AT_ONCE = 1 << 16
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of ``text`` as a signed integer.

    A-Z is lower-cased; a bit is 1 if it is set in over half of the hashes of
    all word shingles, repeats included. A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for start in range(0, total, _SHINGLES_AT_ONCE):
        part = words[start:min(start + _SHINGLES_AT_ONCE, total) + size - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
                           for shingle in zip(*(part[i:] for i in range(size)))], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def close_pairs(fingerprints: np.ndarray, max_distance: int, strip: int = 256):
    """Yields arrays (i, j), i > j, of all pairs of ``fingerprints`` within ``max_distance`` bits.

    Bit ``b`` of 64 fingerprints lies in one machine word of plane ``b``. For a
    query, each plane is compared with its bit at once for all 64, and the
    differences are added into bit-sliced counters by carry-save steps. The
    counters start so that they overflow exactly beyond ``max_distance``; a word
    whose 64 lanes have all overflowed is abandoned.
    """
    n = len(fingerprints)
    values = fingerprints.astype(np.int64).view(np.uint64)
    lanes = -(-n // 64)
    bits = np.zeros((lanes * 64, FINGERPRINT_BITS), dtype=np.uint8)
    bits[:n] = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(np.uint64)
    width = max_distance.bit_length() or 1
    start = (1 << width) - 1 - max_distance
    for first in range(0, n, strip):
        query = np.arange(first, min(first + strip, n))
        # Only words that hold a smaller index than the query can give new pairs.
        row, word = np.nonzero(np.arange(lanes)[None, :] * 64 < query[:, None])
        counters = [np.full(len(row), _ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
        beyond = np.zeros(len(row), dtype=np.uint64)
        for b in range(FINGERPRINT_BITS):
            flip = np.where(values[query] >> np.uint64(b) & np.uint64(1), _ALL, np.uint64(0))
            carry = planes[b][word] ^ flip[row]
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            beyond |= carry
            if b % 8 == 7:
                alive = beyond != _ALL
                row, word, beyond = row[alive], word[alive], beyond[alive]
                counters = [counter[alive] for counter in counters]
        near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(near)
        i, j = query[row[at]], word[at] * 64 + lane
        yield i[j < i], j[j < i]


def spanning_links(fingerprints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same fingerprints as all close pairs do, at most one per fingerprint."""
    parent = np.arange(len(fingerprints))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, j in close_pairs(fingerprints, max_distance):
        pairs = np.stack([parent[i], parent[j]], axis=1)
        for a, b in np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        while (parent != parent[parent]).any():
            parent = parent[parent]
    linked = np.nonzero(parent != np.arange(len(parent)))[0]
    return fingerprints[linked], fingerprints[parent[linked]]


def _agreement_masks(max_distance: int) -> list[int]:
    """Masks such that two fingerprints within ``max_distance`` bits agree under at least one.

    The bits are cut into ``max_distance + 2`` blocks; differing bits touch at
    most ``max_distance`` of them, so two blocks are always equal.
    """
    edges = [FINGERPRINT_BITS * i // (max_distance + 2) for i in range(max_distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: links between the ``fp`` of ``distinct`` that connect all those within ``max_distance`` bits.

    Fingerprints that agree in two blocks of bits share a key; keys are hashed
    into cells of about ``CELL_ROWS`` rows, and every cell is compared as a
    whole. A key shared by more rows than a cell holds is cut into parts, and
    each pair of parts gets a cell of its own, so no task grows with a hot key.
    """
    shared_key = [F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits"))
                  for i, m in enumerate(_agreement_masks(max_distance))]
    keyed = distinct.select("fp", F.explode(F.array(*shared_key)).alias("key")).select("fp", "key.mask", "key.bits")
    hot = (keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CELL_ROWS // 2)
           .select("mask", "bits", F.ceil(F.col("n") / (CELL_ROWS // 2)).cast("int").alias("parts")))
    rows = keyed.join(hot, ["mask", "bits"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("fp", F.lit("part")), F.col("parts")).cast("int")
    rows = (rows.withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    cells = max(1, distinct.count() * len(shared_key) // CELL_ROWS)
    cell = F.pmod(F.xxhash64("mask", "bits", F.least("part", "other"), F.greatest("part", "other")), F.lit(cells))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(np.unique(rows["fp"].to_numpy()), max_distance)
        return pd.DataFrame({"a": a, "b": b})

    return rows.select("fp", cell.alias("cell")).groupBy("cell").applyInPandas(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most
    ``max_distance`` bits, and a component is everything reachable over links.
    ``component_id`` is the smallest id in it. Equal fingerprints are compared
    once, however many documents have them.

    Null and blank texts have fingerprint zero and link like any other. Repeated
    rows stay repeated. A row with a null id links others but names no
    component; a component of such rows only has a null id. Other columns of
    ``docs`` are ignored. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    marked = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_distance), "a", "b")
    linked = distinct.join(roots.withColumnRenamed("node", "fp"), "fp")
    named = linked.groupBy("root").agg(F.min("first").alias("component"))
    groups = (distinct.join(linked.select("fp", "root").join(named, "root").select("fp", "component"), "fp", "left")
              .select("fp", F.coalesce("component", "first").alias("component")).checkpoint())
    # Both sides are stored, so Spark can split the partition of a fingerprint that many documents have.
    return marked.join(groups, "fp").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with exactly one row of each group of near-duplicates: that of smallest ``doc_id``.

    Rows are told apart by a stored number of their own, so repeated rows count
    as copies of each other, and one id may stand on several different texts.
    A row without an id stays only if its group has no row with one.
    """
    path = new_output_dir(docs.sparkSession, "numbered-documents")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    groups = near_duplicates(numbered.select(name.alias("name"), "text"), shingle_words, max_distance, id_col="name")
    first = groups.where(F.col("name.row") == F.col("component_id.row")).select(F.col("name.row").alias("_row"))
    return numbered.join(first, "_row", "left_semi").select(docs.columns)
