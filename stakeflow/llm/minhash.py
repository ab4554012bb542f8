"""Documents that share most of their word shingles, found by posting them under the coordinates of MinHash signatures."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.operators.components import connected_components
from stakeflow.session import new_output_dir, shared_dir

SHINGLE_WORDS = 4
MIN_PERCENT = 80
# Two documents are compared in full if their signatures agree in at least MATCHES coordinates. With a similarity
# of 0.8 they agree in 25.6 of 32 on average, and in fewer than 14 once in about a million times.
COORDINATES = 32
MATCHES = 14
# Documents, and shingles, that are compared with each other in one call.
CELL_ROWS = 8192
CELL_SHINGLES = 1 << 21
# Members of a large group that stand in each of its parts, so that the parts find together.
PILOTS = 64
_SHINGLES_AT_ONCE = 1 << 14
_ROWS_AT_ONCE = 1000


def _odd_numbers(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1 << 63, size=n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_PLACES = _odd_numbers(64, seed=1)
_COORDINATES = _odd_numbers(COORDINATES, seed=2)


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct word shingles of ``text`` as ascending 64-bit hashes.

    A-Z is lower-cased. A text with fewer words than a shingle is one shingle; a
    text without words has none.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    mixed = np.full(total, size, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ mixed >> np.uint64(32)) * _PLACES[i % 64] + hashes[i:i + total]
    return np.unique((mixed ^ mixed >> np.uint64(32)) * _PLACES[-1])


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest of its own hashes of the shingles; every coordinate has values of its own."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), _SHINGLES_AT_ONCE):
        least = np.minimum(least, np.multiply.outer(_COORDINATES, shingles[at:at + _SHINGLES_AT_ONCE]).min(axis=1))
    return (least ^ _COORDINATES[::-1]) * _COORDINATES


def _marks(keys: np.ndarray) -> bytes:
    """Two bytes of each coordinate: enough to count agreements, hardly ever one too many."""
    return np.asarray(keys).astype("<u2").tobytes()


class Signatures:
    """Tells which rows agree in enough coordinates."""

    def __init__(self, rows: pd.DataFrame):
        self.marks = np.frombuffer(b"".join(rows["marks"]), dtype="<u2").reshape(len(rows), COORDINATES)

    def near(self, row: int, others: np.ndarray) -> np.ndarray:
        return np.count_nonzero(self.marks[others] == self.marks[row], axis=1) >= MATCHES


class ShingleSets(Signatures):
    """Tells which rows agree in enough coordinates and share enough of their shingles."""

    def __init__(self, rows: pd.DataFrame, min_percent: int):
        super().__init__(rows)
        self.min_percent = min_percent
        self.sizes = rows["shingles"].map(len).to_numpy() // 8
        self.ends = self.sizes.cumsum()
        hashes, self.shingles = np.unique(np.frombuffer(b"".join(rows["shingles"]), dtype="<u8"), return_inverse=True)
        self.marked = np.zeros(len(hashes), dtype=bool)

    def near(self, row: int, others: np.ndarray) -> np.ndarray:
        found = super().near(row, others)
        small, large = np.minimum(self.sizes[others], self.sizes[row]), np.maximum(self.sizes[others], self.sizes[row])
        candidates = np.nonzero(found & (100 * small >= self.min_percent * large))[0]
        found[:] = False
        own = self.shingles[self.ends[row] - self.sizes[row]:self.ends[row]]
        self.marked[own] = True
        rows = others[candidates]
        for part in np.split(np.arange(len(rows)), np.nonzero(np.diff(self.sizes[rows].cumsum() // CELL_SHINGLES))[0] + 1):
            if len(part):
                sizes = self.sizes[rows[part]]
                starts = sizes.cumsum() - sizes
                at = np.arange(sizes.sum()) + np.repeat(self.ends[rows[part]] - sizes - starts, sizes)
                shared = np.add.reduceat(self.marked[self.shingles[at]], starts, dtype=np.int64)
                found[candidates[part]] = 100 * shared >= self.min_percent * (sizes + len(own) - shared)
        self.marked[own] = False
        return found


def spanning_links(roots: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray],
                   rows: np.ndarray) -> list[tuple[int, int]]:
    """Links that join ``rows`` as all near pairs would, at most one per row.

    Each row meets only those that are not joined yet. Rows with the same entry
    in ``roots`` count as joined from the start.
    """
    links, left = [], rows
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            row = reached.pop()
            joined = roots[left] == roots[row]
            reached += left[joined].tolist()
            left = left[~joined]
            if len(left):
                joined = near(row, left)
                found = left[joined].tolist()
                links += [(row, other) for other in found]
                reached += found
                left = left[~joined]
    return links


def _link_blocks(rows: DataFrame, payload: DataFrame, cells: int,
                 compare: Callable[[pd.DataFrame], Signatures]) -> DataFrame:
    """``a, b``: links within each ``block`` of ``rows`` (``block, node, root``), many blocks to a task's call."""
    def link(cell: pd.DataFrame) -> pd.DataFrame:
        blocks = cell["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        near, roots, nodes = compare(cell).near, cell["root"].to_numpy(), cell["node"].to_numpy()
        pairs = [pair for own in np.split(order, np.nonzero(np.diff(blocks[order]))[0] + 1)
                 for pair in spanning_links(roots, near, own)]
        return pd.DataFrame(nodes[np.array(pairs, dtype=np.int64).reshape(-1, 2)], columns=["a", "b"])

    cell = F.pmod("block", F.lit(cells)).alias("cell")
    return (rows.join(payload, "node").select("*", cell).groupBy("cell")
            .applyInPandas(link, "a bigint, b bigint"))


def join_within_groups(members: DataFrame, payload: DataFrame,
                       compare: Callable[[pd.DataFrame], Signatures]) -> DataFrame:
    """``node, root``: the components that near pairs form within the groups of ``members``.

    ``members`` has ``group, node, weight`` and ``payload`` what ``compare`` needs of
    each node. Groups with the same members are compared once. A group too large
    for one call is cut into parts that share some pilots. What the parts leave
    outside of the group's largest component then meets the whole group, block
    by block; pairs inside of that component need no comparison.
    """
    members = members.checkpoint()
    sizes = (members.groupBy("group")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"),
                  F.bit_xor(F.xxhash64("node")).alias("a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"))
             .where(F.col("n") > 1).groupBy("n", "weight", "a", "b").agg(F.min("group").alias("group"))
             .withColumn("parts", _parts("n", "weight")).select("group", "n", "weight", "parts")).checkpoint()
    total = sizes.agg(F.sum("n"), F.sum("weight"), F.max("parts")).first()
    if not total[0]:
        return connected_components(members.sparkSession.createDataFrame([], "a bigint, b bigint"), "a", "b")
    cells = max(1, 2 * total[0] // CELL_ROWS, 2 * total[1] // CELL_SHINGLES)

    grouped = members.select("group", "node").join(sizes, "group")
    every, own = F.sequence(F.lit(0), F.col("parts") - 1), F.pmod(F.xxhash64("node"), "parts").cast("int")
    pilot = F.pmod(F.xxhash64("node", F.lit(2)), "n") < PILOTS
    placed = grouped.withColumn("part", F.explode(F.when(pilot, every).otherwise(F.array(own))))
    blocks = placed.select(F.xxhash64("group", "part").alias("block"), "node", F.col("node").alias("root"))
    links = _link_blocks(blocks, payload, cells, compare)
    if total[2] == 1:
        return connected_components(links, "a", "b")

    links = links.checkpoint()
    roots = connected_components(links, "a", "b").checkpoint()
    large = (members.join(sizes.where("parts > 1").select("group", "parts"), "group").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node"))).checkpoint()
    main = (large.groupBy("group", "root").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("group").agg(F.max_by("root", F.struct("n", "root")).alias("main")))
    outside = large.join(main, "group").where(F.col("root") != F.col("main")).drop("main")
    outer = (outside.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("weight"))
             .select("group", _parts("n", "weight").alias("outer")))
    count = lambda size: F.sequence(F.lit(0), F.col(size) - 1)
    place = lambda size: F.pmod(F.xxhash64("node", F.lit(3)), size).cast("int")
    asking = (outside.join(outer, "group").withColumn("i", place("outer")).withColumn("j", F.explode(count("parts"))))
    asked = (large.join(outer, "group").withColumn("j", place("parts")).withColumn("i", F.explode(count("outer"))))
    blocks = asking.unionByName(asked).select(F.xxhash64("group", "i", "j").alias("block"), "node", "root").distinct()
    meetings = outer.join(sizes, "group").agg(F.sum(F.col("outer") * F.col("parts"))).first()[0] or 1
    return connected_components(links.union(_link_blocks(blocks, payload, 2 * meetings, compare)), "a", "b")


def _parts(n: str, weight: str):
    return F.greatest(F.ceil(F.col(n) / CELL_ROWS), F.ceil(F.col(weight) / CELL_SHINGLES)).cast("int")


def rare_postings(signatures: DataFrame) -> DataFrame:
    """``group, node``: each node of ``signatures`` (``node, keys``) under its rarest coordinate values.

    Two signatures that agree in ``MATCHES`` values share one of the first
    ``COORDINATES - MATCHES + 1`` in any common order. With the rarest first,
    passages that many documents share fill no long lists. Values that only one
    document has come first of all and need no list.
    """
    keys = signatures.select("node", F.explode("keys").alias("group"))
    shared = keys.groupBy("group").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    ordered = (keys.join(shared, "group").groupBy("node")
               .agg(F.sort_array(F.collect_list(F.struct("n", "group"))).alias("lists")))
    kept = F.size("lists") - (MATCHES - 1)
    return (ordered.where(kept > 0).select("node", F.explode(F.slice("lists", F.lit(1), kept)).alias("list"))
            .select("list.group", "node"))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of word shingles have at least
    ``min_percent`` per cent of their union in common. A component is everything
    reachable over links, ``component_id`` the smallest id in it, and ``kept`` says
    that the row has this id. Documents with equal sets are compared once.

    Documents are posted under the values of their signatures' coordinates;
    agreeing coordinates are counted within the lists, and pairs above the
    threshold are confirmed on their full sets.

    Null and blank texts have no shingles and no links. Repeated rows stay
    repeated. A row with a null id links others but names no component and is
    not kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("key", F.xxhash64("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def sign(batches):
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            sets = [shingle_set(text, shingle_words) for text in batch["text"]]
            keys = [signature(s) if len(s) else s for s in sets]
            yield pd.DataFrame({
                "id": batch["id"], "key": batch["key"], "row": np.arange(first, first + len(batch)),
                "n_shingles": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "keys": [k.view(np.int64) for k in keys]})
            first += len(batch)

    path = new_output_dir(spark, "signatures")
    texts.mapInPandas(sign, f"id {kind}, key bigint, row bigint, n_shingles bigint, digest binary, keys array<bigint>"
                      ).write.parquet(path)
    stored = spark.read.parquet(path)

    # Documents with equal sets are one node; its text is that of the row with the smallest id.
    name = F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")
    distinct = (stored.where(F.col("n_shingles") > 0).groupBy("digest")
                .agg(F.min("row").alias("node"), F.min(name).alias("name"), F.first("keys").alias("keys"),
                     F.first("n_shingles").alias("weight"))).checkpoint()

    def mark(batches):
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "marks": [_marks(k) for k in batch["keys"]]})

    # Signatures have one length, so lists are split by their number of rows alone.
    lists = rare_postings(distinct.select("node", "keys")).withColumn("weight", F.lit(0).cast("long"))
    loose = join_within_groups(lists, distinct.select("node", "keys").mapInPandas(mark, "node bigint, marks binary"),
                               Signatures)
    candidates = (loose.select(F.col("root").alias("group"), "node")
                  .join(distinct.select("node", "weight", "name"), "node")).checkpoint()

    def reread(batches):
        for batch in batches:
            for at in range(0, len(batch), _ROWS_AT_ONCE):
                sets = [shingle_set(text, shingle_words) for text in batch["text"].iloc[at:at + _ROWS_AT_ONCE]]
                yield pd.DataFrame({"node": batch["node"].iloc[at:at + _ROWS_AT_ONCE].to_numpy(),
                                    "marks": [_marks(signature(s)) for s in sets], "shingles": [s.tobytes() for s in sets]})

    # Only documents that may have a partner are read again, each once.
    wanted = candidates.select("node", F.col("name.id").alias("of"), F.col("name.key").alias("key"))
    path = new_output_dir(spark, "shingle-sets")
    (texts.alias("t").join(wanted.alias("w"), (F.col("t.key") == F.col("w.key")) & F.col("id").eqNullSafe(F.col("of"))).select("node", "text")
     .mapInPandas(reread, "node bigint, marks binary, shingles binary").write.parquet(path))
    linked = join_within_groups(candidates.select("group", "node", "weight"), spark.read.parquet(path),
                                lambda cell: ShingleSets(cell, min_percent)).checkpoint()

    named = (linked.join(distinct.select("node", F.col("name.id").alias("first")), "node")
             .groupBy("root").agg(F.min("first").alias("component")))
    groups = (distinct.join(linked.join(named, "root").select("node", "component"), "node", "left")
              .select("digest", F.coalesce("component", "name.id").alias("component"))).checkpoint()
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return (stored.select("id", "n_shingles", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))
