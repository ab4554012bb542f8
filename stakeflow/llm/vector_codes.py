"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeflow.session import shared_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Components become whole numbers of 1 / SCALE; beyond LIMIT they count as LIMIT, so squared distances fit 64 bits.
SCALE = 1024
LIMIT = 1 << 27
# Side of a grid cell, in the same units, and the cells whose entries a task remembers per part.
CELL_SIDE = 64
CELLS = 1 << 16
# Distances computed in one call.
_PAIRS_AT_ONCE = 1 << 19


class NearestEntries:
    """Finds the nearest entry of one codebook by remembering, per grid cell, which entries can be nearest.

    An entry is out for a whole cell if even the cell's nearest point is farther
    from it than the cell's farthest point is from some other entry. The others
    are computed once per cell; a vector is compared with those of its cell only.
    """

    def __init__(self, book: np.ndarray, side: int = CELL_SIDE, cells: int = CELLS):
        self.book, self.side, self.cells = book, side, cells
        self.known: dict[bytes, int] = {}
        self.possible = np.empty((0, len(book)), dtype=bool)

    def _in_reach(self, cells: np.ndarray) -> np.ndarray:
        """For each row of ``cells``: which entries are not beaten by another one throughout the cell."""
        out = np.empty((len(cells), len(self.book)), dtype=bool)
        step = max(1, _PAIRS_AT_ONCE // len(self.book))
        for at in range(0, len(cells), step):
            nearest = np.zeros((len(cells[at:at + step]), len(self.book)), dtype=np.int64)
            farthest = np.zeros_like(nearest)
            for axis, entries in zip(cells[at:at + step].T, self.book.T):
                # Few cells differ along one axis, so each distance along it is computed once.
                places, which = np.unique(axis, return_inverse=True)
                low = places[:, None] * self.side
                below, above = low - entries, entries - (low + self.side - 1)
                nearest += (np.maximum(np.maximum(below, above), 0) ** 2)[which]
                farthest += (np.maximum(np.abs(below), np.abs(above)) ** 2)[which]
            out[at:at + step] = nearest <= farthest.min(axis=1, keepdims=True)
        return out

    def _cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """The row of ``possible`` for the cell of each vector."""
        cells, which = np.unique(vectors // self.side, axis=0, return_inverse=True)
        if len(self.known) + len(cells) > self.cells:
            self.known, self.possible = {}, self.possible[:0]
        names = [cell.tobytes() for cell in cells]
        new = [i for i, name in enumerate(names) if name not in self.known]
        if new:
            self.known |= {names[i]: len(self.possible) + n for n, i in enumerate(new)}
            self.possible = np.concatenate([self.possible, self._in_reach(cells[new])])
        return np.array([self.known[name] for name in names])[which.ravel()]

    def find(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry to each vector; the first of equally near ones."""
        cell = self._cells_of(vectors)
        codes, errors = np.empty(len(vectors), dtype=np.int64), np.empty(len(vectors), dtype=np.int64)
        step = max(1, _PAIRS_AT_ONCE // len(self.book))
        for at in range(0, len(vectors), step):
            row, entry = np.nonzero(self.possible[cell[at:at + step]])
            apart = ((vectors[at + row] - self.book[entry]) ** 2).sum(axis=1)
            first = np.searchsorted(row, np.arange(row[-1] + 1))
            least = np.minimum.reduceat(apart, first)
            best = np.nonzero(apart == least[row])[0]
            codes[at:at + step] = entry[best[np.searchsorted(row[best], np.arange(row[-1] + 1))]]
            errors[at:at + step] = least
        return codes, errors


def whole_vectors(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with whole-number components, without rows whose vector is null, empty or not finite."""
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(values, lambda x: F.floor(
        F.greatest(F.least(x * SCALE, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))).cast("int"))
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(values) > 0)).withColumn(vector_col, whole)


def _parts(batch: pd.Series, parts: int) -> np.ndarray:
    return np.stack(batch.to_numpy()).astype(np.int64).reshape(len(batch), parts, -1)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """An array (part, entry, component) of whole numbers, learned from all ``vectors`` (of whole numbers).

    The parts of the ``entries`` vectors with the smallest ids begin (fewer, if
    there are fewer vectors). In each round every vector's parts go to their
    nearest entries, and each entry becomes the mean of its parts, rounded down;
    an entry without parts stays. Tasks send only sums per entry.
    """
    first = vectors.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(vector_col).limit(entries).collect()
    if not first:
        return np.empty((parts, 0, 0), dtype=np.int64)
    if len(first[0][0]) % parts:
        raise ValueError(f"vectors of {len(first[0][0])} components cannot be cut into {parts} equal parts")
    books = np.array([row[0] for row in first], dtype=np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    for _ in range(rounds):
        def total(batches, books=books):
            finders = [NearestEntries(book) for book in books]
            sums, counts = np.zeros(books.shape, dtype=np.int64), np.zeros(books.shape[:2], dtype=np.int64)
            for batch in batches:
                if len(batch):
                    for p, own in enumerate(_parts(batch["vector"], parts).transpose(1, 0, 2)):
                        codes, _ = finders[p].find(own)
                        order = np.argsort(codes, kind="stable")
                        used, start = np.unique(codes[order], return_index=True)
                        sums[p, used] += np.add.reduceat(own[order], start)
                        counts[p] += np.bincount(codes, minlength=books.shape[1])
            part, entry = np.nonzero(counts)
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry],
                                "total": list(sums[part, entry])})

        sent = (vectors.select(F.col(vector_col).alias("vector"))
                .mapInPandas(total, "part int, entry int, n bigint, total array<bigint>"))
        means = (sent.select("part", "entry", "n", F.posexplode("total").alias("at", "total"))
                 .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
        # At most one row per component of the codebooks, whatever the number of vectors.
        found = means.toPandas()
        books = books.copy()
        books[found["part"], found["entry"], found["at"]] = found["total"] // found["n"]
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """``vectors`` (of whole numbers) with ``code`` and ``error`` in place of the vector.

    ``code`` has two hex digits per part, the number of its nearest entry, and
    ``error`` is the sum of the squared distances to these entries.
    """
    kept = [c for c in vectors.columns if c != vector_col]

    def write(batches):
        finders = [NearestEntries(book) for book in books]
        for batch in batches:
            if len(batch):
                found = [finder.find(own) for finder, own
                         in zip(finders, _parts(batch[vector_col], len(books)).transpose(1, 0, 2))]
                codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
                yield batch[kept].assign(code=[row.tobytes().hex() for row in codes],
                                         error=sum(error for _, error in found))

    schema = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in kept)
    return vectors.mapInPandas(write, f"{schema}, code string, error bigint")


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             keep: tuple[str, ...] = (), id_col: str = "vec_id",
             vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``id_col``, the columns ``keep``, ``code`` and ``error`` of every usable vector, and the codebooks.

    Vectors that are null or empty or hold a null or non-finite component take no
    part. The others must have one length, a multiple of ``parts``. Repeated rows
    count and appear repeatedly; rows without an id come last in order. An empty
    table gives no codes and empty codebooks.
    """
    shared_dir(vectors.sparkSession)
    whole = whole_vectors(vectors.select(id_col, *keep, vector_col), vector_col).checkpoint()
    books = learn_codebooks(whole, parts, entries, rounds, id_col, vector_col)
    return encode(whole, books, vector_col), books
