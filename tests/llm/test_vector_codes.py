"""Vector codes against plain arithmetic on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from stakeflow.llm import queries, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, error string"


def _plain(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in kept], dtype=np.int64)
    cut = whole.reshape(len(kept), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    assign = lambda: np.stack([((cut[:, p, None] - books[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(parts)], 1)
    for _ in range(rounds):
        codes = assign()
        for p in range(parts):
            for e in set(codes[:, p]):
                own = cut[codes[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    codes = assign()
    errors = sum(((cut[:, p] - books[p][codes[:, p]]) ** 2).sum(axis=1) for p in range(parts))
    return {r[0]: ("".join(f"{c:02x}" for c in own), int(e)) for r, own, e in zip(kept, codes, errors)}, books


@pytest.mark.parametrize("n", [900, 40])
def test_codes_errors_and_codebooks(spark, scratch, n):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(n, 16)) / 4
    vectors[n // 3: 2 * n // 3] = vectors[0]
    vectors[5:9] *= 1000
    rows = [(i * 3, v.tolist(), [None, 1, 2][i % 3], "x", "y") for i, v in enumerate(vectors)]
    rows += [(1, None, 1, "", ""), (2, [float("nan")] * 16, 1, "", ""), (4, [None] * 16, 2, "", ""), (5, [], 2, "", ""),
             (7, [float("inf")] * 16, 2, "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.compressed_vectors(spark, scratch).toPandas().set_index("vec_id")
    expected, books = _plain(rows)
    assert {i: (r.code, r.error) for i, r in found.iterrows()} == expected
    label = {r[0]: r[2] for r in rows}
    for i, row in found.iterrows():
        assert row.label_error == sum(e for j, (_, e) in expected.items() if label[j] == label[i])
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    assert set(found["codebooks_sha256"]) == {digest}


def test_cells_keep_every_entry_that_can_be_nearest():
    rng = np.random.default_rng(6)
    book, points = rng.integers(-600, 600, (50, 3)), rng.integers(-700, 700, (5000, 3))
    book[20] = book[10]
    for side, cells in ((1, 1 << 16), (64, 10), (500, 1 << 16)):
        finder = vector_codes.NearestEntries(book, side, cells)
        for part in np.array_split(points, 3):
            codes, errors = finder.find(part)
            own = ((part[:, None] - book) ** 2).sum(axis=2)
            assert (codes == own.argmin(axis=1)).all() and (errors == own.min(axis=1)).all()
        assert finder.possible.mean() < 1


def test_no_vectors_and_parts_that_do_not_fit(spark):
    empty = spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)
    codes, books = vector_codes.compress(empty)
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 6, 1, "", "")], SCHEMA))
