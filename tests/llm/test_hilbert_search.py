"""Vector search against brute force, on made-up vectors that crowd together or tie."""

import numpy as np
import pytest

from stakeflow.llm import hilbert_search


def _search(spark, vectors, every=50):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = hilbert_search.nearest(table, table.where(f"vec_id % {every} = 0")).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return found.sort_values(["query_id", "rank"]), units


def _recall(found, units):
    hits = []
    for i, own in found.groupby("query_id"):
        scores = units @ units[i]
        scores[i] = -2
        assert own["score"].to_numpy() == pytest.approx(scores[own["vec_id"]], abs=1e-12)
        assert own["score"].is_monotonic_decreasing or own["score"].diff().max() < 1e-12
        hits.append((own["score"] >= np.sort(scores)[-5] - 1e-12).mean())
    return np.mean(hits)


@pytest.mark.parametrize("crowd", ["nearly equal", "rescaled", "none"])
def test_recall_with_a_third_of_the_vectors_in_one_place(spark, crowd):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(9000, 32))
    if crowd == "nearly equal":
        vectors[::3] = vectors[0] + rng.normal(size=(3000, 32)) * 1e-4
    if crowd == "rescaled":
        vectors[::3] = vectors[0] * rng.uniform(0.1, 90, size=(3000, 1))
    found, units = _search(spark, vectors)
    assert found["query_id"].nunique() == 180 and len(found) == 900
    assert _recall(found, units) >= 0.9
    if crowd == "rescaled":
        ids = found[found["query_id"] == 3000]["vec_id"].tolist()
        assert ids == [0, 3, 6, 9, 12]


def test_equal_cosines_give_the_smallest_ids(spark):
    # Every vector has a direction of its own and the same cosine with the query.
    rng = np.random.default_rng(6)
    around = rng.choice([-1.0, 1.0], size=(4000, 24))
    vectors = np.concatenate([np.full((4000, 1), 3.0), around], axis=1)
    vectors[0] = [1.0] + [0.0] * 24
    found, _ = _search(spark, vectors, every=4000)
    assert found["vec_id"].tolist() == [1, 2, 3, 4, 5]
