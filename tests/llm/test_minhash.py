"""Similar documents against a comparison of all pairs, on small made-up texts."""

import random

import numpy as np
import pytest

from stakeflow.llm import minhash

SCHEMA = "doc_id bigint, text string, n_shingles string, component_id string, digest string, node int, `group` int"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", "z", 1, 2) for i, t in rows], SCHEMA)


def _plain(rows):
    """Number of shingles and smallest reachable id per row, by comparing all pairs."""
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(text) for _, text in rows]
    linked = [[b for b, t in enumerate(sets) if s and t and 100 * len(s & t) >= 80 * len(s | t)] for s in sets]
    parent = list(range(len(rows)))
    for _ in rows:
        parent = [min([parent[b] for b in own] + [parent[a]]) for a, own in enumerate(linked)]
    return [(rows[a][0], len(sets[a]), min(rows[b][0] for b in range(len(rows)) if parent[b] == parent[a]))
            for a in range(len(rows))]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    word = lambda: f"w{rng.randrange(3000)}"
    prose = [[word() for _ in range(rng.choice([1, 3, 4, 5, 40, 120, 300]))] for _ in range(80)]
    passage = [word() for _ in range(60)]
    texts = [" ".join(p) for p in prose] + [" ".join(p + passage) for p in prose[:40]]
    for _ in range(150):
        # Some copies of copies, so that groups hold documents that are linked only over others.
        words = rng.choice(texts[-60:]).split()
        for _ in range(rng.randrange(1, 4)):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words))
    texts += [None, "", " \n", "One  two\tTHREE", "one two three", "é É x", "É é x", "rep " * 500, "rep " * 30, texts[0]]
    order = rng.sample(range(len(texts)), len(texts))
    return [(i, texts[at]) for i, at in enumerate(order)]


@pytest.mark.parametrize("cell_rows, pilots", [(8192, 64), (16, 2)])
def test_components_are_those_of_all_pairs(spark, monkeypatch, rows, cell_rows, pilots):
    monkeypatch.setattr(minhash, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(minhash, "PILOTS", pilots)
    found = minhash.similar_documents(_docs(spark, rows)).toPandas().sort_values("doc_id")
    expected = _plain(rows)
    assert list(zip(found["doc_id"], found["n_shingles"], found["component_id"])) == expected
    assert found["kept"].tolist() == [i == root for i, _, root in expected]


def test_rows_without_an_id_and_repeated_rows(spark):
    text = "a text that is long enough to have some shingles"
    found = minhash.similar_documents(_docs(spark, [(None, text), (4, text), (4, text), (7, text), (None, None), (9, "")]))
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found.collect() if r.n_shingles) == [
        (0, 4, False), (4, 4, True), (4, 4, True), (7, 4, False)]
    assert [(r.doc_id, r.component_id, r.kept) for r in found.where("n_shingles = 0 and doc_id is not null").collect()] == [
        (9, 9, True)]
    assert minhash.similar_documents(_docs(spark, [])).count() == 0


def test_signatures_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    both = [minhash.signature(rng.integers(1 << 63, size=n, dtype=np.uint64)) for n in (10, 50_000)]
    assert len(set(np.concatenate(both))) == 2 * minhash.COORDINATES
    shares = []
    for _ in range(200):
        shingles = rng.integers(1 << 63, size=120, dtype=np.uint64)
        shares.append(np.mean(minhash.signature(shingles[:100]) == minhash.signature(shingles[20:])))
    assert abs(np.mean(shares) - 80 / 120) < 0.03
