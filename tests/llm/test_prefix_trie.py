"""The conversation trie and its running totals against plain versions, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stakeflow.llm import prefix_trie
from stakeflow.llm.scan import running

SCHEMA = "conv_id bigint, turn bigint, role string, text string, node string, depth string, place int, x int, `all` int"


def _turns(spark, rows):
    return spark.createDataFrame([(*row, "n", "d", 1, 2, 3) for row in rows], SCHEMA)


def _plain(rows, ids):
    """Every node by its sequence of turns, with its row."""
    turns = {i: [] for i in ids}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        turns[conv].append((role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted(turns):
        for d in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:d])].append(conv)
    out = set()
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        has_child = {p[:-1] for p in below if p}
        ending = ",".join(str(c) for c in own if len(turns[c]) == len(path))
        out.add((own[0], len(path), members[path[:-1]][0] if path else None, len(own),
                 sum(len(p) == len(path) + 1 for p in below), sum(p not in has_child for p in below),
                 sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                 hashlib.sha256(ending.encode()).hexdigest()))
    return out


def _found(turns, conversations=None):
    nodes, ends = prefix_trie.build_trie(turns, conversations)
    none = F.lit(hashlib.sha256(b"").hexdigest())
    rows = nodes.join(prefix_trie.id_digests(ends), "node", "left").withColumn("sha256", F.coalesce("sha256", none))
    found = [tuple(r) for r in rows.drop("node").collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def rows():
    # Made-up chat turns: many conversations open alike, some are equal, and one is very long.
    rng = random.Random(9)
    rows = [(0, t, "user", f"line {t}") for t in range(400)]
    for conv in range(1, 160):
        rows += [(conv, t if t else None, rng.choice(["user", None]), rng.choice(["hi", "é" * 9, None]))
                 for t in range(rng.randrange(1, 6))]
    rows += [(conv, t, "user", f"line {t}") for conv in range(200, 260) for t in range(3)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [1 << 17, 7])
def test_nodes_are_those_of_a_plain_trie(spark, monkeypatch, rows, block):
    monkeypatch.setattr(prefix_trie.rank_list, "__defaults__", (2 * block,))
    ids = spark.createDataFrame([(i,) for i in [*range(160), *range(200, 260), 900, 901]], "conv_id bigint")
    assert _found(_turns(spark, rows), ids) == _plain(rows, [r.conv_id for r in ids.collect()])


def test_conversations_without_turns_or_ids(spark):
    assert _found(_turns(spark, [])) == set()
    only = spark.createDataFrame([(8,), (12,), (None,)], "conv_id bigint")
    digest = hashlib.sha256(b"8,12").hexdigest()
    assert _found(_turns(spark, [(None, 1, "user", "lost")]), only) == {(8, 0, None, 2, 0, 1, 0, digest)}


def test_running_totals_cross_tasks(spark):
    rng = random.Random(2)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.randrange(-50, 50), rng.getrandbits(60)) for i in range(5000)]
    table = spark.createDataFrame(rows, "g bigint, at int, v bigint, h bigint").repartition(5)
    found = {r["at"]: (r["place"], r["v"], r["h"]) for r in
             running(table, "g", ("at",), keep=("at",), sums=("v",), xors=("h",)).collect()}
    state = defaultdict(lambda: (0, 0, 0))
    for g, at, v, h in rows:
        n, total, mixed = state[g]
        state[g] = (n + 1, total + v, mixed ^ h)
        assert found[at] == state[g]
