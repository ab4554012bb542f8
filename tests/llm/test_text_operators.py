"""The text operators against plain versions of what they compute, on small made-up rows."""

import os
import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakeflow.llm import (hilbert_search, html_text, license_scan, line_dedup, mixing, packing, quality, queries,
                           sharding, simhash, url_filter)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, fingerprint string"


def _docs(spark, texts, sources=None):
    """Documents with two extra columns named like results."""
    return spark.createDataFrame([(i, t, "en", sources[i] if sources else None, None, "x", "y")
                                  for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"word{i}" for i in range(300)]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(60)]
    near = prose[0].rsplit(" ", 1)[0] + " changed"
    shared = "This line stands in many documents."
    return [None, "", "   \n\t", "one", *prose, prose[3], prose[3], near, f"{shared}\na", f"b\n  {shared.upper()} ", shared,
            "ab " * 30, "long " + "x" * 50_000, "\n".join(["same line of text here"] * 5)]


def test_close_pairs_are_those_of_a_direct_count():
    rng = np.random.default_rng(1)
    base = rng.integers(-2**63, 2**63 - 1, 40, dtype=np.int64)
    values = np.unique(np.concatenate([base, *[base ^ np.int64(1 << b) ^ np.int64(1 << (b + 7)) for b in (0, 20, 50)]]))
    apart = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64))
    for radius in (0, 1, 2, 3, 4, 7):
        found = {(i, j) for a, b in simhash.close_pairs(values, radius) for i, j in zip(a, b)}
        assert found == {(i, j) for i, j in zip(*np.nonzero(apart <= radius)) if i > j}


def test_near_duplicate_groups(spark, texts):
    found = simhash.near_duplicates(_docs(spark, texts)).toPandas().set_index("doc_id").sort_index()
    prints = [simhash.fingerprint(t) for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            parent[i] = min(parent[j] for j, b in enumerate(prints) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert found["component_id"].tolist() == parent
    assert found["fingerprint"][1] == "0" * 16 and found["component_id"][1] == 0
    assert simhash.keep_one_per_group(_docs(spark, texts)).count() == len(set(parent))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(50)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (None, d), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == ["doc_id", "text"]
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (2, b), (3, c), (None, d)])


def test_shared_lines_stay_in_the_last_document(spark, texts):
    found = line_dedup.drop_shared_lines(_docs(spark, texts)).toPandas().set_index("doc_id")
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    holders = {}
    for i, text in enumerate(texts):
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, []).append(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (found["text"][i], found["n_dropped"][i]) == ("\n".join(kept), len(lines) - len(kept))


def test_quality_measures_and_verdicts(spark, texts):
    found = quality.judge(_docs(spark, texts)).toPandas().set_index("doc_id")
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (found["n_words"][i], found["n_repeat_words"][i]) == (len(words), len(repeated))
        assert found["base_failed"][i] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert set(quality.keep_good(_docs(spark, texts)).toPandas()["doc_id"]) == set(found.index[found["kept"]])


def test_pieces_give_back_the_documents(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [*texts, "two  blanks \n\n it's <|endoftext|> naïve 日本"]
    with open(path, encoding="utf-8") as file:
        pieces = packing.pack(_docs(spark, texts), file.read(), sequence_tokens=64).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 1]
    filled = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"].sum().tolist()
    assert set(filled[:-1]) == {64} and pieces["doc_id"].nunique() == len(texts)


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    texts = ["w " * int(rng.paretovariate(1.1) * 5 + 1) for _ in range(400)] + [None]
    sources = [rng.choice(["a", "b", "c", "d"]) for _ in range(400)] + [None]
    found = mixing.mix_sizes(_docs(spark, texts, sources)).toPandas()
    found["source"] = found["doc_id"].map(lambda i: sources[i])
    totals = found.groupby("source").agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    weight, free, left = dict(zip("abcd", (3, 1, 2, 3))), set("abcd"), 1.5 * totals["size"].sum()
    expected = {}
    while over := [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 2 * totals["size"][s]]:
        for s in over:
            expected[s] = 2.0 * totals["size"][s]
        free -= set(over)
        left -= sum(expected[s] for s in over)
    expected |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    assert totals["target"].to_dict() == pytest.approx(expected)
    assert (abs(totals["taken"] - totals["target"]) <= 0.02 * totals["size"] + 10).all()
    assert (found["taken"] <= 2 * found["size"]).all()
    assert mixing.mix(_docs(spark, texts, sources)).count() >= 400


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(3000)
    for shards in (1, 2, 8, 100):
        moved = keys.select(sharding.jump_shard(F.col("id"), shards).alias("a"),
                            sharding.jump_shard(F.col("id"), shards + 1).alias("b")).toPandas()
        assert (moved["a"].between(0, shards - 1)).all() and ((moved["a"] == moved["b"]) | (moved["b"] == shards)).all()
        assert abs((moved["b"] == shards).mean() - 1 / (shards + 1)) < 0.03
    placed = sharding.assign_shards(_docs(spark, ["a", "a", None] * 50), 3).toPandas()
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])


def test_shards_name_the_law_they_follow(spark, scratch):
    _docs(spark, ["a", "b", None]).write.parquet(f"{scratch}/documents.parquet")
    assert [row.law for row in queries.document_shards(spark, scratch).collect()] == ["key"] * 3


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16))
    vectors[10:40] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = hilbert_search.nearest(table, table.where("vec_id % 5 = 0")).toPandas()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for i, own in found.sort_values("rank").groupby("query_id"):
        scores = (units @ units[i]).round(9)
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        assert own["vec_id"].tolist() == best
    assert found["query_id"].nunique() == 60


def test_hilbert_neighbours_are_adjacent_cells():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), axis=-1).reshape(-1, 3)
    order = np.argsort(hilbert_search.hilbert_keys(grid, 3))
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


def test_article_text_without_its_surroundings():
    page = ("<html><head><title>no</title><style>p{}</style></head><body class='has-sidebar'><header>Site</header>"
            "<div id=main-content><div class='article-header'><h1>Title</h1></div><p>First, <b>bo</b>ld &amp; long "
            "enough to count.<p>Short<script>'</p>'</script><div class=comments>reader</div></div>"
            "<div class=sidebar>side</div><footer>foot</footer></body></html>")
    assert html_text.main_text(page) == "Title First, bold & long enough to count. Short"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain  text")] == ["", "", "", "plain text"]


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='content-sidebar-wrap'",
                                     "div id='post-with-comments'", "form action='/'", "div class=widget"])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_wrappers_named_like_their_surroundings_keep_the_article(wrapper, inner):
    text = " ".join(["One long sentence, with a comma.", "Another one follows it, as long."] * 8)
    page = (f"<body><{wrapper}><{inner}><p>{text}</p></{inner}>"
            "<div class=comments><article class=comment><p>Nice.</p></article></div>"
            f"</{wrapper.split()[0]}>"
            "<div class=sidebar-left>Top, stories.</div><form><label>Your name, please.</label></form></body>")
    assert html_text.main_text(page) == text


def test_article_text_comes_from_the_whole_page_and_leaves_out_what_is_none():
    long = "A sentence of some length, as articles have them, stands here. " * 3
    menu = "<ul>" + "<li><a href='/x'>Other page</a></li>" * 4 + "</ul>"
    page = (f"<body>{menu}<div><h1>Title</h1></div><div><p>Lead. {long}</p></div>"
            f"<article><p>One. {long}</p><p>Two. {long}</p>{menu}<div>Buy now</div><ul><li>point</li></ul><p>Short</p>"
            f"</article><article><h2>More</h2><p>Three. {long}</p></article><div><p>Last. {long}</p></div>{menu}</body>")
    expected = f"Title Lead. {long}One. {long}Two. {long}point Short More Three. {long}Last. {long}"
    assert html_text.main_text(page) == expected.strip()


def test_url_rules_and_learned_verdicts(spark):
    rows = [f"http://news{i}.example.net/a/{i % 7}" for i in range(300)]
    rows += [f"http://x{i * 7919}-{i}-win.example.net/{i * 104729}?a={i}&b={i * 31}&c=1" for i in range(300)]
    labelled = spark.createDataFrame([(u, "win" in u) for u in rows], "url string, blocked boolean")
    odd = [None, "no scheme", "http://A.Org/x", "http://a.org", "http://evilorg/x"]
    pages = spark.createDataFrame(list(enumerate(odd + rows)), "page_id bigint, url string")
    found = url_filter.filter_urls(pages, {"org/": "allow", "a.org/x": "block"}, labelled).toPandas()
    found = found.set_index("page_id").sort_index()
    assert found["rule"][:5].tolist() == [None, None, "a.org/x", None, None]
    assert found["host"][:5].tolist() == ["", "", "a.org", "a.org", "evilorg"]
    right = [(found["verdict"][i + 5] == "block") == ("win" in u) for i, u in enumerate(rows)]
    assert sum(right) / len(right) > 0.95


def test_licence_notices_are_told_from_talk_about_licences(spark):
    texts = ["Prose.\nThis project is licensed under the MIT License.", "Licensed under the Apache License, Version 2.0.",
             "The licence of the harbour bar was renewed under protest.", None, "", "Some prose about version 3 of it."]
    found = license_scan.scan_licenses(_docs(spark, texts)).toPandas()
    assert sorted(zip(found["doc_id"], found["paragraph"], found["license"])) == [(0, 1, "MIT"), (1, 0, "Apache-2.0")]


def test_licence_notices_of_every_family_wrapped_or_amid_a_line(spark):
    wrap = lambda text: "Prose.\n\n" + "\n".join(f"# {line}" for line in textwrap.wrap("Copyright 2024 Acme. " + text, 60))
    expected = {f: wrap(t) for f, (t, *_) in license_scan.OPENINGS.items()}
    bsd = expected["BSD-2-Clause"]
    expected["BSD-3-Clause"] = f"{bsd}:\n\n3. Neither the name of Acme {license_scan.OPENINGS['BSD-3-Clause'][0]}."
    assert set(expected) == set(license_scan.NAMES)
    short = ["Copyright 2024 Acme. Licensed under MIT.", "// SPDX-License-Identifier: MIT and more"]
    old = license_scan.OPENINGS["LGPL-3.0"][0].replace("version 3", "version 2.1")
    found = license_scan.scan_licenses(_docs(spark, [*expected.values(), *short, wrap(old)])).toPandas()
    assert found.sort_values("doc_id")["license"].tolist() == [*expected, "MIT", "MIT"]
    assert set(found["paragraph"][found["doc_id"] < len(expected)]) <= {2, 3}


def test_empty_tables(spark):
    docs, vectors = _docs(spark, []), spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        packed = packing.pack(docs, file.read())
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    for result in (simhash.near_duplicates(docs), line_dedup.drop_shared_lines(docs), quality.judge(docs), packed,
                   mixing.mix_sizes(docs), sharding.assign_shards(docs, 4), hilbert_search.nearest(vectors, vectors),
                   url_filter.filter_urls(pages, {"org/": "allow"}), html_text.extract_text(pages),
                   license_scan.scan_licenses(docs)):
        assert result.count() == 0
