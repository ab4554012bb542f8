"""Order of the training stream, packing of odd texts and the corpus pipeline, on small made-up rows."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from stakeflow.llm import mixing, packing

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_lines string, n_dropped int, seen double"


def _docs(spark, texts, sources="abc"):
    rows = [(i, t, "en", sources[i % len(sources)] if sources else None, len(t or ""), "x", 7, 0.5)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _prose(n, seed=1):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(3, 9))) for _ in range(900)]
    sentence = lambda: " ".join(rng.choices(words, k=9)).capitalize() + "."
    return ["\n".join(sentence() for _ in range(rng.randrange(4, 12))) for _ in range(n)]


def test_repeats_lie_apart_and_reruns_agree(spark):
    # The second source is small, so all of its documents go in twice.
    docs = _docs(spark, _prose(600), "aaaabaaacc")
    order = [r.doc_id for r in mixing.mix(docs).collect()]
    assert order == [r.doc_id for r in mixing.mix(docs.repartition(3)).collect()]
    sizes = {r.doc_id: r for r in mixing.mix_sizes(docs).collect()}
    assert Counter(order) == {i: r.taken // r.size for i, r in sizes.items() if r.taken}
    places = defaultdict(list)
    for at, i in enumerate(order):
        places[i].append(at)
    gaps = [b - a for own in places.values() for a, b in zip(own, own[1:])]
    assert len(gaps) > 50 and np.mean(np.array(gaps) < 5) < 0.1 and np.mean(gaps) > len(order) / 5


@pytest.mark.parametrize("unit", [" ", "\t", "\n", " \n", "\u00a0", "a", "!", "7", "é"])
def test_very_long_runs_have_the_ids_of_the_tokenizer(unit):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = packing.Encoder(file.read())
    text = "begin" + unit * 1_000_000 + "end"
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == expected
    if unit.isspace():
        # Should the length of a run not warn in time, the crash itself does.
        assert encoder._fast_ids(text) is None


def _run(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, folder)


def test_pipeline_on_odd_rows(spark, scratch):
    prose = _prose(80)
    odd = [None, "", "   ", "short text", prose[0], prose[0], "| # " * 400]
    docs = _docs(spark, prose + odd)
    docs = docs.union(docs.where("doc_id = 3"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, scratch)
        assert kept.dtypes == docs.dtypes
    rows = kept.collect()
    # Rejected and repeated rows are gone, clean ones are whole; the extra columns are as they were. Of three equal
    # texts the last one keeps its lines, and one of the emptied ones stands for them.
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(prose)) | {0: "", 85: prose[0]} and len(rows) == 81
    assert all((r.n_lines, r.n_dropped, r.seen) == ("x", 7, 0.5) for r in rows)
    pieces = _run(spark, scratch, docs).toPandas()
    assert set(pieces["doc_id"]) <= {*range(80), 85}
    assert pieces.groupby("sequence_id")["length"].sum().iloc[:-1].eq(packing.SEQUENCE_TOKENS).all()


def test_pipeline_on_no_rows(spark, scratch):
    assert _run(spark, scratch, _docs(spark, [])).count() == 0
