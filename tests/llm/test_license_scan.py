"""Licence notices in wording that the classifier never saw, made up for the test."""

import time

import pytest

from stakeflow.llm import license_scan

GRANTED = [
    ("Distributed under the MIT license.", "MIT"), ("This library is offered under the Apache License 2.0.", "Apache-2.0"),
    ("The text below is licensed to you under CC BY-SA 4.0.", "CC-BY-SA-4.0"), ("Code released to the public under GPLv3.", "GPL-3.0"),
    ("This module is distributed under MPL-2.0.", "MPL-2.0"), ("Made available by the authors under the BSD 3-Clause License.", "BSD-3-Clause"),
]
NOT_GRANTED = [
    "This software is definitely not licensed under the MIT License.", "A professor at MIT gave a talk about harbours.",
    "The project was never released under GPL-2.0.", "The lecture was about the Apache License 2.0 and its history.",
]


@pytest.fixture(scope="module")
def model(spark):
    lines = ["The ship left the harbour at noon and came back late.", "Prices rose again in the spring of that year.",
             "She wrote three books about the history of the town.", "Rain is expected in the north, with wind from the sea."]
    docs = spark.createDataFrame([(i, "\n".join(lines[i % 4:] + lines[:i % 4])) for i in range(40)], "doc_id bigint, text string")
    return license_scan.train(docs)


def test_new_wording(model):
    found = [[n[1] for n in model.notices(f"Some prose.\n\n{text}")] for text, _ in GRANTED]
    assert found == [[family] for _, family in GRANTED]
    assert [model.notices(text) for text in NOT_GRANTED] == [[]] * len(NOT_GRANTED)


def test_the_classifier_decides(model):
    # Without it, every name of a licence would pass as a notice.
    text = "\n\n".join(NOT_GRANTED + [text for text, _ in GRANTED])
    assert len(model.notices(text)) == len(GRANTED)
    assert len(model.templates.find(license_scan.normal_words(text))) == len(GRANTED) + len(NOT_GRANTED)


def test_every_one_of_many_notices_is_found(model):
    apache = license_scan.OPENINGS["Apache-2.0"][0]
    for line, n in (("Licensed under MIT.", 100_000), ("SPDX-License-Identifier: MIT", 3), (apache, 2000)):
        began = time.perf_counter()
        found = model.notices("\n".join([line] * n))
        assert [at for at, *_ in found] == list(range(n))
        assert time.perf_counter() - began < 20
