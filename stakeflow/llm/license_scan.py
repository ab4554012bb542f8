"""Licence notices in documents: a trained classifier names the licence, and templates confirm it."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Words before and after a licence's name that show the classifier whether it is granted.
WORDS_BEFORE, WORDS_AFTER = 12, 4
# About so many documents, chosen by the hashes of their ids, give the classifier its ordinary words, and so many lines.
BACKGROUND_DOCS = 400
BACKGROUND_LINES = 2000
MAX_FEATURES = 20_000
# Contexts whose class is remembered, as notices repeat.
CONTEXTS = 1 << 14

# Names under which the licences are cited.
NAMES = {
    "MIT": ["the MIT License", "MIT License", "the MIT licence", "MIT"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache License 2.0", "the Apache License 2.0", "Apache-2.0"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "BSD-3-Clause"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "BSD-2-Clause"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0", "GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0", "GPLv3"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "LGPL-3.0", "LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "AGPL-3.0", "AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "the Creative Commons Zero license"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
# Wording that grants a licence. It only teaches the classifier; other wording counts if it reads alike.
GRANTS = [
    "Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "This software is released under {}.",
    "This project is licensed under {}.", "This program is distributed under the terms of {}.",
    "This file is made available under {}.", "Published under {}.", "SPDX-License-Identifier: {}", "License: {}",
    "The source code is covered by {}.", "You may copy and modify this text under {}.", "Available under {}.",
    "All files are subject to the terms of {}.", "You can redistribute it under {}.", "Provided under {}.",
    "See LICENSE, which is {}.", "Its authors have licensed it under {}.", "Shared under the conditions of {}.",
]
# Wording that names a licence and grants none.
MENTIONS = [
    *[f"{what} {no} {done} under {{}}." for what, no, done in product(
        ("This software is", "The text was"), ("not", "never", "no longer"), ("licensed", "released", "distributed"))],
    "This file may not be distributed under {}.", "The terms are not compatible with {}.", "We chose another licence than {}.",
    "Unlike code under {}, this one is secret.", "They refused to publish it under {}.", "It is proprietary and not under {}.",
    "The history of {} is long.", "An article compared {} with other texts.", "The lawyer explained {} to the students.",
    "Researchers at {} found a new method.", "Questions about {} came up.", "{} was discussed at the meeting.",
    "Nobody had read {} to the end.", "She studied at {} for four years.", "The board voted on {} without a result.",
    "Neither this nor that is offered under {}.", "The text does not grant the rights of {}.",
]
_GNU = ("under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License")
# Sentences of the licences' own notices.
OPENINGS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"],
    "BSD-3-Clause": ["nor the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission"],
    "GPL-2.0": [_GNU.format("General Public License", 2)],
    "GPL-3.0": [_GNU.format("General Public License", 3)],
    "LGPL-3.0": [_GNU.format("Lesser General Public License", 3)],
    "AGPL-3.0": [_GNU.format("Affero General Public License", 3)],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": ["has waived all copyright and related or neighboring rights to this work"],
    **{f"CC-{short}-4.0": [f"This work is licensed under a Creative Commons {name} 4.0 International License."]
       for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                           ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"))},
}

_WORD = re.compile(r"\w+")


def normal_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _grams(words: list[str]) -> set[str]:
    """The single words and pairs of neighbouring words."""
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _runs(words: list[str], n: int):
    return zip(*(words[i:] for i in range(n)))


class Templates:
    """Finds the names of all licences, and the sentences of their own notices, in running words."""

    def __init__(self):
        self.names: dict[str, list[tuple[tuple[str, ...], str]]] = defaultdict(list)
        for family, options in NAMES.items():
            for words in {tuple(normal_words(name.removeprefix("the "))) for name in options}:
                self.names[words[0]].append((words, family))
        for options in self.names.values():
            options.sort(key=lambda option: -len(option[0]))
        self.openings: list[tuple[str, int, int, set[str]]] = []
        self.holders: dict[tuple[str, ...], list[int]] = defaultdict(list)
        for family, options in OPENINGS.items():
            for words in map(normal_words, options):
                shingles = set(_runs(words, SHINGLE_WORDS))
                for shingle in shingles:
                    self.holders[shingle].append(len(self.openings))
                self.openings.append((family, len(words), len(shingles), {w for w in words if w.isdigit()}))

    def may_hold(self, words: list[str]) -> bool:
        return not self.names.keys().isdisjoint(words) or not self.holders.keys().isdisjoint(_runs(words, SHINGLE_WORDS))

    def _named(self, words: list[str]):
        end = 0
        for at, word in enumerate(words):
            if at >= end and word in self.names:
                for name, family in self.names[word]:
                    if tuple(words[at:at + len(name)]) == name:
                        end = at + len(name)
                        yield at, end, family, 1.0
                        break

    def _opened(self, words: list[str]):
        """Runs that hold ``MIN_SIMILARITY`` of the shingles of a sentence, and all of its numbers, which tell versions apart."""
        hits = defaultdict(list)
        for at, shingle in enumerate(_runs(words, SHINGLE_WORDS)):
            for opening in self.holders.get(shingle, ()):
                hits[opening].append((at, shingle))
        for opening, places in hits.items():
            family, length, total, numbers = self.openings[opening]
            i = 0
            while i < len(places):
                start, seen, after = places[i][0], set(), i
                # A second copy of the sentence adds no shingle, so the run ends where the first copy does.
                for j in range(i, len(places)):
                    if places[j][0] >= start + 2 * length or len(seen) == total:
                        break
                    if places[j][1] not in seen:
                        seen.add(places[j][1])
                        after = j
                end = places[after][0] + SHINGLE_WORDS
                if len(seen) >= MIN_SIMILARITY * total and numbers <= set(words[start:end]):
                    yield start, end, family, len(seen) / total
                    i = after + 1
                else:
                    i += 1

    def find(self, words: list[str]) -> list[tuple[int, int, str, float]]:
        """Start, end, licence and similarity of each candidate, in order; the longer one of two that overlap."""
        chosen = []
        for found in sorted([*self._named(words), *self._opened(words)], key=lambda x: (x[0], -x[1])):
            if not chosen or found[0] >= chosen[-1][1]:
                chosen.append(found)
            elif found[1] - found[0] > chosen[-1][1] - chosen[-1][0]:
                chosen[-1] = found
        return chosen


class LicenseModel:
    """Sparse logistic regression on word n-grams, its temperature, and the templates."""

    def __init__(self, vocabulary: list[str], weights: np.ndarray, bias: np.ndarray, families: list[str]):
        self.families = families
        self.weights = {gram: row for gram, row in zip(vocabulary, weights.T) if row.any()}
        self.bias, self.temperature = bias, 1.0
        self.templates = Templates()
        self.known: dict[tuple[str, ...], np.ndarray] = {}

    def scores(self, words: list[str]) -> np.ndarray:
        rows = [self.weights[g] for g in _grams(words) if g in self.weights]
        return self.bias + np.sum(rows, axis=0) if rows else self.bias

    def probabilities(self, words: list[str]) -> np.ndarray:
        """How likely each family, or none, is for a candidate with the words around it."""
        key = tuple(words)
        if key not in self.known:
            if len(self.known) >= CONTEXTS:
                self.known = {}
            scaled = self.scores(words) / self.temperature
            scaled = np.exp(scaled - scaled.max())
            self.known[key] = scaled / scaled.sum()
        return self.known[key]

    def calibrate(self, held_out: list[tuple[list[str], str]]) -> None:
        """Sets the temperature under which held-out labels are likeliest, so probabilities mean what they say."""
        scores = np.array([self.scores(words) for words, _ in held_out])
        truth = np.array([self.families.index(family) for _, family in held_out])

        def loss(temperature: float) -> float:
            scaled = scores / temperature
            top = scaled.max(axis=1)
            return float(np.mean(np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top
                                 - scaled[np.arange(len(truth)), truth]))

        self.temperature = min(np.geomspace(0.1, 10, 41), key=loss)

    def _paragraph(self, words: list[str]):
        """Start, licence, probability and similarity of each notice in the words of one paragraph."""
        candidates = self.templates.find(words)
        for i, (start, end, family, similarity) in enumerate(candidates):
            # The words of other candidates would speak for their licences.
            before = candidates[i - 1][1] if i else 0
            after = candidates[i + 1][0] if i + 1 < len(candidates) else len(words)
            chances = self.probabilities(words[max(before, start - WORDS_BEFORE):min(after, end + WORDS_AFTER)])
            if self.families[int(chances.argmax())] == family:
                yield start, family, float(chances.max()), similarity

    def notices(self, text: str) -> list[tuple[int, str, float, float]]:
        """Line, licence, probability and similarity to its template of each notice in ``text``."""
        if not self.templates.may_hold(normal_words(text)):
            return []
        found, words, lines = [], [], []
        for i, line in enumerate([*text.split("\n"), ""]):
            if own := normal_words(line):
                words += own
                lines += [i] * len(own)
                continue
            for start, family, chance, similarity in self._paragraph(words) if words else ():
                if family == "BSD-3-Clause" and words[start] == "nor" and found and found[-1][1] == "BSD-2-Clause":
                    # The two BSD licences open alike; this clause tells that it was the longer one.
                    found[-1] = (found[-1][0], family, *found[-1][2:])
                else:
                    found.append((lines[start], family, chance, similarity))
            words, lines = [], []
        return found


def _examples(background: list[list[str]], seed: int) -> list[tuple[int, list[str], str]]:
    """Number of the wording, words and family of every example: candidates amid ordinary words, as they are met."""
    random = np.random.default_rng(seed)
    names = [(family, name) for family, options in NAMES.items() for name in options]
    wordings = [(w.format(name), family) for w in GRANTS for family, name in names]
    wordings += [(w.format(name), UNKNOWN) for w in MENTIONS for _, name in names]
    numbers = [n for n, _ in product(range(len(GRANTS) + len(MENTIONS)), names)]
    wordings += [(t, family) for family, options in OPENINGS.items() for t in options for _ in range(12)]
    numbers += [-1] * (len(wordings) - len(numbers))
    around = lambda most: (background[random.integers(len(background))][:random.integers(most + 1)] if background else [])
    examples = [(n, [*around(6), *normal_words(text), *around(WORDS_AFTER)], family)
                for n, (text, family) in zip(numbers, wordings)]
    return examples + [(-1, words, UNKNOWN) for words in background]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42) -> LicenseModel:
    """Learns to tell grants from mentions, and the families from each other, amid ordinary words of ``docs``.

    About ``BACKGROUND_DOCS`` documents, whose ids have the smallest hashes, give
    at most ``BACKGROUND_LINES`` lines without a candidate. Every fifth wording is
    held out for the calibration, so it is measured on wording never seen.
    """
    known = Templates()
    share = min(1.0, BACKGROUND_DOCS / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))
    lines = (docs.where(chosen).select(F.explode(F.split(text_col, "\n")).alias("line"))
             .select(F.substring("line", 1, 400).alias("line")).limit(BACKGROUND_LINES).collect())
    background = [words[:WORDS_BEFORE + WORDS_AFTER] for row in lines
                  if (words := normal_words(row.line)) and not known.find(words)]
    examples = _examples(background, seed)
    held_out = [(words, family) for n, words, family in examples if n % 5 == 4 and n >= 0]
    shown = [(words, family) for n, words, family in examples if n % 5 != 4 or n < 0]

    families = [*NAMES, UNKNOWN]
    weight = {f: 1 / math.sqrt(n) for f, n in pd.Series([f for _, f in shown]).value_counts().items()}
    rows = docs.sparkSession.createDataFrame(
        [(sorted(_grams(words)), float(families.index(f)), weight[f]) for words, f in shown],
        "grams array<string>, label double, weight double").coalesce(1)
    vectors = CountVectorizer(inputCol="grams", outputCol="features", vocabSize=MAX_FEATURES, minDF=2).fit(rows)
    model = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.0005, elasticNetParam=0.3,
                               maxIter=60, standardization=False).fit(vectors.transform(rows))
    learned = LicenseModel(vectors.vocabulary, model.coefficientMatrix.toArray(), model.interceptVector.toArray(),
                           families)
    learned.calibrate(held_out)
    return learned


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``id_col, paragraph, license, probability, similarity``.

    ``paragraph`` is the line, numbered from 0, on which the licence's name or
    sentence begins. Lines up to a blank one belong together, as notices may be
    wrapped. Each name of a licence, and each run of words that holds at least
    ``MIN_SIMILARITY`` of the five-word shingles of a licence's own notice, is
    classified with the words around it. It is a notice if the likeliest class is
    the licence of that template, and not if it is another one or unknown, as for
    names that are only mentioned, or denied.

    Null and empty texts give no rows, repeated rows give theirs repeatedly,
    null ids stay null and other columns are ignored.
    """
    model = model or train(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        for batch in batches:
            found = defaultdict(list)
            for doc_id, text in zip(batch["id"], batch["text"]):
                for notice in shared.value.notices(text or ""):
                    for name, value in zip(("id", "paragraph", "license", "probability", "similarity"),
                                           (doc_id, *notice)):
                        found[name].append(value)
            if found:
                yield pd.DataFrame(found)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInPandas(scan, f"id {kind}, paragraph bigint, license string, probability double, similarity double")
            .withColumnRenamed("id", id_col))
