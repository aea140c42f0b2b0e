"""Licences in documents against a search of every stretch of every text, on made-up documents."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from cardwatch.llm.licenses import NOTICES, license_templates, license_texts

TEXTS = dict(license_templates()[len(NOTICES) :])


def prose(n: int, seed: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(["of", "the", "to", "any", "software", "and", "river", "stone", "use", "in"], n))


def likeness_anywhere(text: str, template: str) -> float:
    """The highest Dice coefficient of a template and any stretch of a text as long as it."""
    words, own = (re.findall(r"[^\W_]+", t.lower()) for t in (text, template))
    pairs, target = [*zip(words, words[1:])], Counter(zip(own, own[1:]))
    size = len(own) - 1
    best = 0.0
    for i in range(1 - size, len(pairs)):
        stretch = Counter(pairs[max(i, 0) : i + size])
        best = max(best, 2 * (stretch & target).total() / (stretch.total() + size))
    return best


def changed(text: str, share: float, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("changed" if rng.random() < share else w for w in text.split())


def found(spark, texts, **options):
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], "doc_id long, text string, license string, key string")
    return license_texts(docs.repartition(3), **options).collect()


def test_whole_texts_are_found_inside_longer_documents(spark):
    texts = [f"{prose(40, i)}\n{text}\n{prose(30, i + 99)}" for i, text in enumerate(TEXTS.values())]
    longest = {}
    for r in found(spark, texts):
        longest[r.doc_id] = max(longest.get(r.doc_id, (0, "")), (r.n_words, r.license, r.first_word, r.likeness))
    assert {i: v[1:] for i, v in longest.items()} == {i: (name, 40, 1.0) for i, name in enumerate(TEXTS)}


def test_one_template_at_a_time_equals_a_search_of_every_stretch(spark):
    for name, template in [("mit", TEXTS["mit"]), ("isc", TEXTS["isc"]), ("notice", "Released under the MIT License.")]:
        texts = [f"{prose(20, i)} {changed(template, share, i)} {prose(20, i + 50)}" for i, share in enumerate([0, 0, 0.03, 0.05, 0.3, 0.5])]
        words = template.split()
        texts += [prose(300, 7), " ".join(words[: len(words) // 2]), " ".join(words[3:]), f"{template} {template}", template.replace(" ", "\n * ")]
        want = {i for i, t in enumerate(texts) if likeness_anywhere(t, template) >= 0.8}
        assert {r.doc_id for r in found(spark, texts, templates=[(name, template)])} == want


def test_notices_inside_lines_and_odd_rows(spark):
    texts = [None, "", "reserved", "(c) 2021 Acme Ltd. All rights reserved. Released under  the\nMIT license!", "all rights, all rights reserved", "all rights", "Licensed under CC BY-NC 4.0"]
    got = {(r.doc_id, r.license, r.first_word, r.n_words) for r in found(spark, texts)}
    assert got == {(3, "all-rights-reserved", 4, 3), (3, "mit", 7, 5), (4, "all-rights-reserved", 2, 3), (6, "cc-by-nc-4.0", 0, 7)}


def test_repeated_rows_long_texts_and_no_rows(spark):
    notice = "All rights reserved. "
    docs = spark.createDataFrame([(1, notice), (1, notice), (None, notice), (None, "x"), (2, notice * 20_000)], "doc_id long, text string")
    counts = Counter(r.doc_id for r in license_texts(docs).collect())
    assert counts == {1: 1, None: 1, 2: 20_000}
    assert license_texts(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["bsd-2-clause", "bsd-3-clause"])
def test_similar_licences_are_told_apart(spark, name):
    assert [r.license for r in found(spark, [TEXTS[name]])] == [name]
