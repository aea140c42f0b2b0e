"""The language identifier on small made-up texts: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardwatch.llm.languages import UNKNOWN, languages_of

ENDINGS = {"aa": ["ing", "th", "ed", "wh"], "bb": ["ción", "os", "ía", "ñe"], "cc": ["ский", "ов", "ый", "ть"]}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        lang = "aaabbc"[i % 6] * 2
        text = " ".join("".join(rng.choices(ENDINGS[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(3, 60)))
        rows.append((i, text, lang, "s", 0))
    odd = [None, "", " 12 !? ", rows[0][1], rows[0][1].upper(), "ing th " * 40_000]
    rows += [(1000 + i, t, None if i % 2 else "aa", "s", 0) for i, t in enumerate(odd)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, place int").repartition(4)


def test_held_out_texts_are_told_apart(docs):
    got = languages_of(docs, F.col("doc_id") % 3 != 0).withColumnRenamed("lang", "found")
    held = got.join(docs, "doc_id").where("doc_id % 3 = 0 and doc_id < 1000").select("found", "lang", "accepted", got.score).collect()
    assert sum(r.found == r.lang for r in held) >= 0.98 * len(held)
    assert sum(r.accepted for r in held) >= 0.8 * len(held) and all(0 <= r.score <= 1 for r in held)


def test_odd_texts(docs):
    got = {r.doc_id: (r.lang, r.score, r.accepted) for r in languages_of(docs, F.col("doc_id") < 1000).collect()}
    assert got[1000] == got[1001] == got[1002] == (UNKNOWN, 0.0, False)
    assert got[1003] == got[1004] == got[0]
    assert got[1005][0] == "aa"


def test_nothing_to_learn_from(docs):
    got = languages_of(docs.withColumn("lang", F.lit(None).cast("string")), F.lit(True)).collect()
    assert {(r.lang, r.accepted) for r in got} == {(UNKNOWN, False)} and len(got) == 306
    assert languages_of(docs.limit(0), F.lit(True)).collect() == []
