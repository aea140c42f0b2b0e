"""Importance resampling against a direct computation, and the checksums behind it."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.llm.resampling import WordRuns, importance_sample
from cardwatch.llm.shingles import text_blocks

BUCKETS = 97


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs(text: str | None, longest: int) -> list[str]:
    w = words(text)
    return [" ".join(w[i : i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aZ9 é.文-"), max_size=40), max_size=6))
def test_checksums_of_word_runs_follow_from_running_ones(texts):
    for row, data, ends in text_blocks(pa.array(texts, pa.string())):
        for n in (1, 2, 3):
            crcs, owner = WordRuns(data, ends).runs(n)
            want = [(i, zlib.crc32(" ".join(w[k : k + n]).encode())) for i, t in enumerate(texts[row : row + len(ends)]) for w in [words(t)] for k in range(len(w) - n + 1)]
            assert list(zip(owner.tolist(), crcs.tolist())) == want


def expected(docs: list[tuple], target: list[str | None], longest: int, percent: int) -> list[tuple]:
    def bucket(run: str) -> int:
        return zlib.crc32(run.encode()) % BUCKETS

    s = collections.Counter(bucket(r) for _, t in docs for r in runs(t, longest))
    t = collections.Counter(bucket(r) for x in target for r in runs(x, longest))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS)))) for b in range(BUCKETS)]
    rows = []
    for i, text in docs:
        found = [gain[bucket(r)] for r in runs(text, longest)]
        h = int(hashlib.sha256(f"x:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(found) // len(found) if found else 0
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words(text)) >= 3))
    ranked = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = [r[:4] for r in ranked[: percent * len(ranked) // 100]]
    rank = {r: n for n, r in enumerate(drawn, 1)}
    return sorted(((*r[:4], rank.get(r[:4])) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_sample_equals_direct_computation(spark, longest):
    texts = [None, "", "One", "a b c", "A b, c!", "the cat sat on the mat", "été 9 文 x", "z " * 5000, "a b c d e f g", "mat cat hat bat"]
    docs = [(i, t) for i, t in enumerate(texts * 3)] + [(None, "a b c d")]
    # Extra columns bear the names that the operator uses for itself.
    frame = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in docs], "doc_id long, text string, score string, bucket string, n string").repartition(4)
    target = ["the cat sat", None, "", "cat hat"]
    items = spark.createDataFrame([(f"i{n}", t) for n, t in enumerate(target)], "item_id string, text string")
    got = importance_sample(frame, items, "item_id", longest, BUCKETS, 40, 3, "x")
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, longest, 40)


def test_repeated_rows_share_a_score_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 4, "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    got = importance_sample(docs, items, "item_id", percent=50, least_words=1).collect()
    assert len({r.score for r in got}) == 1 and sorted(r["rank"] or 0 for r in got) == [0, 0, 1, 2]
    assert importance_sample(docs.limit(0), items, "item_id").collect() == []
