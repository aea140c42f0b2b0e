"""The corpus operators against brute-force versions, on small made-up rows.

The rows include NULLs, empty texts, repeats, ties and extra columns whose
names could clash with an operator's own.
"""

from __future__ import annotations

import collections
import io
import itertools
import os
import re
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm.archives import payload_digest, read_packages, write_packages, zip_members
from cardwatch.llm.boilerplate import without_boilerplate
from cardwatch.llm.components import components
from cardwatch.llm.contamination import contamination
from cardwatch.llm.mixing import mix_copies, mixed
from cardwatch.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from cardwatch.llm.quality import accepted, quality_scores
from cardwatch.llm.sharding import sharded
from cardwatch.llm.token_counts import longest_prefix, token_counts
from cardwatch.llm.vector_search import top_k

DOC = "doc_id long, text string, source string, n string, size string, c string, shard string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    """Invented word salad with copies, small edits and a shared passage."""
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n ", "one", "One", "one two three four", "a b c d e", "A  b c\nd e", "é É ß 9 x-y"]
    base = list(rng.choice(words, 60))
    passage = list(rng.choice(words, 25))
    for edits in (0, 0, 1, 1, 1, 2, 2, 3, 6, 12):
        copy = list(base)
        for at in rng.integers(0, 60, edits):
            copy[at] = str(rng.choice(words))
        texts.append(" ".join(copy))
    for n in (5, 20, 40, 80):
        own = list(rng.choice(words, n))
        texts += [" ".join(own + passage), " ".join(own), " ".join(own[1:] + ["new"])]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, [None, "b", "a", "a"][i % 4], "n", "s", "c", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).repartition(3)


def ascii_words(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_reach_the_smallest_node(spark):
    links = [(5, 4), (4, 3), (3, 2), (9, 8), (8, 7), (7, 9), (1, 1), (None, 2), (20, 2), (5, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {3: 2, 4: 2, 5: 2, 20: 2, 8: 7, 9: 7}


def test_near_duplicate_groups_equal_all_pairs(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    sets = {}
    for i, t in texts.items():
        w = ascii_words(t, r"[^\x20\x09-\x0D]+")
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_contamination_equals_a_window_search(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    items = [(1, texts[19]), (2, "nothing of this kind"), (3, texts[9]), (4, None), (5, ""), (6, "A, b. c!"), (10, " ".join((texts[9] or "").split()[5:30]))]
    windows = collections.defaultdict(set)
    word = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    for i, t in items:
        w = ascii_words(t, word)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(i))
    want = {}
    for i, t in texts.items():
        w, hit, ids = ascii_words(t, word), set(), set()
        for window, who in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= who
        want[i] = (len(w), len(hit), len(ids), sorted(ids), bool(hit))
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {r.doc_id: tuple(r)[1:6] for r in contamination(docs, table).collect()} == want
    assert not any(r.contaminated for r in contamination(docs, table.limit(0)).collect())


def test_proximity_matches_ignore_order_and_changed_words(spark):
    item = "a b c rare d e f g h i j k l m n".split()
    changed = ["other" if w == "rare" else w for w in item]
    texts = ["x c b a rare d e y", "rare z z z z", " ".join(["z", *changed, "z"]), "n m l k j i", None, "q " * 30_000 + " ".join(item)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c rare d e"), (8, " ".join(item)), (9, "rare")], "item_id long, text string")
    got = {r.doc_id: (r.item_ids, r.near_item_ids, r.n_hit) for r in contamination(docs, items).collect()}
    assert got == {0: (["9"], ["7"], 1), 1: (["9"], [], 1), 2: (["8"], ["7"], 11), 3: ([], [], 0), 4: ([], [], 0), 5: (["7", "8", "9"], [], 15)}


def test_mix_meets_targets_and_limits(docs):
    rows = mix_copies(docs, [3.0, 1.0, 2.0]).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    assert len(rows) == len(source) and all(0 <= r.taken <= 2 * r.size for r in rows)
    by = collections.defaultdict(list)
    for r in rows:
        by[source[r.doc_id]].append(r)
    total = sum(r.size for r in rows)
    assert sum(g[0].target for g in by.values()) == pytest.approx(1.5 * total)
    for group in by.values():
        assert group[0].source_size == sum(r.size for r in group) and group[0].target <= 2 * group[0].source_size
        assert abs(sum(r.taken for r in group) - group[0].target) <= max(r.size for r in group)
    again = {(r.doc_id, r.copies) for r in mix_copies(docs.repartition(5), [3.0, 1.0, 2.0]).collect()}
    assert again == {(r.doc_id, r.copies) for r in rows}
    whole = mixed(docs, [3.0, 1.0, 2.0])
    assert whole.columns == docs.columns and whole.count() == sum(r.copies for r in rows)


@pytest.mark.parametrize("share", [5 / 3, 0.4])
def test_mix_meets_the_target_of_very_uneven_documents(spark, share):
    long = spark.createDataFrame([(-1, "w " * 30_000, "a")], "doc_id long, text string, source string")
    short = spark.range(7_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), 10).alias("text"), F.lit("a").alias("source"))
    rows = mix_copies(long.union(short), [1.0], share).collect()
    assert rows[0].target == pytest.approx(100_000 * share)
    assert abs(sum(r.taken for r in rows) - rows[0].target) <= 10


def test_shards_are_gapless_and_grow_by_moves_into_the_new_one(spark):
    keys = spark.createDataFrame([(i % 900 if i % 50 else None, "old") for i in range(1000)], "k long, shard string")
    now, more = (sharded(keys, "k", [2.0, 1.0, 1.0, 0.0][:n] + [1.0] * (n - 4)).collect() for n in (4, 5))
    slots = collections.defaultdict(list)
    for r in now:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and 3 not in slots
    assert 380 < len(slots[0]) < 620
    before = {r.k: r.shard for r in now}
    assert all(r.shard in (before[r.k], 4) for r in more)


def test_quality_is_learnt_from_positives_and_the_prior(spark):
    rng = np.random.default_rng(3)
    words = ["alpha", "beta", "gamma", "delta", "of", "the", "and"]
    texts = [" ".join(rng.choice(words, 40)) + "." if i % 4 else " ".join(w + "$$$" for w in rng.choice(words, 40)) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(600, None), (601, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 600, 3)], "doc_id long, quality int")
    held_out = F.col("doc_id") % 5 == 0
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels, ~held_out).collect()}
    assert len(scores) == 602 and scores[600] == scores[601] and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 4 > 0) for i in range(0, 600, 5)]
    assert np.mean(right) > 0.95
    assert accepted(docs, labels.limit(0), F.lit(True)).count() == 602


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_token_counts_equal_the_library_for_every_prefix(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    texts = [None, "", "Don't we'll  \n\n<|endoftext|>x", "   é日本 🙂!!  a23", "the theory of everything's end<|end", "\t\n mixed ЖЖ 　 ws "]
    rows = token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), TOKENIZER, prefixes=True)
    rows = rows.withColumn("fits", longest_prefix(F.col("prefix_tokens"), 3))
    for r in rows.collect():
        text = texts[r.doc_id] or ""
        want = [len(library.encode(text[:i], add_special_tokens=False)) for i in range(len(text) + 1)]
        assert (r.prefix_tokens, r.n_tokens, r.n_bytes) == (want, want[-1], len(text.encode()))
        assert r.fits == max(i for i, n in enumerate(want) if n <= 3)


def test_top_k_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.normal(size=8).round(1)]) for i in range(700)] + [(i, [0.5] * 8) for i in range(700, 1300)]
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [float("inf")] * 8), (None, [1.0] * 8)]
    got = top_k(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 100 == 0).collect()
    m = np.floor(256 * np.array([v for _, v in vectors], dtype=np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 1300, 100):
        best = [int(j) for j in np.lexsort((np.arange(1300), -(m @ m[q]))) if j != q][:5]
        want += [(q, k + 1, j, int(m[j] @ m[q])) for k, j in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_archives_round_trip(spark):
    html = ["<p>é</p>", None, "", "<p>é</p>", "long " * 50_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in read_packages(write_packages(pages.repartition(2))).collect()}
    for i, h in enumerate(html):
        first = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), payload_digest(payload))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert got[i].payload == (payload if first == i else None)
    assert read_packages(write_packages(pages.limit(0))).count() == 0


def test_zip_directory_finds_stored_members():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as z:
        for name in ("a.txt", "dir/é.txt"):
            with z.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 3)
        z.comment = b"a remark"
    data = file.getvalue()
    assert {m.name: data[m.offset : m.offset + m.size] for m in zip_members(file, len(data))} == {n: n.encode() * 3 for n in ("a.txt", "dir/é.txt")}
    with pytest.raises(ValueError):
        zip_members(io.BytesIO(b"no archive"), 10)


def test_boilerplate_counts_different_sites_exactly(spark):
    rows = [(i, f"own line number {i}\nSubscribe to  our letter\nshared by four sites\nok", f"site{i % 5 if i else 0}") for i in range(20)]
    rows = [(i, t if s != "site4" else t.replace("shared by four sites", "not the same here"), s) for i, t, s in rows] + [(20, None, "site1"), (21, "subscribe to our letter", None)]
    got = {r.doc_id: (r.text, r.n_removed) for r in without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("source")).collect()}
    assert got[1] == ("own line number 1\nshared by four sites", 2)
    assert got[20] == (None, 0) and got[21] == ("", 1)


def test_boilerplate_removes_short_lines_and_keeps_blank_ones(spark):
    rows = [(i, f"Read more\n\n版权所有\n \nown{i}", f"site{i}") for i in range(5)]
    got = without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), F.col("source")).collect()
    assert {(r.doc_id, r.text, r.n_removed) for r in got} == {(i, f"\n \nown{i}", 2) for i in range(5)}
