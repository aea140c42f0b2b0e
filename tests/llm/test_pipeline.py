"""The stages from raw documents to shards, on made-up rows with NULLs, repeats and no rows at all."""

from __future__ import annotations

import collections

import pytest

import corpus_pipeline
from cardwatch.llm.mixing import mix_copies, mixed

DOC = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    passage = " ".join(f"secret{i}" for i in range(12))
    texts = [None, "", "one", *[" ".join(f"w{(i * k) % 97}" for k in range(3, 40)) for i in range(1, 30)], f"a b {passage} c"]
    rows = [(None if i == 5 else i // 2, t, "en", [None, "a", "b"][i % 3], 1) for i, t in enumerate(texts * 2)]
    return spark.createDataFrame(rows, DOC).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("i1", " ".join(f"secret{i}" for i in range(12))), ("i2", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_repeated_and_missing_ids_get_exactly_the_planned_copies(docs):
    planned = mix_copies(docs, [3.0, 1.0, 2.0])
    whole = mixed(docs, [3.0, 1.0, 2.0])
    assert whole.columns == docs.columns
    want = collections.Counter()
    for r in planned.collect():
        want[r.doc_id] += r.copies
    assert collections.Counter(r.doc_id for r in whole.collect()) == +want


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_none(spark, docs, tables, name, stage):
    kept = stage(spark, docs, tables)
    assert kept.columns[: len(docs.columns)] == docs.columns
    given = {tuple(r) for r in docs.collect()}
    rows = [tuple(r)[: len(docs.columns)] for r in kept.collect()]
    assert rows and set(rows) <= given
    if name == "drop_contaminated":
        assert not any("secret" in (r[1] or "") for r in rows)
        assert sum("secret" not in (r.text or "") for r in docs.collect()) - len(rows) <= 2  # rows that share the id
    if name == "assign_shards":
        assert len(rows) == docs.count()
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_whole_run(spark, tables):
    got = corpus_pipeline.run(spark, tables)
    assert got.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"] and {"shard", "slot"} <= set(got.columns)
