"""What large extracts cost: rows are not shuffled or sorted whole where a part of them is enough. All rows are made up."""

from __future__ import annotations

import re

from cardwatch.operators import quality, rules
from cardwatch.sources.tables import folders_side_by_side, read_in_small_pieces, write_staged
from tests.compare import rows_of
from tests.rows import extract, ts


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeats_are_found_by_exact_values(spark):
    rows = [dict(trans_id="1", date=ts(1, 9), city="a", address=None), dict(trans_id="1", date=ts(1, 9), city=None, address="a"),
            dict(trans_id="1", date=ts(1, 9), city="a ", address=None), dict(trans_id="2", date=None, city="1:a", address="")]
    ext = extract(spark, rows + rows[:1] * 2 + rows[3:])
    assert [(r.trans_id, r.copies) for r in quality.duplicate_rows(ext).orderBy("trans_id").collect()] == [("1", 3), ("2", 2)]
    dealt_by = re.search(r"hashpartitioning.*", plan(quality.duplicate_rows(ext)))[0]
    assert "trans_id" in dealt_by and "address" not in dealt_by


def test_windows_shuffle_each_column_once(spark):
    ext = extract(spark, [dict(trans_id="1", date=ts(1, 9))])
    for found in (rules.city_hop_pairs(ext, operations=True), rules.probe_runs(ext, operations=True)):
        assert "struct(trans_id" not in plan(found).split("Exchange")[-1]


def test_a_days_rows_are_shared_among_tasks(spark, scratch):
    """One day lies in one stretch of a table that is large as a whole."""
    rows = spark.range(0, 3_000_000, 1, 1).selectExpr("id", "sha2(string(id), 256) AS text", "id div 1000000 AS day")
    rows.write.option("parquet.block.size", 8 << 20).parquet(f"{scratch}/rows")
    one_day = spark.read.parquet(f"{scratch}/rows").where("day = 1")

    def busy() -> int:
        return spark.read.parquet(f"{scratch}/rows").where("day = 1").selectExpr("spark_partition_id() AS p").distinct().count()

    name = "spark.sql.files.maxPartitionBytes"
    before, usual = spark.conf.get(name), busy()
    with read_in_small_pieces(spark):
        with read_in_small_pieces(spark):
            pass
        assert busy() > usual
    assert spark.conf.get(name) == before and one_day.count() == 1_000_000


def test_only_accounts_with_enough_declines_are_ordered(spark):
    found = plan(rules.probe_runs(extract(spark, [dict(trans_id="1", date=ts(1, 9))])))
    assert "LeftSemi" in found[found.index("Window") :]


def test_staging_by_day_keeps_rows_and_settings(spark, scratch):
    ext = extract(spark, [dict(trans_id=str(i), date=ts(1 + i % 9, 9), day=1 + i % 9) for i in range(60)]).drop("source_file")
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    write_staged(ext.coalesce(1), f"{scratch}/staged", 3)
    assert spark.conf.get(name) == before
    with folders_side_by_side(spark):
        assert int(spark.conf.get(name)) >= 9
    assert rows_of(spark.read.schema(ext.schema).parquet(f"{scratch}/staged")) == rows_of(ext)
