"""Jobs that store what they return, and loads that stop part way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.plans import analytics
from cardwatch.plans.warehouse import Warehouse, scratch_root
from cardwatch.schemas import CLIENTS
from cardwatch.sources.tables import read_replaced, replace_table
from tests.compare import duck, rows_of, sql_rows
from tests.conftest import tables

DAY = dt.date(2020, 5, 1)


def test_listing_from_a_day_without_operations_raises_an_alert(spark):
    ext = jobs.extract(spark, tables("sf0.001"))
    one = ext.where((F.col("batch_date") == F.lit(DAY)) & F.col("passport").isNotNull() & (F.col("oper_result") == "Успешно")).limit(1)
    listed = one.select("passport", F.lit(dt.datetime(2020, 4, 30)).cast("timestamp_ntz").alias("start_dt"), F.lit(dt.date(2020, 4, 30)).alias("batch_date"))
    fresh = one.withColumn("passport_valid_to", F.lit(dt.date(2030, 1, 1))).withColumn("account_valid_to", F.lit(dt.date(2030, 1, 1)))
    assert analytics.all_alerts(fresh, None, [DAY]).count() == 0
    assert analytics.all_alerts(fresh, None, [DAY], listed).count() == 1


def test_a_ledger_entry_that_was_not_finished_counts_for_nothing(spark):
    root = scratch_root(spark)
    os.makedirs(f"{root.removeprefix('file:')}/ledger")
    with open(f"{root.removeprefix('file:')}/ledger/_made-up", "w") as f:
        f.write('{"buckets"')
    wh = Warehouse(spark, root)
    wh.seed({CLIENTS.name: jobs.state(spark, tables("sf0.001"), CLIENTS)})
    assert wh.done() == [] and Warehouse(spark, root).table(CLIENTS).count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_completeness_and_fraud_types(spark, folder):
    con = duck(tables(folder))
    want = """WITH got AS (SELECT source_file, count(*) n FROM (SELECT source_file FROM txn_extract UNION ALL SELECT source_file FROM blacklist_extract) GROUP BY 1),
        told AS (SELECT source_file, sum(row_count)::BIGINT e FROM extract_totals GROUP BY 1)
        SELECT source_file, e, coalesce(n, 0), coalesce(e = coalesce(n, 0), false) FROM told FULL JOIN got USING (source_file)"""
    assert rows_of(jobs.extract_completeness(spark, tables(folder))) == sql_rows(con, want)
    types = rows_of(jobs.fraud_types(spark, tables(folder)))
    assert sorted(r[0] for r in types if r[0]) == [1, 2, 3, 4]
    assert sum(r[2] for r in types) == con.sql("SELECT count(*) FROM report_history").fetchall()[0][0]


def test_each_run_replaces_the_fraud_type_lookup(spark, scratch):
    schema, lookup = "id int, event_type string", f"{scratch}/lookup"
    assert read_replaced(spark, lookup, schema).count() == 0
    replace_table(spark.createDataFrame([(9, "an old label")], schema), lookup)
    before = read_replaced(spark, lookup, schema)
    for _ in range(2):
        jobs.fraud_types(spark, tables("sf0.001"), lookup)
        assert sorted(r.id for r in read_replaced(spark, lookup, schema).collect()) == [1, 2, 3, 4]
    assert [r.id for r in before.collect()] == [9]


def test_workbooks_of_both_kinds_decode(spark):
    folder = tables("sf0.001")
    announced = dict(duck(folder).sql("SELECT source_file, sum(row_count)::BIGINT FROM extract_totals WHERE batch_date > '2020-05-10' GROUP BY 1").fetchall())
    operations = jobs.decode_workbooks(spark, folder)
    listings = jobs.decode_blacklist_workbooks(spark, folder)
    assert operations.where("trans_id is null").count() == 0
    assert abs(operations.count() + listings.count() - sum(announced.values())) <= 0.1 * sum(announced.values())
    assert {r[0] for r in listings.select("batch_date").distinct().collect()} == {dt.date(2020, 5, d) for d in (11, 12, 13)}
    years = listings.where("start_dt is not null").select(F.year("start_dt").alias("y")).distinct().collect()
    assert {r.y for r in years} == {2020}
