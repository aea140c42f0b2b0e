"""What the stored warehouse keeps, refuses, redoes and shares between loaders.

The extracts are small and made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import threading

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardwatch.operators import scd
from cardwatch.operators.report import report_changes
from cardwatch.plans.ledger import LoadedMeanwhile, claim_next
from cardwatch.plans.views import load_log, table_changes
from cardwatch.plans.warehouse import CutOffExtract, LoadOptions, Warehouse
from cardwatch.schemas import CLIENTS, ENTITIES
from tests.compare import rows_of
from tests.rows import extract, ts

SEEN = {1: ("K1", "K2", "K3"), 2: ("K1",), 3: ("K2", "K4"), 4: ("K1", "K4"), 5: ("K3",), 6: ("K1", "K2")}


def day(n: int) -> dt.date:
    return dt.date(2020, 5, n)


@pytest.fixture(scope="module")
def operations(spark):
    """Six days on which clients come and go; K4 changes its phone, and K3 comes back without a time."""
    late = dt.date(2020, 4, 1)
    rows = [
        dict(day=d, date=None if (d, k) == (5, "K3") else ts(d, 10 + i), trans_id=f"{d}-{k}", client=k, account=f"A{k}", card=f"C{k}", phone=str(d) if k == "K4" else "7", passport=k, passport_valid_to=late)
        for d, clients in SEEN.items() for i, k in enumerate(clients)
    ]
    return extract(spark, rows).cache()


@pytest.fixture(scope="module")
def listings(spark):
    rows = [(f"P{d}", ts(d, 9), day(d)) for d in SEEN for _ in range(2)]
    return spark.createDataFrame(rows, "passport string, start_dt timestamp_ntz, batch_date date")


@pytest.fixture(scope="module")
def loaded(spark, operations, listings, tmp_path_factory):
    """All six days, with whole tables stored again after every second load."""
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")), compact_after=2)
    wh.seed({})
    wh.load_all(operations, listings, [day(d) for d in SEEN])
    return wh


@pytest.mark.parametrize("merge", [scd.MergeOptions(), scd.MergeOptions(restamp=False), scd.MergeOptions(delete_missing=False)])
def test_tables_read_as_of_any_day_equal_a_full_merge(spark, operations, scratch, merge):
    wh = Warehouse(spark, scratch)
    wh.seed({})
    for d in SEEN:
        wh.write_entity(CLIENTS, day(d), operations, LoadOptions(merge))
        wh.mark_done(day(d), LoadOptions(merge))
    for d in (1, 3, 6):
        want = scd.merge(None, operations, CLIENTS, [day(x) for x in range(1, d + 1)], merge)
        assert rows_of(Warehouse(spark, scratch).table(CLIENTS, day(d))) == rows_of(want), d


def test_whole_tables_stored_on_the_way_change_no_row(loaded, operations):
    assert [b.day for b in loaded.state().bases] == [None, day(2), day(4), day(6)]
    for d in (1, 4, 5, 6):
        for e in ENTITIES:
            assert rows_of(loaded.table(e, day(d))) == rows_of(scd.merge(None, operations, e, [day(x) for x in range(1, d + 1)])), (d, e.name)


def test_a_day_writes_rows_of_its_own_keys_only(spark, loaded):
    load = loaded.state().loads[1]
    assert rows_of(spark.read.parquet(f"{loaded.root}/clients/load={load.folder}").select("client_id")) == [("K1",)]


def test_whole_tables_are_read_without_merging_loads(loaded):
    for e in ENTITIES:
        plan = loaded.table(e, day(5))._jdf.queryExecution().executedPlan().toString()
        assert ("Aggregate" in plan) == (e.name == "transactions"), e.name


def test_stored_rows_are_not_shuffled_by_a_merge(spark, loaded, operations):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = scd.merge_day(loaded.table(CLIENTS, day(5)), operations, CLIENTS, day(6), present_only=True)
        plan = merged._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    depth = [len(re.match(r"[\s:+-]*", line)[0]) for line in plan]
    at = next(i for i, line in enumerate(plan) if "FileScan" in line and "clients" in line)
    above = [plan[i] for i in range(at) if depth[i] < min(depth[i + 1 : at + 1])]
    assert any("Join" in line for line in above) and not any("Exchange" in line for line in above)


def test_a_merge_shuffles_the_extract_once(spark, operations, scratch):
    wh = Warehouse(spark, scratch)
    wh.seed({})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for e in ENTITIES:
            merged = scd.merge_day(wh.table(e), operations, e, day(1), present_only=True)
            assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1, e.name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_a_cut_off_day_is_refused_and_loads_once_it_is_whole(spark, operations, listings, scratch):
    wh = Warehouse(spark, scratch)
    wh.seed({})
    announced = {day(d): (len(SEEN[d]), 2) for d in (1, 2, 3)} | {day(4): (2, None)}
    cut = operations.where("trans_id <> '3-K4'")
    wh.load_all(cut, listings, [day(d) for d in (1, 3, 4)], announced=announced)
    assert wh.done() == [day(1)] and wh.table(CLIENTS).where("deleted_flg = 1").isEmpty()
    assert rows_of(wh.refusals().where("reason is not null").select("batch_date", "file_kind", "expected", "received", "reason")) == [
        (day(3), "operations", 2, 1, "1 rows are missing"), (day(4), "listings", None, 2, "no row count was announced")]
    with pytest.raises(CutOffExtract, match="1 rows are missing"):
        wh.daily_load(day(3), cut, listings, announced=(2, 2))
    wh.daily_load(day(3), operations, listings, announced=(1, 2))
    assert wh.done() == [day(1), day(3)]


def test_a_redelivered_day_leaves_what_it_would_have_left_at_first(spark, operations, listings, loaded, scratch):
    wh = Warehouse(spark, scratch, compact_after=2)
    wh.seed({})
    before = wh.load_all(operations.where("trans_id <> '3-K4'"), listings, [day(d) for d in SEEN if d != 4])
    old = rows_of(before)
    wh.reload(day(3), operations, listings)
    wh.daily_load(day(4), operations, listings)  # a day that comes late takes its place
    assert wh.done() == loaded.done()
    for e in ENTITIES:
        assert rows_of(wh.table(e)) == rows_of(loaded.table(e)), e.name
    assert rows_of(wh.report_rows()) == rows_of(loaded.report_rows())
    assert rows_of(wh.blacklist()) == rows_of(loaded.blacklist())
    assert rows_of(before) == old
    changes = rows_of(report_changes(before, wh.report_rows()))
    assert sorted((c[0], c[2]) for c in changes) == [("added", "K1"), ("added", "K4"), ("added", "K4")]


def test_a_reload_stores_only_the_new_extract(spark, operations, listings, loaded, scratch):
    """Also after older days were removed: what later days sent is kept as long as a reload may need it."""
    wh = Warehouse(spark, scratch, compact_after=2)
    wh.seed({})
    wh.load_all(operations.where("trans_id <> '5-K3'"), listings, [day(d) for d in SEEN], keep=3)
    wh.keep_days(3)
    before = set(os.listdir(f"{scratch}/extracts"))
    wh.reload(day(5), operations, listings)
    assert [n[:10] for n in set(os.listdir(f"{scratch}/extracts")) - before] == ["2020-05-05"]
    for e in ENTITIES:
        assert rows_of(wh.table(e)) == rows_of(loaded.table(e)), e.name
    assert rows_of(wh.report_rows()) == rows_of(loaded.report_rows())
    assert rows_of(wh.blacklist()) == rows_of(loaded.blacklist())


def test_only_the_latest_days_stay_readable(spark, operations, listings, loaded, scratch):
    wh = Warehouse(spark, scratch, compact_after=2)
    wh.seed({})
    wh.load_all(operations, listings, [day(d) for d in SEEN], keep=2)
    assert wh.readable_days() == [day(5), day(6)] and wh.done() == loaded.done()
    assert rows_of(table_changes(wh)) == rows_of(table_changes(loaded).where(F.col("batch_date") >= F.lit(day(5))))
    with pytest.raises(ValueError, match="kept from 2020-05-05"):
        wh.table(CLIENTS, day(4))
    kept = {n for n in os.listdir(f"{scratch}/clients") if n.startswith("load=")}
    assert not any(n.startswith(("load=initial", "load=2020-05-01", "load=2020-05-02")) and not n.endswith("base") for n in kept)
    assert rows_of(wh.report_rows()) == rows_of(loaded.report_rows())


def test_two_loaders_share_the_days(spark, operations, listings, loaded, scratch):
    Warehouse(spark, scratch).seed({})
    loaders = [threading.Thread(target=Warehouse(spark, scratch).load_waiting, args=(operations, listings, [day(d) for d in SEEN])) for _ in range(2)]
    for x in loaders:
        x.start()
    for x in loaders:
        x.join()
    wh = Warehouse(spark, scratch)
    assert wh.done() == [day(d) for d in SEEN]
    assert rows_of(load_log(wh)) == rows_of(load_log(loaded))


def test_a_dead_loaders_claim_is_taken_over_and_its_late_change_refused(spark, operations, scratch):
    slow, quick = Warehouse(spark, scratch), Warehouse(spark, scratch)
    slow.seed({})
    version = slow.state().version
    assert claim_next(spark, scratch, version, patience=2)  # never renewed: its holder is gone
    slow.write_entity(CLIENTS, day(1), operations)
    assert claim_next(spark, scratch, version, patience=2)
    quick.write_entity(CLIENTS, day(1), operations)
    quick.mark_done(day(1))
    with pytest.raises(LoadedMeanwhile):
        slow.mark_done(day(1))
    assert claim_next(spark, scratch, version, patience=2) is None
    assert Warehouse(spark, scratch).done() == [day(1)]


def test_stored_extracts_have_dictionaries_only_where_values_repeat(spark, listings, scratch):
    wh = Warehouse(spark, scratch)
    wh._receive(day(1), extract(spark, [dict(date=ts(1, 10))] * 800), listings, LoadOptions())
    folder = next(f"{scratch}/extracts/{n}" for n in os.listdir(f"{scratch}/extracts"))
    files = [pq.ParquetFile(f"{folder}/{n}").metadata for n in os.listdir(folder) if n.endswith(".parquet")]
    columns = [f.row_group(g).column(c) for f in files for g in range(f.num_row_groups) for c in range(f.num_columns)]
    coded = {c.path_in_schema for c in columns if any("DICTIONARY" in e for e in c.encodings)}
    assert "city" in coded and not coded & {"trans_id", "date", "card", "account", "client", "passport", "phone", "amount"}
