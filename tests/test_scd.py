"""Change detection and merge: ledger cases, and the two merge plans agree."""

from __future__ import annotations

import datetime as dt

import pytest

from cardwatch import jobs
from cardwatch.operators import scd
from cardwatch.operators.latest import latest_rows
from cardwatch.plans import analytics
from cardwatch.schemas import CLIENTS, ENTITIES
from tests.compare import rows_of
from tests.conftest import tables
from tests.rows import extract, ts

D1, D2, D3 = dt.date(2020, 5, 1), dt.date(2020, 5, 2), dt.date(2020, 5, 3)
T0 = dt.datetime(2020, 4, 1, 12, 0)


def client_state(spark, rows):
    full = [
        (r.get("client_id", "K1"), r.get("last_name", "Ivanov"), "Ivan", "Ivanovich", dt.date(1980, 1, 1),
         "1111 222222", dt.date(2030, 1, 1), r.get("phone", "+70000000000"), T0, None, r.get("deleted_flg", 0))
        for r in rows
    ]
    return spark.createDataFrame(full, CLIENTS.schema)


def by_key(df, key="client_id"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_latest_wins_and_ties_go_to_greater_trans_id(spark):
    ext = extract(spark, [
        dict(trans_id="1", date=ts(1, 10), phone="p1"),
        dict(trans_id="2", date=ts(1, 11), phone="p2"),
        dict(trans_id="4", client="K2", date=ts(1, 10), phone="q1"),
        dict(trans_id="3", client="K2", date=ts(1, 10), phone="q2"),
    ])
    got = by_key(latest_rows(ext, CLIENTS))
    assert got["K1"]["phone"] == "p2" and got["K2"]["phone"] == "q1"


def test_null_date_key_is_present_but_brings_nothing(spark):
    state = client_state(spark, [dict(client_id="K1", phone="old")])
    ext = extract(spark, [dict(trans_id="1", date=None, phone="new")])
    assert scd.changes(state, ext, CLIENTS, [], D1).count() == 0
    assert by_key(scd.merge(state, ext, CLIENTS, [D1]))["K1"]["phone"] == "old"


def test_change_from_null_needs_null_safe(spark):
    state = client_state(spark, [dict(client_id="K1", phone=None)])
    ext = extract(spark, [dict(trans_id="1", date=ts(1, 10), phone="+71111111111")])
    assert scd.changes(state, ext, CLIENTS, [], D1).count() == 0
    safe = scd.changes(state, ext, CLIENTS, [], D1, scd.MergeOptions(null_safe=True)).collect()
    assert [r["change"] for r in safe] == ["update"]


def test_total_change_is_an_update(spark):
    state = client_state(spark, [dict(client_id="K1", last_name="Petrov", phone="old")])
    ext = extract(spark, [dict(trans_id="1", date=ts(1, 10))])
    assert [r["change"] for r in scd.changes(state, ext, CLIENTS, [], D1).collect()] == ["update"]


def test_vanish_and_return_keeps_create_dt(spark):
    state = client_state(spark, [dict(client_id="K1")])
    ext = extract(spark, [
        dict(trans_id="1", day=1, date=ts(1, 10)),
        dict(trans_id="2", day=2, client="K9", date=ts(2, 10)),
        dict(trans_id="3", day=3, date=ts(3, 10), phone="new"),
    ])
    flags = [by_key(scd.merge(state, ext, CLIENTS, days))["K1"] for days in ([D1], [D1, D2], [D1, D2, D3])]
    assert [f["deleted_flg"] for f in flags] == [0, 1, 0]
    assert all(f["create_dt"] == T0 for f in flags)
    assert flags[1]["update_dt"] == dt.datetime(2020, 5, 2, 23)


def test_stay_absent_restamps_unless_told_not_to(spark):
    state = client_state(spark, [dict(client_id="K1")])
    ext = extract(spark, [dict(trans_id="1", day=d, client="K9", date=ts(d, 10)) for d in (1, 2, 3)])
    assert by_key(scd.merge(state, ext, CLIENTS, [D1, D2, D3]))["K1"]["update_dt"] == dt.datetime(2020, 5, 3, 23)
    kept = scd.merge(state, ext, CLIENTS, [D1, D2, D3], scd.MergeOptions(restamp=False))
    assert by_key(kept)["K1"]["update_dt"] == dt.datetime(2020, 5, 1, 23)


def test_old_file_merged_last_wins(spark):
    state = client_state(spark, [dict(client_id="K1")])
    ext = extract(spark, [dict(trans_id="1", day=1, date=ts(1, 10), phone="day1"),
                          dict(trans_id="2", day=2, date=ts(2, 10), phone="day2")])
    assert by_key(scd.merge(state, ext, CLIENTS, [D2, D1]))["K1"]["phone"] == "day1"


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda e: e.name)
def test_daily_join_merge_equals_fold(spark, entity):
    folder = tables("odd")
    ext = jobs.extract(spark, folder)
    days = analytics.batch_schedule(ext)[:3]
    st = jobs.state(spark, folder, entity)
    stepwise = st
    for d in days:
        stepwise = spark.createDataFrame(scd.merge_day(stepwise, ext, entity, d).collect(), entity.schema)
    assert rows_of(stepwise) == rows_of(scd.merge(st, ext, entity, days))
