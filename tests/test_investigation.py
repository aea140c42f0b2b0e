"""What follows an alert: its operations, the terminals and the passports behind it. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cardwatch import jobs
from cardwatch.operators import rules
from cardwatch.operators.investigation import alert_operations, compromised_terminals, late_blacklist_hits
from tests.compare import rows_of
from tests.conftest import tables
from tests.rows import DECLINED, extract, ts


def test_each_hit_names_its_operations(spark):
    old = dt.date(2020, 1, 1)
    ext = extract(spark, [
        dict(trans_id="h1", date=ts(1, 9), city="A", card="X ", account="A1"), dict(trans_id="h2", date=ts(1, 9, 30), city="B", account="A1"),
        dict(trans_id="h2", date=ts(1, 9, 30), city="B", account="A1"),
        *[dict(trans_id=f"p{i}", date=ts(1, 12, i), amount=9 - i, account="A2", client="K2", oper_result=DECLINED if i < 3 else "Успешно") for i in range(4)],
        dict(trans_id="e", date=ts(1, 15), passport_valid_to=old, account_valid_to=old, client=None, account="A3", terminal=None),
    ])
    got = rules.hit_operations(ext)
    assert {(r.rule, r.client, r.trans_id) for r in got.collect()} == {
        (3, "K1", "h1"), (3, "K1", "h2"), *[(4, "K2", f"p{i}") for i in range(4)], (1, None, "e"), (2, None, "e")}
    assert got.count() == 8 and got.where("trans_id = 'h1'").first().card == "X "
    alerts = rules.latest_hits(rules.fraud_hits(ext)).withColumn("passport", F.lit("P"))
    assert alert_operations(alerts, ext).count() == 6  # hits without a client raise no alert


def test_every_appended_alert_has_operations(spark):
    folder = tables("sf0.001")
    found = jobs.alert_operations(spark, folder).select("batch_date", "client", "rule").distinct().count()
    report = jobs.replay_all_batches(spark, folder).count() - jobs.history_report(spark, folder).count()
    assert found == report


def test_terminals_used_before_misuse(spark):
    ext = extract(spark, [
        dict(trans_id="1", date=ts(1, 8), terminal="T0", card=" C1", account="A1"),
        dict(trans_id="2", date=ts(1, 20), terminal="T1", card="C1", account="A1", city="A"),
        dict(trans_id="3", date=ts(1, 20, 10), terminal="T2", card="C1 ", account="A1", city="B"),
        dict(trans_id="4", date=ts(2, 8), terminal="T0", card="C2", account="A2", day=2), dict(trans_id="5", date=None, terminal="T9", card="C1"),
        dict(trans_id="6", date=ts(1, 7), terminal="T0", card="  ", account="A6"), dict(trans_id="7", date=ts(1, 7), terminal=None, card="C1", account="A7"),
    ])
    assert rows_of(compromised_terminals(ext)) == [("T0", 2, 1, 0.5), ("T1", 1, 1, 1.0)]
    assert compromised_terminals(ext.limit(0)).count() == 0


def test_blacklist_hits_that_daily_runs_miss(spark):
    def listed(passport, day, received):
        return (passport, day and ts(day, 15), dt.date(2020, 5, received), "f")

    ext = extract(spark, [
        dict(trans_id="known", date=ts(3, 9), passport="11 1", day=3), dict(trans_id="spaces", date=ts(3, 9), passport="1 11", day=3),
        dict(trans_id="late", date=ts(2, 9), passport="222", day=2), dict(trans_id="late", date=ts(2, 9), passport="222", day=2),
        dict(trans_id="before", date=ts(1, 23), passport="222", day=1), dict(trans_id="blank", date=ts(3, 9), passport=" ", day=3),
        dict(trans_id="none", date=ts(3, 9), passport=None, day=3), dict(trans_id="declined", date=ts(3, 9), passport="222", oper_result=DECLINED, day=3),
    ])
    rows = [listed("11 1", 2, 2), listed("222", 2, 5), listed("222", 4, 4), listed(" ", 1, 1), listed(None, 1, 1), listed("222", None, 1)]
    listings = spark.createDataFrame(rows * 2, "passport string, start_dt timestamp_ntz, batch_date date, source_file string")
    assert rows_of(late_blacklist_hits(ext, listings)) == [
        ("late", ts(2, 9), "K1", "222", dt.date(2020, 5, 2), dt.date(2020, 5, 5)),
        ("spaces", ts(3, 9), "K1", "1 11", dt.date(2020, 5, 2), dt.date(2020, 5, 2))]
