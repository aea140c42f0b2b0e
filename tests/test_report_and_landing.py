"""Report assembly and deduplication, blacklist rule and landing folder."""

from __future__ import annotations

import datetime as dt

from cardwatch.operators import report, rules
from cardwatch.plans import analytics
from cardwatch.schemas import CLIENTS, FRAUD_TYPES, REPORT_SCHEMA
from tests.rows import extract, ts

D1 = dt.date(2020, 5, 1)
RUN = dt.datetime(2020, 5, 1, 23)


def clients(spark, patronymic="Ivanovich", passport="1111 222222"):
    row = ("K1", "Ivanov", "Ivan", patronymic, dt.date(1980, 1, 1), passport, dt.date(2020, 4, 1),
           "+70000000000", dt.datetime(2020, 4, 1), None, 0)
    return spark.createDataFrame([row], CLIENTS.schema)


def expired(day_rows):
    return [dict(r, passport_valid_to=dt.date(2020, 4, 1)) for r in day_rows]


def test_collapse_to_latest_hit_and_two_rules(spark):
    ext = extract(spark, expired([
        dict(trans_id="1", date=ts(1, 9)),
        dict(trans_id="2", date=ts(1, 10)),
        dict(trans_id="3", date=ts(1, 11), account_valid_to=dt.date(2020, 4, 1)),
    ]))
    rows = analytics.all_alerts(ext, clients(spark), [D1]).collect()
    got = sorted((r["event_type"], r["event_dt"]) for r in rows)
    assert got == sorted([(FRAUD_TYPES[1], ts(1, 11)), (FRAUD_TYPES[2], ts(1, 11))])
    assert all(r["report_dt"] == RUN for r in rows)


def test_known_alert_hidden_but_null_passport_repeats(spark):
    ext = extract(spark, expired([dict(trans_id="1", date=ts(1, 10))]))
    alerts = analytics.all_alerts(ext, clients(spark), [D1]).drop("batch_date")
    rerun = report.new_alerts(alerts, alerts)
    assert rerun.count() == 0
    no_pass = analytics.all_alerts(ext, clients(spark, passport=None), [D1]).drop("batch_date")
    assert report.new_alerts(no_pass, no_pass).count() == 1


def test_earlier_row_hides_other_rule_unless_by_rule(spark):
    ext = extract(spark, expired([dict(trans_id="1", date=ts(1, 10))]))
    alerts = analytics.all_alerts(ext, clients(spark), [D1]).drop("batch_date")
    other = spark.createDataFrame([(ts(1, 10), "1111 222222", "x", "y", FRAUD_TYPES[3], RUN)], REPORT_SCHEMA)
    assert report.new_alerts(alerts, other).count() == 0
    assert report.new_alerts(alerts, other, by_rule=True).count() == 1


def test_missing_patronymic_gives_null_name(spark):
    ext = extract(spark, expired([dict(trans_id="1", date=ts(1, 10))]))
    rows = analytics.all_alerts(ext, clients(spark, patronymic=None), [D1]).collect()
    assert [r["fio"] for r in rows] == [None]


def test_blocked_passport_counts_from_listing_batch(spark):
    ext = extract(spark, [dict(trans_id="1", day=1, date=ts(1, 10)), dict(trans_id="2", day=2, date=ts(2, 10))])
    listing = spark.createDataFrame(
        [("1111 222222", dt.datetime(2020, 5, 1, 8), dt.date(2020, 5, 2))],
        "passport string, start_dt timestamp_ntz, batch_date date",
    )
    assert [r["trans_id"] for r in rules.blocked_passport(ext, listing).collect()] == ["2"]
