"""Fraud rules on hand-written operations: limits, order and run shapes."""

from __future__ import annotations

import re

import pytest

from cardwatch.operators import rules
from cardwatch.jobs import extract as read_extract
from tests.conftest import tables
from tests.compare import rows_of
from tests.rows import DECLINED, SUCCESS, extract, ts


def hop_hits(spark, rows, **kw):
    return sorted(r["trans_id"] for r in rules.city_hop(extract(spark, rows), **kw).collect())


def test_hop_limit_is_strict(spark):
    rows = [
        dict(trans_id="a", date=ts(1, 10, 0), city="Moscow"),
        dict(trans_id="b", date=ts(1, 11, 0, 59), city="Tver"),
        dict(trans_id="c", account="A2", date=ts(1, 10, 0), city="Moscow"),
        dict(trans_id="d", account="A2", date=ts(1, 11, 1, 0), city="Tver"),
    ]
    assert hop_hits(spark, rows) == ["b"]


def test_hop_needs_one_account_and_skips_declines(spark):
    rows = [
        dict(trans_id="a", date=ts(1, 10, 0), city="Moscow"),
        dict(trans_id="b", date=ts(1, 10, 2), city="Kazan", oper_result=DECLINED),
        dict(trans_id="c", date=ts(1, 10, 5), city="Tver"),
        dict(trans_id="d", account="A9", date=ts(1, 10, 6), city="Omsk"),
    ]
    assert hop_hits(spark, rows) == ["c"]


def test_hop_never_spans_batches(spark):
    rows = [
        dict(trans_id="a", day=1, date=ts(1, 23, 50), city="Moscow"),
        dict(trans_id="b", day=2, date=ts(2, 0, 10), city="Tver"),
    ]
    assert hop_hits(spark, rows) == []


def test_hop_trailing_space_is_another_city(spark):
    rows = [dict(trans_id="a", date=ts(1, 10), city="Moscow"), dict(trans_id="b", date=ts(1, 10, 5), city="Moscow ")]
    assert hop_hits(spark, rows) == ["b"]


def probe(spark, amounts_results_minutes, **kw):
    rows = [
        dict(trans_id=f"t{i}", date=ts(1, 10, m), amount=a, oper_result=r)
        for i, (a, r, m) in enumerate(amounts_results_minutes)
    ]
    return sorted(r["trans_id"] for r in rules.amount_probing(extract(spark, rows), **kw).collect())


def test_probe_within_limit(spark):
    assert probe(spark, [(400, DECLINED, 0), (300, DECLINED, 5), (200, DECLINED, 10), (100, SUCCESS, 20)]) == ["t3"]


def test_probe_limit_is_strict(spark):
    rows = [
        dict(trans_id="t0", date=ts(1, 10, 0), amount=400, oper_result=DECLINED),
        dict(trans_id="t1", date=ts(1, 10, 5), amount=300, oper_result=DECLINED),
        dict(trans_id="t2", date=ts(1, 10, 10), amount=200, oper_result=DECLINED),
        dict(trans_id="t3", date=ts(1, 10, 21), amount=100, oper_result=SUCCESS),
    ]
    assert rules.amount_probing(extract(spark, rows)).count() == 0


def test_probe_needs_strictly_falling_amounts(spark):
    assert probe(spark, [(400, DECLINED, 0), (300, DECLINED, 1), (300, DECLINED, 2), (100, SUCCESS, 3)]) == []


def test_probe_too_short(spark):
    assert probe(spark, [(300, DECLINED, 0), (200, DECLINED, 1), (100, SUCCESS, 2)]) == []


def test_long_run_matches_on_its_last_declines(spark):
    got = probe(spark, [(500, DECLINED, 0), (400, DECLINED, 1), (300, DECLINED, 2), (200, DECLINED, 3), (100, SUCCESS, 5)])
    assert got == ["t4"]


def test_probe_window_parameters(spark):
    seq = [(500, DECLINED, 0), (400, DECLINED, 10), (300, DECLINED, 20), (200, DECLINED, 25), (100, SUCCESS, 30)]
    assert probe(spark, seq, declines=4, limit_minutes=30) == ["t4"]
    assert probe(spark, seq, declines=4, limit_minutes=29) == []


def test_expiry_day_midnight(spark):
    rows = [
        dict(trans_id="a", date=ts(2, 0, 0, 0), passport_valid_to=ts(2, 0).date()),
        dict(trans_id="b", date=ts(2, 0, 0, 1), passport_valid_to=ts(2, 0).date()),
        dict(trans_id="c", date=ts(2, 5), passport_valid_to=None),
        dict(trans_id="d", date=ts(2, 5), passport_valid_to=ts(1, 0).date(), oper_result=DECLINED),
    ]
    got = sorted(r["trans_id"] for r in rules.expired_passport(extract(spark, rows)).collect())
    assert got == ["b"]
    through = sorted(r["trans_id"] for r in rules.expired_passport(extract(spark, rows), through_day=True).collect())
    assert through == []


@pytest.mark.parametrize("bucket", [61, 70, 200, 100000])
def test_hop_result_does_not_depend_on_buckets(spark, bucket):
    ext = read_extract(spark, tables("odd"))
    assert rows_of(rules.city_hop_pairs(ext, bucket_minutes=bucket)) == rows_of(rules.city_hop_pairs(ext))


@pytest.mark.parametrize("bucket", [21, 30, 100000])
def test_probe_result_does_not_depend_on_buckets(spark, bucket):
    ext = read_extract(spark, tables("odd"))
    assert rows_of(rules.probe_runs(ext, bucket_minutes=bucket)) == rows_of(rules.probe_runs(ext))


@pytest.mark.parametrize("rule", [rules.city_hop, rules.amount_probing])
def test_account_rules_sort_by_a_hash_first(spark, rule):
    """Dates and account numbers share their first characters, which makes comparing rows by them slow."""
    plan = rule(extract(spark, [dict(date=ts(1, 10))]))._jdf.queryExecution().optimizedPlan().toString()
    window = next(line for line in plan.splitlines() if "Window [" in line)
    assert re.search(r"\], \[_w\d+#\d+L?, batch_date", window), window
