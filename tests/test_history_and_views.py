"""Client history, card links, and operations read through the entity views.

All names, ids and cities here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from cardwatch import jobs
from cardwatch.operators import history, quality, rules
from cardwatch.operators.latest import latest_rows
from cardwatch.schemas import CLIENTS
from tests.compare import rows_of
from tests.conftest import tables
from tests.rows import DECLINED, extract, ts


def day(n: int) -> dt.date:
    return dt.date(2020, 5, n)


def test_client_periods_leave_no_gap_and_count_null_as_a_value(spark):
    phones = {1: "1", 2: None, 4: None, 5: "1"}
    ext = extract(spark, [dict(day=d, date=ts(d, 10), phone=p) for d, p in phones.items()])
    got = history.valid_periods(latest_rows(ext, CLIENTS), CLIENTS).select("phone", "valid_from", "valid_to")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == [("1", day(1), day(1)), (None, day(2), day(4)), ("1", day(5), None)]


def test_fanout_trims_ids_and_counts_moves_seen_at_other_clients(spark):
    rows = [
        dict(client="K1", account="A1", card="C1 "), dict(client=" K1", account="A1", card="C1"),
        dict(client="K2", account="A2", card="C1"), dict(client="K3", account="A3", card="C3"),
        dict(client=None, account="A9", card="C3"), dict(client="K4", account="A4", card="C4"),
        *[dict(client="K5", account=a, card=None) for a in ("A5", "A6", "A7", " ")],
    ]
    got = history.account_fanout(extract(spark, [dict(r, date=None) for r in rows]), 3, 4)
    assert rows_of(got) == [("K1", 1, 1, 1), ("K2", 1, 1, 1), ("K3", 1, 1, 1), ("K5", 3, 0, 0)]


def test_city_spellings_ignore_only_white_space_and_case(spark):
    stored = spark.createDataFrame([("T1", "Нижний НОВГОРОД"), ("T2", "Тверь"), ("T3", None)], "terminal_id string, terminal_city string")
    ext = extract(spark, [
        dict(terminal="T1", city="Нижний Новгород", date=ts(1, 9), trans_id="1"), dict(terminal="T1", city="Нижний Новгород", date=ts(1, 9), trans_id="1"),
        dict(terminal="T2", city="Тверь", date=ts(1, 9)), dict(terminal="T2", city="Тула", date=ts(1, 9)), dict(terminal="T3", city=None, date=ts(1, 9)),
    ])
    assert rows_of(quality.city_spellings(stored, ext)) == [("T1", "Нижний НОВГОРОД", "Нижний Новгород", 1)]


def test_only_hits_across_midnight_or_behind_repeats_are_missed(spark):
    ext = extract(spark, [
        dict(trans_id="1", day=1, date=ts(1, 23, 50), city="Moscow"), dict(trans_id="2", day=2, date=ts(2, 0, 10), city="Tver"),
        dict(trans_id="3", day=2, date=ts(2, 0, 20), city="Tula"),
        *[dict(trans_id=t, account="A2", date=ts(1, 9, m), amount=a, oper_result=DECLINED) for t, m, a in (("4", 1, 50), ("5", 2, 40), ("5", 2, 40), ("6", 3, 30))],
        dict(trans_id="7", account="A2", date=ts(1, 9, 4), amount=20),
    ])
    assert [(r.rule, r.trans_id) for r in rules.missed_across_days(ext).orderBy("rule").collect()] == [(3, "2"), (4, "7")]


def test_views_keep_every_operation(spark):
    folder = tables("odd")
    got = jobs.operations_through_views(spark, folder)
    stored = jobs.replay_transactions(spark, folder)
    same = ["trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal", "deleted_flg"]
    assert rows_of(got.select(same)) == rows_of(stored.select(same))
    cards = {r.card_num: r.account_num for r in jobs.replay_cards(spark, folder).collect()}
    accounts = {r.account_num: r.client for r in jobs.replay_accounts(spark, folder).collect()}
    clients = {r.client_id: r.passport_num for r in jobs.replay_clients(spark, folder).collect()}
    terminals = {r.terminal_id: r.terminal_city for r in jobs.replay_terminals(spark, folder).collect()}
    for r in got.collect():
        account = cards.get(r.card_num)
        client = accounts.get(account)
        assert (r.account_num, r.client, r.passport_num, r.terminal_city) == (account, client, clients.get(client), terminals.get(r.terminal))
