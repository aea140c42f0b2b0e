"""Randomized checks of rules 3 and 4 against a brute-force Python scan.

Small bucket widths force many bucket edges, where the overlap matters.
"""

from __future__ import annotations

import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch.operators import rules
from tests.rows import DECLINED, SUCCESS, extract

BASE = dt.datetime(2020, 5, 1, 10, 0)
op = st.fixed_dictionaries({
    "account": st.sampled_from(["A1", "A2", None]),
    "minute": st.integers(min_value=0, max_value=150),
    "second": st.sampled_from([0, 59]),
    "city": st.sampled_from(["Moscow", "Tver", "Moscow ", None]),
    "amount": st.sampled_from([None, 100, 200, 300, 400, 500]),
    "oper_result": st.sampled_from([SUCCESS, DECLINED, None]),
})


def _rows(ops):
    out = []
    for i, o in enumerate(ops):
        date = BASE + dt.timedelta(minutes=o["minute"], seconds=o["second"])
        out.append(dict(trans_id=f"{i:04d}", date=date, account=o["account"], city=o["city"],
                        amount=o["amount"], oper_result=o["oper_result"], client=f"K{i}"))
    return out


def _ordered(rows):
    def key(r):
        amount = r["amount"]
        return (r["date"], r["trans_id"], -(amount if amount is not None else -1e18))
    return sorted(rows, key=key)


def brute_hops(rows, limit):
    hits = set()
    for acc in {r["account"] for r in rows if r["account"] is not None}:
        ok = _ordered([r for r in rows if r["account"] == acc and r["oper_result"] == SUCCESS])
        for a, b in zip(ok, ok[1:]):
            gap = (b["date"] - a["date"]).total_seconds()
            if a["city"] is not None and b["city"] is not None and a["city"] != b["city"] and gap < (limit + 1) * 60:
                hits.add((b["trans_id"], a["client"]))
    return hits


def brute_probes(rows, declines, limit):
    hits = set()
    for acc in {r["account"] for r in rows if r["account"] is not None}:
        seq = _ordered([r for r in rows if r["account"] == acc])
        for i in range(len(seq) - declines):
            run = seq[i:i + declines + 1]
            if not all(r["oper_result"] == DECLINED for r in run[:-1]) or run[-1]["oper_result"] != SUCCESS:
                continue
            amounts = [r["amount"] for r in run]
            if any(a is None for a in amounts) or any(x <= y for x, y in zip(amounts, amounts[1:])):
                continue
            if (run[-1]["date"] - run[0]["date"]).total_seconds() < (limit + 1) * 60:
                hits.add((run[-1]["trans_id"], run[0]["client"]))
    return hits


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=st.lists(op, min_size=2, max_size=25), limit=st.sampled_from([5, 20, 60]))
def test_rules_match_brute_force(spark, ops, limit):
    rows = _rows(ops)
    ext = extract(spark, [dict(r, amount=None if r["amount"] is None else decimal.Decimal(r["amount"])) for r in rows])
    hop = {(r["trans_id"], r["client"]) for r in rules.city_hop(ext, limit, bucket_minutes=limit + 1).collect()}
    assert hop == brute_hops(rows, limit)
    probe = {(r["trans_id"], r["client"]) for r in rules.amount_probing(ext, 3, limit, bucket_minutes=limit + 1).collect()}
    assert probe == brute_probes(rows, 3, limit)
