"""Randomized checks of the merge against a brute-force Python replay."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwatch.operators import scd
from cardwatch.schemas import ACCOUNTS
from tests.rows import extract

DAYS = [dt.date(2020, 5, d) for d in (1, 2, 3)]
KEYS = [None, "A1", "A2", "A3", "A4 "]
VALID = [None, dt.date(2030, 1, 1), dt.date(2021, 6, 1)]
CLIENTS = [None, "K1", "K2"]
T0 = dt.datetime(2020, 4, 1)

row = st.fixed_dictionaries({
    "day": st.sampled_from([1, 2, 3]),
    "account": st.sampled_from(KEYS),
    "date": st.one_of(st.none(), st.sampled_from([dt.datetime(2020, 5, 1, h) for h in (9, 10)])),
    "account_valid_to": st.sampled_from(VALID),
    "client": st.sampled_from(CLIENTS),
})
stored = st.dictionaries(
    st.sampled_from(KEYS[1:]),
    st.tuples(st.sampled_from(VALID), st.sampled_from(CLIENTS), st.sampled_from([0, 1])),
    max_size=4,
)


def _order(v):
    return (v is not None, v)


def brute(state: dict, rows: list[dict], days, null_safe: bool) -> dict:
    table = {k: dict(valid_to=v, client=c, create_dt=T0, update_dt=None, deleted_flg=f) for k, (v, c, f) in state.items()}
    for day in days:
        run = dt.datetime(day.year, day.month, day.day, 23)
        today = [r for r in rows if r["batch_date"] == day and r["account"] is not None]
        present = {r["account"] for r in today}
        for key in sorted(present):
            dated = [r for r in today if r["account"] == key and r["date"] is not None]
            if not dated:
                continue
            best = max(dated, key=lambda r: (r["date"], r["trans_id"], _order(r["account_valid_to"]), _order(r["client"])))
            cand = {"valid_to": best["account_valid_to"], "client": best["client"]}
            if key not in table:
                table[key] = dict(cand, create_dt=run, update_dt=None, deleted_flg=0)
                continue
            old = table[key]
            if null_safe:
                differs = any(cand[a] != old[a] for a in cand)
            else:
                differs = any(cand[a] is not None and old[a] is not None and cand[a] != old[a] for a in cand)
            if old["deleted_flg"] == 1 or differs:
                table[key] = dict(cand, create_dt=old["create_dt"], update_dt=run, deleted_flg=0)
        for key, old in table.items():
            if key not in present:
                old.update(update_dt=run, deleted_flg=1)
    return table


def as_rows(spark, state):
    data = [(k, v, c, T0, None, f) for k, (v, c, f) in state.items()]
    return spark.createDataFrame(data, ACCOUNTS.schema)


def to_dict(df):
    return {r["account_num"]: {k: r[k] for k in ("valid_to", "client", "create_dt", "update_dt", "deleted_flg")} for r in df.collect()}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=12), state=stored, null_safe=st.booleans())
def test_merge_matches_brute_force(spark, rows, state, null_safe):
    opts = scd.MergeOptions(null_safe=null_safe)
    rows = [dict(r, trans_id=f"{i:03d}") for i, r in enumerate(rows)]
    ext = extract(spark, rows)
    expected = brute(state, [dict(r, batch_date=DAYS[r["day"] - 1]) for r in rows], DAYS, null_safe)
    got = scd.merge(as_rows(spark, state), ext, ACCOUNTS, DAYS, opts)
    assert got.count() == got.select("account_num").distinct().count()
    assert to_dict(got) == expected
    step = as_rows(spark, state)
    for d in DAYS:
        step = spark.createDataFrame(scd.merge_day(step, ext, ACCOUNTS, d, opts).collect(), ACCOUNTS.schema)
    assert to_dict(step) == expected
    log = scd.change_log(scd.fold_batches(as_rows(spark, state), ext, ACCOUNTS, DAYS, opts), ACCOUNTS)
    last = sorted((r["account_num"], r["change"]) for r in log.where(log["through"] == DAYS[-1]).collect())
    day3 = scd.changes(as_rows(spark, state), ext, ACCOUNTS, DAYS[:2], DAYS[-1], opts)
    assert sorted((r["account_num"], r["change"]) for r in day3.collect()) == last
