"""The stored warehouse: day-by-day loads equal the one-plan answers."""

from __future__ import annotations

import datetime as dt

from cardwatch import jobs
from cardwatch.plans import analytics
from cardwatch.plans.warehouse import Warehouse
from cardwatch.operators import scd
from cardwatch.schemas import ENTITIES
from tests.compare import rows_of
from tests.conftest import tables

DAYS = 3


def test_stored_loads_equal_closed_form(spark, scratch):
    folder = tables("odd")
    wh = jobs.seeded_warehouse(spark, folder, f"{scratch}/wh")
    ext, blk = jobs.extract(spark, folder), jobs.blacklist_extract(spark, folder)
    days = analytics.batch_schedule(ext)[:DAYS]
    report = wh.load_all(ext, blk, days)
    clients = jobs.state(spark, folder, ENTITIES[3])
    expected = analytics.whole_report(ext, clients, jobs.history_report(spark, folder), days)
    assert rows_of(report) == rows_of(expected)
    for e in ENTITIES:
        assert rows_of(wh.table(e)) == rows_of(scd.merge(jobs.state(spark, folder, e), ext, e, days)), e.name
    assert wh.blacklist().count() == blk.where(blk["batch_date"].isin(days)).count()
    again = Warehouse(spark, wh.root).daily_load(days[0], ext, blk)
    assert again.count() == 0
    assert rows_of(Warehouse(spark, wh.root).report_rows()) == rows_of(report)
