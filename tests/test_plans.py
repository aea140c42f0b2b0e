"""Physical plans: no cartesian products or nested-loop joins, no Python.

Every job is planned (not run) on the smallest tables; the scan of the wide
operation extract must read only the columns the job needs.
"""

from __future__ import annotations

import inspect

import pytest

from cardwatch import jobs
from tests.conftest import tables

LOADS = {"daily_load", "replay_all_batches", "stream_replay", "stream_rule_hits", "seeded_warehouse"}
HELPERS = {"extract", "blacklist_extract", "state", "history_report", "entity_changes", "entity_merge", "entity_replay", "stored_merge"}
# Workbooks are zip archives of XML, which only Python code on the executors decodes.
DECODERS = {"decode_workbooks", "decode_blacklist_workbooks", "workbook_losses"}
JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == jobs.__name__ and inspect.signature(f).return_annotation == "DataFrame"
    and not n.startswith("_") and n not in LOADS | HELPERS | DECODERS
)


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_distributed_and_pruned(spark, name):
    plan = getattr(jobs, name)(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert bad not in plan, f"{name} plans {bad}"
    for line in plan.splitlines():
        if "FileScan" in line and "txn_extract" in line and "ingest" not in name and "duplicate" not in name:
            schema = line.split("ReadSchema: struct<", 1)[1]
            assert schema.count(":") < 22, f"{name} reads every extract column"


def test_resends_do_not_multiply_rows(spark):
    assert "Expand" not in jobs.transaction_resends(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()


def test_report_runs_the_rules_once(spark):
    plan = jobs.report_by_client(spark, tables("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "txn_extract" in line for line in plan.splitlines()) <= 4
