"""What analysts and operators read from a warehouse: joined views, and what its loads did."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.plans.warehouse import Announced, Warehouse
from cardwatch.schemas import ACCOUNTS, CARDS, CLIENTS, ENTITIES, TERMINALS, TRANSACTIONS


def operations(wh: Warehouse) -> DataFrame:
    """Every stored operation with its card's account, that account's client, and its terminal's city.

    A reference that is NULL or not stored gives NULLs; soft-deleted rows count like others.
    """
    cards = wh.view(CARDS).select("card_num", "account_num")
    accounts = wh.view(ACCOUNTS).select("account_num", "valid_to", "client")
    clients = wh.view(CLIENTS).select("client_id", "last_name", "first_name", "patronymic", "passport_num")
    terminals = wh.view(TERMINALS).select("terminal_id", "terminal_city")
    owners = cards.join(accounts, "account_num", "left")
    owners = owners.join(clients, owners["client"] == clients["client_id"], "left").drop("client_id")
    done = wh.view(TRANSACTIONS).select("trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal", "deleted_flg")
    found = done.join(owners, "card_num", "left").join(terminals, done["terminal"] == terminals["terminal_id"], "left")
    return found.select(
        *done.columns, "account_num", "valid_to", "client", "last_name", "first_name", "patronymic", "passport_num", "terminal_city"
    )


def _together(parts: list[DataFrame], schema: str, wh: Warehouse) -> DataFrame:
    return reduce(DataFrame.unionByName, parts) if parts else wh.spark.createDataFrame([], schema)


def table_changes(wh: Warehouse) -> DataFrame:
    """Live, deleted and changed rows of every entity table as of each readable day."""
    parts = []
    for load in wh.state().loads:
        if load.day not in wh.readable_days():
            continue
        run = F.lit(load.run_ts).cast("timestamp_ntz")
        for e in ENTITIES:
            counts = wh.table(e, load.day).agg(
                F.count_if(F.col("deleted_flg") == 0).alias("live_rows"),
                F.count_if(F.col("deleted_flg") == 1).alias("deleted_rows"),
                F.count_if((F.col("create_dt") == run) | (F.col("update_dt") == run)).alias("changed_rows"),
            )
            parts.append(counts.select(F.lit(load.day).alias("batch_date"), F.lit(e.name).alias("entity"), "*"))
    return _together(parts, "batch_date date, entity string, live_rows long, deleted_rows long, changed_rows long", wh)


def load_log(wh: Warehouse) -> DataFrame:
    """The loaded days in the order in which they were finished, with the report rows of each."""
    parts = [
        wh.appended(x.day).agg(F.count(F.lit(1)).alias("report_rows")).select(F.lit(x.day).alias("batch_date"), F.lit(i).alias("load_order"), "report_rows")
        for i, x in enumerate(wh.state().loads, start=1)
    ]
    return _together(parts, "batch_date date, load_order int, report_rows long", wh)


def completeness_log(wh: Warehouse, days: Sequence[dt.date], announced: Mapping[dt.date, Announced]) -> DataFrame:
    """Per day, whether it was loaded or refused, the rows announced and received, live clients after it and its alerts."""
    refused = wh.refusals().groupBy("batch_date", "file_kind").agg(F.max("received").alias("n")).groupBy("batch_date").agg(F.sum("n").alias("n"))
    received = {r.batch_date: r.n for r in refused.collect()} | {x.day: sum(x.received) for x in wh.state().loads}
    facts, counts = [], []
    for d in sorted(days):
        told = [n for n in announced.get(d, ()) if n is not None]
        facts.append((d, d in wh.done(), sum(told) if told else None, received.get(d, 0)))
        live = wh.table_before(CLIENTS, d + dt.timedelta(days=1)).agg(F.count_if(F.col("deleted_flg") == 0).alias("live_clients"))
        counts.append(live.select(F.lit(d).alias("batch_date"), "live_clients", F.lit(0).alias("alerts")))
        if d in wh.done():
            counts.append(wh.appended(d).agg(F.count(F.lit(1)).alias("alerts")).select(F.lit(d).alias("batch_date"), F.lit(0).alias("live_clients"), "alerts"))
    summed = _together(counts, "batch_date date, live_clients long, alerts long", wh).groupBy("batch_date").agg(F.sum("live_clients").alias("live_clients"), F.sum("alerts").alias("alerts"))
    return wh.spark.createDataFrame(facts, "batch_date date, loaded boolean, expected long, received long").join(summed, "batch_date")
