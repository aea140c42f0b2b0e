"""Runnable jobs over a folder of warehouse tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``txn_extract``, ``blacklist_extract``, ``inbox_files``, the four state
tables and ``report_history``) and returns a DataFrame; nothing is
collected. Jobs that look at one daily batch take it as a parameter; their
default is a day of the May 2020 extracts the tables hold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import blacklist as bl
from cardwatch.operators import history, investigation, quality, report, rules, scd
from cardwatch.operators.latest import latest_rows
from cardwatch.plans import analytics
from cardwatch.plans.landing import dated_workbooks, load_workbooks
from cardwatch.plans.views import operations, table_changes
from cardwatch.plans.warehouse import Warehouse, scratch_root
from cardwatch.schemas import (
    ACCOUNTS,
    BLACKLIST_EXTRACT_SCHEMA,
    BLACKLIST_PREFIX,
    CARDS,
    CLIENTS,
    ENTITIES,
    REPORT_COLUMNS,
    STATE_TABLES,
    TERMINALS,
    TRANSACTION_EXTRACT_SCHEMA,
    TRANSACTIONS,
    TRANSACTIONS_PREFIX,
    Entity,
)
from cardwatch.session import ensure_checkpoint_dir
from cardwatch.sources import manifest
from cardwatch.sources.tables import file_token_date, read_replaced, read_table, replace_table, typed_blacklist, typed_transactions, write_staged
from cardwatch.sources.workbooks import column_losses, store_decoded

FIRST_DAY = "2020-05-01"


def _day(b: str | dt.date) -> dt.date:
    return b if isinstance(b, dt.date) else dt.date.fromisoformat(b)


def extract(spark: SparkSession, tables: str) -> DataFrame:
    """The operation extract with fixed column types and its batch columns."""
    raw = read_table(spark, tables, "txn_extract")
    cols = [F.col(f.name).cast(f.dataType) for f in TRANSACTION_EXTRACT_SCHEMA.fields]
    return raw.select(*cols, F.col("batch_date").cast("date"), F.col("source_file").cast("string"))


def blacklist_extract(spark: SparkSession, tables: str) -> DataFrame:
    raw = read_table(spark, tables, "blacklist_extract")
    return raw.select(
        F.col("passport").cast("string"), F.col("start_dt").cast("timestamp_ntz"), "batch_date", "source_file"
    )


def state(spark: SparkSession, tables: str, entity: Entity) -> DataFrame | None:
    """The stored table of ``entity`` before the first batch (None if empty)."""
    name = STATE_TABLES.get(entity.name)
    if name is None:
        return None
    return read_table(spark, tables, name).select(
        *[F.col(f.name).cast(f.dataType) for f in entity.schema.fields]
    )


def history_report(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "report_history").select(*REPORT_COLUMNS)


def _before(spark: SparkSession, tables: str, batch: str | dt.date) -> list[dt.date]:
    return [b for b in analytics.batch_schedule(extract(spark, tables)) if b < _day(batch)]


# Latest extract row per key and batch


def latest_terminals(spark: SparkSession, tables: str) -> DataFrame:
    return latest_rows(extract(spark, tables), TERMINALS)


def latest_cards(spark: SparkSession, tables: str) -> DataFrame:
    return latest_rows(extract(spark, tables), CARDS)


def latest_accounts(spark: SparkSession, tables: str) -> DataFrame:
    return latest_rows(extract(spark, tables), ACCOUNTS)


def latest_clients(spark: SparkSession, tables: str) -> DataFrame:
    return latest_rows(extract(spark, tables), CLIENTS)


def latest_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return latest_rows(extract(spark, tables), TRANSACTIONS)


# Change classes of one batch


def entity_changes(
    spark: SparkSession, tables: str, entity: Entity, batch: str | dt.date, opts: scd.MergeOptions = scd.MergeOptions()
) -> DataFrame:
    """Inserts, updates and deletes of ``batch`` against the table left by
    the batches before it."""
    ext = extract(spark, tables)
    return scd.changes(state(spark, tables, entity), ext, entity, _before(spark, tables, batch), batch, opts)


def changes_terminals(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return entity_changes(spark, tables, TERMINALS, batch)


def changes_cards(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return entity_changes(spark, tables, CARDS, batch)


def changes_accounts(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return entity_changes(spark, tables, ACCOUNTS, batch)


def changes_clients(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return entity_changes(spark, tables, CLIENTS, batch)


def changes_clients_null_safe(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return entity_changes(spark, tables, CLIENTS, batch, scd.MergeOptions(null_safe=True))


def changes_transactions(spark: SparkSession, tables: str, batch: str = "2020-05-02") -> DataFrame:
    return entity_changes(spark, tables, TRANSACTIONS, batch)


# Stored tables after merging one batch


def entity_merge(
    spark: SparkSession, tables: str, entity: Entity, batch: str | dt.date, opts: scd.MergeOptions = scd.MergeOptions()
) -> DataFrame:
    """The stored table after merging every batch up to ``batch`` in date order."""
    ext = extract(spark, tables)
    days = [*_before(spark, tables, batch), _day(batch)]
    return scd.merge(state(spark, tables, entity), ext, entity, days, opts)


def stored_merge(spark: SparkSession, tables: str, entity: Entity, batch: str | dt.date) -> DataFrame:
    """The table after ``batch``, written as a new snapshot beside the previous ones."""
    wh = Warehouse(spark, scratch_root(spark))
    wh.seed({entity.name: state(spark, tables, entity)})
    ext = extract(spark, tables)
    for day in [*_before(spark, tables, batch), _day(batch)]:
        wh.write_entity(entity, day, ext)
        wh.mark_done(day)
    return wh.table(entity)


def merge_terminals(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return stored_merge(spark, tables, TERMINALS, batch)


def merge_cards(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return stored_merge(spark, tables, CARDS, batch)


def merge_accounts(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return stored_merge(spark, tables, ACCOUNTS, batch)


def merge_clients(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return stored_merge(spark, tables, CLIENTS, batch)


def merge_transactions(spark: SparkSession, tables: str, batch: str = "2020-05-02") -> DataFrame:
    return stored_merge(spark, tables, TRANSACTIONS, batch)


def merge_transactions_keep_missing(spark: SparkSession, tables: str, batch: str = "2020-05-03") -> DataFrame:
    """Transactions merged without soft-deleting operations that are not re-sent."""
    return entity_merge(spark, tables, TRANSACTIONS, batch, scd.MergeOptions(delete_missing=False))


def merge_clients_no_restamp(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    """Clients merged so that already deleted, still absent keys keep their update time."""
    return entity_merge(spark, tables, CLIENTS, batch, scd.MergeOptions(restamp=False))


def out_of_order_merge_clients(
    spark: SparkSession, tables: str, newer: str = "2020-05-02", older: str = FIRST_DAY
) -> DataFrame:
    """Clients after merging ``newer`` and then ``older``: nothing checks
    recency, so the older values win."""
    ext = extract(spark, tables)
    return scd.merge(state(spark, tables, CLIENTS), ext, CLIENTS, [_day(newer), _day(older)])


# Stored tables after every batch


def entity_replay(spark: SparkSession, tables: str, entity: Entity) -> DataFrame:
    ext = extract(spark, tables)
    return scd.merge(state(spark, tables, entity), ext, entity, analytics.batch_schedule(ext))


def replay_terminals(spark: SparkSession, tables: str) -> DataFrame:
    return entity_replay(spark, tables, TERMINALS)


def replay_cards(spark: SparkSession, tables: str) -> DataFrame:
    return entity_replay(spark, tables, CARDS)


def replay_accounts(spark: SparkSession, tables: str) -> DataFrame:
    return entity_replay(spark, tables, ACCOUNTS)


def replay_clients(spark: SparkSession, tables: str) -> DataFrame:
    return entity_replay(spark, tables, CLIENTS)


def replay_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return entity_replay(spark, tables, TRANSACTIONS)


def returning_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Clients revived by a batch after an earlier batch soft-deleted them."""
    ext = extract(spark, tables)
    folded = scd.fold_batches(state(spark, tables, CLIENTS), ext, CLIENTS, analytics.batch_schedule(ext))
    log = scd.change_log(folded, CLIENTS)
    return log.where((F.col("change") == "update") & (F.col("prev_deleted") == 1)).select(
        "client_id", "batch_date", F.col("prev_create_dt").alias("create_dt")
    )


def daily_change_counts(spark: SparkSession, tables: str) -> DataFrame:
    ext = extract(spark, tables)
    states = {e.name: state(spark, tables, e) for e in (TERMINALS, CARDS, ACCOUNTS, CLIENTS, TRANSACTIONS)}
    return analytics.change_counts(ext, states, analytics.batch_schedule(ext))


# Fraud rules


def rule_expired_passport(spark: SparkSession, tables: str) -> DataFrame:
    return rules.expired_passport(extract(spark, tables))


def rule_expired_passport_through_day(spark: SparkSession, tables: str) -> DataFrame:
    return rules.expired_passport(extract(spark, tables), through_day=True)


def rule_lapsed_contract(spark: SparkSession, tables: str) -> DataFrame:
    return rules.lapsed_contract(extract(spark, tables))


def rule_city_hop(spark: SparkSession, tables: str) -> DataFrame:
    return rules.city_hop(extract(spark, tables))


def rule_city_hop_window(spark: SparkSession, tables: str, minutes: int = 30) -> DataFrame:
    return rules.city_hop(extract(spark, tables), limit_minutes=minutes)


def rule_amount_probing(spark: SparkSession, tables: str) -> DataFrame:
    return rules.amount_probing(extract(spark, tables))


def rule_amount_probing_window(spark: SparkSession, tables: str, declines: int = 4, minutes: int = 30) -> DataFrame:
    return rules.amount_probing(extract(spark, tables), declines=declines, limit_minutes=minutes)


def rule_blocked_passport(spark: SparkSession, tables: str) -> DataFrame:
    return rules.blocked_passport(extract(spark, tables), blacklist_extract(spark, tables))


def city_hop_pairs(spark: SparkSession, tables: str) -> DataFrame:
    return rules.city_hop_pairs(extract(spark, tables)).drop("event_dt")


def probe_runs(spark: SparkSession, tables: str) -> DataFrame:
    return rules.probe_runs(extract(spark, tables)).drop("event_dt")


def missed_across_days(spark: SparkSession, tables: str) -> DataFrame:
    """Hits of rules 3 and 4 over all days together that no single day shows."""
    return rules.missed_across_days(extract(spark, tables))


def fraud_hits(spark: SparkSession, tables: str) -> DataFrame:
    return rules.fraud_hits(extract(spark, tables))


def latest_hits(spark: SparkSession, tables: str) -> DataFrame:
    return rules.latest_hits(rules.fraud_hits(extract(spark, tables))).select(
        "batch_date", "client", "rule", "event_dt"
    )


# Report


def _batch_appends(
    spark: SparkSession, tables: str, batch: str | dt.date, with_blacklist: bool = False, by_rule: bool = False
) -> DataFrame:
    ext = extract(spark, tables)
    days = [*_before(spark, tables, batch), _day(batch)]
    blk = blacklist_extract(spark, tables) if with_blacklist else None
    rows = analytics.appended_rows(
        ext, state(spark, tables, CLIENTS), history_report(spark, tables), days, blk, by_rule
    )
    return rows.where(F.col("batch_date") == F.lit(_day(batch))).select(*REPORT_COLUMNS)


def fraud_alerts(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    """Alerts of one batch with the client details stored after its merge."""
    ext = extract(spark, tables)
    days = [*_before(spark, tables, batch), _day(batch)]
    alerts = analytics.all_alerts(ext, state(spark, tables, CLIENTS), days)
    return alerts.where(F.col("batch_date") == F.lit(_day(batch))).select(*REPORT_COLUMNS)


def fraud_report_append(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    """The rows that the load of ``batch`` appended to the stored report."""
    wh = Warehouse(spark, scratch_root(spark))
    wh.seed({CLIENTS.name: state(spark, tables, CLIENTS)}, history_report(spark, tables))
    ext = extract(spark, tables)
    for day in [*_before(spark, tables, batch), _day(batch)]:
        wh.write_entity(CLIENTS, day, ext)
        wh.load_report(day, ext)
        wh.mark_done(day)
    return wh.appended(_day(batch))


def report_dedup_by_rule(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return _batch_appends(spark, tables, batch, by_rule=True)


def fraud_report_with_blacklist(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    return _batch_appends(spark, tables, batch, with_blacklist=True)


def fraud_report_rerun(spark: SparkSession, tables: str, batch: str = FIRST_DAY) -> DataFrame:
    """The report after the report step of ``batch`` ran twice: the second
    run adds again only the alerts without a passport."""
    ext = extract(spark, tables)
    days = [*_before(spark, tables, batch), _day(batch)]
    hist = history_report(spark, tables)
    rows = analytics.appended_rows(ext, state(spark, tables, CLIENTS), hist, days).select(*REPORT_COLUMNS, "batch_date")
    first = rows.select(*REPORT_COLUMNS)
    again = rows.where((F.col("batch_date") == F.lit(_day(batch))) & F.col("passport").isNull()).select(*REPORT_COLUMNS)
    return hist.unionByName(first).unionByName(again)


def _final_report(spark: SparkSession, tables: str) -> DataFrame:
    ext = extract(spark, tables)
    return analytics.whole_report(
        ext, state(spark, tables, CLIENTS), history_report(spark, tables), analytics.batch_schedule(ext)
    )


def report_by_client(spark: SparkSession, tables: str) -> DataFrame:
    rep = _final_report(spark, tables)
    return (
        rep.where(F.col("passport").isNotNull())
        .groupBy("passport", "event_type")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("event_dt").alias("first_event"),
            F.max("event_dt").alias("last_event"),
        )
    )


def report_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    rep = _final_report(spark, tables)
    return rep.groupBy(F.to_date("report_dt").alias("report_date"), "event_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("passport").alias("passports")
    )


def report_alert_latency(spark: SparkSession, tables: str) -> DataFrame:
    """How long alerts wait to be reported, per fraud type, over the whole
    report after all days: alerts, mean and longest wait in whole minutes
    from the operation to the report run, and alerts reported a day or more
    after the operation. Sizes the daily schedule against fraud exposure."""
    rep = _final_report(spark, tables)
    wait = F.floor(F.timestamp_diff("SECOND", F.col("event_dt"), F.col("report_dt")) / F.lit(60))
    return (
        rep.withColumn("_wait", wait)
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.round(F.avg("_wait"), 1).alias("mean_wait_minutes"),
            F.max("_wait").cast("long").alias("max_wait_minutes"),
            F.count(F.when(F.col("_wait") >= 1440, True)).alias("late_alerts"),
        )
    )


def alert_operations(spark: SparkSession, tables: str) -> DataFrame:
    """The operations behind every alert of a whole replay, with card, terminal and amount."""
    ext = extract(spark, tables)
    found, path = rules.hit_operations(ext), scratch_root(spark, "hit-operations")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    alerts = analytics.appended_rows(ext, state(spark, tables, CLIENTS), history_report(spark, tables), analytics.batch_schedule(ext), hits=found)
    return investigation.alert_operations(alerts, ext, found)


def compromised_terminals(spark: SparkSession, tables: str) -> DataFrame:
    """Terminals where many cards were used before they were first misused."""
    return investigation.compromised_terminals(extract(spark, tables))


def late_blacklist_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Operations with a blocked passport that every daily run missed."""
    return investigation.late_blacklist_hits(extract(spark, tables), blacklist_extract(spark, tables))


def report_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The whole stored report, oldest report first."""
    return history_report(spark, tables).orderBy("report_dt", "event_dt")


# Blacklist


def blacklist_append(spark: SparkSession, tables: str) -> DataFrame:
    """The stored blacklist after each day's listings were appended; a retried day replaces its own."""
    wh = Warehouse(spark, scratch_root(spark))
    rows = blacklist_extract(spark, tables)
    for day in analytics.batch_schedule(rows):
        wh.load_blacklist(day, rows)
        wh.mark_done(day)
    return wh.blacklist()


def blacklist_first_entry(spark: SparkSession, tables: str) -> DataFrame:
    return bl.first_entries(blacklist_extract(spark, tables))


def blacklisted_clients(spark: SparkSession, tables: str) -> DataFrame:
    return bl.blacklisted_clients(replay_clients(spark, tables), bl.first_entries(blacklist_extract(spark, tables)))


def state_orphans(spark: SparkSession, tables: str) -> DataFrame:
    return bl.orphans(state(spark, tables, CARDS), state(spark, tables, ACCOUNTS), state(spark, tables, CLIENTS))


# Landing folder and ingestion


def batch_manifest(spark: SparkSession, tables: str) -> DataFrame:
    return manifest.manifest(read_table(spark, tables, "inbox_files"))


def batch_admission(spark: SparkSession, tables: str) -> DataFrame:
    return manifest.admission(read_table(spark, tables, "inbox_files"))


def pending_batches(spark: SparkSession, tables: str) -> DataFrame:
    return manifest.pending(read_table(spark, tables, "inbox_files"))


def _check_days(raw: DataFrame, prefix: str) -> None:
    """Raises an error if a row's day is not the one in the name of its file."""
    wrong = raw.where(~F.col("batch_date").eqNullSafe(file_token_date("source_file", prefix))).select("source_file").first()
    if wrong:
        raise ValueError(f"{wrong[0]} holds rows of another day than its name says")


def _ingested(spark: SparkSession, typed: DataFrame, name: str) -> DataFrame:
    """Writes typed rows by day and reads them back."""
    path = scratch_root(spark, name)
    write_staged(typed, path)
    return spark.read.schema(typed.schema).parquet(path).select(typed.columns)


def ingest_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """The operation extract with fixed types, stored by day."""
    raw = read_table(spark, tables, "txn_extract")
    _check_days(raw, TRANSACTIONS_PREFIX)
    return _ingested(spark, typed_transactions(raw), "transactions")


def ingest_blacklist(spark: SparkSession, tables: str) -> DataFrame:
    """The blacklist extract with fixed types, stored by day."""
    raw = read_table(spark, tables, "blacklist_extract")
    _check_days(raw, BLACKLIST_PREFIX)
    return _ingested(spark, typed_blacklist(raw), "blacklist")


def decode_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Operation rows decoded from the workbooks of ``workbook_files``; unreadable files and bad cells are stored beside them."""
    files = dated_workbooks(read_table(spark, tables, "workbook_files"), TRANSACTIONS_PREFIX)
    rows, _ = store_decoded(files, TRANSACTION_EXTRACT_SCHEMA, scratch_root(spark, "workbooks"))
    return typed_transactions(rows)


def decode_blacklist_workbooks(spark: SparkSession, tables: str) -> DataFrame:
    """Listings decoded from the workbooks of ``workbook_files``; unreadable files and bad cells are stored beside them."""
    files = dated_workbooks(read_table(spark, tables, "workbook_files"), BLACKLIST_PREFIX)
    rows, _ = store_decoded(files, BLACKLIST_EXTRACT_SCHEMA, scratch_root(spark, "workbooks"))
    return rows.select("passport", "start_dt", file_token_date("source_file", BLACKLIST_PREFIX).alias("batch_date"), "source_file")


def workbook_losses(spark: SparkSession, tables: str) -> DataFrame:
    """What each landed workbook loses when it is read, per column, so that its sender can mend it before the load."""
    files = read_table(spark, tables, "workbook_files")
    kinds = ((TRANSACTIONS_PREFIX, TRANSACTION_EXTRACT_SCHEMA), (BLACKLIST_PREFIX, BLACKLIST_EXTRACT_SCHEMA))
    found = [column_losses(dated_workbooks(files, prefix), schema) for prefix, schema in kinds]
    return found[0].unionByName(found[1])


def extract_completeness(spark: SparkSession, tables: str) -> DataFrame:
    """Per extract file, the rows announced and received; a cut-off file would delete every key it lacks."""
    named = [read_table(spark, tables, t).select("source_file") for t in ("txn_extract", "blacklist_extract")]
    got = named[0].union(named[1]).groupBy("source_file").agg(F.count("*").alias("got"))
    told = read_table(spark, tables, "extract_totals").groupBy("source_file").agg(F.sum("row_count").alias("expected"))
    received = F.coalesce("got", F.lit(0))
    return told.join(got, "source_file", "full").select(
        "source_file", "expected", received.alias("received"), F.coalesce(F.col("expected") == received, F.lit(False)).alias("complete")
    )


def fraud_types(spark: SparkSession, tables: str, lookup: str | None = None) -> DataFrame:
    """The stored fraud-type lookup with the report rows of each label, and labels that it lacks.

    Each run replaces the lookup table in the folder ``lookup``, by default
    one in the session's checkpoint folder.
    """
    path = lookup or f"{ensure_checkpoint_dir(spark).rstrip('/')}/cardwatch-fraud-types"
    replace_table(report.fraud_types(spark), path)
    seen = history_report(spark, tables).groupBy("event_type").agg(F.count("*").alias("seen"))
    known = read_replaced(spark, path, "id int, event_type string")
    return known.join(seen, "event_type", "full").select("id", "event_type", F.coalesce("seen", F.lit(0)).alias("report_rows"))


# Extract checks and history


def extract_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Failed checks of extract rows, stored in a table of their own."""
    path = scratch_root(spark, "quarantine")
    rows = quality.quarantine(extract(spark, tables))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def duplicate_extract_rows(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_rows(extract(spark, tables))


def late_transactions(spark: SparkSession, tables: str) -> DataFrame:
    return quality.late_rows(extract(spark, tables))


def transaction_resends(spark: SparkSession, tables: str) -> DataFrame:
    return quality.resends(extract(spark, tables))


def entity_presence_days(spark: SparkSession, tables: str) -> DataFrame:
    return history.presence_days(extract(spark, tables), "client")


def card_account_moves(spark: SparkSession, tables: str) -> DataFrame:
    return history.card_moves(latest_cards(spark, tables), CARDS)


def terminal_attribute_changes(spark: SparkSession, tables: str) -> DataFrame:
    return history.terminal_changes(latest_terminals(spark, tables), TERMINALS)


def client_attribute_changes(spark: SparkSession, tables: str) -> DataFrame:
    return history.client_changes(latest_clients(spark, tables), CLIENTS)


def client_history(spark: SparkSession, tables: str) -> DataFrame:
    """Client details with the days they were valid, to look up a client as of any day."""
    return history.valid_periods(latest_clients(spark, tables), CLIENTS)


def client_account_fanout(spark: SparkSession, tables: str, accounts: int = 3, cards: int = 4) -> DataFrame:
    """Clients with many accounts or cards, or with cards moved between accounts."""
    return history.account_fanout(extract(spark, tables), accounts, cards)


def terminal_city_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Stored terminal cities that differ from those on operations only by white space or case."""
    return quality.city_spellings(read_table(spark, tables, "terminal_snapshot"), extract(spark, tables))


# Warehouse loads


def seeded_warehouse(spark: SparkSession, tables: str, root: str | None = None) -> Warehouse:
    """A warehouse holding the stored tables as they were before the first day."""
    wh = Warehouse(spark, root or scratch_root(spark))
    states = {e.name: state(spark, tables, e) for e in (TERMINALS, CARDS, ACCOUNTS, CLIENTS, TRANSACTIONS)}
    wh.seed(states, history_report(spark, tables))
    return wh


def daily_load(spark: SparkSession, tables: str, batch: str = FIRST_DAY, root: str | None = None) -> DataFrame:
    """Loads every day before ``batch`` and then ``batch`` itself into a new
    warehouse; returns the rows ``batch`` appended to the report."""
    wh = seeded_warehouse(spark, tables, root)
    ext, blk = extract(spark, tables), blacklist_extract(spark, tables)
    wh.load_all(ext, blk, _before(spark, tables, batch))
    return wh.daily_load(batch, ext, blk)


def replay_all_batches(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Loads every day in date order into a new warehouse; returns the report."""
    wh = seeded_warehouse(spark, tables, root)
    ext, blk = extract(spark, tables), blacklist_extract(spark, tables)
    return wh.load_all(ext, blk, analytics.batch_schedule(ext))


def announced_rows(spark: SparkSession, tables: str) -> dict[dt.date, tuple[int | None, int | None]]:
    """Per day, the rows its sender announced for operations and listings; one small row per file."""
    totals = read_table(spark, tables, "extract_totals").groupBy("source_file").agg(F.sum("row_count").alias("n"))
    kinds = [file_token_date("source_file", p).alias(k) for p, k in ((TRANSACTIONS_PREFIX, "operations"), (BLACKLIST_PREFIX, "listings"))]
    found: dict[dt.date, list[int | None]] = {}
    for r in totals.select("n", *kinds).collect():
        if r.operations or r.listings:
            found.setdefault(r.operations or r.listings, [None, None])[0 if r.operations else 1] = r.n
    return {day: (counts[0], counts[1]) for day, counts in found.items()}


def recent_days_kept(spark: SparkSession, tables: str, keep: int = 3, root: str | None = None) -> DataFrame:
    """What the latest days changed in every table, after a replay that keeps only these days readable."""
    wh = seeded_warehouse(spark, tables, root)
    ext = extract(spark, tables)
    wh.load_all(ext, blacklist_extract(spark, tables), analytics.batch_schedule(ext), keep=keep)
    return table_changes(wh)


def operations_through_views(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored operation after all days, with its card, account, client and terminal."""
    wh = Warehouse(spark, scratch_root(spark))
    wh.seed({e.name: entity_replay(spark, tables, e) for e in ENTITIES})
    return operations(wh)


def workbook_replay(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Loads the days of ``workbook_files`` in date order into a new warehouse; returns the report."""
    wh = seeded_warehouse(spark, tables, root)
    return load_workbooks(read_table(spark, tables, "workbook_files"), wh)


def stream_replay(spark: SparkSession, tables: str, root: str | None = None, files_per_trigger: int = 3) -> DataFrame:
    """Stages both extracts per day, then loads them through the file stream
    into a new warehouse; returns the whole report once the stream drained."""
    from cardwatch.streaming import loader

    wh = seeded_warehouse(spark, tables, root)
    staged = f"{wh.root}/staged"
    loader.stage(extract(spark, tables), blacklist_extract(spark, tables), staged)
    return loader.stream_daily_loads(spark, staged, wh, files_per_trigger=files_per_trigger)


def stream_rule_hits(spark: SparkSession, tables: str, root: str | None = None, files_per_trigger: int = 3) -> DataFrame:
    """Runs the report rules on each finished day of the operation stream."""
    from cardwatch.streaming import loader

    work = root or scratch_root(spark, "stream-hits")
    staged = f"{work}/staged"
    loader.stage(extract(spark, tables), None, staged)
    return loader.stream_rule_hits(spark, staged, work, files_per_trigger)


def live_fraud_hits(spark: SparkSession, tables: str, root: str | None = None, files_per_trigger: int = 4) -> DataFrame:
    """The hits of the four report rules once all operations have arrived as a stream."""
    from cardwatch.streaming import live, loader

    work = root or scratch_root(spark, "live-hits")
    loader.stage(extract(spark, tables), None, f"{work}/staged")
    return live.watch(loader.arrivals(spark, f"{work}/staged", ("transactions",), files_per_trigger), work)
