"""Whole-history plans: every batch's merges and report in one Spark job.

Loading the daily batches one after another is what production does (see
``cardwatch.plans.warehouse``). For analysis, the same results follow from
all extracts at once: the merge is a per-key fold over the day schedule and
report deduplication only needs the first batch that raised each alert.
A question about ten days so costs one shuffle per stage instead of ten
loads. Only the latest rule hits, a small table with several readers, are
stored on the way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import at_hour, full_name
from cardwatch.operators import report, rules, scd
from cardwatch.plans.warehouse import scratch_root
from cardwatch.schemas import CLIENTS, ENTITIES, REPORT_COLUMNS


def batch_schedule(extract: DataFrame) -> list[dt.date]:
    """The distinct batch dates of an extract, ascending.

    This is the load schedule, one value per day, which the driver needs
    anyway to plan the loads; it reads only the ``batch_date`` column.
    """
    rows = extract.select("batch_date").where(F.col("batch_date").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def alert_columns(df: DataFrame, run_hour: int = 23) -> DataFrame:
    """Report columns from hits joined to client details, plus batch_date and the hit's client and rule."""
    return df.select(
        "batch_date",
        "event_dt",
        F.col("passport_num").alias("passport"),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        report.fraud_label(F.col("rule")).alias("event_type"),
        at_hour(F.col("batch_date"), run_hour).alias("report_dt"),
        "client",
        "rule",
    )


def all_alerts(
    extract: DataFrame,
    clients: DataFrame | None,
    batches: Sequence[dt.date],
    blacklist: DataFrame | None = None,
    opts: scd.MergeOptions = scd.MergeOptions(),
    hits: DataFrame | None = None,
) -> DataFrame:
    """Alerts of every batch in ``batches``, each with the client details
    stored after that batch's merge; ``batch_date`` says which run raised it.
    ``hits`` are those of the extract, if they are known already."""
    days = list(batches)
    ext = extract.where(F.col("batch_date").isin(days))
    bl = None if blacklist is None else blacklist.where(F.col("batch_date") <= F.lit(max(days)))
    latest = rules.latest_hits(rules.fraud_hits(ext, bl) if hits is None else hits).where(F.col("client").isNotNull())
    path = scratch_root(extract.sparkSession, "hits")
    latest.write.parquet(path)
    latest = extract.sparkSession.read.schema(latest.schema).parquet(path)
    # The merge is independent per key, so only clients with a hit are
    # folded: their extract rows and stored rows are picked by semi joins.
    hit = latest.select(F.col("client").alias("_hit")).distinct()
    ext_hit = ext.join(hit, ext["client"] == hit["_hit"], "left_semi")
    stored = None if clients is None else clients.join(hit, clients["client_id"] == hit["_hit"], "left_semi")
    log = scd.change_log(scd.fold_batches(stored, ext_hit, CLIENTS, days, opts), CLIENTS)
    seen = report.clients_as_of(latest, report.client_versions(stored, log))
    return alert_columns(seen, opts.run_hour)


def appended_rows(
    extract: DataFrame,
    clients: DataFrame | None,
    history: DataFrame,
    batches: Sequence[dt.date],
    blacklist: DataFrame | None = None,
    by_rule: bool = False,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Rows each batch appends to the report when ``batches`` load in order,
    with ``batch_date``."""
    alerts = all_alerts(extract, clients, batches, blacklist, hits=hits)
    return report.report_appends(alerts, history.select(*REPORT_COLUMNS), by_rule)


def whole_report(
    extract: DataFrame,
    clients: DataFrame | None,
    history: DataFrame,
    batches: Sequence[dt.date],
    blacklist: DataFrame | None = None,
) -> DataFrame:
    """The report after all ``batches``: history plus every batch's appends."""
    rows = appended_rows(extract, clients, history, batches, blacklist).select(*REPORT_COLUMNS)
    return history.select(*REPORT_COLUMNS).unionByName(rows)


def change_counts(
    extract: DataFrame, states: dict[str, DataFrame | None], batches: Sequence[dt.date]
) -> DataFrame:
    """Inserted, updated and deleted keys per batch and entity, zeros included.

    ``states`` maps entity names to their stored tables before the first
    batch (None for an empty table).
    """
    spark = extract.sparkSession
    schedule = F.array(*[F.lit(b) for b in batches])
    counts = None
    for e in ENTITIES:
        log = scd.change_log(scd.fold_batches(states.get(e.name), extract, e, batches, with_log="classes"), e)
        # Spans are counted before they are spread over their days: their
        # number depends on the days loaded, not on the keys.
        spans = log.groupBy("batch_date", "through", "change").agg(F.count(F.lit(1)).alias("n"))
        covered = F.filter(schedule, lambda d: d.between(F.col("batch_date"), F.col("through")))
        daily = spans.select(F.explode(covered).alias("batch_date"), "change", "n")
        c = daily.groupBy("batch_date", "change").agg(F.sum("n").alias("n")).withColumn("entity", F.lit(e.name))
        counts = c if counts is None else counts.unionByName(c)
    grid = spark.createDataFrame(
        [(b, e.name, ch) for b in batches for e in ENTITIES for ch in ("insert", "update", "delete")],
        "batch_date date, entity string, change string",
    )
    return (
        grid.join(counts, ["batch_date", "entity", "change"], "left")
        .select("batch_date", "entity", "change", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
    )
