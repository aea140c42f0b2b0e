"""Fraud report: alerts of a batch and the rows each run appends.

A run reports, per client and rule, only the latest hit of its batch, with
the client's passport, full name and phone taken from the clients table as
it stands after that run's merge. An alert already in the report at the same
event time for the same passport is not added again; the rule is not part
of that match unless asked for, and an alert without a passport always lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import at_hour, full_name
from cardwatch.schemas import FRAUD_TYPES, REPORT_COLUMNS

_EARLIEST = "0001-01-01"


def fraud_label(rule) -> F.Column:
    """The report label of a fraud type id (a four-entry literal map)."""
    labels = F.create_map(*[x for k, v in FRAUD_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(labels, rule)


def fraud_types(spark) -> DataFrame:
    """The fraud type lookup: id and label."""
    return spark.createDataFrame(sorted(FRAUD_TYPES.items()), "id int, event_type string")


def alerts(latest: DataFrame, clients: DataFrame, run_hour: int = 23) -> DataFrame:
    """Report rows for latest hits, with details of the stored client row.

    ``latest`` holds (batch_date, client, rule, event_dt); ``clients`` the
    clients table after the batch's merge, deleted rows included. Hits with
    no or unknown client are dropped. Adds ``batch_date`` to the report
    columns; ``report_dt`` is the run time of the batch.
    """
    c = clients.select("client_id", "passport_num", "last_name", "first_name", "patronymic", "phone")
    j = latest.where(F.col("client").isNotNull()).join(c, F.col("client") == F.col("client_id"))
    return j.select(
        "batch_date",
        "event_dt",
        F.col("passport_num").alias("passport"),
        full_name("last_name", "first_name", "patronymic").alias("fio"),
        "phone",
        fraud_label(F.col("rule")).alias("event_type"),
        at_hour(F.col("batch_date"), run_hour).alias("report_dt"),
    )


def new_alerts(batch_alerts: DataFrame, report: DataFrame, by_rule: bool = False) -> DataFrame:
    """Alerts with no report row at the same event time and passport.

    Both must be non-NULL to match, so an alert without a passport always
    lands. With ``by_rule`` the fraud type must match as well.
    """
    keys = ["event_dt", "passport"] + (["event_type"] if by_rule else [])
    r = report.select(*[F.col(k).alias(f"_{k}") for k in keys])
    cond = None
    for k in keys:
        term = batch_alerts[k] == r[f"_{k}"]
        cond = term if cond is None else cond & term
    return batch_alerts.join(r, cond, "left_anti")


def client_versions(initial: DataFrame | None, log: DataFrame) -> DataFrame:
    """Every stored version of each client row: (client_id, since, details).

    ``since`` is the batch whose merge wrote the version; the initial table
    counts from the start of time.
    """
    cols = ["client_id", "passport_num", "last_name", "first_name", "patronymic", "phone"]
    out = log.select(*cols, F.col("batch_date").alias("since"))
    if initial is not None:
        out = initial.select(*cols, F.lit(_EARLIEST).cast("date").alias("since")).unionByName(out)
    return out


def clients_as_of(latest: DataFrame, versions: DataFrame) -> DataFrame:
    """The client row each hit sees: the latest version written by its batch.

    A client has at most one version per batch, so the join fans each hit
    out to a bounded number of rows before ``max_by`` picks one.
    """
    v = versions.withColumnRenamed("client_id", "_cid")
    j = latest.join(v, (F.col("client") == F.col("_cid")) & (F.col("since") <= F.col("batch_date")))
    details = F.struct("passport_num", "last_name", "first_name", "patronymic", "phone")
    return (
        j.groupBy("batch_date", "client", "rule", "event_dt")
        .agg(F.max_by(details, F.col("since")).alias("d"))
        .select("batch_date", "client", "rule", "event_dt", F.col("client").alias("client_id"), "d.*")
    )


def report_appends(
    all_alerts: DataFrame, history: DataFrame, by_rule: bool = False
) -> DataFrame:
    """Rows each batch appends when the batches are loaded in date order.

    An alert is hidden exactly when its (event time, passport) is already in
    the report before its batch: in ``history`` or among the alerts of an
    earlier batch (which either landed or were hidden by an even earlier
    row). So every batch's appends follow from one pass over all alerts,
    without running the batches one after another. Alerts of one batch never
    hide each other.
    """
    keys = ["event_dt", "passport"] + (["event_type"] if by_rule else [])
    first = F.min("batch_date").over(Window.partitionBy(*keys))
    ranked = all_alerts.withColumn("_first", first)
    fresh = ranked.where(F.col("passport").isNull() | (F.col("batch_date") == F.col("_first")))
    return new_alerts(fresh, history, by_rule).drop("_first")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that ``after`` holds more often than ``before`` (``added``) or less
    often (``withdrawn``), once per difference. NULLs equal each other."""
    parts = [a.select(*REPORT_COLUMNS).exceptAll(b.select(*REPORT_COLUMNS)).select(F.lit(c).alias("change"), "*") for a, b, c in ((after, before, "added"), (before, after, "withdrawn"))]
    return parts[0].unionByName(parts[1])
