"""The fraud rules, each run on the raw operation extract of each batch.

A hit is (batch_date, trans_id, event_dt, client). Rules never look across
batches: every window is partitioned by ``batch_date``.

Rules 3 and 4 compare consecutive operations of one account. Their windows
are not partitioned by account alone: a single account may carry a large
share of a day's rows, and Spark does not split a skewed window. Instead
each account-day is cut into time buckets at least as wide as the rule's
time limit, and every bucket also receives the first rows of the next bucket
(the rows a match starting near the end of the bucket can reach). Within that
overlap the order of rows is the account's real order, so a match that fits
in the time limit is seen whole in the bucket where it starts, and only the
rows a bucket owns start matches. The work of a busy account spreads over
many tasks at the cost of repeating a fraction of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import is_declined, is_success
from cardwatch.schemas import TS

_MICROS_PER_MINUTE = 60_000_000


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast(TS)


def _after_day_start(ts: Column, day: Column) -> Column:
    """``ts`` is later than midnight at the start of ``day``."""
    return ts > day.cast(TS)


def _validity_rule(extract: DataFrame, valid_to: str, through_day: bool) -> DataFrame:
    valid = F.col(valid_to)
    late = F.to_date("date") > valid if through_day else _after_day_start(F.col("date"), valid)
    return (
        extract.where(is_success() & F.col("date").isNotNull() & valid.isNotNull() & late)
        .select("batch_date", "trans_id", F.col("date").alias("event_dt"), "client")
        .distinct()
    )


def expired_passport(extract: DataFrame, through_day: bool = False) -> DataFrame:
    """Rule 1: a success made after the client's passport expired.

    By default the passport is valid until midnight at the start of its
    expiry date, so any operation later than that hits; with
    ``through_day`` it stays valid for the whole expiry date.
    """
    return _validity_rule(extract, "passport_valid_to", through_day)


def lapsed_contract(extract: DataFrame, through_day: bool = False) -> DataFrame:
    """Rule 2: a success made after the account's contract ended."""
    return _validity_rule(extract, "account_valid_to", through_day)


def _bucketed(rows: DataFrame, limit_micros: int, bucket_micros: int | None) -> DataFrame:
    """Adds ``_part``, the time bucket a row belongs to, and ``_own``.

    Rows in the first ``limit_micros`` of a bucket are also emitted, with
    ``_own`` false, into the previous bucket, so every window that fits in
    the limit is complete in the bucket of its first row. The copies come
    from one ``explode`` over the row's buckets, so the extract is scanned
    once.
    """
    width = max(bucket_micros or 4 * limit_micros, limit_micros)
    t = _micros(_epoch(), F.col("date"))
    part = F.floor(t / F.lit(width))
    home = F.struct(part.alias("_part"), F.lit(True).alias("_own"))
    spill = F.struct((part - 1).alias("_part"), F.lit(False).alias("_own"))
    early = (t - part * F.lit(width)) < F.lit(limit_micros)
    targets = F.when(early, F.array(home, spill)).otherwise(F.array(home))
    return rows.withColumn("_b", F.explode(targets)).select("*", "_b._part", "_b._own").drop("_b")


def _account_order() -> Window:
    """An account's operations in a time bucket, in order.

    Rows are sorted by a hash first: a day's rows share their date, and account
    numbers their first digits, so comparing these tells few rows apart.
    """
    return Window.partitionBy(F.xxhash64("account", "_part"), "batch_date", "account", "_part").orderBy(
        "date", "trans_id", F.col("amount").desc(), "city", "client", "oper_result"
    )


_OPERATION = ["trans_id", "date", "card", "terminal", "city", "amount", "oper_result"]


def _following(columns: list[str], k: int) -> dict[str, Column]:
    """The values of ``columns`` in the ``k``-th row after this one, as ``_<k>_<column>``.

    One ``lead`` per column: the columns of a struct would be shuffled a second time in it.
    """
    return {f"_{k}_{c}": F.lead(c, k).over(_account_order()) for c in columns}


def _operation(k: int = 0) -> Column:
    """This operation, or the ``k``-th after it, as analysts look it up."""
    return F.struct(*[F.col(f"_{k}_{c}" if k else c).alias("trans_date" if c == "date" else c) for c in _OPERATION])


def city_hop_pairs(
    extract: DataFrame, limit_minutes: int = 60, bucket_minutes: int | None = None, operations: bool = False
) -> DataFrame:
    """Rule 3 pairs: consecutive successes of one account in different cities.

    Successes with a date are ordered per batch and account by date,
    trans_id and amount descending; declines are dropped first, so they
    never separate a pair. A pair hits when both cities are known and differ
    as exact text and the second operation is less than ``limit_minutes`` + 1
    minutes after the first. Returns both operations of each hitting pair;
    with ``operations``, also as whole rows in an array of that name.
    """
    limit = (limit_minutes + 1) * _MICROS_PER_MINUTE
    ok = extract.where(is_success() & F.col("date").isNotNull() & F.col("account").isNotNull()).select(
        "batch_date", "account", "trans_id", "date", "amount", "city", "client", "oper_result", *["card", "terminal"] * operations
    )
    following = _following(_OPERATION if operations else ["trans_id", "date", "city"], 1)
    paired = _bucketed(ok, limit, bucket_minutes and bucket_minutes * _MICROS_PER_MINUTE).withColumns(following)
    gap = _micros(F.col("date"), F.col("_1_date"))
    hits = paired.where(
        F.col("_own")
        & F.col("_1_date").isNotNull()
        & F.col("city").isNotNull()
        & F.col("_1_city").isNotNull()
        & (F.col("city") != F.col("_1_city"))
        & (gap < F.lit(limit))
    )
    return hits.select(
        "batch_date",
        "account",
        F.col("trans_id").alias("from_trans_id"),
        F.col("city").alias("from_city"),
        F.col("_1_trans_id").alias("to_trans_id"),
        F.col("_1_city").alias("to_city"),
        F.floor(gap / F.lit(_MICROS_PER_MINUTE)).cast("int").alias("minutes"),
        "client",
        F.col("_1_date").alias("event_dt"),
        *[F.array(_operation(), _operation(1)).alias("operations")] * operations,
    ).distinct()


def city_hop(extract: DataFrame, limit_minutes: int = 60, bucket_minutes: int | None = None) -> DataFrame:
    """Rule 3: time and trans_id of the second operation, client of the first."""
    pairs = city_hop_pairs(extract, limit_minutes, bucket_minutes)
    return pairs.select("batch_date", F.col("to_trans_id").alias("trans_id"), "event_dt", "client").distinct()


def probe_runs(
    extract: DataFrame, declines: int = 3, limit_minutes: int = 20, bucket_minutes: int | None = None, operations: bool = False
) -> DataFrame:
    """Rule 4 runs: ``declines`` declines then a success, amounts falling.

    All rows with a date, of any type and result, are ordered per batch and
    account by date, trans_id and amount descending. A run is ``declines`` + 1
    consecutive rows: declines then a success, every amount known and
    strictly lower than the one before, the last less than ``limit_minutes``
    + 1 minutes after the first. Only accounts with that many declines in the
    batch are ordered at all. A longer run of declines matches only
    through its last ones, and a row of any other result breaks the run. With
    ``operations``, the rows of the run are also given whole, in an array of that name.
    """
    limit = (limit_minutes + 1) * _MICROS_PER_MINUTE
    rows = extract.where(F.col("date").isNotNull() & F.col("account").isNotNull()).select(
        "batch_date", "account", "trans_id", "date", "amount", "oper_result", "client", "city", *["card", "terminal"] * operations
    )
    declined = rows.where(is_declined()).groupBy("batch_date", "account").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= declines)
    rows = rows.join(declined, ["batch_date", "account"], "left_semi")
    taken = _OPERATION if operations else ["trans_id", "date", "amount", "oper_result"]
    following = {name: c for k in range(1, declines + 1) for name, c in _following(taken, k).items()}
    runs = _bucketed(rows, limit, bucket_minutes and bucket_minutes * _MICROS_PER_MINUTE).withColumns(following)

    def at(k: int, column: str) -> Column:
        return F.col(f"_{k}_{column}" if k else column)

    cond = F.col("_own") & at(declines, "date").isNotNull() & is_success(at(declines, "oper_result"))
    for k in range(declines):
        cond = cond & is_declined(at(k, "oper_result"))
    for k in range(declines):
        cond = cond & (at(k, "amount") > at(k + 1, "amount"))
    gap = _micros(F.col("date"), at(declines, "date"))
    cond = cond & F.col("amount").isNotNull() & (gap < F.lit(limit))
    return runs.where(cond).select(
        "batch_date",
        "account",
        F.col("trans_id").alias("first_trans_id"),
        at(declines, "trans_id").alias("last_trans_id"),
        F.col("amount").alias("first_amount"),
        at(declines, "amount").alias("last_amount"),
        F.floor(gap / F.lit(_MICROS_PER_MINUTE)).cast("int").alias("minutes"),
        "client",
        at(declines, "date").alias("event_dt"),
        *[F.array(*[_operation(k) for k in range(declines + 1)]).alias("operations")] * operations,
    ).distinct()


def amount_probing(
    extract: DataFrame, declines: int = 3, limit_minutes: int = 20, bucket_minutes: int | None = None
) -> DataFrame:
    """Rule 4: time and trans_id of the success, client of the first decline."""
    runs = probe_runs(extract, declines, limit_minutes, bucket_minutes)
    return runs.select("batch_date", F.col("last_trans_id").alias("trans_id"), "event_dt", "client").distinct()


def blacklist_entries(blacklist: DataFrame) -> DataFrame:
    """For each batch and listed passport, the earliest listing date known by
    then: (passport, batch_date, entry_dt), one row per day it was listed.

    Only listings with a start time count. A passport listed on several days
    gets one row per day; a hit needs any listing of a batch up to its own.
    """
    return (
        blacklist.where(F.col("passport").isNotNull() & F.col("start_dt").isNotNull())
        .groupBy("passport", "batch_date")
        .agg(F.min(F.to_date("start_dt")).alias("entry_dt"))
    )


def blocked_passport(extract: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Rule 5: a success with a passport listed on the blacklist by then.

    A passport counts from the earliest listing date among the blacklist
    extracts of the same or earlier batches; a later listing never counts.
    The listings are pre-aggregated per passport and day, then matched with
    a semi join, so a passport listed many times does not multiply rows.
    """
    listed = blacklist_entries(blacklist).select(
        F.col("passport").alias("_p"), F.col("batch_date").alias("_b"), "entry_dt"
    )
    ok = extract.where(is_success() & F.col("date").isNotNull() & F.col("passport").isNotNull())
    cond = (
        (ok["passport"] == listed["_p"])
        & (listed["_b"] <= ok["batch_date"])
        & (ok["date"] >= listed["entry_dt"].cast(TS))
    )
    return (
        ok.join(listed, cond, "left_semi")
        .select("batch_date", "trans_id", F.col("date").alias("event_dt"), "client")
        .distinct()
    )


def validity_hits(extract: DataFrame) -> DataFrame:
    """The operations that break rules 1 or 2, once per rule (``rule``)."""
    ok = extract.where(is_success() & F.col("date").isNotNull())
    tags = F.array_compact(F.array(
        F.when(F.col("passport_valid_to").isNotNull() & _after_day_start(F.col("date"), F.col("passport_valid_to")), F.lit(1)),
        F.when(F.col("account_valid_to").isNotNull() & _after_day_start(F.col("date"), F.col("account_valid_to")), F.lit(2)),
    ))
    return ok.select("*", F.explode(tags).alias("rule"))


def hit_operations(extract: DataFrame) -> DataFrame:
    """The operations behind the hits of rules 1 to 4: ``batch_date``, ``rule``,
    ``client``, ``event_dt`` of the hit, and the operation's own columns.

    A city hop has two, a probing run four; equal rows are given once.
    """
    hit = ["batch_date", "rule", "client", "event_dt", "operations"]
    parts = [
        validity_hits(extract).withColumns({"event_dt": F.col("date"), "operations": F.array(_operation())}).select(hit),
        city_hop_pairs(extract, operations=True).withColumn("rule", F.lit(3)).select(hit),
        probe_runs(extract, operations=True).withColumn("rule", F.lit(4)).select(hit),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(*hit[:-1], F.inline("operations")).distinct()


def fraud_hits(
    extract: DataFrame,
    blacklist: DataFrame | None = None,
    city_minutes: int = 60,
    probe_declines: int = 3,
    probe_minutes: int = 20,
) -> DataFrame:
    """Raw hits of the report rules tagged with their fraud type id.

    One row per distinct (batch_date, event_dt, client, rule). Rules 1 and 2
    are row filters and run in one pass that tags each row with the rules it
    breaks. When ``blacklist`` is given, blocked-passport hits are added as
    rule 1.
    """
    validity = validity_hits(extract).select("batch_date", F.col("date").alias("event_dt"), "client", "rule")
    parts = [
        (city_hop(extract, city_minutes), 3),
        (amount_probing(extract, probe_declines, probe_minutes), 4),
    ]
    if blacklist is not None:
        parts.append((blocked_passport(extract, blacklist), 1))
    out = validity
    for df, r in parts:
        out = out.unionByName(df.select("batch_date", "event_dt", "client", F.lit(r).alias("rule")))
    return out.distinct()


def latest_hits(hits: DataFrame) -> DataFrame:
    """The latest hit per batch, client and rule; NULL clients form one group."""
    return hits.groupBy("batch_date", "client", "rule").agg(F.max("event_dt").alias("event_dt"))


def missed_across_days(extract: DataFrame) -> DataFrame:
    """City hops and probing runs that only the joined days show.

    Every daily run sees its own extract alone. Here each operation counts
    once, as last sent, and all days form one batch; hits that a daily run
    finds as well are left out.
    """
    sent = F.struct("batch_date", "date", "account", "client", "oper_result", "amount", "city")
    last = extract.groupBy("trans_id").agg(F.max(sent).alias("r")).select("trans_id", "r.*")
    joined = last.withColumn("batch_date", F.lit("1970-01-01").cast("date"))

    def hits(rows: DataFrame) -> DataFrame:
        return city_hop(rows).withColumn("rule", F.lit(3)).unionByName(amount_probing(rows).withColumn("rule", F.lit(4)))

    daily = hits(extract).select("rule", "trans_id")
    return hits(joined).join(daily, ["rule", "trans_id"], "left_anti").select("rule", "trans_id", "event_dt", "client")
