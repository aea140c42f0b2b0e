"""Change detection and SCD type-1 merge with soft deletes.

Every daily batch is treated as a full snapshot of each entity:

* a key of the batch with no stored row is inserted (``create_dt`` = run time);
* a stored key whose row is soft-deleted, or whose attributes differ from the
  batch's latest row, is updated in place (``update_dt`` = run time) and
  revived, keeping its first ``create_dt``;
* a stored key that occurs in no row of the batch is soft-deleted
  (``deleted_flg`` = 1, ``update_dt`` = run time), also when already deleted;
* a key present only with NULL dates, or unchanged, is left alone.

Whether a batch changes a key depends on the key's state after the earlier
batches, so loading several batches is a fold over them. The fold runs per
key as one ``aggregate`` expression inside the JVM, over the days on which
the key was present (at most one event per day); the runs of days in
between, on which it was absent, only soft-delete and are applied in closed
form. A key seen on two days of a year-long schedule costs two steps, not
365. The whole replay is two aggregations and one join, with no per-day
job, no growing lineage and no Python. The daily load merges one day with a
plain full outer join (``merge_day``), which gives the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions import at_hour, null_safe_differs, plain_differs
from cardwatch.operators.latest import batch_events
from cardwatch.schemas import INT, STR, TRANSACTIONS, TS, Entity


@dataclass(frozen=True)
class MergeOptions:
    """How a batch changes stored rows.

    null_safe: a change to or from NULL counts as a difference (by default a
        NULL on either side never does, so it needs another change to land).
    delete_missing: soft-delete stored keys absent from the batch; switch off
        for tables such as transactions whose extract is not a full snapshot.
    restamp: re-stamp ``update_dt`` of keys that are already deleted and
        still absent; switch off to keep the time they were first deleted.
    run_hour: hour of the batch day used as the run time of its load.
    """

    null_safe: bool = False
    delete_missing: bool = True
    restamp: bool = True
    run_hour: int = 23


def _as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _state_type(entity: Entity) -> T.StructType:
    fields = [T.StructField("exists", T.BooleanType())]
    fields += [T.StructField(a, t) for a, _, t in entity.attrs]
    fields += [
        T.StructField("create_dt", TS),
        T.StructField("update_dt", TS),
        T.StructField("deleted_flg", INT),
    ]
    return T.StructType(fields)


def _log_type(entity: Entity, full: bool = True) -> T.StructType:
    head = [
        T.StructField("batch_date", T.DateType()),
        T.StructField("through", T.DateType()),
        T.StructField("change", STR),
        T.StructField("prev_deleted", INT),
        T.StructField("prev_create_dt", TS),
    ]
    return T.StructType(head + (list(_state_type(entity).fields)[1:] if full else []))


def _step(
    entity: Entity, opts: MergeOptions, with_log: bool | str, acc: Column, x: Column, last: Column | None = None
) -> Column:
    """Applies one batch (``x.b``, its event ``x.ev``) to one key's state.

    Spark does not share subexpressions inside lambdas, so the decision is
    computed once into a struct and bound with a one-element ``transform``
    before the new state and log entry are built from it. ``last`` is kept in
    the result as the index of the day applied.
    """
    s = acc["s"]
    ev = x["ev"]
    cand = ev["c"]
    present = ev.isNotNull()
    has_cand = present & cand.isNotNull()
    differs = null_safe_differs if opts.null_safe else plain_differs
    changed = reduce(lambda p, q: p | q, [differs(cand[a], s[a]) for a in entity.attr_names])
    ins = has_cand & ~s["exists"]
    upd = has_cand & s["exists"] & ((s["deleted_flg"] == 1) | changed)
    dele = ~present & s["exists"] & F.lit(opts.delete_missing)
    if not opts.restamp:
        dele = dele & (s["deleted_flg"] == 0)
    flags = F.struct(
        ins.alias("ins"), upd.alias("upd"), dele.alias("dele"), at_hour(x["b"], opts.run_hour).alias("ts")
    )

    def build(f: Column) -> Column:
        take = f["ins"] | f["upd"]
        attrs = [F.when(take, cand[a]).otherwise(s[a]).alias(a) for a in entity.attr_names]
        create_dt = F.when(f["ins"], f["ts"]).otherwise(s["create_dt"]).alias("create_dt")
        update_dt = (
            F.when(f["ins"], F.lit(None).cast(TS))
            .when(f["upd"] | f["dele"], f["ts"])
            .otherwise(s["update_dt"])
            .alias("update_dt")
        )
        deleted = F.when(take, F.lit(0)).when(f["dele"], F.lit(1)).otherwise(s["deleted_flg"]).alias("deleted_flg")
        new_state = F.struct((s["exists"] | f["ins"]).alias("exists"), *attrs, create_dt, update_dt, deleted)
        tail = [] if last is None else [last.alias("last")]
        if not with_log:
            return F.struct(new_state.alias("s"), acc["log"].alias("log"), *tail)
        change = F.when(f["ins"], "insert").when(f["upd"], "update").when(f["dele"], "delete")
        written = [
            *[new_state[a].alias(a) for a in entity.attr_names],
            new_state["create_dt"].alias("create_dt"),
            new_state["update_dt"].alias("update_dt"),
            new_state["deleted_flg"].alias("deleted_flg"),
        ]
        entry = F.struct(
            x["b"].alias("batch_date"),
            x["b"].alias("through"),
            change.alias("change"),
            s["deleted_flg"].alias("prev_deleted"),
            s["create_dt"].alias("prev_create_dt"),
            *(written if with_log != "classes" else []),
        )
        log = F.when(take | f["dele"], F.concat(acc["log"], F.array(entry))).otherwise(acc["log"])
        return F.struct(new_state.alias("s"), log.alias("log"), *tail)

    return F.element_at(F.transform(F.array(flags), build), 1)


def _gap(
    entity: Entity, opts: MergeOptions, with_log: bool | str, acc: Column, upto: Column, schedule: Column
) -> Column:
    """Applies the days after ``acc.last`` and before ``upto`` on which the
    key was absent, all at once.

    Absence only soft-deletes, so a run of absent days has a closed form: the
    row is deleted with ``update_dt`` from the last day of the run (or the
    first, when deleted keys are not re-stamped), and the log gets one delete
    for the whole run, with the days it spans.
    """
    s = acc["s"]
    first = acc["last"] + 1
    final = upto - 1
    apply = (upto - acc["last"] > 1) & s["exists"] & F.lit(opts.delete_missing)
    if not opts.restamp:
        apply = apply & (s["deleted_flg"] == 0)
    stamp_at = final if opts.restamp else first

    def day(j: Column) -> Column:
        return F.element_at(schedule, j + 1)

    deleted = F.struct(
        s["exists"].alias("exists"),
        *[s[a].alias(a) for a in entity.attr_names],
        s["create_dt"].alias("create_dt"),
        at_hour(day(stamp_at), opts.run_hour).alias("update_dt"),
        F.lit(1).alias("deleted_flg"),
    )
    new_state = F.when(apply, deleted).otherwise(s)
    if not with_log:
        return F.struct(new_state.alias("s"), acc["log"].alias("log"), acc["last"].alias("last"))

    written = [
        *[s[a].alias(a) for a in entity.attr_names],
        s["create_dt"].alias("create_dt"),
        at_hour(day(first), opts.run_hour).alias("update_dt"),
        F.lit(1).alias("deleted_flg"),
    ]
    entry = F.struct(
        day(first).alias("batch_date"),
        day(stamp_at).alias("through"),
        F.lit("delete").alias("change"),
        s["deleted_flg"].alias("prev_deleted"),
        s["create_dt"].alias("prev_create_dt"),
        *(written if with_log != "classes" else []),
    )
    log = F.when(apply, F.concat(acc["log"], F.array(entry))).otherwise(acc["log"])
    return F.struct(new_state.alias("s"), log.alias("log"), acc["last"].alias("last"))


def _bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once (lambdas share nothing)."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def fold_batches(
    state: DataFrame | None,
    extract: DataFrame,
    entity: Entity,
    batches: Sequence[str | dt.date],
    opts: MergeOptions = MergeOptions(),
    with_log: bool | str = True,
) -> DataFrame:
    """Applies ``batches`` of ``extract``, in the given order, to ``state``.

    ``state`` is the stored table (key, attributes, create_dt, update_dt,
    deleted_flg), or None for an empty table. Returns one row per key with
    ``_r.s``, the final state, and ``_r.log``, every change made on the way
    (with the row written, or only the change class when ``with_log`` is
    ``"classes"``; no log when it is False).
    The schedule is a short list of days known to the caller, so it is
    written into the plan as a literal array.
    """
    days = [_as_date(b) for b in batches]
    position = F.create_map(*[x for i, d in enumerate(days) for x in (F.lit(d), F.lit(i))])
    events = (
        batch_events(extract.where(F.col("batch_date").isin(days)), entity)
        .groupBy(entity.key)
        .agg(F.array_sort(F.collect_list(F.struct(F.element_at(position, F.col("batch_date")).alias("i"), "c"))).alias("_events"))
    )
    event_type = events.schema["_events"].dataType
    stype = _state_type(entity)
    if state is None:
        joined = events.withColumn("_stored", F.lit(False))
        init_cols = [F.lit(None).cast(f.dataType) for f in stype.fields[1:]]
    else:
        stored = state.select(*entity.table_columns).withColumn("_stored", F.lit(True))
        joined = events.join(stored, entity.key, "full_outer")
        init_cols = [F.col(f.name) for f in stype.fields[1:]]
    init_state = F.struct(
        F.coalesce(F.col("_stored"), F.lit(False)).alias("exists"),
        *[c.cast(f.dataType).alias(f.name) for c, f in zip(init_cols, stype.fields[1:])],
    )
    init = F.struct(
        init_state.alias("s"),
        F.array().cast(T.ArrayType(_log_type(entity, with_log != "classes"))).alias("log"),
        F.lit(-1).alias("last"),
    )
    schedule = F.array(*[F.lit(d) for d in days])
    present = F.coalesce(F.col("_events"), F.array().cast(event_type))

    def merge_day_event(acc: Column, x: Column) -> Column:
        today = F.struct(F.element_at(schedule, x["i"] + 1).alias("b"), F.struct(x["c"].alias("c")).alias("ev"))
        return _bind(
            _gap(entity, opts, with_log, acc, x["i"], schedule),
            lambda a: _step(entity, opts, with_log, a, today, x["i"]),
        )

    folded = F.aggregate(
        present,
        init,
        merge_day_event,
        lambda acc: _gap(entity, opts, with_log, acc, F.lit(len(days)), schedule),
    )
    # The fold is emitted through a one-row generator: filters on its result
    # then stay above it instead of being pushed down with the whole fold
    # expression substituted, which would evaluate the fold twice.
    row = F.struct(F.col(entity.key).alias(entity.key), folded.alias("_r"))
    return joined.select(F.inline(F.array(row)))


def final_table(folded: DataFrame, entity: Entity) -> DataFrame:
    """The stored table after the fold: one row per key ever stored."""
    return folded.where(F.col("_r.s.exists")).select(
        entity.key, *[F.col("_r.s")[c].alias(c) for c in entity.table_columns[1:]]
    )


def change_log(folded: DataFrame, entity: Entity) -> DataFrame:
    """Every change of the fold: key, batch_date, change, the state before
    (``prev_deleted``, ``prev_create_dt``) and, for a full log, the row written.

    A run of days without the key is one delete, made on ``batch_date`` and
    again by every batch up to ``through``; other changes span one day.
    """
    fields = folded.schema["_r"].dataType["log"].dataType.elementType.fieldNames()
    return folded.select(entity.key, F.explode("_r.log").alias("e")).select(
        entity.key, *[F.col("e")[c].alias(c) for c in fields]
    )


def merge(
    state: DataFrame | None,
    extract: DataFrame,
    entity: Entity,
    batches: Sequence[str | dt.date],
    opts: MergeOptions = MergeOptions(),
) -> DataFrame:
    """The stored table after merging ``batches`` in order into ``state``."""
    return final_table(fold_batches(state, extract, entity, batches, opts, with_log=False), entity)


def changes(
    state: DataFrame | None,
    extract: DataFrame,
    entity: Entity,
    history: Sequence[str | dt.date],
    batch: str | dt.date,
    opts: MergeOptions = MergeOptions(),
) -> DataFrame:
    """Change classes of ``batch`` against ``state`` merged with ``history``.

    One row per changed key: the key, its attributes (from the batch for an
    insert or update, from the stored row for a delete) and ``change``.
    """
    target = merge(state, extract, entity, history, opts) if history else state
    return changes_day(target, extract, entity, batch, opts)


def _day_join(
    state: DataFrame | None,
    extract: DataFrame,
    entity: Entity,
    day: dt.date,
    opts: MergeOptions,
    how: str = "full_outer",
) -> DataFrame:
    """The batch's latest rows joined to the stored table, with the change
    decision of every key as ``_ins``, ``_upd`` and ``_dele``."""
    rows = extract.where(F.col("batch_date") == F.lit(day))
    if entity.name == TRANSACTIONS.name:  # hardly any key repeats, so there is nothing to combine before the shuffle
        rows = rows.repartition(entity.source_key)
    ev = batch_events(rows, entity, by=())
    ev = ev.withColumn("_present", F.lit(True))
    if state is None:
        stored = extract.sparkSession.createDataFrame([], entity.schema)
    else:
        stored = state.select(*entity.table_columns)
    stored = stored.withColumn("_stored", F.lit(True))
    j = ev.join(stored, entity.key, how)
    exists = F.coalesce(F.col("_stored"), F.lit(False))
    present = F.coalesce(F.col("_present"), F.lit(False))
    has_cand = present & F.col("c").isNotNull()
    differs = null_safe_differs if opts.null_safe else plain_differs
    changed = reduce(lambda p, q: p | q, [differs(F.col("c")[a], F.col(a)) for a in entity.attr_names])
    ins = has_cand & ~exists
    upd = has_cand & exists & ((F.col("deleted_flg") == 1) | changed)
    dele = ~present & exists & F.lit(opts.delete_missing)
    if not opts.restamp:
        dele = dele & (F.col("deleted_flg") == 0)
    return j.withColumns({"_exists": exists, "_ins": ins, "_upd": upd, "_dele": dele})


def merge_day(
    state: DataFrame | None,
    extract: DataFrame,
    entity: Entity,
    batch: str | dt.date,
    opts: MergeOptions = MergeOptions(),
    present_only: bool = False,
) -> DataFrame:
    """The stored table after one daily batch, as one full outer join.

    This is the daily load's merge: the batch's latest row per key (with
    presence) joined to the stored table on the key, and every output column
    a plain ``CASE`` over the two sides, so the whole merge stays inside
    whole-stage code generation. It gives the same table as ``merge`` over a
    one-day schedule. With ``present_only``, only rows of keys in the batch are
    returned, and other stored rows are only read.
    """
    day = _as_date(batch)
    j = _day_join(state, extract, entity, day, opts, "left" if present_only else "full_outer")
    run_ts = at_hour(F.lit(day), opts.run_hour)
    take = F.col("_ins") | F.col("_upd")
    cols = [F.col(entity.key)]
    cols += [F.when(take, F.col("c")[a]).otherwise(F.col(a)).alias(a) for a in entity.attr_names]
    cols += [
        F.when(F.col("_ins"), run_ts).otherwise(F.col("create_dt")).alias("create_dt"),
        F.when(F.col("_ins"), F.lit(None).cast(TS))
        .when(F.col("_upd") | F.col("_dele"), run_ts)
        .otherwise(F.col("update_dt"))
        .alias("update_dt"),
        F.when(take, F.lit(0)).when(F.col("_dele"), F.lit(1)).otherwise(F.col("deleted_flg")).alias("deleted_flg"),
    ]
    return j.where(F.col("_exists") | F.col("_ins")).select(*cols)


def changes_day(
    target: DataFrame | None,
    extract: DataFrame,
    entity: Entity,
    batch: str | dt.date,
    opts: MergeOptions = MergeOptions(),
) -> DataFrame:
    """Change classes of one batch against the stored table ``target``."""
    j = _day_join(target, extract, entity, _as_date(batch), opts)
    change = F.when(F.col("_ins"), "insert").when(F.col("_upd"), "update").when(F.col("_dele"), "delete")
    take = F.col("_ins") | F.col("_upd")
    attrs = [F.when(take, F.col("c")[a]).otherwise(F.col(a)).alias(a) for a in entity.attr_names]
    return j.where(change.isNotNull()).select(entity.key, *attrs, change.alias("change"))
