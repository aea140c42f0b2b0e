"""The warehouse on storage and its daily load.

Layout under one root folder (local, HDFS or an object store):

* ``ledger``: which days are loaded and where their rows lie (see
  ``cardwatch.plans.ledger``). What it does not name does not exist for readers,
  so a load that stopped half way is invisible and is simply redone.
* ``<entity>/load=<folder>``: the rows of one entity table that one load wrote,
  one for each key in the day's extract. ``load=<folder>-rest`` holds the rows of
  all other keys; together they are the whole table.
* ``extracts``, ``blacklist``, ``hits`` and ``report``: per load, the operations and
  listings received, the latest hits of the rules and the report rows appended.

**Operations are merged when they are read**, since they only grow in number and
hardly any is sent again. They have no ``-rest``; now and then a load stores them
whole, as a base to read from. The newest row of a key counts. If its load is not
the last one, the key was absent since, which soft-deletes it; the times of that
follow from the ledger, so absent operations are never rewritten.

**Stored rows stay where they are.** All loads of an entity are bucketed alike by
its key, so finding a key's newest row, and merging an extract with the table,
shuffles the extract alone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators import blacklist as bl
from cardwatch.operators import report, rules, scd
from cardwatch.plans.ledger import Base, Load, LoadedMeanwhile, LoadOptions, State, claim_next, publish, read_state
from cardwatch.schemas import (
    BLACKLIST_EXTRACT_SCHEMA,
    BLACKLIST_TABLE_SCHEMA,
    CLIENTS,
    ENTITIES,
    HIT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    TRANSACTION_EXTRACT_SCHEMA,
    TRANSACTIONS,
    TS,
    Entity,
)
from cardwatch.sources.files import path_exists, remove_folder
from cardwatch.sources.tables import folders_side_by_side, read_in_small_pieces

_DAY = T.StructField("batch_date", T.DateType())
OPERATIONS = T.StructType([*TRANSACTION_EXTRACT_SCHEMA.fields, _DAY])
LISTINGS = T.StructType([*BLACKLIST_EXTRACT_SCHEMA.fields, _DAY])
#: In these columns of a day's operations few values repeat, so dictionaries of them cost time and save little room.
_PLAIN = {f"parquet.enable.dictionary#{c}": "false" for c in ("trans_id", "date", "card", "account", "client", "passport", "phone", "amount")}
REFUSALS = "batch_date date, file_kind string, expected long, received long, reason string"

#: Rows that the sender announced for a day's operations and listings; None where it announced none.
Announced = tuple[int | None, int | None]


class CutOffExtract(ValueError):
    """A day's extract holds fewer rows than announced, so it was not loaded."""


def scratch_root(spark: SparkSession, name: str = "warehouse") -> str:
    """A new folder under the session's checkpoint folder.

    The checkpoint folder is the shared location a cluster names in
    ``spark.checkpoint.dir``; a job that needs a warehouse of its own gets a
    fresh, uniquely named folder there.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse tables")
    return f"{base.rstrip('/')}/cardwatch-{name}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """The stored tables of one warehouse root and the days loaded into it.

    ``compact_after`` is the number of loads after which all operations are
    stored again, so that reading never merges more loads than that.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 7):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_after = compact_after
        self._state: State | None = None
        self._draft = False
        self._open: dict[dt.date, Load] = {}
        self._noting = threading.Lock()
        self._made: set[str] = set()
        self._retired: set[str] = set()

    # the ledger

    def state(self) -> State:
        """The ledger, read once and kept until this object changes it."""
        if self._state is None:
            self._state = read_state(self.spark, self.root) or State(int(self.spark.conf.get("spark.sql.shuffle.partitions")))
        return self._state

    def refresh(self) -> None:
        """Forgets the cached ledger, so the next read sees other loaders' days."""
        if not self._draft:
            self._state = None

    def _change(self, state: State) -> None:
        """Records a new state; a draft keeps it to itself."""
        self._state = None
        self._state = state if self._draft else publish(self.spark, self.root, state)

    def done(self) -> list[dt.date]:
        """Days recorded as loaded, ascending."""
        return self.state().days

    def readable_days(self) -> list[dt.date]:
        """Loaded days as of which the entity tables can be read, ascending."""
        return [d for d in self.done() if self.state().oldest is None or d >= self.state().oldest]

    def last_done(self) -> dt.date | None:
        return self.done()[-1] if self.done() else None

    # entity tables

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _catalog_name(self, entity: Entity) -> str:
        return f"cardwatch_{entity.name}_{hashlib.md5(self.root.encode()).hexdigest()[:12]}"

    def _write_rows(self, rows: DataFrame, entity: Entity, folder: str, placed: bool = False) -> None:
        """Writes rows of an entity table with one file per bucket; ``placed`` ones come bucket by bucket already.

        Only catalog tables can be bucketed, so one is declared for the write;
        dropping it leaves the files.
        """
        path = self._path(entity.name, f"load={folder}")
        self._made.add(path)
        table = f"{self._catalog_name(entity)}_{uuid.uuid4().hex[:8]}"
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in entity.schema.fields])
        if not placed:
            rows = rows.repartition(self.state().buckets, entity.key)
        rows.write.format("parquet").mode("overwrite").bucketBy(self.state().buckets, entity.key).option("path", path).saveAsTable(table)
        self.spark.sql(f"DROP TABLE {table}")

    def _stored_rows(self, entity: Entity, folders: list[str]) -> DataFrame:
        """The rows that some loads wrote, as one bucketed table with the column ``load``."""
        name = self._catalog_name(entity)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entity.schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}, load string) USING parquet PARTITIONED BY (load) "
            f"CLUSTERED BY ({entity.key}) INTO {self.state().buckets} BUCKETS LOCATION '{self._path(entity.name)}'"
        )
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(f"PARTITION (load='{x}')" for x in folders))
        return self.spark.table(name).where(F.col("load").isin(folders))

    def table(self, entity: Entity, day: dt.date | None = None) -> DataFrame:
        """The stored table of ``entity`` after ``day`` (default: the last loaded day)."""
        return self._table_of(self.state(), entity, self.last_done() if day is None else day)

    def table_before(self, entity: Entity, day: dt.date) -> DataFrame:
        """The stored table as the load of ``day`` found it, or would have."""
        return self._table_of(self.state(), entity, max((d for d in self.done() if d < day), default=None))

    def _table_of(self, state: State, entity: Entity, day: dt.date | None, keys: DataFrame | None = None) -> DataFrame:
        """The table as of ``day``; with ``keys`` (one column), only the rows of these keys."""
        whole, loads = state.layers(day, entity)
        folders = [*whole, *[x.folder for x in loads]]
        if not folders:
            return self.spark.createDataFrame([], entity.schema)
        rows = self._stored_rows(entity, folders)
        if keys is not None:  # looked up by hash, so that other stored rows are never sorted
            rows = rows.join(keys.toDF(entity.key).hint("shuffle_hash"), entity.key, "left_semi")
        if not loads:
            return rows.drop("load")
        layers = [*[whole] * bool(whole), *[(x.folder,) for x in loads]]
        places = F.create_map(*[x for i, layer in enumerate(layers) for f in layer for x in (F.lit(f), F.lit(i))])
        row = F.struct(F.element_at(places, F.col("load")).alias("_place"), *entity.table_columns[1:])
        newest = rows.groupBy(entity.key).agg(F.max(row).alias("_r")).select(entity.key, "_r.*")
        return self._with_absences(newest, entity, [None] * bool(whole) + loads)

    def _with_absences(self, newest: DataFrame, entity: Entity, loads: list[Load | None]) -> DataFrame:
        """Soft-deletes keys by the loads after the one that saw them last (``_place``)."""
        live, dead = [], []
        for i in range(len(loads)):
            later = [(x.run_ts, x.opts.merge_options(entity)) for x in loads[i + 1 :]]
            deletes = [(ts, o.restamp) for ts, o in later if o.delete_missing]
            again = [ts for ts, restamp in deletes if restamp]
            dead.append(F.lit(again[-1] if again else None).cast(TS))
            live.append(F.lit(max([deletes[0][0], *again[-1:]]) if deletes else None).cast(TS))
        place = F.col("_place") + 1
        stamp = F.when(F.col("deleted_flg") == 0, F.element_at(F.array(*live), place)).otherwise(F.element_at(F.array(*dead), place))
        return newest.withColumn("_gone", stamp).select(
            *entity.table_columns[:-2],
            F.coalesce("_gone", "update_dt").alias("update_dt"),
            F.when(F.col("_gone").isNotNull(), F.lit(1)).otherwise(F.col("deleted_flg")).alias("deleted_flg"),
        )

    def view(self, entity: Entity, day: dt.date | None = None) -> DataFrame:
        """The entity as analysts see it: every column but ``update_dt``,
        soft-deleted rows included."""
        return self.table(entity, day).drop("update_dt")

    # report and blacklist

    def report_rows(self, days: Iterable[dt.date] | None = None, between: tuple[str | None, str | None] | None = None) -> DataFrame:
        """The report: earlier runs' rows plus those of the given loaded days
        (default: every loaded day).

        With ``between``, days whose report rows all lie outside these times are not read.
        """
        days = set(self.done() if days is None else days)

        def may_match(x: Load) -> bool:
            return between is None or None not in (*between, *x.events) and x.events[0] <= between[1] and between[0] <= x.events[1]

        paths = [self._path("report", "initial")] + [self._path("report", x.folder) for x in self.state().loads if x.day in days and may_match(x)]
        return self.spark.read.schema(REPORT_SCHEMA).parquet(*paths).select(*REPORT_COLUMNS)

    def _load_of(self, day: dt.date) -> Load:
        return next(x for x in self.state().loads if x.day == day)

    def appended(self, day: dt.date) -> DataFrame:
        """The report rows that the load of one day wrote."""
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self._path("report", self._load_of(day).folder))

    def blacklist(self) -> DataFrame:
        """The blacklist table: rows of every loaded day."""
        paths = [self._path("blacklist", x.source) for x in self.state().loads]
        if not paths:
            return self.spark.createDataFrame([], BLACKLIST_TABLE_SCHEMA)
        return self.spark.read.schema(BLACKLIST_TABLE_SCHEMA).parquet(*paths)

    # the daily load, step by step

    def seed(self, states: dict[str, DataFrame | None], history: DataFrame | None = None) -> None:
        """Writes the tables as they stand before the first load.

        ``states`` maps entity names to stored tables (None or missing for an
        empty table); ``history`` is the report written by earlier runs.
        """

        def write_state(e: Entity) -> None:
            given = states.get(e.name)
            self._write_rows(self.spark.createDataFrame([], e.schema) if given is None else given, e, "initial")

        def write_report() -> None:
            rep = history if history is not None else self.spark.createDataFrame([], REPORT_SCHEMA)
            rep.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(self._path("report", "initial"))

        self._parallel([*[lambda e=e: write_state(e) for e in ENTITIES], write_report])
        self._change(replace(self.state(), bases=(Base(None, "initial"),)))

    def _opened(self, day: dt.date, opts: LoadOptions) -> Load:
        """The load that is writing ``day``; its folders are its own, so a retry never meets leftovers."""
        if day not in self._open:
            self._open[day] = Load(day, f"{day}-{uuid.uuid4().hex[:8]}", opts)
        return self._open[day]

    def write_entity(self, entity: Entity, day: dt.date, extract: DataFrame, opts: LoadOptions = LoadOptions()) -> None:
        """Merges the day's extract into one entity and writes the rows of the keys it holds."""
        load = self._opened(day, opts)
        sent = None
        if entity.name == TRANSACTIONS.name:  # few operations are sent again, so most stored ones need no merging
            sent = extract.where(F.col("batch_date") == F.lit(day)).select(entity.source_key)
        stored = self._table_of(self.state(), entity, self.last_done(), sent)
        rows = scd.merge_day(stored, extract, entity, day, opts.merge_options(entity), present_only=True)
        self._write_rows(rows, entity, load.folder)
        if entity.name != TRANSACTIONS.name:
            self._write_rest(stored, entity, load)

    def _write_rest(self, stored: DataFrame, entity: Entity, load: Load) -> None:
        """Writes the stored rows of all keys that a load lacks, so that the next one finds a whole table.

        Most clients, accounts, cards and terminals are seen every few days, so
        this costs less than merging several loads at every read. Operations
        only grow in number; theirs are left where they are.
        """
        seen = self._stored_rows(entity, [load.folder]).select(entity.key)
        others = stored.join(seen.hint("shuffle_hash"), entity.key, "left_anti").withColumn("_place", F.lit(0))
        self._write_rows(self._with_absences(others, entity, [None, load]), entity, load.rest, placed=True)
        with self._noting:
            self._open[load.day] = replace(self._open[load.day], whole=(*self._open[load.day].whole, entity.name))

    def _parallel(self, steps) -> None:
        """Runs independent write steps as concurrent Spark jobs.

        The steps share no output, so the scheduler can overlap them; any
        failure is raised after all have finished, and the day stays
        unrecorded until every step has succeeded.
        """
        self.state()
        with ThreadPoolExecutor(max_workers=len(steps)) as pool:
            futures = [pool.submit(step) for step in steps]
        for f in futures:
            f.result()

    def load_blacklist(self, day: dt.date, blacklist: DataFrame, opts: LoadOptions = LoadOptions()) -> int:
        """Writes the day's listings, as received and with times truncated to dates; returns their number."""
        seen = Observation()
        received = blacklist.where(F.col("batch_date") == F.lit(day)).select("passport", "start_dt", "batch_date").observe(seen, F.count(F.lit(1)).alias("n"))
        rows = bl.blacklist_rows(received, opts.merge.run_hour, "passport", "start_dt")
        rows.write.mode("overwrite").parquet(self._path("blacklist", self._opened(day, opts).folder))
        return seen.get["n"]

    def _latest_hits(self, day: dt.date, extract: DataFrame, blacklist: DataFrame | None, opts: LoadOptions) -> DataFrame:
        """What the rules find in the day's extract: the latest hit of each client and rule."""
        blk = None
        if opts.use_blacklist and blacklist is not None:
            blk = blacklist.where(F.col("batch_date") <= F.lit(day))
        return rules.latest_hits(rules.fraud_hits(extract.where(F.col("batch_date") == F.lit(day)), blk))

    def load_report(
        self, day: dt.date, extract: DataFrame, blacklist: DataFrame | None = None, opts: LoadOptions = LoadOptions(),
        between: tuple[str | None, str | None] | None = None, hits: DataFrame | None = None,
    ) -> None:
        """Appends the day's new alerts to the report.

        The rules read the day's raw extract; client details come from the
        clients table after this day's merge. Only report rows of loaded days
        are matched, so a retried day never sees its own rows. ``between``
        are the earliest and latest operation times of the extract, if known, and
        ``hits`` the day's latest hits, if they were found before.
        """
        load = self._opened(day, opts)
        latest = self._latest_hits(day, extract, blacklist, opts) if hits is None else hits
        clients = self._table_of(replace(self.state(), loads=(*self.state().loads, load)), CLIENTS, day)
        alerts = report.alerts(latest, clients, opts.merge.run_hour)
        rows = report.new_alerts(alerts, self.report_rows(between=between), opts.dedup_by_rule).select(*REPORT_COLUMNS)
        seen = Observation()
        ends = [f("event_dt").cast("string").alias(n) for f, n in ((F.min, "first"), (F.max, "last"))]
        rows.observe(seen, *ends).write.mode("overwrite").parquet(self._path("report", load.folder))
        self._open[day] = replace(load, events=(seen.get["first"], seen.get["last"]))

    def mark_done(self, day: dt.date, opts: LoadOptions = LoadOptions()) -> None:
        """Records the day as loaded; the last step of a load."""
        state = self.state()
        self._change(replace(state, loads=(*state.loads, self._opened(day, opts))))
        del self._open[day]

    def _with_base(self, state: State) -> State:
        """Adds tables that are not whole yet as of the last day if many loads were written since the last ones."""
        last = state.loads[-1]
        if len(state.layers(last.day, TRANSACTIONS)[1]) < self.compact_after:
            return state
        base = Base(last.day, f"{last.folder}-base")
        merged = [e for e in ENTITIES if e.name not in last.whole]
        self._parallel([lambda e=e: self._write_rows(self._table_of(state, e, last.day), e, base.folder, placed=True) for e in merged])
        return replace(state, bases=(*state.bases, base))

    def _receive(self, day: dt.date, extract: DataFrame, blacklist: DataFrame, opts: LoadOptions) -> tuple[DataFrame, tuple[int, int], tuple[str | None, str | None]]:
        """Stores the day's extract, counting it on the way.

        Returns its operations, the numbers of operations and listings, and the
        earliest and latest operation time.
        """
        path, seen = self._path("extracts", self._opened(day, opts).folder), Observation()
        self._made.add(path)
        rows = extract.where(F.col("batch_date") == F.lit(day)).select(*[F.col(f.name).cast(f.dataType) for f in OPERATIONS.fields])
        ends = [f("date").cast("string").alias(n) for f, n in ((F.min, "first"), (F.max, "last"))]
        counted = rows.observe(seen, F.count(F.lit(1)).alias("n"), *ends)
        listings: list[int] = []
        with read_in_small_pieces(self.spark):
            self._parallel([lambda: counted.write.options(**_PLAIN).parquet(path), lambda: listings.append(self.load_blacklist(day, blacklist, opts))])
        return self.spark.read.schema(OPERATIONS).parquet(path), (seen.get["n"], listings[0]), (seen.get["first"], seen.get["last"])

    def _check_complete(self, day: dt.date, announced: Announced, received: tuple[int, int]) -> None:
        """Refuses a day of which less arrived than announced, and stores why."""
        found = [
            (day, kind, want, got, "no row count was announced" if want is None else f"{want - got} rows are missing" if got < want else None)
            for kind, want, got in zip(("operations", "listings"), announced, received)
        ]
        if any(reason for *_, reason in found):
            self.spark.createDataFrame(found, REFUSALS).coalesce(1).write.mode("append").parquet(self._path("refused"))
            raise CutOffExtract("; ".join(f"{day}, {kind}: {reason}" for _, kind, _, _, reason in found if reason))

    def refusals(self) -> DataFrame:
        """Every refusal of a day: per kind of file what was announced and what arrived, and the reason where too little did."""
        if not path_exists(self.spark, self._path("refused")):
            return self.spark.createDataFrame([], REFUSALS)
        return self.spark.read.schema(REFUSALS).parquet(self._path("refused"))

    def daily_load(
        self, day: str | dt.date, extract: DataFrame, blacklist: DataFrame, opts: LoadOptions = LoadOptions(), announced: Announced | None = None
    ) -> DataFrame:
        """Loads one day and returns the rows it appended to the report.

        A day already loaded is not loaded again and appends nothing. With
        ``announced``, a day that arrived cut off raises ``CutOffExtract`` and
        changes no table: loading it would soft-delete every key of the missing
        part. A day before the last loaded one is put in its place by ``reload``.
        """
        d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
        self.refresh()
        if d in self.done():
            return self.spark.createDataFrame([], REPORT_SCHEMA)
        if self.done() and d < self.last_done():
            self.reload(d, extract, blacklist, opts, announced)
            return self.appended(d)
        self._open.pop(d, None)
        ext, received, between = self._receive(d, extract, blacklist, opts)
        if announced is not None:
            self._check_complete(d, announced, received)
        self._open[d] = replace(self._open[d], received=received, times=between)
        latest = self._latest_hits(d, ext, blacklist, opts)
        self._load_arrived(d, lambda: latest.write.parquet(self._path("hits", self._open[d].folder)))
        return self.appended(d)

    def _load_arrived(self, day: dt.date, *more: Callable[[], None]) -> None:
        """Merges the stored extract of a day into every table and reports its hits; ``more`` steps run beside the merges."""
        load = self._open[day]
        ext = self.spark.read.schema(OPERATIONS).parquet(self._path("extracts", load.source))
        with folders_side_by_side(self.spark):
            self._parallel([*more, *[lambda e=e: self.write_entity(e, day, ext, load.opts) for e in ENTITIES]])
        hits = self.spark.read.schema(HIT_SCHEMA).parquet(self._path("hits", load.source))
        self.load_report(day, ext, None, load.opts, load.times, hits)
        state = self.state()
        self._change(self._with_base(replace(state, loads=(*state.loads, self._open.pop(day)))))

    def _load_again(self, load: Load, blacklist: DataFrame) -> None:
        """Loads a day again from what an earlier load stored of it.

        Its hits follow from its own operations, unless blocked passports count as well.
        """
        if load.opts.use_blacklist:
            self.daily_load(load.day, self.spark.read.schema(OPERATIONS).parquet(self._path("extracts", load.source)), blacklist, load.opts)
            return
        self._open.pop(load.day, None)
        self._open[load.day] = replace(self._opened(load.day, load.opts), received=load.received, arrived=load.source, times=load.times)
        self._load_arrived(load.day)

    def load_all(
        self, extract: DataFrame, blacklist: DataFrame, days: Sequence[dt.date], opts: LoadOptions = LoadOptions(),
        announced: Mapping[dt.date, Announced] | None = None, keep: int | None = None,
    ) -> DataFrame:
        """Loads every day not yet in the ledger, in date order; returns the report.

        With ``announced``, days that arrived cut off are refused and stay open,
        and the others load all the same. With ``keep``, tables stay readable
        as of that many days only.
        """
        done = set(self.done())
        for d in sorted(days):
            if d not in done:
                try:
                    self.daily_load(d, extract, blacklist, opts, None if announced is None else announced.get(d, (None, None)))
                except CutOffExtract:
                    continue
                if keep:
                    self.keep_days(keep)
        return self.report_rows()

    def load_waiting(self, extract: DataFrame, blacklist: DataFrame, days: Sequence[dt.date], opts: LoadOptions = LoadOptions(), patience: float = 300) -> None:
        """Loads ``days`` together with other loaders of the same warehouse, each day once and in date order.

        A day is loaded by whoever claims it. If that loader gives no sign of
        life for ``patience`` seconds, another takes the day over and redoes it.
        """
        while True:
            self.refresh()
            waiting = sorted(set(days) - set(self.done()))
            if not waiting:
                return
            claim = claim_next(self.spark, self.root, self.state().version, patience)
            if claim is None:
                continue
            with claim:
                try:
                    self.daily_load(waiting[0], extract, blacklist, opts)
                except LoadedMeanwhile:  # this loader was so slow that another took over
                    continue

    # going back

    def reload(self, day: dt.date, extract: DataFrame, blacklist: DataFrame, opts: LoadOptions = LoadOptions(), announced: Announced | None = None) -> None:
        """Loads ``day`` anew, and every later day again from its stored extract.

        Afterwards the warehouse is as if this extract had been there from the
        start. Until then readers see the old tables and report; these stay
        readable for those who hold them. Days before ``day`` stay as they are.
        """
        self.refresh()
        now = self.state()
        again = Warehouse(self.spark, self.root, self.compact_after)
        again._state, again._draft = now.before(day), True
        listings = [self._path("blacklist", x.source) for x in now.loads if x.day != day]
        known = blacklist.where(F.col("batch_date") == F.lit(day)).select(LISTINGS.names)
        if listings:
            known = known.unionByName(self.spark.read.schema(LISTINGS).parquet(*listings))
        again.daily_load(day, extract, known, opts, announced)
        for x in now.loads:
            if x.day > day:
                again._load_again(x, known)
        self._made |= again._made
        self._change(again.state())

    def keep_days(self, count: int) -> None:
        """Keeps the entity tables readable as of the ``count`` latest days, and no longer as of earlier ones.

        Rows that no kept day needs are removed at the next call, so that
        readers who began before can finish. Only folders written by this
        object are ever removed. Report and blacklist keep all their rows.
        """
        state = self.state()
        if len(state.loads) < count:
            return
        state = replace(state, oldest=state.days[-count])
        kept = [x for x in state.loads if x.day >= state.oldest]
        needed = {self._path("extracts", x.source) for x in kept}
        for e in ENTITIES:
            layers = [state.layers(x.day, e) for x in kept]
            needed |= {self._path(e.name, f"load={f}") for whole, loads in layers for f in (*whole, *[x.folder for x in loads])}
        self._change(replace(state, bases=tuple(b for b in state.bases if any(self._path(e.name, f"load={b.folder}") in needed for e in ENTITIES))))
        spare = self._made - needed
        for path in spare & self._retired:
            remove_folder(self.spark, path)
            self._made.remove(path)
        self._retired = spare
