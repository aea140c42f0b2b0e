"""Which days a warehouse holds, where their rows lie, and who may load the next one.

The ledger is one small file per change, numbered from 0; the newest names
every loaded day with the folders of its rows. A change counts once its file
exists, and only one writer can create it. So readers see whole loads only, and
of two loaders that finish at the same time one is told that it came too late.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from cardwatch.operators.scd import MergeOptions
from cardwatch.schemas import TRANSACTIONS, Entity
from cardwatch.sources.files import modified, names_in, read_text, touch, write_once


@dataclass(frozen=True)
class LoadOptions:
    """Options of a daily load.

    merge: how batches change stored rows (NULL handling, restamping).
    keep_missing_transactions: leave stored operations that are not re-sent
        untouched; by default every extract is a full snapshot and they are
        soft-deleted.
    use_blacklist: add blocked-passport hits to the report as rule 1.
    dedup_by_rule: an earlier report row hides an alert only for its rule.
    """

    merge: MergeOptions = MergeOptions()
    keep_missing_transactions: bool = False
    use_blacklist: bool = False
    dedup_by_rule: bool = False

    def merge_options(self, entity: Entity) -> MergeOptions:
        if entity.name == TRANSACTIONS.name and self.keep_missing_transactions:
            return replace(self.merge, delete_missing=False)
        return self.merge


@dataclass(frozen=True)
class Load:
    """One loaded day: its rows' folder name, the numbers of operations and
    listings received, and the span of times in its report rows.

    whole: the entities of which the load also stored the rows of all other
        keys, in the folder ``rest``, so that the two folders are the whole table.
    arrived: the folder of what arrived for the day, if an earlier load stored it.
    times: the earliest and latest operation time, if known.
    """

    day: dt.date
    folder: str
    opts: LoadOptions = LoadOptions()
    received: tuple[int, int] = (0, 0)
    events: tuple[str | None, str | None] = (None, None)
    whole: tuple[str, ...] = ()
    arrived: str | None = None
    times: tuple[str | None, str | None] | None = None

    @property
    def rest(self) -> str:
        return f"{self.folder}-rest"

    @property
    def source(self) -> str:
        """The folder of the day's operations, listings and hits."""
        return self.arrived or self.folder

    @property
    def run_ts(self) -> dt.datetime:
        return dt.datetime.combine(self.day, dt.time(self.opts.merge.run_hour))


@dataclass(frozen=True)
class Base:
    """Whole tables as they were after ``day`` (None: before the first load)."""

    day: dt.date | None
    folder: str


@dataclass(frozen=True)
class State:
    """The content of the ledger. Tables are readable as of ``oldest`` and later days."""

    buckets: int
    bases: tuple[Base, ...] = ()
    loads: tuple[Load, ...] = ()
    oldest: dt.date | None = None
    version: int = field(default=-1, compare=False)

    @property
    def days(self) -> list[dt.date]:
        return [x.day for x in self.loads]

    def layers(self, day: dt.date | None, entity: Entity) -> tuple[tuple[str, ...], list[Load]]:
        """What the table as of ``day`` is made of: the folders of the newest whole one until then, and later loads.

        No two folders of a whole table hold the same key.
        """
        if self.oldest and (day is None or day < self.oldest):
            raise ValueError(f"the tables are kept from {self.oldest} on, not as of {day}")
        loads = [x for x in self.loads if day is not None and x.day <= day]
        whole = [(x.day, (x.folder, x.rest)) for x in loads if entity.name in x.whole]
        whole += [(b.day or dt.date.min, (b.folder,)) for b in self.bases if b.day is None or day is not None and b.day <= day]
        since, folders = max(whole, key=lambda w: w[0], default=(dt.date.min, ()))
        return folders, [x for x in loads if x.day > since]

    def before(self, day: dt.date) -> State:
        """The state as if ``day`` and all later days had not been loaded."""
        bases = tuple(b for b in self.bases if b.day is None or b.day < day)
        return replace(self, bases=bases, loads=tuple(x for x in self.loads if x.day < day))

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=str)

    @classmethod
    def from_json(cls, text: str, version: int) -> State:
        def date(x: str | None) -> dt.date | None:
            return x and dt.date.fromisoformat(x)

        raw = json.loads(text)
        bases = tuple(Base(date(b["day"]), b["folder"]) for b in raw["bases"])
        loads = tuple(
            Load(
                date(x["day"]), x["folder"], LoadOptions(**{**x["opts"], "merge": MergeOptions(**x["opts"]["merge"])}), tuple(x["received"]), tuple(x["events"]),
                tuple(x.get("whole", ())), x.get("arrived"), x.get("times") and tuple(x["times"]),
            )
            for x in raw["loads"]
        )
        return cls(raw["buckets"], bases, loads, date(raw["oldest"]), version)


class LoadedMeanwhile(RuntimeError):
    """Another loader changed the warehouse while this one was loading."""


def read_state(spark: SparkSession, root: str) -> State | None:
    """The newest state under ``root``; None if nothing was ever stored."""
    names = [n for n in names_in(spark, f"{root}/ledger") if n.endswith(".json")]
    return State.from_json(read_text(spark, f"{root}/ledger/{names[-1]}"), int(names[-1][:-5])) if names else None


def publish(spark: SparkSession, root: str, state: State) -> State:
    """Makes ``state`` the newest, if the one that it was made from still is."""
    version = state.version + 1
    if not write_once(spark, f"{root}/ledger/{version:08d}.json", state.to_json()):
        raise LoadedMeanwhile(f"change {version} of {root} was made by another loader")
    return replace(state, version=version)


class Claim:
    """The right to make the next change; renewed by a thread for as long as its holder lives."""

    def __init__(self, spark: SparkSession, path: str, every: float):
        self.spark, self.path, self.every = spark, path, every
        self._over = threading.Event()

    def _renew(self) -> None:
        while not self._over.wait(self.every):
            touch(self.spark, self.path)

    def __enter__(self) -> Claim:
        threading.Thread(target=self._renew, daemon=True).start()
        return self

    def __exit__(self, *_) -> None:
        self._over.set()


def claim_next(spark: SparkSession, root: str, version: int, patience: float) -> Claim | None:
    """Claims the change after ``version``; None once another loader has made it.

    Waits while another holds the claim. A claim that was not renewed for
    ``patience`` seconds, by this loader's clock, is taken over. A holder that
    was only slow then fails to publish, so the change is still made once.
    """
    seen, since = None, time.monotonic()
    while True:
        prefix = f"{version + 1:08d}-"
        held = [n for n in names_in(spark, f"{root}/claims") if n.startswith(prefix)]
        latest = (held[-1], modified(spark, f"{root}/claims/{held[-1]}")) if held else None
        if latest != seen:
            seen, since = latest, time.monotonic()
        if latest is None or time.monotonic() - since > patience:
            path = f"{root}/claims/{prefix}{len(held):04d}"
            if write_once(spark, path, uuid.uuid4().hex):
                newest = read_state(spark, root)
                return Claim(spark, path, patience / 5) if (newest.version if newest else -1) == version else None
        newest = read_state(spark, root)
        if newest and newest.version > version:
            return None
        time.sleep(min(1.0, patience / 10))
