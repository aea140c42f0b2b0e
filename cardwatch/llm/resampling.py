"""Draws the documents that are most like a target text collection.

Importance resampling compares how often hashed word n-grams occur in the
target and in the documents: a document weighs as much as its n-grams are
more frequent in the target, and random noise on top turns the ranking by
weight into a sample without replacement.

N-grams are hashed by CRC-32 without ever being built. A document's words,
joined by single spaces, are scanned once, and the running CRC is kept before
and after each word. The CRC of any run of words follows from the two running
values at its ends: shifting the first by the length of the run, a linear map
over GF(2), gives what the text before the run adds to the second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.shingles import text_blocks
from cardwatch.llm.tables import stored

#: Bytes of words: digits, letters and all beyond ASCII. Others are read as spaces.
_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([(b | 32 if 65 <= b <= 90 else b) if w else 32 for b, w in enumerate(_WORD)], dtype=np.uint8)
_POLYNOMIAL = 0xEDB88320
#: Bytes scanned one after another, a power of 2.
_LANE = 1024


def _shift(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Applies the linear map in ``table``, given by the image of each of the four bytes."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def _shift_tables() -> list[np.ndarray]:
    """The maps that shift a CRC by 1, 2, 4, ... bytes, up to 2**31 bytes together."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    lower = [np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(3)]
    tables = [np.stack([step, *lower])]
    while len(tables) < 31:
        tables.append(np.stack([_shift(row, tables[-1]) for row in tables[-1]]))
    return tables


_TABLES = _shift_tables()


def shifted(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """What text with checksum ``crc`` adds to the checksum of a text that goes on for ``n_bytes``."""
    crc = crc.copy()
    for bit in range(int(n_bytes.max(initial=0)).bit_length()):
        on = np.flatnonzero(n_bytes >> bit & 1)
        crc[on] = _shift(crc[on], _TABLES[bit])
    return crc


def running_crcs(data: np.ndarray) -> np.ndarray:
    """The CRC-32 of every prefix of some bytes, from the empty one to the whole.

    The bytes are laid out in lanes that are scanned side by side: once to
    learn what each lane adds, and again from the value it starts with.
    """
    lanes = np.zeros((-(-len(data) // _LANE), _LANE), np.uint8)
    lanes.ravel()[: len(data)] = data
    columns = np.ascontiguousarray(lanes.T)

    def scan(register: np.ndarray) -> Iterator[np.ndarray]:
        for column in columns:
            register = _TABLES[0][0][(register ^ column) & 255] ^ register >> 8
            yield register

    added = np.zeros(len(lanes), np.uint32)
    for added in scan(added):
        pass
    starts = np.full(len(lanes), 0xFFFFFFFF, np.uint32)
    for i in range(1, len(lanes)):
        starts[i] = _shift(starts[i - 1], _TABLES[_LANE.bit_length() - 1]) ^ added[i - 1]
    out = np.zeros(len(data) + 1, np.uint32)
    out[1:] = ~np.stack([*scan(starts)], axis=1).ravel()[: len(data)] if len(data) else 0
    return out


class WordRuns:
    """Some texts, laid end to end as lower-case words with one space after each, and their running CRCs."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        data = np.insert(data, ends, 32)
        inside = _WORD[data]
        last = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        self.first = np.concatenate([[0], np.searchsorted(last, ends + np.arange(len(ends)), side="right")])
        inside[last] = True
        words = _LOWER[data[inside]]
        self.ends = np.flatnonzero(words == 32)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1])[: len(self.ends)]
        running = running_crcs(words)
        self.before, self.after = running[self.starts], running[self.ends]

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The CRC of every run of ``n`` words within a text, and the number of the text it is in."""
        owner = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        i = np.flatnonzero(owner[: len(owner) - n + 1] == owner[n - 1 :]) if n <= len(owner) else np.zeros(0, np.int64)
        last = i + n - 1
        return self.after[last] ^ shifted(self.before[i], self.ends[last] - self.starts[i]), owner[i]


def _features(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, ends in text_blocks(batch.column(1)):
            scanned = WordRuns(data, ends)
            crcs, owners = zip(*(scanned.runs(n) for n in range(1, longest + 1)))
            owner = np.concatenate(owners)
            order = np.argsort(owner, kind="stable")
            offsets = np.searchsorted(owner[order], np.arange(len(ends) + 1)).astype(np.int32)
            found = (np.concatenate(crcs)[order] % np.uint32(buckets)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(ends)), pa.array(np.diff(scanned.first)), pa.ListArray.from_arrays(offsets, found)], ["doc_id", "n_words", "buckets"])


def hashed_features(docs: DataFrame, key: str, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and ``buckets``, one per run of 1 to ``longest`` words; NULL text has none."""
    rows = docs.select(F.col(key).cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_features, longest=longest, buckets=buckets), "doc_id string, n_words long, buckets array<int>")


def _totals(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(buckets, np.int64)
    for batch in batches:
        total += np.bincount(batch.column(0).flatten().to_numpy(zero_copy_only=False), minlength=buckets)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pa.array(total)], ["bucket", "n"])


def bucket_counts(features: DataFrame, buckets: int) -> DataFrame:
    """``bucket`` and ``n``, its features in all rows; each task counts its own rows first."""
    return features.select("buckets").mapInArrow(partial(_totals, buckets=buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(source: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed share in ``target`` to that in ``source``.

    ``buckets`` numbers are all that reaches the driver.
    """
    counts = source.withColumnRenamed("n", "s").join(target.withColumnRenamed("n", "t"), "bucket", "full").na.fill(0)
    every = Window.partitionBy()  # of one row per bucket
    more = [(F.sum(c).over(every) + buckets).cast("double") for c in ("s", "t")]
    ratio = (F.col("t") + 1).cast("double") * more[0] / ((F.col("s") + 1).cast("double") * more[1])
    gains = np.zeros(buckets, np.int64)
    for row in counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).collect():
        gains[row.bucket] = row.gain
    return gains


def _weighed(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        n = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        summed = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy(zero_copy_only=False)])])
        ends = np.cumsum(n)
        weight = (summed[ends] - summed[ends - n]) // np.maximum(n, 1)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])


def _noise(key: Column, seed: str) -> Column:
    """A thousand times Gumbel noise that the seed and the document's id decide."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key, F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Adds ``rank`` to the ``percent`` highest scores among rows of at least ``least_words`` words.

    Scores are whole numbers from a narrow range, so a table with one row per
    score tells how many rows lie above each; only rows of scores that are
    drawn are then put in order, score by score.
    """
    long_enough = F.col("n_words") >= least_words
    sizes = scored.where(long_enough).groupBy(F.col("score").alias("of")).count()
    above = F.coalesce(F.sum("count").over(Window.orderBy(F.desc("of")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.expr(f"sum(count) over () * {int(percent)} div 100")
    drawn = stored(sizes.select("of", above.alias("above"), wanted.alias("wanted")).where("above < wanted"), "drawn-scores")
    met = scored.join(drawn, long_enough & (F.col("score") == F.col("of")), "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    inside = met.where("of is not null").withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return inside.select(columns).unionByName(met.where("of is null").withColumn("rank", F.lit(None).cast("long")).select(columns))


def importance_sample(docs: DataFrame, target: DataFrame, target_key: str, longest: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: str = "0") -> DataFrame:
    """Ranks the ``percent`` of ``docs`` drawn to resemble the texts of ``target``.

    Returns, for every row of ``docs``: ``doc_id``, ``n_features``, ``weight``
    (mean gain of its features, 0 without any), ``score`` (weight plus noise)
    and ``rank`` (from 1; NULL if not drawn). Only documents of at least
    ``least_words`` words are drawn. Ties go to the smaller ``doc_id``. A NULL
    or empty text has no features. Rows with one id get the same noise, and
    rows without an id that of an empty one. An empty table gives an empty
    result; an empty target makes all n-grams that are rare in ``docs`` gain.
    """
    features = stored(hashed_features(docs, "doc_id", longest, buckets), "features")
    wanted = hashed_features(target, target_key, longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets), buckets)
    weighed = features.mapInArrow(partial(_weighed, gains=gains), "doc_id string, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed)).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "scores")
    return _ranked(scored, percent, least_words)
