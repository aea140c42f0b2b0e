"""Shards by weighted rendezvous hashing of stable record keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import numbered


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard that wins ``key``.

    Each shard draws a number for the key from a hash of both and divides its
    weight by the number's negative logarithm; the largest wins. A shard's
    share of keys follows its weight, and a further shard takes keys only for
    itself. Shards of weight 0 get nothing. A NULL key is a key like others.
    """
    key = F.coalesce(key.cast("string"), F.lit("\0"))

    def bid(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((F.lit(float(weight)) / -F.log(draw)).alias("bid"), F.lit(shard).alias("shard"))

    bids = [bid(i, w) for i, w in enumerate(weights) if w > 0]
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def sharded(rows: DataFrame, key: str, weights: list[float]) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.

    Rows with equal keys get the same shard and neighbouring slots. Existing
    columns of these two names are replaced.
    """
    placed = rows.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), weights))
    order = F.xxhash64(F.col(key))
    return numbered(placed, ["shard"], order, [order, F.col(key)], "slot")
