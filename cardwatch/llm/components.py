"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Joins each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_least_below(links: DataFrame) -> DataFrame:
    """Joins each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (``node``, ``component``).

    ``links`` has two columns of node ids; direction, repeats and loops do not
    matter, and links with a NULL end are left out. The smallest node of a
    component has no row of its own. Rounds of the two steps halve the
    distances until every node hangs on its smallest one; each round's links
    are stored, and only their count and checksum reach the driver.
    """
    x, y = (F.col(c) for c in links.columns[:2])
    links = stored(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where(x.isNotNull() & y.isNotNull() & (x != y)).distinct(), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        links = stored(_to_least_below(_to_smallest(links).where("a > b").distinct()), "links")
