"""Tables that the corpus operators write for themselves, and row numbering."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.session import ensure_checkpoint_dir


def work_path(spark: SparkSession, name: str) -> str:
    """A new path for one table or folder under the session's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Writes ``rows`` to the shared folder and reads them back, which cuts their lineage.

    The copy lies on shared storage, so a lost executor loses none of it.
    """
    path = work_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, within: list[str], salt: Column, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``, which counts each group's rows from 0 without gaps.

    A group is cut into 1,024 parts by ``salt``, a number that the row itself
    decides; each part is counted, then its rows are numbered after those of
    the parts before it. A group that holds most rows is so spread over many
    tasks. NULLs in ``within`` form a group. The table of parts has at most
    1,024 rows for each group.
    """
    keys = [f"__k{i}" for i in range(len(within))]
    cut = rows.withColumn("__part", F.pmod(salt, F.lit(1024)).cast("int"))
    sizes = cut.groupBy(*[F.col(c).alias(k) for c, k in zip(within, keys)], F.col("__part").alias("__p")).count()
    before = Window.partitionBy(*keys).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__p", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before"))
    inside = Window.partitionBy(*within, "__part").orderBy(*order)
    ranked = cut.withColumn("__row", F.row_number().over(inside) - 1)
    same = F.col("__part") == F.col("__p")
    for c, k in zip(within, keys):
        same &= F.col(c).eqNullSafe(F.col(k))
    return ranked.join(offsets, same).withColumn(name, F.col("__before") + F.col("__row")).drop("__part", "__row", "__p", "__before", *keys)
