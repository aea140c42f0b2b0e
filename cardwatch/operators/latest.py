"""Latest extract row per entity key and daily batch.

A daily load stores, for each key, the attributes of the key's latest
operation in that day's extract. The latest row is found with one grouped
``max`` over a struct ordered as (date, trans_id, attributes): struct order
compares field by field with NULL lowest and strings by code point, which is
exactly the tie-break the load needs. Unlike a ``row_number`` window, the
aggregate combines map-side, so a key that carries a large share of the
rows (a busy online terminal) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import Entity


def candidate_struct(entity: Entity):
    """The ordering struct of one extract row for ``entity``."""
    return F.struct(
        F.col("date").alias("_date"),
        F.col("trans_id").alias("_trans_id"),
        *[F.col(src).alias(a) for a, src, _ in entity.attrs],
    )


def batch_events(extract: DataFrame, entity: Entity, by: tuple[str, ...] = ("batch_date",)) -> DataFrame:
    """One row per (batch_date, key) seen in the extract.

    ``c`` holds the latest row with a non-NULL date, or NULL when the key only
    came with NULL dates: such a key is present in the batch (so it is not
    deleted) but brings no values. Rows of a single day can be grouped by key
    alone (``by`` empty), which deals them out as the stored tables are.
    """
    latest = F.max(F.when(F.col("date").isNotNull(), candidate_struct(entity)))
    return (
        extract.where(F.col(entity.source_key).isNotNull())
        .groupBy(*by, F.col(entity.source_key).alias(entity.key))
        .agg(latest.alias("c"))
    )


def latest_rows(extract: DataFrame, entity: Entity) -> DataFrame:
    """The row a daily load stores for each key: batch_date, key, attributes."""
    ev = batch_events(extract, entity)
    return ev.where(F.col("c").isNotNull()).select(
        "batch_date", entity.key, *[F.col("c")[a].alias(a) for a in entity.attr_names]
    )
