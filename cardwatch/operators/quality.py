"""Checks of the operation extract: bad rows, repeats, late rows, re-sends.

These are read-only reports for the people who own the extract: rows are
listed, never dropped from the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schemas import DECLINED, SUCCESS, TRANSACTIONS_PREFIX
from cardwatch.sources.tables import file_token_date

# Columns that must be present on every operation, with the reason reported
# when one is missing.
REQUIRED = [
    ("date", "no_date"),
    ("card", "no_card"),
    ("account", "no_account"),
    ("client", "no_client"),
    ("terminal", "no_terminal"),
    ("amount", "no_amount"),
]


def quarantine(extract: DataFrame) -> DataFrame:
    """One row per extract row and failed check: batch_date, trans_id, reason.

    A row failing several checks is listed once per check. The checks are
    an array of optional reasons exploded in one pass over the extract.
    """
    checks = [F.when(F.col(c).isNull(), F.lit(r)) for c, r in REQUIRED]
    checks.append(F.when(~F.coalesce(F.col("oper_result").isin(SUCCESS, DECLINED), F.lit(False)), F.lit("bad_result")))
    token = file_token_date("source_file", TRANSACTIONS_PREFIX)
    checks.append(F.when(~F.col("batch_date").eqNullSafe(token), F.lit("bad_batch")))
    return (
        extract.select("batch_date", "trans_id", F.explode(F.array_compact(F.array(*checks))).alias("reason"))
    )


def _row_digest(columns: list[str]) -> Column:
    """A SHA-256 digest of a row's exact values. Lengths keep neighbouring
    values apart, and NULL differs from any text."""
    values = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*marked), 256))


def duplicate_rows(extract: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) sent twice
    or more: batch_date, trans_id, copies.

    Rows are compared by digest, so that only their day, id and digest are shuffled.
    """
    return (
        extract.select("batch_date", "trans_id", _row_digest(extract.columns).alias("_row"))
        .groupBy("batch_date", "trans_id", "_row")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("batch_date", "trans_id", "copies")
    )


def late_rows(extract: DataFrame) -> DataFrame:
    """Operations whose day is before the batch they arrived in."""
    day = F.to_date("date")
    return (
        extract.where(F.col("date").isNotNull() & (day < F.col("batch_date")))
        .select("batch_date", "trans_id", "date")
        .distinct()
        .withColumn("days_late", F.datediff("batch_date", F.to_date("date")).cast("int"))
    )


def resends(extract: DataFrame) -> DataFrame:
    """Operations sent in more than one batch, and whether their values differ.

    Values compare over date, card, oper_type, amount, oper_result and
    terminal with NULL equal to NULL. The least and greatest value tell
    whether any differ, so rows are combined before the shuffle.
    """
    values = F.struct("date", "card", "oper_type", "amount", "oper_result", "terminal")
    daily = extract.groupBy("trans_id", "batch_date").agg(F.min(values).alias("lo"), F.max(values).alias("hi"))
    return (
        daily.groupBy("trans_id")
        .agg(
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.count("batch_date").alias("n_batches"),
            (~F.min("lo").eqNullSafe(F.max("hi"))).alias("changed"),
        )
        .where(F.col("n_batches") > 1)
    )


#: Every character with the Unicode property White_Space, no-break spaces included.
_WHITE_SPACE = r"[\p{Z}\x09-\x0D\x85]"


def _bare(text: str) -> Column:
    """Text without white space and letter case."""
    return F.lower(F.upper(F.regexp_replace(text, _WHITE_SPACE, "")))


def city_spellings(terminals: DataFrame, extract: DataFrame) -> DataFrame:
    """Terminals whose stored city is spelt otherwise on their operations.

    One row per terminal and other spelling that differs only in white space
    or case, with the number of different operations that carry it.
    """
    used = extract.groupBy("terminal", F.col("city").alias("operation_city")).agg(F.count_distinct("trans_id").alias("operations"))
    stored = terminals.select("terminal_id", F.col("terminal_city").alias("stored_city"))
    both = stored.join(used, F.col("terminal_id") == F.col("terminal"))
    return both.where((F.col("stored_city") != F.col("operation_city")) & (_bare("stored_city") == _bare("operation_city"))).select(
        "terminal_id", "stored_city", "operation_city", "operations"
    )
