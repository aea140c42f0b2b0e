"""The passport blacklist table and lookups built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import at_hour
from cardwatch.schemas import TS


def blacklist_rows(blacklist: DataFrame, run_hour: int = 23, *more: str) -> DataFrame:
    """Blacklist extract rows as stored: passport as given, the listing time
    truncated to a date, ``create_dt`` the run time of the batch.

    Nothing is deduplicated: repeated listings and rows without a passport
    are kept, as the table is an append-only log of what was received.
    Keeps ``batch_date`` and the columns in ``more``.
    """
    return blacklist.select(
        "batch_date",
        F.col("passport").alias("passport_num"),
        F.to_date("start_dt").alias("entry_dt"),
        at_hour(F.col("batch_date"), run_hour).alias("create_dt"),
        F.lit(None).cast(TS).alias("update_dt"),
        *more,
    )


def first_entries(blacklist: DataFrame) -> DataFrame:
    """One row per listed passport: first listing date, first batch, listings."""
    return (
        blacklist.where(F.col("passport").isNotNull())
        .groupBy(F.col("passport").alias("passport_num"))
        .agg(
            F.min(F.to_date("start_dt")).alias("first_entry_dt"),
            F.min("batch_date").alias("first_batch"),
            F.count(F.lit(1)).alias("listings"),
        )
    )


def blacklisted_clients(clients: DataFrame, entries: DataFrame) -> DataFrame:
    """Stored clients whose passport is on the blacklist."""
    return clients.where(F.col("passport_num").isNotNull()).join(
        entries.select("passport_num", "first_entry_dt"), "passport_num"
    ).select("client_id", "passport_num", "first_entry_dt", "deleted_flg")


def orphans(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Cards and accounts pointing at an account or client that is not stored.

    Soft-deleted targets still count as stored; a NULL reference is an orphan.
    """
    acc_keys = accounts.select(F.col("account_num").alias("_ref"))
    cli_keys = clients.select(F.col("client_id").alias("_ref"))
    bad_cards = cards.join(acc_keys, cards["account_num"] == acc_keys["_ref"], "left_anti").select(
        F.lit("card_state").alias("table_name"), F.col("card_num").alias("row_key"), F.col("account_num").alias("ref")
    )
    bad_accounts = accounts.join(cli_keys, accounts["client"] == cli_keys["_ref"], "left_anti").select(
        F.lit("account_state").alias("table_name"), F.col("account_num").alias("row_key"), F.col("client").alias("ref")
    )
    return bad_cards.unionByName(bad_accounts)
