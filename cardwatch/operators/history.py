"""How keys and their attributes evolve from one daily batch to the next.

All windows here are partitioned by entity key and hold at most one row per
batch, so a window group is bounded by the number of days loaded, never by
how busy a key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions import null_safe_differs
from cardwatch.schemas import Entity


def attribute_changes(latest: DataFrame, entity: Entity, attrs: list[str] | None = None) -> DataFrame:
    """Compares each key's latest row with its row in its previous batch.

    Returns key, batch_date, ``prev`` (struct of the earlier values) and
    ``<attr>_changed`` flags (NULL counts as a value, text compares exactly)
    for every batch after the key's first.
    """
    names = attrs or entity.attr_names
    w = Window.partitionBy(entity.key).orderBy("batch_date")
    prev = F.lag(F.struct(*names)).over(w)
    out = latest.select(entity.key, "batch_date", *names).withColumn("prev", prev).where(F.col("prev").isNotNull())
    return out.withColumns({f"{a}_changed": null_safe_differs(F.col(a), F.col("prev")[a]) for a in names})


def card_moves(latest_cards: DataFrame, entity: Entity) -> DataFrame:
    """Cards whose account differs from the one in their previous batch."""
    ch = attribute_changes(latest_cards, entity, ["account_num"])
    return ch.where("account_num_changed").select(
        "card_num", "batch_date", F.col("prev.account_num").alias("old_account"), F.col("account_num").alias("new_account")
    )


def terminal_changes(latest_terminals: DataFrame, entity: Entity) -> DataFrame:
    """Terminals whose type, city or address changed since their previous batch."""
    ch = attribute_changes(latest_terminals, entity)
    return ch.select(
        "terminal_id",
        "batch_date",
        F.col("terminal_type_changed").alias("type_changed"),
        F.col("terminal_city_changed").alias("city_changed"),
        F.col("terminal_address_changed").alias("address_changed"),
    ).where("type_changed or city_changed or address_changed")


def client_changes(latest_clients: DataFrame, entity: Entity) -> DataFrame:
    """Clients with the names of the attributes that changed since their
    previous batch, in attribute order."""
    ch = attribute_changes(latest_clients, entity)
    names = F.array_compact(F.array(*[F.when(F.col(f"{a}_changed"), F.lit(a)) for a in entity.attr_names]))
    return ch.select("client_id", "batch_date", names.alias("changed")).where(F.size("changed") > 0)


def presence_days(extract: DataFrame, key: str = "client") -> DataFrame:
    """For each key: days present, first and last batch, and absences.

    Batches are the distinct batch dates of the extract, numbered with a
    window over that short list of days. A key is present in a batch if any
    row carries it; ``absences`` counts the runs of missing batches between
    its first and last.
    """
    days = extract.select("batch_date").distinct()
    numbered = days.withColumn("_n", F.row_number().over(Window.orderBy("batch_date")))
    seen = extract.where(F.col(key).isNotNull()).select(key, "batch_date").distinct()
    seen = seen.join(F.broadcast(numbered), "batch_date")
    gap = F.col("_n") - F.lag("_n").over(Window.partitionBy(key).orderBy("_n"))
    seen = seen.withColumn("_gap", gap)
    return seen.groupBy(key).agg(
        F.count(F.lit(1)).alias("days_present"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
        F.count(F.when(F.col("_gap") > 1, True)).alias("absences"),
    )


def valid_periods(latest_clients: DataFrame, entity: Entity) -> DataFrame:
    """Each client's successive details with the days they were valid.

    A version starts with the client's first batch and with every batch whose
    details differ from the client's previous one (NULL counts as a value). It
    ends the day before the next version starts; the last one is open.
    """
    w = Window.partitionBy(entity.key).orderBy("batch_date")
    details = F.struct(*entity.attr_names)
    starts = latest_clients.withColumn("_prev", F.lag(details).over(w)).where(null_safe_differs(details, F.col("_prev")))
    until = F.date_sub(F.lead("batch_date").over(w), 1)
    return starts.select(*entity.columns, F.col("batch_date").alias("valid_from"), until.alias("valid_to"))


def account_fanout(extract: DataFrame, min_accounts: int, min_cards: int) -> DataFrame:
    """Clients with at least so many accounts or cards, or with a card seen on two accounts.

    Ids are compared without the spaces around them; empty ones are missing.
    The rows shrink to distinct links before anything is counted, so a busy
    client costs no more than its different cards and accounts.
    """
    ids = {c: F.nullif(F.trim(c), F.lit("")).alias(c) for c in ("client", "account", "card")}
    links = extract.select(*ids.values()).distinct()
    on_accounts = links.where("card is not null and account is not null").select("card", "account").distinct()
    moved = on_accounts.groupBy("card").count().where("count > 1").select("card", F.lit(1).alias("moved"))
    owned = links.where("client is not null")
    cards = owned.where("card is not null").select("client", "card").distinct().join(moved, "card", "left")
    per_card = cards.groupBy("client").agg(F.count("*").alias("cards"), F.count("moved").alias("moved_cards"))
    accounts = owned.where("account is not null").select("client", "account").distinct()
    per_account = accounts.groupBy("client").agg(F.count("*").alias("accounts"))
    counts = per_account.join(per_card, "client", "full").na.fill(0)
    wanted = (F.col("accounts") >= min_accounts) | (F.col("cards") >= min_cards) | (F.col("moved_cards") > 0)
    return counts.where(wanted).select("client", "accounts", "cards", "moved_cards")
