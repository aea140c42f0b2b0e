"""Questions that follow an alert: which operations, which terminals, which passports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import is_success
from cardwatch.operators import rules
from cardwatch.schemas import TS


def alert_operations(alerts: DataFrame, extract: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """The operations behind each of ``alerts`` (``batch_date``, ``rule``, ``client``, ``event_dt``, ``passport``).

    ``found`` are the extract's ``hit_operations``, if they are stored already.
    """
    keys = ["batch_date", "rule", "client", "event_dt"]
    return alerts.select(*keys, "passport").join(rules.hit_operations(extract) if found is None else found, keys).distinct()


def compromised_terminals(extract: DataFrame) -> DataFrame:
    """Terminals at which cards were used before they were first misused.

    Misuse is a city hop or amount probing. ``cards`` counts the cards ever
    used at a terminal, ``misused_later`` those misused only after a use there.
    Uses are first reduced to one row per terminal and card, so a busy
    terminal's rows are never in one task.
    """
    card = F.trim("card")
    hits = rules.city_hop(extract).unionByName(rules.amount_probing(extract)).select("batch_date", "trans_id", F.col("event_dt").alias("date")).distinct()
    used = extract.where(F.col("date").isNotNull() & (card != "")).select("batch_date", "trans_id", "date", "terminal", card.alias("card"))
    misused = used.join(hits, ["batch_date", "trans_id", "date"], "left_semi").groupBy("card").agg(F.min("date").alias("misused"))
    uses = used.where("terminal is not null").groupBy("terminal", "card").agg(F.min("date").alias("first_use"))
    found = uses.join(misused, "card", "left").groupBy("terminal").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if(F.col("first_use") < F.col("misused")).alias("misused_later")
    )
    return found.where("misused_later > 0").withColumn("share", F.col("misused_later") / F.col("cards"))


def _without_spaces(passport: str) -> Column:
    """A passport number without any white space; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(passport, r"(?U)\s+", ""), F.lit(""))


def late_blacklist_hits(extract: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Successes with a blocked passport that no daily run could flag.

    A daily run knows only the listings received by then, and compares
    passports as they are written. Here every listing counts from its date on,
    whenever it came, and white space does not matter.
    """
    dated = blacklist.where("start_dt is not null").select(_without_spaces("passport").alias("_p"), F.to_date("start_dt").alias("day"), "batch_date")
    by_day = dated.where("_p is not null").groupBy("_p", "day").agg(F.min("batch_date").alias("received"))
    listed = by_day.groupBy("_p").agg(F.min("day").alias("entry_dt"), F.collect_list(F.struct("day", "received")).alias("listings"))
    ok = extract.where(is_success() & F.col("date").isNotNull()).select("trans_id", F.col("date").alias("event_dt"), "client", "passport", _without_spaces("passport").alias("_p"))
    hits = ok.join(listed, "_p").where(F.col("event_dt") >= F.col("entry_dt").cast(TS))
    holding = F.filter("listings", lambda x: x["day"].cast(TS) <= F.col("event_dt"))
    known = F.array_min(F.transform(holding, lambda x: x["received"]))
    flagged = rules.blocked_passport(extract, blacklist).select("trans_id").distinct()
    return hits.select("trans_id", "event_dt", "client", "passport", "entry_dt", known.alias("known_from")).distinct().join(flagged, "trans_id", "left_anti")
