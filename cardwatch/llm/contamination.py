"""Benchmark passages in training documents, through a positional index.

The index stores every posting (document and position) of the terms looked up.
A benchmark item is looked up through a few of the rarest terms of each of its
windows, so common words are never listed. Each posting says where the item
would start in the document. Where the lists of two terms agree on that start,
the document's words around it are fetched and compared: equal windows are
phrase matches, and windows of which most words are near are proximity matches.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

#: Small tables are broadcast up to this many rows; larger ones are joined by shuffle.
BROADCAST_ROWS = 500_000

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text: runs of digits, letters a-z and characters beyond ASCII, with A-Z lowered."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _if_small(table: DataFrame) -> DataFrame:
    """Marks a table for broadcast if it is counted to be within the bound."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def lookup_terms(items: DataFrame, docs: DataFrame, window: int = 10, several: int = 3) -> DataFrame:
    """The positions of each item that it is looked up through.

    ``item_id``, ``w`` (the item's words) and ``positions``: for every window
    of ``window`` words, those of the ``several`` terms that are rarest in
    ``docs`` but do occur there. So a word that a document changed does not
    hide the rest. An item with fewer words is one window; one without words
    is left out.
    """
    split = items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    placed = stored(split.select("item_id", "w", F.posexplode("w").alias("pos", "term")), "items")
    vocabulary = placed.select("term").distinct()
    seen = docs.select(F.explode(words(F.col("text"))).alias("term")).join(_if_small(vocabulary), "term").groupBy("term").agg(F.count("*").alias("n"))
    counted = placed.join(seen, "term").groupBy("item_id", "w").agg(F.array_sort(F.collect_set(F.struct("n", (-F.col("pos")).alias("back")))).alias("rare"))
    chosen = F.expr(f"""array_distinct(flatten(transform(sequence(0, greatest(size(w) - {window}, 0)),
        s -> slice(filter(rare, x -> -x.back >= s and -x.back < s + {window}), 1, {several}))))""")
    return stored(counted.select("item_id", "w", F.transform(chosen, lambda x: -x["back"]).alias("positions")), "lookups")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored positional index of ``docs`` for the column ``term`` of ``terms``.

    One row per posting: ``term``, ``doc_id`` and ``pos``. Each document also
    has a row without a term, whose ``pos`` is its number of words.
    """
    looked_up = _if_small(terms.select(F.col("term").alias("wanted")).distinct())
    split = docs.select("doc_id", F.coalesce(words(F.col("text")), F.array().cast("array<string>")).alias("w"))
    placed = split.select("doc_id", F.posexplode(F.concat("w", F.array(F.lit("")))).alias("pos", "term"))
    return stored(placed.join(looked_up, F.col("term") == F.col("wanted"), "left").where("wanted is not null or term = ''").select(F.col("wanted").alias("term"), "doc_id", "pos"), "index")


def alignments(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """Where items may start in documents: ``doc_id``, ``item_id``, ``n_item`` and ``at``.

    The posting lists of an item's terms are shifted by the terms' places in
    the item and intersected: at least two must agree on ``at``, or one if the
    item has a single word. ``at`` is negative if the item's start is cut off.
    """
    terms = lookups.select("item_id", F.size("w").alias("n_item"), "w", F.explode("positions").alias("item_pos")).select(F.expr("w[item_pos]").alias("wanted"), "item_id", "n_item", "item_pos")
    shifted = index.where("term is not null").join(_if_small(terms), F.col("term") == F.col("wanted")).withColumn("at", F.col("pos") - F.col("item_pos"))
    agreed = shifted.groupBy("doc_id", "item_id", "n_item", "at").agg(F.min("item_pos").alias("one"), F.max("item_pos").alias("other"))
    return agreed.where("one < other or n_item = 1").drop("one", "other")


def matches(docs: DataFrame, index: DataFrame, lookups: DataFrame, window: int = 10, share: float = 0.8) -> DataFrame:
    """Item windows found in documents, exactly or nearly.

    ``doc_id``, ``item_id``, ``first`` and ``last`` (document positions of the
    window), ``exact``, ``n_near`` and ``n_wanted``: how many of the window's
    different words stand there or within ``window`` words of it, in any
    order. At least ``share`` of them do.
    """
    by_doc = alignments(index, lookups).groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("item_id", "n_item", "at")).alias("found"))
    text = docs.select("doc_id", F.col("text").alias("text")).join(by_doc, F.col("doc_id").eqNullSafe(F.col("of"))).select("doc_id", words(F.col("text")).alias("w"), "found")
    parts = F.expr(f"""transform(found, x -> struct(x.item_id as of, x.at as at, greatest(x.at - {window}, 0) as base,
        slice(w, greatest(x.at - {window}, 0) + 1, x.n_item + {2 * window}) as near))""")
    around = text.select("doc_id", F.inline(parts)).join(_if_small(lookups.select("item_id", "w")), F.col("of") == F.col("item_id"))
    length = f"least({window}, size(w))"
    windows = F.expr(f"""transform(sequence(0, greatest(size(w) - {window}, 0)), s -> struct(at + s as first, at + s + {length} - 1 as last,
        at + s >= 0 and slice(near, greatest(at + s - base, 0) + 1, {length}) = slice(w, s + 1, {length}) as exact,
        size(array_intersect(slice(w, s + 1, {length}), slice(near, greatest(at + s - base - {window}, 0) + 1, {length} + {2 * window}))) as n_near,
        size(array_distinct(slice(w, s + 1, {length}))) as n_wanted))""")
    return around.select("doc_id", "item_id", F.inline(windows)).where(F.col("exact") | (F.col("n_near") >= F.col("n_wanted") * share))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document consists of benchmark passages.

    Per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence of an item window), ``n_items``, ``item_ids`` (sorted as
    strings), ``contaminated``, and ``near_item_ids``: items of which a window
    is nearly there, but none exactly. A NULL or empty text has no words. Rows
    that share an id, or have none, get the matches of all of them. Without
    items nothing is contaminated.
    """
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    lookups = lookup_terms(items, docs, window)
    index = build_index(docs, lookups.select(F.explode("positions").alias("p"), "w").select(F.expr("w[p]").alias("term")))
    spans = F.collect_set(F.when(F.col("exact"), F.struct("first", "last")))
    covered = F.aggregate(F.array_sort(spans), F.expr("struct(-1 as last, 0L as n)"), lambda a, x: F.struct(
        F.greatest(a["last"], x["last"]).alias("last"), (a["n"] + F.greatest(F.lit(0), x["last"] - F.greatest(a["last"], x["first"] - 1))).alias("n")), lambda a: a["n"])
    item = F.col("item_id").cast("string")
    ids = F.array_sort(F.collect_set(F.when(F.col("exact"), item)))
    near = F.array_except(F.array_sort(F.collect_set(item)), ids)
    hits = matches(docs, index, lookups, window).groupBy(F.col("doc_id").alias("hit_id")).agg(covered.alias("n_hit"), ids.alias("item_ids"), near.alias("near_item_ids"), F.lit(True).alias("met"))
    whole = index.where("term is null").select("doc_id", F.col("pos").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return whole.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & F.col("met"), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.greatest(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", none).alias("item_ids"), F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"), F.coalesce("near_item_ids", none).alias("near_item_ids"))
