"""Lines that many sites share, found with HyperLogLog sketches and removed.

Each line's sites are summed up in a small sketch, merged by aggregation. A
sketch may be a little off, so lines that it puts near the limit are counted
exactly before any is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored

#: Size of the sketches (2**10 registers) and, as a share of an estimate, about four standard errors.
LG_K, MARGIN = 10, 0.14


def line_key(line: Column) -> Column:
    """A hash of a line with outer white space cut, inner runs as one space, and letters lowered."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def widespread_lines(lines: DataFrame, sites: int) -> DataFrame:
    """The keys (``key``) of lines that at least ``sites`` different sites have, from ``key`` and ``site``."""
    spread = lines.groupBy("key").agg(F.hll_sketch_agg("site", F.lit(LG_K)).alias("sketch"), F.count("*").alias("n")).where(F.col("n") >= sites)
    spread = stored(spread.select("key", F.hll_sketch_estimate("sketch").alias("about")), "spread")
    clear = spread.where(F.col("about") > sites * (1 + MARGIN)).select("key")
    near = spread.where(F.col("about").between(sites * (1 - MARGIN) - 1, sites * (1 + MARGIN))).select("key")
    counted = lines.join(near, "key", "left_semi").distinct().groupBy("key").count().where(F.col("count") >= sites).select("key")
    return clear.union(counted)


def without_boilerplate(docs: DataFrame, site: Column, sites: int = 5) -> DataFrame:
    """``doc_id``, ``text`` without lines that ``sites`` different sites share, and ``n_removed``.

    Every line that is not blank is judged, however short: menu entries and
    lines in scripts without spaces are boilerplate too. Rows whose ``site`` is
    NULL do not count towards a line's sites, but lose the line as well. A
    NULL text stays NULL. Rows that share an id lose the same lines.
    """
    texts = docs.select(F.col("doc_id"), site.cast("string").alias("site"), F.col("text").cast("string").alias("text"))
    each = texts.select("doc_id", "site", F.explode(F.split("text", "\n")).alias("line")).where(F.regexp_like("line", F.lit(r"\S")))
    lines = stored(each.select("doc_id", "site", line_key(F.col("line")).alias("key")), "lines")
    wide = widespread_lines(lines.where("site is not null").select("key", "site"), sites)
    marked = lines.join(wide, "key").groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("key").alias("drop"))
    joined = texts.join(marked.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("__id")), "left")
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains("drop", line_key(line)))
    text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("drop").isNull(), 0).otherwise(F.size(parts) - F.size(kept))
    return joined.select("doc_id", text.alias("text"), F.coalesce(removed, F.lit(0)).alias("n_removed"))
