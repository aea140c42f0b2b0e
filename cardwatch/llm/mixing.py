"""Copies of documents that bring sources to target sizes, by entropy balancing.

Rates start at one copy of each document and move as little as their targets
allow: the convex dual has one multiplier per source, found by Newton steps
over the whole corpus, and tilts rates exponentially by document size. With a
limit on copies the tilt bends towards the limit. Rates are then rounded into
whole copies from long documents to short ones, each size making up for the
rounding of the longer ones, so that sources meet their targets closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.tables import numbered, stored

#: Steps planned at once; more follow while a source misses its target by more than this share of it.
NEWTON_STEPS, GAP = 12, 1e-9


def size_in_words(text: Column) -> Column:
    """Runs of characters other than space and the controls 9 to 13; 0 for NULL."""
    return F.greatest(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def repeating_weights(sizes: DataFrame, weights: list[float]) -> DataFrame:
    """Gives the sources, by code point with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.select("source").distinct().withColumn("weight", F.get(turn, F.pmod(place, F.lit(len(weights)))))


def targets(sources: DataFrame, share: float, limit: float) -> DataFrame:
    """Adds ``target``: ``share`` times all sizes, split by ``weight``.

    No target exceeds ``limit`` times its source's ``source_size``; what is
    above is shared among the others by weight. Ordered by limit per weight,
    the first sources are at their limit and the rest share one rate.
    """
    tops = F.col("source_size") * limit
    order = Window.orderBy(tops / F.col("weight"), F.col("source").asc_nulls_last())
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(whole) * share - F.coalesce(F.sum(tops).over(below), F.lit(0.0))
    rate = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = sources.withColumn("rate", rate).withColumn("full", tops <= F.col("rate") * F.col("weight"))
    common = F.max(F.when(~F.col("full"), F.col("rate"))).over(Window.partitionBy())
    return rated.withColumn("target", F.when(F.col("full"), tops).otherwise(common * F.col("weight"))).drop("rate")


def _rate(multiplier: Column, limit: float) -> Column:
    """Copies per document: 1 for a multiplier of 0, below ``limit`` for any."""
    return F.lit(limit) / (1 + (limit - 1) * F.exp(-multiplier * F.col("size") / F.col("scale")))


def _balanced(counts: DataFrame, sources: DataFrame, limit: float) -> DataFrame:
    """The multiplier of each source, by Newton steps kept within a shrinking bracket.

    The bracket encloses the target from the start: at one end the longest
    documents have the mean rate that the target asks for, at the other the
    shortest. A step that does not halve the gap is followed by a halving of
    the bracket, so sources that mix very long and very short documents are
    balanced too.
    """
    words = F.col("size") * F.col("docs")
    scales = counts.where("size > 0").groupBy("source").agg((F.sum(F.col("size") * words) / F.sum(words)).alias("scale"), F.min("size").alias("least"), F.max("size").alias("most"))
    aim = F.col("target") / F.col("source_size")
    start = F.log((limit - 1) * aim / (limit - aim))
    open_ones = sources.where("not full and source_size > 0").join(scales.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
    ends = [start * F.col("scale") / F.col("most"), start * F.col("scale") / F.col("least")]
    state = open_ones.select(F.col("source").alias("of"), "target", "scale", start.alias("m"), F.least(*ends).alias("lo"), F.greatest(*ends).alias("hi"), F.lit(float("inf")).alias("gap"))
    while True:
        for _ in range(NEWTON_STEPS):
            state = _step(counts, state, limit)
        state = stored(state, "multipliers")
        if state.where((F.col("gap") > F.col("target") * GAP) & (F.col("lo") < F.col("m")) & (F.col("m") < F.col("hi"))).isEmpty():
            return state.select("of", "scale", "m")


def _step(counts: DataFrame, state: DataFrame, limit: float) -> DataFrame:
    """The next multiplier ``m`` of each source, its bracket, and the ``gap`` that the last one left."""
    rate = _rate(F.col("m"), limit)
    words = F.col("size") * F.col("docs")
    slope = words * F.col("size") / F.col("scale") * rate * (1 - rate / limit)
    met = counts.join(state, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "target", "scale", "m", "lo", "hi", "gap").agg((F.sum(words * rate) - F.col("target")).alias("over"), F.sum(slope).alias("slope"))
    met = met.withColumn("lo", F.when(F.col("over") < 0, F.col("m")).otherwise(F.col("lo"))).withColumn("hi", F.when(F.col("over") > 0, F.col("m")).otherwise(F.col("hi")))
    newton = F.col("m") - F.try_divide("over", "slope")
    inside = (newton > F.col("lo")) & (newton < F.col("hi"))
    close, halved = F.abs("over") <= F.col("target") * GAP, F.abs("over") <= F.col("gap") / 2
    middle = F.signum("lo") * F.sqrt(F.col("lo") * F.col("hi"))  # both ends have one sign and may lie orders of magnitude apart
    following = F.when(inside & (close | halved), newton).when(close, F.col("m")).otherwise(middle)
    return met.select("of", "target", "scale", following.alias("m"), "lo", "hi", F.abs("over").alias("gap"))


def _whole_copies(rated: DataFrame, limit: int) -> DataFrame:
    """``total``, the whole copies that the documents of one source and size get together.

    Sizes are taken from long to short, and each carries the words that its
    rounding owes over to the next. A source has one entry per different size.
    """
    total = f"if(x.size = 0, x.docs, greatest(0L, least({limit} * x.docs, cast(round(x.rate * x.docs + a.owed / x.size) as bigint))))"
    entry = "array<struct<z: bigint, docs: bigint, total: bigint>>"
    rounded = F.expr(f"""aggregate(sort_array(collect_list(struct(size, docs, rate)), false), struct(0D as owed, cast(array() as {entry}) as done),
        (a, x) -> struct(a.owed + (x.rate * x.docs - {total}) * x.size as owed, concat(a.done, array(struct(x.size as z, x.docs as docs, {total} as total))) as done), a -> a.done)""")
    return rated.groupBy("s", "source_size", "target").agg(rounded.alias("done")).select("s", "source_size", "target", F.inline("done"))


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), size_in_words(F.col("text")).alias("size"), *more)


def _planned(sizes: DataFrame, weights: list[float], share: float, limit: int) -> DataFrame:
    """``total``, the copies of all documents of each source (``s``) and size (``z``), with their number and the source's target."""
    counts = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("docs")), "counts")
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    weighted = repeating_weights(counts, weights).withColumnRenamed("source", "s")
    sources = stored(targets(sources.join(weighted, F.col("source").eqNullSafe(F.col("s"))).drop("s"), share, float(limit)), "targets")
    tilt = _balanced(counts, sources, float(limit))

    known = sources.withColumnRenamed("source", "s").join(tilt, F.col("s").eqNullSafe(F.col("of")), "left").drop("of", "weight")
    rate = F.when(F.col("full"), F.lit(float(limit))).otherwise(F.coalesce(_rate(F.col("m"), float(limit)), F.lit(1.0)))
    rated = counts.join(known, F.col("source").eqNullSafe(F.col("s"))).select("s", "source_size", "target", "size", "docs", rate.alias("rate"))
    return stored(_whole_copies(rated, limit), "copies")


def _dealt(sized: DataFrame, planned: DataFrame) -> DataFrame:
    """Adds each row's own ``copies`` of the total that its source and size get."""
    order = F.xxhash64("doc_id")
    each = numbered(sized, ["source", "size"], order, [order, F.col("doc_id")], "i").join(planned, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
    return each.withColumn("copies", F.expr("cast((i + 1) * total div docs - i * total div docs as int)"))


def mix_copies(docs: DataFrame, weights: list[float], share: float = 1.5, limit: int = 2) -> DataFrame:
    """How many copies of each document bring its source to its target.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``doc_id``,
    ``size`` (words), ``source_size``, ``target``, ``taken`` (words of all
    copies) and ``copies``, at most ``limit``. A NULL source is a source, the
    last in order. A NULL or empty text has size 0. Documents of equal size
    are told apart by a hash of their id, so repeated runs agree. An empty
    table gives an empty result.
    """
    sizes = stored(_sized(docs), "sizes")
    dealt = _dealt(sizes, _planned(sizes, weights, share, limit))
    return dealt.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed(docs: DataFrame, weights: list[float], share: float = 1.5, limit: int = 2) -> DataFrame:
    """``docs`` with every row repeated, or left out, by the plan of ``mix_copies``; columns stay as they are.

    Rows that share an id, or have none, are dealt their copies one by one.
    """
    planned = _planned(stored(_sized(docs), "sizes"), weights, share, limit)
    dealt = _dealt(_sized(docs, F.struct(*docs.columns).alias("__doc")), planned).where("copies > 0")
    return dealt.select("__doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("__doc.*")
