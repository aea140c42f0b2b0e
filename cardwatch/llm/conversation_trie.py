"""The tree of beginnings that conversations share, found by peeling turns off their ends.

Training on each shared beginning once saves what its repetitions cost. The
tree is built from its deepest level up. A level's nodes are the beginnings
that live on from the level below and the conversations that end just there;
equal ones merge, and their counts with them. Then every node loses its last
turn and is grouped again. So all sums over a node's subtree are complete by
the time it is found.

A conversation that no other resembles from some turn on needs no grouping
there: its nodes from that turn on are written down at once. Levels are thus only
visited down to where conversations still agree, not to the longest one's end.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import stored, work_path

_PATH = "array<struct<key: binary, total: bigint>>"
_ROOT = b""
#: Ids of one ending are first joined in stretches of this many neighbouring numbers.
_STRETCH = 4096


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns each conversation's turns into keys of its beginnings, with the text length of each."""
    for batch in batches:
        paths = []
        for turns in batch.column(1).to_pylist():
            key, total, path = _ROOT, 0, []
            for turn in turns:
                key = blake2b(key + turn["digest"], digest_size=16).digest()
                total += turn["size"]
                path.append({"key": key, "total": total})
            paths.append(path)
        column = pa.array(paths, pa.list_(pa.struct([("key", pa.binary()), ("total", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column(0), column], ["conv_id", "path"])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path``, the key and text length of each of its beginnings, of every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.when(F.col("turn").isNotNull(), F.struct(F.col("turn").alias("turn"), digest.alias("digest"), F.length(text).cast("long").alias("size")))
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    return known.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns")).mapInArrow(_keyed, f"conv_id long, path {_PATH}")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's id stretches, joined by commas; rows come sorted by key and stretch."""
    last, running = None, sha256()
    for batch in batches:
        keys, digests = [], []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if key != last:
                if last is not None:
                    keys.append(last)
                    digests.append(running.hexdigest())
                last, running = key, sha256(ids.encode())
            else:
                running.update(f",{ids}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["of", "ends"])
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([running.hexdigest()])], ["of", "ends"])


def _top(path: str, depth: str) -> Column:
    """The key of the beginning with ``depth`` turns."""
    return F.when(F.expr(f"{depth} > 0"), F.expr(f"get({path}, {depth} - 1).key")).otherwise(F.lit(_ROOT))


def _total(depth: str) -> Column:
    """The text length of the first ``depth`` turns."""
    return F.coalesce(F.expr(f"get(path, {depth} - 1).total"), F.lit(0))


def distinct_conversations(paths: DataFrame) -> DataFrame:
    """Equal conversations as one row: ``key``, ``path``, ``n_convs``, the smallest ``conv_id``, ``ends`` and ``alone``.

    ``ends`` is the SHA-256 of their ids. ``alone`` is a depth from which no
    other conversation shares their beginning, or NULL. Depths are tried in
    powers of two, so few beginnings are compared.
    """
    ended = paths.select(_top("path", "size(path)").alias("key"), "conv_id", "path")
    merged = ended.groupBy("key").agg(F.min(F.struct("conv_id", "path")).alias("first"), F.count("*").alias("n_convs")).select("key", "first.*", "n_convs")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    stretches = ended.groupBy("key", F.floor(F.col("conv_id") / _STRETCH).alias("stretch")).agg(ids.alias("ids"))
    ends = stretches.repartition("key").sortWithinPartitions("key", "stretch").select("key", "ids").mapInArrow(_digests, "of binary, ends string")
    merged = stored(merged.join(ends, F.col("key") == F.col("of")).drop("of"), "conversations")
    depths = F.filter(F.array(*[F.lit(1 << k) for k in range(31)]), lambda d: d <= F.size("path"))
    tried = merged.select("conv_id", "path", F.explode(depths).alias("depth")).select("conv_id", "depth", _top("path", "depth").alias("at"))
    single = tried.groupBy("at").agg(F.min("conv_id").alias("who"), F.min("depth").alias("depth"), F.count("*").alias("n")).where("n = 1")
    alone = single.groupBy("who").agg(F.min("depth").alias("alone"))
    return stored(merged.join(alone, F.col("conv_id") == F.col("who"), "left").drop("who"), "distinct-conversations")


def _arrivals(distinct: DataFrame) -> DataFrame:
    """Each distinct conversation at the level where it meets others or ends."""
    lone = F.col("alone").isNotNull()
    depth = F.when(lone, F.col("alone") - 1).otherwise(F.size("path"))
    saved = F.when(lone, (F.col("n_convs") - 1) * (_total("size(path)") - _total("(alone - 1)"))).otherwise(0)
    met = distinct.select(depth.alias("depth"), "path", "conv_id", "n_convs", lone.cast("long").alias("n_children"), lone.cast("long").alias("n_leaves"), saved.alias("saved"), F.when(~lone, F.col("ends")).alias("ends"))
    return met.withColumn("path", F.expr("slice(path, 1, depth)")).withColumn("key", _top("path", "depth"))


def _merged(rows: DataFrame) -> DataFrame:
    """One level's nodes from what arrives there."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    nodes = rows.groupBy("key").agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"))
    own = (F.col("n_convs") - 1) * (_total("size(path)") - _total("(size(path) - 1)"))
    return nodes.withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)), "saved": F.col("saved") + own})


def _peeled(nodes: DataFrame) -> DataFrame:
    """The nodes without their last turn, as children of the level above."""
    shorter = nodes.withColumn("path", F.expr("slice(path, 1, size(path) - 1)"))
    return shorter.withColumns({"key": _top("path", "size(path)"), "n_children": F.lit(1).cast("long"), "ends": F.lit(None).cast("string")})


def _lone_nodes(distinct: DataFrame) -> DataFrame:
    """The nodes that belong to one distinct conversation each."""
    each = distinct.where("alone is not null").withColumn("depth", F.explode(F.expr("sequence(alone, size(path))")))
    last = F.col("depth") == F.size("path")
    saved = (F.col("n_convs") - 1) * (_total("size(path)") - _total("(depth - 1)"))
    return each.select("conv_id", "depth", F.when(F.col("depth") == F.col("alone"), _top("path", "(depth - 1)")).alias("parent"), "n_convs",
                       (~last).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), saved.alias("saved"), F.when(last, F.col("ends")).alias("ends"))


def shared_beginnings(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id`` (smallest id of a conversation that starts so),
    ``depth`` (turns), ``parent_conv_id`` (that of the beginning one turn
    shorter; NULL for the empty one), ``n_convs``, ``n_children``,
    ``n_leaves`` (ends below, itself included), ``saved_tokens`` (characters
    that its subtree repeats) and ``ends_sha256`` (of the sorted ids of the
    conversations that end here, joined by commas).

    A NULL role or text is an empty one. A row with a NULL ``turn`` tells that
    its conversation exists, and adds no turn; rows without ``conv_id`` are
    left out. Turns with one number are put in a fixed order. An empty table
    gives an empty result. A conversation's turn digests must fit in one row.
    """
    spark = turns.sparkSession
    distinct = distinct_conversations(stored(conversation_paths(turns), "paths"))
    arrivals = stored(_arrivals(distinct).repartitionByRange("depth", "key", "conv_id"), "arrivals")
    deepest = arrivals.agg(F.max("depth")).first()[0]
    folder, level = work_path(spark, "levels"), None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        rows = arrivals.where(F.col("depth") == depth).drop("depth")
        nodes = _merged(rows if level is None else rows.unionByName(_peeled(level)))
        nodes.write.parquet(f"{folder}/depth={depth}")
        level = spark.read.schema(nodes.schema).parquet(f"{folder}/depth={depth}")
    if level is None:
        shared = arrivals
    else:
        shared = spark.read.schema(f"{level.schema.toDDL()}, depth int").parquet(folder)
    lone = _lone_nodes(distinct)
    columns = lone.columns
    below = shared.where("depth > 0").withColumn("parent", _top("path", "(depth - 1)")).select(columns).unionByName(lone.where("parent is not null"))
    parents = shared.select(F.col("key").alias("of"), F.col("conv_id").alias("parent_conv_id"))
    found = below.join(parents, F.col("parent") == F.col("of")).drop("of")
    found = found.unionByName(lone.where("parent is null").withColumn("parent_conv_id", F.col("conv_id")))
    found = found.unionByName(shared.where("depth = 0").withColumns({"parent": F.lit(None).cast("binary"), "parent_conv_id": F.lit(None).cast("long")}).select(found.columns))
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(sha256().hexdigest())).alias("ends_sha256"))
