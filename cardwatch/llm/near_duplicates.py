"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``percent`` per cent. The join loses no link:

1. Documents with equal shingle sets form a class, represented by its
   smallest id.
2. Similar sets share many of their smallest hashes. Each class sends these,
   packed by hash range, and stays in play only if enough of them occur in
   other classes too. Most documents of a corpus leave here.
3. For the classes in play, shingles are ordered from rare to frequent. Two
   similar sets share a shingle among their first few (the prefix). Classes
   with equal prefixes and sizes form a group; groups are paired through
   prefix shingles, then expanded, and members are compared in full.
4. Pairs are taken in two rounds: first the members of each group with the
   group's leader and with one leader per prefix shingle, the one with most
   shingles in common with other sets; then every pair whose members are not
   connected yet. So a large group of copies costs a few comparisons a member
   instead of one a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import components
from cardwatch.llm.shingles import mix, shingle_sets
from cardwatch.llm.tables import stored

#: Words of a set's marks, of 64 bits each.
MARKS = 16
_MARKS = [f"m{i}" for i in range(MARKS)]
_TOKENS = f"doc_id long, tokens array<long>, marks struct<{', '.join(f'{m}: long' for m in _MARKS)}>"

#: Hashes that a task gathers before it packs them, and that a hash range holds.
BLOCK = 1_000_000


def _least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` shares at least with any similar set."""
    return -(-n * percent // 100)


def _wanted(n: int) -> int:
    """Shingles that similar sets share at least among those sent, for the smaller of ``n``."""
    return max(1, n // 5)


def _identity(s: np.ndarray) -> int:
    """A number for the whole set, never 0."""
    return int(mix(s).sum() | np.uint64(1)) if len(s) else 0


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(len(s), _identity(s)) for s in shingle_sets(batch.column(1), width)]
        n, key = np.array(found, dtype=np.uint64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n.astype(np.int64)), pa.array(np.ascontiguousarray(key).view(np.int64))], ["doc_id", "n_shingles", "set_key"])


def _marks(s: np.ndarray) -> np.ndarray:
    """Whether an even or odd number of the set's hashes falls on each bit.

    Two sets differ by at least as many hashes as their marks by bits.
    """
    odd = np.bincount((s & np.uint64(64 * MARKS - 1)).astype(np.int64), minlength=64 * MARKS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _tokens(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            sets, marks, held = [], [], 0
            for s in shingle_sets(batch.column(1).slice(at), width):
                sets.append(s.view(np.int64))
                marks.append(_marks(s))
                held += len(s)
                if held > BLOCK:
                    break
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            marked = pa.StructArray.from_arrays([pa.array(m) for m in np.array(marks).T], _MARKS)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(sets)), pa.ListArray.from_arrays(offsets, np.concatenate(sets)), marked], ["doc_id", "tokens", "marks"])
            at += len(sets)


def _packed(hashes: np.ndarray, owners: np.ndarray, ranges: int) -> Iterator[dict]:
    """One block's hashes by hash range, each hash once.

    Hashes that several sets of the block have are counted for these sets
    here, and sent with owner 0 for the sets of other blocks.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    start = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    size = np.diff(np.append(start, len(hashes)))
    common = np.repeat(size > 1, size)
    counted, times = np.unique(owners[common], return_counts=True)
    hashes, owners = hashes[start], np.where(size > 1, np.uint64(0), owners[start])
    step = (1 << 48) // ranges + 1
    cuts = np.searchsorted(hashes, (np.arange(1, ranges) * step).astype(np.uint64))
    yield {"part": int(hashes[0] % np.uint64(ranges)), "hashes": None, "owners": counted.tobytes(), "times": times.astype(np.int32).tobytes()}
    for part, (h, o) in enumerate(zip(np.split(hashes, cuts), np.split(owners, cuts))):
        if len(h):
            yield {"part": part, "hashes": h.view(np.uint8).reshape(-1, 8)[:, :6].T.tobytes(), "owners": o.tobytes(), "times": None}


_PACKED = pa.schema([("part", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary()), ("times", pa.binary())])


def _smallest_hashes(batches: Iterator[pa.RecordBatch], width: int, percent: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Packs the smallest hashes of every set, one block after another."""
    hashes: list[np.ndarray] = []
    owners: dict[int, int] = {}
    held = 0

    def flush() -> pa.RecordBatch:
        who = np.repeat(np.array(list(owners), np.uint64), np.array(list(owners.values()), np.int64))
        rows = list(_packed(np.concatenate(hashes) >> np.uint64(16), who, ranges))
        hashes.clear()
        owners.clear()
        return pa.RecordBatch.from_pylist(rows, _PACKED)

    for batch in batches:
        for s in shingle_sets(batch.column(0), width):
            if len(s) and (key := _identity(s)) not in owners:
                hashes.append(s[: len(s) - _least_overlap(len(s), percent) + _wanted(len(s))])
                owners[key] = len(hashes[-1])
                held += len(hashes[-1])
                if held >= BLOCK:
                    yield flush()
                    held = 0
    if owners:
        yield flush()


def _shared(group: pa.Table) -> pa.Table:
    """How many hashes of one range each set has in common with other sets."""
    hashes, owners, keys, times = [], [], [], []
    for h, o, t in zip(*(group.column(c).to_pylist() for c in ("hashes", "owners", "times"))):
        o = np.frombuffer(o, np.uint64)
        if h is None:
            keys.append(o)
            times.append(np.frombuffer(t, np.int32).astype(np.int64))
        else:
            wide = np.zeros((len(o), 8), np.uint8)
            wide[:, :6] = np.frombuffer(h, np.uint8).reshape(6, -1).T
            hashes.append(wide.view(np.uint64).ravel())
            owners.append(o)
    if hashes:
        h, o = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(h, kind="stable")
        h, o = h[order], o[order]
        start = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
        several = np.minimum.reduceat(o, start) != np.maximum.reduceat(o, start)
        o = o[np.repeat(several, np.diff(np.append(start, len(h))))]
        k, n = np.unique(o[o != 0], return_counts=True)
        keys.append(k)
        times.append(n)
    return pa.table({"set_key": np.concatenate(keys).view(np.int64), "shared": np.concatenate(times)})


def _similar(n: Column, m: Column, common: Column, percent: int) -> Column:
    return common * 100 >= (n + m - common) * percent


def _may_be_similar(percent: int) -> Column:
    """Whether sizes and marks of the two sides of a join leave similarity possible."""
    differ = sum((F.bit_count(F.col(f"marks.{m}").bitwiseXOR(F.col(f"marks2.{m}"))) for m in _MARKS), F.lit(0))
    sizes = F.col("n") + F.col("n2")
    return _similar(F.col("n"), F.col("n2"), F.least("most", "most2", "n", "n2"), percent) & (differ * (100 + percent) <= sizes * (100 - percent))


def _verified(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are similar."""
    left = tokens.select(F.col("doc_id").alias("a"), F.col("tokens").alias("s"))
    right = tokens.select(F.col("doc_id").alias("b"), F.col("tokens").alias("t"))
    common = F.size(F.array_intersect("s", "t"))
    return pairs.join(left, "a").join(right, "b").where(_similar(F.size("s"), F.size("t"), common, percent)).select("a", "b")


def _prefixes(tokens: DataFrame, percent: int) -> DataFrame:
    """Each set's prefix, rare shingles first, without those that no other set has.

    ``most`` is the number of shingles that other sets have too.
    """
    each = tokens.select("doc_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    often = each.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = each.join(often, "token").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("r"))
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    return ranked.withColumn("most", F.size("r")).where(F.col("most") >= least).select("doc_id", "n", "most", F.expr(f"slice(r.token, 1, most - cast(ceil(n * {percent} / 100) as int) + 1)").alias("prefix"))


def _links(tokens: DataFrame, percent: int) -> DataFrame:
    """Links that connect the same documents as all similar pairs do."""
    prefixes = stored(_prefixes(tokens, percent), "prefixes")
    fullest = F.max(F.struct("most", (-F.col("doc_id")).alias("id")))
    groups = prefixes.groupBy("n", "prefix").agg(fullest.alias("top")).select("n", "prefix", "top.most", (-F.col("top.id")).alias("leader"))
    posted = groups.select(F.col("leader").alias("doc_id"), "most", F.explode("prefix").alias("token"))
    centers = posted.groupBy("token").agg(fullest.alias("top")).select("token", (-F.col("top.id")).alias("center"))
    paired = posted.join(centers, "token").select(F.col("doc_id").alias("leader"), "center").union(groups.select("leader", F.col("leader").alias("center"))).distinct()
    members = prefixes.select("doc_id", "n", "prefix").join(groups.drop("most"), ["n", "prefix"]).select("doc_id", "leader")
    pairs = members.join(paired, "leader").where("center != doc_id").select(F.col("center").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = stored(_verified(pairs, tokens, percent), "near")

    known = components(near)
    marked = prefixes.join(tokens.select("doc_id", "marks"), "doc_id")
    labelled = marked.join(known, F.col("doc_id") == F.col("node"), "left").select("doc_id", "n", "most", "marks", F.coalesce("component", "doc_id").alias("c"), F.explode("prefix").alias("token"))
    labelled = stored(labelled, "postings")
    open_tokens = labelled.groupBy("token").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo < hi").select("token")
    posts = labelled.join(open_tokens, "token")
    other = posts.select("token", *[F.col(c).alias(f"{c}2") for c in ("doc_id", "n", "most", "marks", "c")])
    apart = posts.join(other, "token").where(F.col("c") < F.col("c2")).where(_may_be_similar(percent))
    rest = apart.select(F.col("doc_id").alias("a"), F.col("doc_id2").alias("b")).distinct()
    return near.union(_verified(rest, tokens, percent))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at least
    ``percent`` per cent similarity. Needs the columns ``doc_id`` (unique, not
    NULL) and ``text``; others are ignored. A NULL text, or one without words,
    has no shingles and is its own component. Equal texts always share one.
    An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(texts.mapInArrow(partial(_sets, width=width), "doc_id long, n_shingles long, set_key long"), "sets")
    full = sets.where("n_shingles > 0")
    total = full.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(1, -(-total * (120 - percent) // 100 // BLOCK))
    classes = full.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("first_id"))

    packed = texts.select("text").mapInArrow(partial(_smallest_hashes, width=width, percent=percent, ranges=ranges), "part int, hashes binary, owners binary, times binary")
    shared = packed.groupBy("part").applyInArrow(_shared, "set_key long, shared long").groupBy("set_key").agg(F.sum("shared").alias("shared"))
    wanted = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 5))
    in_play = classes.join(shared, "set_key").where(F.col("shared") >= wanted).select(F.col("first_id").alias("doc_id"))
    chosen = texts.join(in_play.hint("shuffle_hash"), "doc_id", "left_semi")
    tokens = stored(chosen.mapInArrow(partial(_tokens, width=width), _TOKENS), "tokens")

    found = components(_links(tokens, percent))
    named = classes.join(found, classes.first_id == found.node, "left").select("set_key", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    named = stored(named, "named")  # joined anew by key, so that Spark can split a class that holds most documents
    joined = full.join(named, ["set_key", "n_shingles"]).select("doc_id", "n_shingles", "component_id")
    return joined.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``docs`` without those that a near-duplicate of smaller id stands for; columns stay as they are.

    Rows that repeat an id stay together, and rows without an id all stay.
    """
    dropped = near_duplicate_groups(docs, percent, width).where("doc_id > component_id").select("doc_id")
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
