"""Similarity join of texts on word n-grams, with signature trees.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a
percentage. The join finds every such pair's group in these steps:

1. Texts with equal sets fall together; one of each goes on.
2. Every set lists its first shingles, rare ones before frequent ones. The list is
   just long enough that linked sets have a listed shingle in common. Sets that meet
   in a shingle and are of similar size form a tree.
3. A document's signature is a bitmap with one bit for each shingle. A node of a tree
   holds the bitmaps of the nodes below it combined by OR, and the range of their sizes.
   Two trees are walked at the same time: where the common bits of two nodes leave no room
   for the overlap that a link needs, nothing below them is compared.
4. The full sets decide about the pairs that are left.

Trees of more than a few documents are walked twice. First the most typical document of each
tree meets all others, which links a large group of near copies through a number of pairs that
grows with the group only. Then documents that are still in different groups meet each other.

Rows are documents of their own, also when they repeat an id. A null or empty text has an
empty set and is linked with nothing. A text with fewer words than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm.components import smallest_reachable
from ringscope.llm.filters import with_keys_of
from ringscope.llm.near_duplicates import are_linked, shingles
from ringscope.llm.text import binary_column, blocks, mix
from ringscope.operators.util import StepTables

# Texts from which the order of shingles is taken. The result is the same for any order.
SAMPLED_TEXTS = 20_000
FREQUENT_FROM = 4
FAN_OUT = 8
# In trees of so few documents all meet each other at once.
SMALL_TREE = 6
# Documents of a list that one tree holds; longer lists are dealt to several.
TREE_SIZE = 2048
ROWS_AT_ONCE = 8192
BYTES_AT_ONCE = 1 << 24


@dataclass
class Nodes:
    """One level of signature trees. Node i has the nodes from ``first[i]`` up to
    ``first[i + 1]`` of the level below."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    excess: np.ndarray  # largest number of shingles that share their bit with another
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray

    def above(self, starts: np.ndarray) -> Nodes:
        return Nodes(np.bitwise_or.reduceat(self.bits, starts), np.minimum.reduceat(self.least, starts),
                     np.maximum.reduceat(self.most, starts), np.maximum.reduceat(self.excess, starts),
                     np.minimum.reduceat(self.low, starts), np.maximum.reduceat(self.high, starts),
                     np.append(starts, len(self.least)))


def grow(bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray, tree: np.ndarray) -> list[Nodes]:
    """The levels of all trees, documents first. Documents are sorted by ``tree``."""
    excess = sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)
    levels = [Nodes(bits, sizes, sizes, excess, groups, groups, np.empty(0, np.int64))]
    while (tree[1:] == tree[:-1]).any():
        place = np.arange(len(tree)) - np.searchsorted(tree, tree)
        starts = np.flatnonzero(place % FAN_OUT == 0)
        levels.append(levels[-1].above(starts))
        tree = tree[starts]
    return levels


def _room_for_link(left: Nodes, a: np.ndarray, right: Nodes, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of nodes may hold linked documents of different groups."""
    need = percent * (left.least[a] + right.least[b])
    room = (100 + percent) * np.minimum(left.most[a], right.most[b]) >= need
    room &= (left.low[a] != right.high[b]) | (left.high[a] != right.low[b])
    at = np.flatnonzero(room)
    a, b = a[at], b[at]
    common = np.bitwise_count(left.bits[a] & right.bits[b]).sum(1, dtype=np.int64)
    overlap = common + np.minimum(left.excess[a], right.excess[b])
    room[at] = (100 + percent) * overlap >= need[at]
    return room


def walk(left: list[Nodes], right: list[Nodes], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of documents that may be linked, from trees paired by position."""
    for one, other in ((left, right), (right, left)):
        while len(one) < len(other):
            one.append(one[-1].above(np.arange(len(one[-1].least))))
    at_once = max(1, BYTES_AT_ONCE // left[0].bits[:1].nbytes)
    roots = np.arange(len(left[-1].least))
    ahead = [(len(left) - 1, roots, roots)]
    while ahead:
        depth, a, b = ahead.pop()
        if len(a) > at_once:
            ahead.append((depth, a[at_once:], b[at_once:]))
            a, b = a[:at_once], b[:at_once]
        room = _room_for_link(left[depth], a, right[depth], b, percent)
        a, b = a[room], b[room]
        if depth == 0:
            yield a, b
        elif len(a):
            first_a, first_b = left[depth].first, right[depth].first
            wide = first_b[b + 1] - first_b[b]
            count = (first_a[a + 1] - first_a[a]) * wide
            place = np.arange(count.sum()) - np.repeat(count.cumsum() - count, count)
            wide = np.repeat(wide, count)
            ahead.append((depth - 1, np.repeat(first_a[a], count) + place // wide,
                          np.repeat(first_b[b], count) + place % wide))


def _of_equal_width(packed: list[bytes]) -> np.ndarray:
    """Signatures as rows of 64-bit words. Those of twice the smallest width are folded."""
    lengths = np.array([len(p) // 8 for p in packed])
    width = lengths.min()
    bits = np.empty((len(packed), width), np.uint64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        words = np.frombuffer(b"".join([packed[i] for i in at]), np.uint64)
        bits[at] = np.bitwise_or.reduce(words.reshape(len(at), -1, width), axis=1)
    return bits


def close_pairs(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs (a, b) with a < b, from rows of one size band: ``tree``, ``id``, ``n``,
    ``component``, ``bits``, and whether a row stands in the ``left`` and ``right`` tree."""

    def compare(rows: pa.Table) -> pa.Table:
        names = ("tree", "id", "n", "component", "left", "right")
        tree, ids, n, component, left, right = (rows[c].to_numpy() for c in names)
        bits = _of_equal_width(rows["bits"].to_pylist())
        both = np.intersect1d(tree[left], tree[right])
        ends, sides = [], []
        for side in (left, right):
            at = np.flatnonzero(side & np.isin(tree, both))
            at = at[np.lexsort((n[at], tree[at]))]
            ends.append(ids[at])
            sides.append(grow(bits[at], n[at], component[at], tree[at]) if len(at) else None)
        found = [np.empty((0, 2), np.int64)]
        if len(both):
            for a, b in walk(*sides, percent):
                pair = np.sort(np.column_stack([ends[0][a], ends[1][b]]), axis=1)
                found.append(np.unique(pair, axis=0))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def frequent_shingles(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of many sampled texts in ascending order, each with the logarithm of
    their number. At most one in ``FREQUENT_FROM`` shingles of the sample is among them."""
    rows = max(texts.count(), 1)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(rows)) < SAMPLED_TEXTS).distinct()

    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        found = shingles(texts, size)
        return pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(found.hashes.view(np.int64)))

    found = (sample.select(F.explode(of("text")).alias("v")).groupBy("v").agg(F.count("*").alias("texts"))
             .where(F.col("texts") >= FREQUENT_FROM).toArrow())
    values = found["v"].to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(found["texts"].to_numpy()[order]).astype(np.uint8)


def signed_set(text: Column, size: int, percent: int, frequent: Broadcast) -> Column:
    """Struct of the set's size ``n``, its 128-bit ``fingerprint``, the ``listed`` shingles,
    the size ``band`` and the signature ``bits``. The bands are so wide that linked sets are
    in the same or in neighbouring ones. A signature has the width of the next band."""
    step = np.log(100 / percent) + 1e-9

    @F.arrow_udf("n long, fingerprint binary, listed array<long>, band int, bits binary")
    def signed(texts: pa.Array) -> pa.Array:
        parts = [_signed_block(shingles(texts.slice(a, b - a), size), percent, step, *frequent.value)
                 for a, b in blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], signed.returnType)

    return signed(text)


def _signed_block(sets, percent, step, values, classes) -> pa.Array:
    n, owner = sets.counts, sets.owner()
    sums = [np.concatenate([[np.uint64(0)], h.cumsum(dtype=np.uint64)]) for h in (mix(sets.hashes), mix(~sets.hashes))]
    marks = np.column_stack([s[sets.first[1:]] - s[sets.first[:-1]] for s in sums])

    rarity = np.zeros(len(owner), np.uint8)
    if len(values):
        at = np.minimum(np.searchsorted(values, sets.hashes), len(values) - 1)
        rarity = np.where(values[at] == sets.hashes, classes[at], 0)
    order = np.lexsort((sets.hashes, rarity, owner))
    length = np.where(n > 0, n + (-percent * n // 100) + 1, 0)
    listed = order[np.arange(len(owner)) - sets.first[owner] < length[owner]]
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, length.cumsum()), pa.int32()),
                                     pa.array(sets.hashes[listed].view(np.int64)))

    band = (np.log(np.maximum(n, 1)) / step).astype(np.int32)
    width = np.where(n > 0, 2 << np.maximum(np.ceil((band + 2) * step / np.log(2)).astype(np.int64), 5), 0)
    start = np.append(0, width.cumsum())
    flags = np.zeros(start[-1], bool)
    flags[start[owner] + (sets.hashes % width[owner].astype(np.uint64)).astype(np.int64)] = True
    bits = pa.Array.from_buffers(pa.binary(), len(n), [
        None, pa.py_buffer((start // 8).astype(np.int32)), pa.py_buffer(np.packbits(flags, bitorder="little"))])
    return pa.StructArray.from_arrays([pa.array(n), binary_column(list(marks)), lists, pa.array(band), bits],
                                      ["n", "fingerprint", "listed", "band", "bits"])


def _trees(steps: StepTables, sets: DataFrame) -> DataFrame:
    """The documents of each tree: ``v`` and ``band`` name it, ``hub`` is its most typical
    document, the one whose listed shingles most others have. Trees that hold the same
    documents are kept once."""
    entries = sets.select("id", "band", F.explode("listed").alias("v"))
    lists = entries.groupBy("v").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = steps.write(entries.join(lists, "v"))
    typical = (shared.groupBy("id").agg(F.sum(F.log("texts")).alias("rank"))
               .join(sets.select("id", "n"), "id").select("id", (F.col("rank") / F.col("n")).alias("rank")))
    in_bands = shared.select("v", "id", F.col("band").alias("own"), F.explode(F.array("band", F.col("band") + 1)).alias("band"))
    trees = (in_bands.join(typical, "id").groupBy("v", "band")
             .agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("id")).alias("mark"),
                  F.max(F.struct("rank", "id"))["id"].alias("hub"), F.max("own").alias("own"))
             .where((F.col("texts") > 1) & (F.col("own") == F.col("band")))
             .groupBy("band", "texts", "mark").agg(F.min(F.struct("v", "hub")).alias("tree"))
             .select("band", "texts", "tree.*"))
    return steps.write(in_bands.drop("own").join(trees, ["v", "band"]))


def _dealt(members: DataFrame) -> DataFrame:
    """Deal trees that are too large to several tasks, each part of the left side with each
    part of the right side. ``left`` and ``right`` tell where a document stands."""
    parts = F.ceil(F.col("texts") / TREE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    every = F.sequence(F.lit(0), parts - 1)

    def place(i: Column, j: Column, left: Column, right: Column) -> Column:
        return F.struct(F.xxhash64("v", i, j).alias("tree"), left.alias("left"), right.alias("right"))

    no, yes = F.lit(False), F.lit(True)
    as_left = F.when(F.col("left"), F.transform(every, lambda j: place(own, j, yes, no))).otherwise(F.array())
    places = (F.when(parts == 1, F.array(place(F.lit(0), F.lit(0), F.col("left"), yes)))
              .otherwise(F.concat(as_left, F.transform(every, lambda i: place(i, own, no, yes)))))
    return members.select("id", "band", "component", F.inline(places))


def _close(steps: StepTables, members: DataFrame, signatures: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents of different groups that the trees leave."""
    rows = steps.write(_dealt(members))
    bins = F.lit(rows.count() // ROWS_AT_ONCE + 1)
    return steps.write(rows.join(signatures, "id")
                       .withColumn("bin", F.pmod(F.xxhash64("tree"), bins))
                       .groupBy("band", "bin").applyInArrow(close_pairs(percent), "a long, b long").distinct())


def _linked(steps: StepTables, pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    ids = steps.write(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    ready = steps.write(with_keys_of(texts, ids, "id").join(ids, "id"))
    for end in ("a", "b"):
        pairs = pairs.join(ready.toDF(end, f"text_{end}"), end)
    return steps.write(pairs.where(are_linked(size, percent)).select("a", "b"))


def similar_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                   shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: its ``key``, ``n_shingles`` and ``component_id``,
    the smallest key that links of at least ``percent`` per cent similarity reach. Null keys
    count as the largest: a group has one only if all its keys are null."""
    spark = docs.sparkSession
    steps = StepTables(spark, "signature-trees")
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs.select(F.col(text).alias("text")), shingle))
    signed = steps.write(docs.select(F.monotonically_increasing_id().alias("id"), F.col(key).alias("key"),
                                     F.col(text).alias("text"), signed_set(F.col(text), shingle, percent, frequent).alias("s"))
                         .select("id", "key", "text", "s.*"))
    equal = steps.write(signed.where("n > 0").groupBy("n", "fingerprint")
                        .agg(F.min("id").alias("id"), F.min("key").alias("key")))
    sets = signed.select("id", "n", "listed", "band").join(equal.select("id"), "id", "left_semi")
    signatures = signed.select("id", "n", "bits")
    texts = signed.select("id", "text")
    trees = _trees(steps, sets)

    alone = trees.withColumns({"component": F.col("id"), "left": (F.col("id") == F.col("hub")) | (F.col("texts") <= SMALL_TREE)})
    links = _linked(steps, _close(steps, alone, signatures, percent), texts, shingle, percent)
    groups = smallest_reachable(steps, links)
    grouped = steps.write(trees.where(F.col("texts") > SMALL_TREE).drop("hub").join(groups, "id", "left")
                          .withColumn("component", F.coalesce("component", "id")))
    main = (grouped.groupBy("v", "band", "component").agg(F.count("*").alias("n"))
            .groupBy("v", "band").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups"))
            .where("groups > 1"))
    apart = grouped.join(main, ["v", "band"]).withColumn("left", F.col("component") != F.col("main"))
    more = _linked(steps, _close(steps, apart, signatures, percent), texts, shingle, percent)
    groups = smallest_reachable(steps, links.unionAll(more))

    named = equal.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    names = named.groupBy("component").agg(F.min("key").alias("component_id"))
    named = named.join(names, "component").select("n", "fingerprint", "component_id")
    return (signed.select("key", "n", "fingerprint").join(named, ["n", "fingerprint"], "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("key")).otherwise(F.col("component_id")).alias("component_id")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by at least 90% common runs of three words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return similar_groups(docs, shingle=3, percent=90)
