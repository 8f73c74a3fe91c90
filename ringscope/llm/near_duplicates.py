"""Near-duplicate groups from bottom-k sketches of one hash function.

A text's set holds its distinct word shingles. The sketch keeps the k smallest
shingle hashes, so two similar texts keep many values in common. The work runs
in these steps:

1. Texts with equal sets fall together by a fingerprint of the whole set. Only
   one of each goes on.
2. Inverted lists of the retained values propose pairs. In a long list every
   text is paired with the most typical text of its size instead of with
   every other text, so a list of m texts gives about m pairs and not m * m.
   Short lists give all their pairs.
3. The sketch of the union estimates the similarity of a pair and drops
   what is clearly too far apart.
4. The full shingle sets decide, and connected pairs form a first group.
5. Texts of different groups may still be linked through edits that they share
   with each other but not with their typical text. Two texts that meet in a long
   list have a typical text in common, so the sketches of all texts around a typical
   text are compared wherever they are in different groups. The full sets decide
   again, but only for texts whose sketches leave room for a link.

Every row counts as a document of its own, also when it repeats a key or has none. A
null or empty text has an empty set and is alone in its group. A text with fewer
words than a shingle is one shingle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm.components import smallest_reachable
from ringscope.llm.filters import key_filter, with_keys_of
from ringscope.llm.text import Words, binary_column, blocks, mix, words
from ringscope.operators.util import StepTables

KEPT_VALUES = 64
SHORT_LIST = 6
# Lists that two texts have to share, or fewer if linked texts may have less in common.
OFTEN = 3
# Shingles, or texts by their sketches, that one task compares with as many others.
SHINGLES_AT_ONCE = 1 << 17
SKETCHES_AT_ONCE = 1 << 12


def _common_in_sketches(percent: int) -> int:
    """Values that the sketches of linked texts have in common: six standard deviations below the mean."""
    share = percent / 100
    return max(1, round(KEPT_VALUES * share - 6 * math.sqrt(KEPT_VALUES * share * (1 - share))))


def _lists_to_share(percent: int) -> int:
    """Linked sets that differ have at least ``percent / (100 - percent)`` shingles in common."""
    return min(OFTEN, _common_in_sketches(percent), -(-percent // max(100 - percent, 1)))


def shingles(texts: pa.Array, size: int) -> Words:
    """Distinct shingle hashes of each text in ascending order."""
    single = words(texts)
    grams = single.grams(size)
    owner, hashes = grams.owner(), grams.hashes
    short = np.flatnonzero((single.counts > 0) & (single.counts < size))
    if len(short):
        whole = [mix(single.hashes[single.first[i]:single.first[i + 1]]
                     * np.arange(3, 3 + 2 * single.counts[i], 2, dtype=np.uint64)).sum(dtype=np.uint64)
                 for i in short]
        owner = np.concatenate([owner, short])
        hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    counts = np.bincount(owner[new], minlength=len(texts))
    return Words(hashes[new], np.concatenate([[0], counts.cumsum()]))


def sketch(text: Column, size: int, kept: int = KEPT_VALUES) -> Column:
    """Struct of the set's size, a 128-bit fingerprint of the whole set and
    its smallest hashes: ``retained`` holds all their bits, ``outline`` the
    upper half, both packed."""

    @F.arrow_udf("n long, fingerprint binary, retained binary, outline binary")
    def sketches(texts: pa.Array) -> pa.Array:
        counts, marks, retained = [], [], []
        for start, end in blocks(texts):
            found = shingles(texts.slice(start, end - start), size)
            counts.append(found.counts)
            sums = [np.concatenate([[np.uint64(0)], h.cumsum(dtype=np.uint64)])
                    for h in (mix(found.hashes), mix(~found.hashes))]
            marks += list(np.column_stack([s[found.first[1:]] - s[found.first[:-1]] for s in sums]))
            retained += [found.hashes[a:min(a + kept, b)]
                         for a, b in zip(found.first[:-1], found.first[1:])]
        n = pa.array(np.concatenate(counts) if counts else [], pa.int64())
        outlines = [(r >> np.uint64(32)).astype(np.uint32) for r in retained]
        return pa.StructArray.from_arrays(
            [n, binary_column(marks), binary_column(retained), binary_column(outlines)],
            ["n", "fingerprint", "retained", "outline"])

    return sketches(text)


def _unpacked(packed: pa.Array) -> pa.Array:
    """The 64-bit integers of a packed column."""
    at = np.concatenate([[0], np.cumsum([len(p) // 8 for p in packed.to_pylist()])])
    values = np.frombuffer(b"".join(packed.to_pylist()), np.int64)
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values))


def may_be_linked(percent: int) -> Column:
    """Whether the sketch of the union leaves room for the similarity."""

    @F.arrow_udf("boolean")
    def estimate(outlines_a: pa.Array, outlines_b: pa.Array) -> pa.Array:
        rows = []
        for pad, outlines in enumerate((outlines_a, outlines_b)):
            packed = outlines.to_pylist()
            lengths = np.array([len(p) // 4 for p in packed], int)
            row = np.full((len(packed), KEPT_VALUES), (1 << 32) + pad, np.uint64)
            row[np.arange(KEPT_VALUES) < lengths[:, None]] = np.frombuffer(b"".join(packed), np.uint32)
            rows.append((row, lengths))
        both = np.sort(np.concatenate([r[0] for r in rows], axis=1), axis=1)
        twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] < 1 << 32)
        place = np.arange(1, both.shape[1]) + 1 - np.cumsum(twice, axis=1)  # among distinct values
        size = np.maximum(rows[0][1], rows[1][1])
        shared = (twice & (place <= size[:, None])).sum(1)
        margin = 6 * np.sqrt(percent * (100 - percent) / 1e4 * size)
        return pa.array(shared >= percent / 100 * size - margin)

    return estimate("outline_a", "outline_b")


def are_linked(size: int, percent: int) -> Column:
    """Whether the full sets of two texts reach the similarity."""

    @F.arrow_udf("boolean")
    def compare(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        out = []
        for start, end in blocks(texts_a):
            sets = [shingles(t.slice(start, end - start), size) for t in (texts_a, texts_b)]
            for i in range(end - start):
                a, b = (s.hashes[s.first[i]:s.first[i + 1]] for s in sets)
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= percent * (len(a) + len(b) - both))
        return pa.array(out, pa.bool_())

    return compare("text_a", "text_b")


def _overlaps(sets: Words, left: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each text on the left with the number of values that it shares with every text on the right."""
    owner = sets.owner()
    right = np.flatnonzero(~left[owner])
    right = right[np.argsort(sets.hashes[right])]
    hashes, owner = sets.hashes[right], owner[right]
    for i in np.flatnonzero(left):
        own = sets.hashes[sets.first[i]:sets.first[i + 1]]
        start = np.searchsorted(hashes, own)
        times = np.searchsorted(hashes, own, "right") - start
        at = np.repeat(start - times.cumsum() + times, times) + np.arange(times.sum())
        yield i, np.bincount(owner[at], minlength=len(left))


def close_by_sketch(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The texts (``hub``, ``id``) whose sketch leaves room for a link to a text of another group.
    Texts on the ``left`` are compared with all others."""
    share = percent / 100

    def compare(rows: pa.Table) -> pa.Table:
        component, left, n = (rows[c].to_numpy() for c in ("component", "left", "n"))
        packed = rows["outline"].to_pylist()
        values = np.frombuffer(b"".join(packed), np.uint32)
        sketches = Words(values, np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]))
        close = np.zeros(len(n), bool)
        for i, both in _overlaps(sketches, left):
            larger = np.maximum(n, n[i])
            sampled = np.minimum(1, KEPT_VALUES / larger)  # share of the larger set that its sketch holds
            margin = np.where(sampled < 1, 6 * math.sqrt(KEPT_VALUES * share * (1 - share)), 1e-6)
            room = both >= sampled * share / (1 + share) * (n + n[i]) - margin
            room &= (both > 0) & (component != component[i])
            close |= room
            close[i] |= room.any()
        return rows.select(["hub", "id"]).filter(pa.array(close))

    return compare


def links_between(size: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Pairs of groups (a, b) that a link joins, from texts with their ``component``.
    Texts on the ``left`` are compared with all others by their full sets."""

    def compare(rows: pa.Table) -> pa.Table:
        component, left = rows["component"].to_numpy(), rows["left"].to_numpy()
        sets = shingles(rows["text"].combine_chunks(), size)
        n, found = sets.counts, set()
        for i, both in _overlaps(sets, left):
            linked = (both > 0) & (100 * both >= percent * (n[i] + n - both)) & (component != component[i])
            found.update((component[i], other) for other in np.unique(component[linked]))
        ends = np.array(sorted(found), np.int64).reshape(-1, 2)
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    return compare


def _shared_values(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists: a row for each text and retained value ``v`` that more
    than one text has, with the number of ``texts``, the size ``band`` of the text
    and its ``rank`` as a typical text. ``sets``: id, copies, n, retained.

    Linked texts have many values in common, so they also meet in their rarest
    ones. Only those are listed, which spares the lists of everyday phrases."""
    entries = sets.select("id", F.explode(F.arrow_udf(_unpacked, "array<long>")("retained")).alias("v"))
    lists = entries.groupBy("v").agg(F.count("*").alias("texts")).where("texts > 1")
    kept = F.least("n", F.lit(KEPT_VALUES))
    # Least number of common values: exact for sets that fit into a sketch with all
    # they can be linked with.
    common = (F.when(100 * F.col("n") <= percent * KEPT_VALUES, F.ceil(percent * F.col("n") / 100))
              .otherwise(_common_in_sketches(percent)))
    rarest = F.slice(F.array_sort("found"), F.lit(1), F.size("found") - common + _lists_to_share(percent))
    width = math.log(100 / percent) + 1e-9  # linked texts are in the same or in neighbouring bands
    return (entries.join(lists, "v").groupBy("id")
            .agg(F.collect_list(F.struct("texts", "v")).alias("found"), F.sum(F.log("texts")).alias("typical"))
            .join(sets.select("id", "copies", "n"), "id").where(F.size("found") >= common)
            .select("id", F.floor(F.log("n") / width).alias("band"),
                    (F.col("typical") / kept + F.log("copies")).alias("rank"), F.inline(rarest)))


def _around_typical(shared: DataFrame) -> DataFrame:
    """Every text of a long list (``id``) with the typical texts of its size
    (``hub``), itself included, and the number of lists they share."""
    long_lists = shared.where(F.col("texts") > SHORT_LIST)
    typical = (long_lists.groupBy("v", "band").agg(F.max(F.struct("rank", "id")).alias("top"))
               .select("v", "band", F.col("top.id").alias("hub")))
    return (long_lists.select("v", "id", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])).alias("band"))
            .join(typical, ["v", "band"]).groupBy("id", "hub").agg(F.count("*").alias("lists")))


def _candidates(shared: DataFrame, around: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with a < b that enough lists propose."""
    short = (shared.where(F.col("texts") <= SHORT_LIST).groupBy("v")
             .agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .select("ids", F.explode("ids").alias("id"))
             .select("id", F.explode(F.filter("ids", lambda x: x > F.col("id"))).alias("hub"), F.lit(1).alias("lists")))
    return (around.unionAll(short).where("id != hub")
            .groupBy(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
            .agg(F.sum("lists").alias("lists")).where(F.col("lists") >= _lists_to_share(percent)).select("a", "b"))


def _apart(members: DataFrame, load: Column, at_once: int) -> DataFrame:
    """The texts around each typical text that has several groups around it, dealt to
    tasks ``i``, ``j``. Those outside its largest group are ``left``: one of them is in every
    pair of texts from different groups. Every part of them meets every part of all texts."""
    several = (members.groupBy("hub", "component").agg(F.sum(load).alias("load"))
               .groupBy("hub").agg(F.max(F.struct("load", "component")).alias("top"), F.sum("load").alias("all"))
               .where("all > top.load")
               .select("hub", F.col("top.component").alias("main"),
                       F.ceil(F.col("all") / at_once).cast("int").alias("parts"),
                       F.ceil((F.col("all") - F.col("top.load")) / at_once).cast("int").alias("left_parts")))

    def place(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")

    def every(parts: str, place: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(parts) - 1), place)

    right = every("left_parts", lambda i: F.struct(i.alias("i"), place("parts").alias("j"), F.lit(False).alias("left")))
    left = every("parts", lambda j: F.struct(place("left_parts").alias("i"), j.alias("j"), F.lit(True).alias("left")))
    return (members.join(several, "hub")
            .select("hub", "id", "n", "component",
                    F.inline(F.when(F.col("component") != F.col("main"), F.concat(left, right)).otherwise(right))))


def _one_of_each(sketches: DataFrame, members: DataFrame, equal: DataFrame) -> DataFrame:
    """The first sketch of each set with the number of its ``copies``. Only texts that may
    have copies are looked up; the wide sketches of all others stay where they are."""
    copied = equal.where("copies > 1").select("first", "copies")
    may_be_copied = key_filter(members.join(copied, "first"), "id")
    return (sketches.where(~may_be_copied).withColumn("copies", F.lit(1).cast("long"))
            .unionByName(sketches.where(may_be_copied)
                         .join(equal.select(F.col("first").alias("id"), "copies"), "id")))


def _groups(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``id``, set size ``n`` and ``component``, the smallest id of its group, for every row
    of a written table with a unique ``id`` and a ``text``."""
    steps, early = (StepTables(docs.sparkSession, name) for name in ("near-duplicates", "sketches"))
    sketches = early.write(docs.select("id", sketch(F.col("text"), shingle).alias("s")).select("id", "s.*"))
    equal = steps.write(sketches.where("n > 0").groupBy("n", "fingerprint")
                        .agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    members = steps.write(sketches.select("id", "n", "fingerprint")
                          .join(equal.drop("copies"), ["n", "fingerprint"], "left").select("id", "n", "first"))
    sets = steps.write(_one_of_each(sketches.where("n > 0").drop("fingerprint"), members, equal))
    early.close()
    shared = steps.write(_shared_values(sets, percent))
    around = steps.write(_around_typical(shared))

    def sides(some: DataFrame, rows: DataFrame, column: str) -> DataFrame:
        for end in ("a", "b"):
            some = some.join(rows.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}")), end)
        return some

    def texts_of(ids: DataFrame) -> DataFrame:
        ids = steps.write(ids.distinct())
        return steps.write(with_keys_of(docs.select("id", "text"), ids, "id").join(ids, "id"))

    pairs = steps.write(sides(_candidates(shared, around, percent), sets, "outline")
                        .where(may_be_linked(percent)).select("a", "b"))
    ready = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")))
    links = steps.write(sides(pairs, ready, "text").where(are_linked(shingle, percent)).select("a", "b"))
    groups = smallest_reachable(steps, links)

    gathered = steps.write(around.select("id", "hub").join(sets.select("id", "n"), "id").join(groups, "id", "left")
                           .withColumn("component", F.coalesce("component", "id")))
    apart = steps.write(_apart(gathered, F.lit(1), SKETCHES_AT_ONCE))
    outlines = with_keys_of(sets.select("id", "outline"), apart, "id")
    close = steps.write(apart.join(outlines, "id")
                        .groupBy("hub", "i", "j").applyInArrow(close_by_sketch(percent), "hub long, id long").distinct())
    apart = steps.write(_apart(gathered.join(close, ["hub", "id"]), F.col("n"), SHINGLES_AT_ONCE))
    between = steps.write(apart.join(texts_of(apart.select("id")), "id").groupBy("hub", "i", "j")
                          .applyInArrow(links_between(shingle, percent), "a long, b long").distinct())
    wider = smallest_reachable(steps, between).toDF("group", "wider")
    return steps.write(members.join(groups.withColumnRenamed("id", "first"), "first", "left")
                       .withColumn("group", F.coalesce("component", "first", "id")).join(wider, "group", "left")
                       .select("id", "n", F.coalesce("wider", "group").alias("component")))


def _numbered(docs: DataFrame, *columns: Column) -> DataFrame:
    """A written table of the columns with a unique ``id`` for each row."""
    return StepTables(docs.sparkSession, "documents").write(
        docs.select(F.monotonically_increasing_id().alias("id"), *columns))


def near_duplicate_groups(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                          shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row for each row of ``docs``: its ``key``, ``n_shingles`` and
    ``component_id``, the smallest key that links of at least ``percent``
    per cent similarity reach. It is null only where all keys of a group are null."""
    rows = _numbered(docs, F.col(key).alias("key"), F.col(text).alias("text"))
    groups = _groups(rows, shingle, percent).join(rows.select("id", "key"), "id")
    names = groups.groupBy("component").agg(F.min("key").alias("component_id"))
    return groups.join(names, "component").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    ``doc_id``; a null id counts as the largest. Documents without text stay, and so do
    different texts that share an id."""
    rows = _numbered(docs, F.struct("*").alias("doc"))
    groups = _groups(rows.select("id", F.col("doc.text").alias("text")), 5, 80)
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "id"))["id"]
    kept = (groups.join(rows.select("id", F.col("doc.doc_id").alias("key")), "id")
            .groupBy("component").agg(first.alias("id")).select("id"))
    return rows.join(kept, "id", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document by shared 2-word shingles."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return (near_duplicate_groups(docs, shingle=2)
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
