"""Passages that documents share with benchmark items, found by winnowing.

Both sides are cut into words. Of every six consecutive 5-word runs the one with
the smallest hash is kept as a fingerprint (Schleimer et al., "Winnowing", 2003),
so two texts that share ten consecutive words always share a fingerprint. Equal
fingerprints give the alignments, and comparing the words along them extends each
to the whole shared passage.

An item of fewer than ten words counts only as a whole. Its opening words are its
fingerprint, and documents look those up at every position. A null text has no
words, and an item without words occurs nowhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm.filters import bits_of, known
from ringscope.llm.text import ALPHANUMERIC, Words, blocks, mix, words
from ringscope.operators.util import StepTables

PASSAGE = 10
RUN = 5


def _winnowed(single: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and values of the kept fingerprints of all texts."""
    width = PASSAGE - RUN + 1
    runs = single.grams(RUN)
    values, owner = runs.hashes, runs.owner()
    total = max(len(values) - width + 1, 0)
    whole = owner[:total] == owner[width - 1:]
    least = np.minimum.reduce([values[i:i + total] for i in range(width)])
    kept = np.zeros(len(values), bool)
    for i in range(width):
        kept[i:i + total] |= whole & (values[i:i + total] == least)
    at = np.flatnonzero(kept)
    return single.first[owner[at]] + at - runs.first[owner[at]], values[at]


def _salted(values: np.ndarray, size: int) -> np.ndarray:
    """Opening runs of short items never equal winnowed fingerprints."""
    return mix(values + np.uint64(size))


def _item_fingerprints(text: Column) -> Column:
    """Words of an item and its fingerprints with their positions."""

    @F.arrow_udf("words binary, marks array<struct<mark: long, at: int, opening: int>>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        rows = []
        for i in range(len(texts)):
            single = words(texts.slice(i, 1), ALPHANUMERIC)
            n = len(single.hashes)
            opening = min(n, RUN) if n < PASSAGE else 0
            if opening:
                at, values = np.zeros(1, int), _salted(single.grams(opening).hashes[:1], opening)
            else:
                at, values = _winnowed(single)
            rows.append({"words": single.hashes.tobytes(),
                         "marks": [{"mark": m, "at": a, "opening": opening} for m, a in
                                   zip(values.view(np.int64).tolist(), at.tolist())]})
        kind = pa.struct([("words", pa.binary()), ("marks", pa.list_(pa.struct(
            [("mark", pa.int64()), ("at", pa.int32()), ("opening", pa.int32())])))])
        return pa.array(rows, kind)

    return fingerprints(text)


def _document_fingerprints(spark: SparkSession, text: Column, held: np.ndarray, openings: list[int]) -> Column:
    """Number of words, and for a document with known fingerprints its words,
    the fingerprints and their positions."""
    shared = spark.sparkContext.broadcast(held)

    @F.arrow_udf("n_words long, words binary, marks array<struct<mark: long, at: int>>")
    def fingerprints(texts: pa.Array) -> pa.Array:
        counts, kept_words, owners, ats, marks = [], [], [], [], []
        for start, end in blocks(texts):
            single = words(texts.slice(start, end - start), ALPHANUMERIC)
            found = [_winnowed(single)]
            for size in openings:
                runs = single.grams(size)
                owner = runs.owner()
                found.append((single.first[owner] + np.arange(len(owner)) - runs.first[owner],
                              _salted(runs.hashes, size)))
            at = np.concatenate([f[0] for f in found])
            values = np.concatenate([f[1] for f in found]).view(np.int64)
            may_match = known(shared.value, values)
            at, values = at[may_match], values[may_match]
            order = np.argsort(at, kind="stable")
            at, values = at[order], values[order]
            owner = np.searchsorted(single.first, at, "right") - 1
            has = np.bincount(owner, minlength=end - start) > 0
            counts.append(single.counts)
            kept_words += [single.hashes[a:b].tobytes() if h else None
                           for a, b, h in zip(single.first[:-1], single.first[1:], has)]
            owners.append(owner + start)
            ats.append(at - single.first[owner])
            marks.append(values)
        if not counts:
            counts, owners, ats, marks = ([np.empty(0, np.int64)] for _ in range(4))
        lengths = np.bincount(np.concatenate(owners), minlength=len(texts))
        pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(marks), pa.int64()),
                                            pa.array(np.concatenate(ats), pa.int32())], ["mark", "at"])
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], lengths.cumsum()]), pa.int32()), pairs)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(counts), pa.int64()),
                                           pa.array(kept_words, pa.binary()), lists],
                                          ["n_words", "words", "marks"])

    return fingerprints(text)


def _extend(doc: np.ndarray, item: np.ndarray, shifts: np.ndarray, edges: np.ndarray) -> bool:
    """Compare an item with a document along alignments (document position
    less item position). ``edges`` gets +1 where a shared window begins and -1
    after it."""
    need = min(PASSAGE, len(item))
    found = False
    step = max(1, (1 << 20) // len(item))
    for some in (shifts[i:i + step] for i in range(0, len(shifts), step)):
        at = some[:, None] + np.arange(len(item))
        inside = (at >= 0) & (at < len(doc))
        same = inside & (doc[np.clip(at, 0, len(doc) - 1)] == item)
        run = np.zeros((len(some), len(item) + 1), np.int32)
        np.cumsum(same, axis=1, out=run[:, 1:])
        row, start = np.nonzero(run[:, need:] - run[:, :-need] == need)
        np.add.at(edges, some[row] + start, 1)
        np.add.at(edges, some[row] + start + need, -1)
        found |= len(row) > 0
    return found


def _overlap(doc_words: pa.Array, items: pa.Array) -> pa.Array:
    rows = []
    for doc, candidates in zip(doc_words.to_pylist(), items.to_pylist()):
        doc = np.frombuffer(doc, np.uint64)
        edges = np.zeros(len(doc) + 1, np.int64)
        found = {c["item_id"] for c in candidates
                 if _extend(doc, np.frombuffer(c["words"], np.uint64), np.array(c["shifts"]), edges)}
        rows.append({"n_hit": int((edges.cumsum() > 0).sum()), "item_ids": sorted(found - {None})})
    return pa.array(rows, pa.struct([("n_hit", pa.int64()), ("item_ids", pa.list_(pa.string()))]))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                      item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its ``key``, ``n_words``, ``n_hit``
    (words inside a shared passage) and ``item_ids`` (sorted as text) of the
    items that share one."""
    spark = docs.sparkSession
    steps = StepTables(spark, "decontamination")
    items = steps.write(
        benchmark.select(F.col(item_key).cast("string").alias("item_id"),
                         _item_fingerprints(F.col(item_text)).alias("f"))
        .select("item_id", "f.*").distinct().withColumn("item", F.xxhash64("item_id", "words")))
    marks = items.select("item", F.inline("marks"))
    openings = [r.opening for r in marks.select("opening").distinct().where("opening > 0").collect()]
    scanned = steps.write(
        docs.select(F.col(key).alias("id"),
                    _document_fingerprints(spark, F.col(text), bits_of(marks, F.col("mark")), sorted(openings)).alias("f"))
        .select("id", "f.*").withColumn("row", F.monotonically_increasing_id()))
    hits = (scanned.where("words is not null").select("row", F.inline("marks"))
            .join(marks.select("item", "mark", F.col("at").alias("item_at")), "mark")
            .groupBy("row", "item").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
            .join(items.select("item", "item_id", "words"), "item")
            .groupBy("row").agg(F.collect_list(F.struct("item_id", "words", "shifts")).alias("items")))
    overlap = F.arrow_udf(_overlap, "n_hit long, item_ids array<string>")
    found = (scanned.select("row", "words").join(hits, "row")
             .select("row", overlap("words", "items").alias("o")).select("row", "o.*"))
    return (scanned.select("row", "id", "n_words").join(steps.write(found), "row", "left")
            .select(F.col("id").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with a benchmark item. Each is judged by its own
    text, also where ids are null or repeated. Documents without text stay."""
    digest = F.sha2("text", 256)
    hit = (benchmark_overlap(docs.select(digest.alias("digest"), "text"), benchmark, key="digest")
           .where("n_hit > 0").select(F.col("digest").alias("digest of hit text")).distinct())
    # Written first, so that the planner knows its size.
    hit = StepTables(docs.sparkSession, "contaminated").write(hit)
    return docs.join(hit, digest == F.col("digest of hit text"), "left_anti")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contaminated words and items of every document."""
    found = benchmark_overlap(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
