"""Language model whose counts live in a log-frequency Bloom filter.

Word pairs are counted over the training texts. A pair goes into the filter once for
every level up to that of its count, so its level is read by probing one after another
until one is missing (Talbot and Osborne, "Smoothed Bloom Filter Language Models",
2007). Levels are single counts up to five, then steps of a half. A level stands for
the mean count of its pairs. Such counts, smoothed with the exact word frequencies, give
the probability of each word after the one before it.

The probabilities after a word add up to 1: the counts of its pairs add up to its own
count, and the pairs that the filter is expected to find by mistake are part of the
divisor. For a single word the sum is off by as much as its pairs above five differ from
the means of their levels, and its mistaken pairs from the expected number.

The texts are read once and rewritten as blocks of about a megabyte, each with its own
vocabulary. Counts are exchanged by block and hash range, so no task holds more than
a block or some ranges. The filter grows with the corpus and never exists in one place: the
pairs of each block go to the part of the filter that holds them, and their levels come back.

Tokens are words parted by ASCII white space, A to Z in lower case, and one end mark
for each text. A null or empty text is just the end mark.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm.quality import in_fold
from ringscope.llm.text import binary_column, blocks, mix, words
from ringscope.operators.util import StepTables

BLOCK_TEXT = 3 << 19
END = np.uint64(0x2545F4914F6CDD1D)
ADDED = 0.1  # to every word count
BITS_PER_ENTRY = 16
PROBES = 11
# Smallest count of each level.
LEVELS = np.concatenate([np.arange(1, 6), np.ceil(5 * 1.5 ** np.arange(1, 60))])
RANGE_ENTRIES = 1 << 21
# Size of the part of the filter that one task builds and reads, if it has several hash ranges.
PART_BYTES = 4 << 20
# Weight of the word frequencies against the counts of pairs.
SMOOTHING = 20.0


def _tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts: keys, held-out flags and lengths, size and steps of the sorted
    vocabulary with its training counts, and the tokens as places in the vocabulary."""
    for batch in batches:
        texts = batch.column("text")
        for start, end in blocks(texts, BLOCK_TEXT):
            part = texts.slice(start, end - start)
            tokens, lengths = [], []
            for a, b in blocks(part):
                found = words(part.slice(a, b - a))
                tokens.append(np.insert(found.hashes, found.first[1:], END))
                lengths.append(found.counts + 1)
            length = np.concatenate(lengths)
            vocabulary, places = np.unique(np.concatenate(tokens), return_inverse=True)
            held = batch.column("held_out").slice(start, end - start)
            learnt = np.repeat(~held.to_numpy(zero_copy_only=False), length)
            counts = np.bincount(places[learnt], minlength=len(vocabulary))
            small = np.uint16 if len(vocabulary) <= 1 << 16 else np.uint32
            yield pa.RecordBatch.from_arrays([
                pa.array([batch.column("id").slice(start, end - start)], pa.list_(batch.column("id").type)),
                pa.array([held], pa.list_(pa.bool_())), pa.array([length], pa.list_(pa.int64())),
                pa.array([len(vocabulary)], pa.int64()), binary_column([counts.astype(np.uint32)]),
                *(pa.array([_packed(x)], pa.binary()) for x in (_steps(vocabulary), places.astype(small)))],
                ["ids", "held_out", "lengths", "words", "counts", "vocabulary", "places"])


def _by_byte(numbers: np.ndarray) -> np.ndarray:
    """The lowest byte of all numbers, then the next one of all. The high bytes are few
    different ones, which compression can't make use of where they stand between others."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T)


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(_by_byte(numbers), codec="zstd", asbytes=True)


def _unpacked(packed: bytes, count: int, kind: type) -> np.ndarray:
    return _from_bytes(pa.decompress(packed, count * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _steps(ascending: np.ndarray) -> np.ndarray:
    """Differences of sorted numbers, which need fewer bytes; their running sum gives the numbers."""
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def _vocabulary(row: dict) -> np.ndarray:
    return np.cumsum(_unpacked(row["vocabulary"], row["words"], np.uint64), dtype=np.uint64)


def _places(vocabulary: np.ndarray, packed: bytes, tokens: int) -> np.ndarray:
    return _unpacked(packed, tokens, np.uint16 if len(vocabulary) <= 1 << 16 else np.uint32).astype(np.int64)


def _pairs(vocabulary: np.ndarray, places: np.ndarray, bits: int) -> np.ndarray:
    """Every token with the one before: their hash range, then 32 bits of their hash. Before
    a text stands an end mark.

    Within a range 32 bits tell pairs apart; ranges multiply with the corpus, so the chance
    of a clash stays the same."""
    here = vocabulary[places]
    pairs = mix(np.concatenate([[END], here[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + here)
    return (pairs >> np.uint64(64 - bits) << np.uint64(32)) | (pairs & np.uint64(0xFFFFFFFF))


def _ranges(hashes: np.ndarray, bits: int) -> list[tuple[int, int, int]]:
    """Number and bounds of the filled hash ranges of sorted hashes."""
    number = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(number)) + 1, [len(number)]])
    return [(int(number[a]), a, b) for a, b in zip(cuts[:-1], cuts[1:]) if a < b]


def _range_bits(entries: int) -> int:
    return max(1, (entries // RANGE_ENTRIES).bit_length())


def _words_by_range(bits: int) -> Callable:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = _vocabulary(row)
                counts = np.frombuffer(row["counts"], np.uint32)
                cut = _ranges(hashes, bits)
                yield pa.RecordBatch.from_arrays([
                    pa.array([c[0] for c in cut], pa.int32()), pa.array([row["block"]] * len(cut), pa.int64()),
                    binary_column([hashes[a:b] for _, a, b in cut]), binary_column([counts[a:b] for _, a, b in cut])],
                    ["range", "block", "hashes", "counts"])
    return split


def _total_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Training counts over all blocks, handed back to each block in its order."""
    hashes = np.concatenate([np.frombuffer(h, np.uint64) for h in rows["hashes"]])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]])
    distinct, places = np.unique(hashes, return_inverse=True)
    totals = np.bincount(places, counts, len(distinct)).astype(np.int64)
    cuts = np.cumsum([len(h) // 8 for h in rows["hashes"]])[:-1]
    known = np.zeros(len(rows), np.int64)
    known[0] = (totals > 0).sum()
    return pd.DataFrame({"block": rows["block"], "range": rows["range"], "known": known,
                         "totals": [t.tobytes() for t in np.split(totals[places], cuts)]})


def _pairs_by_range(bits: int) -> Callable:
    """The distinct pairs of each block and how often its training texts have them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary = _vocabulary(row)
                learnt = np.repeat(~np.array(row["held_out"]), row["lengths"])
                places = _places(vocabulary, row["places"], len(learnt))
                pairs, at = np.unique(_pairs(vocabulary, places, bits), return_inverse=True)
                counts = np.bincount(at[learnt], minlength=len(pairs)).astype(np.uint32)
                cut = _ranges(pairs, 32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([c[0] for c in cut], pa.int32()), pa.array([row["block"]] * len(cut), pa.int64()),
                    binary_column([_by_byte(_steps(pairs[a:b].astype(np.uint32))) for _, a, b in cut]),
                    binary_column([_by_byte(counts[a:b]) for _, a, b in cut])],
                    ["range", "block", "pairs", "counts"])
    return count


def _probes(pairs: np.ndarray, level: int, size: int) -> Iterator[np.ndarray]:
    """Bit positions of pairs (32-bit) at a level, in a filter of ``size`` bits."""
    h = mix((pairs.astype(np.uint64) << np.uint64(8)) + np.uint64(level))
    first, step = h >> np.uint64(32), (h & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    for i in range(PROBES):
        yield ((first + np.uint64(i) * step) % np.uint64(size)).astype(np.int64)


def _filter_of(pairs: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The filter of a hash range, a flag for each bit."""
    size = max(8, int(levels.sum()) * BITS_PER_ENTRY)
    held = np.zeros(size, bool)
    for level in range(1, levels.max() + 1):
        for at in _probes(pairs[levels >= level], level, size):
            held[at] = True
    return held


def _level_of(held: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Levels of pairs, 0 for unknown ones: probe one after another until one is missing."""
    levels = np.zeros(len(pairs), np.uint8)
    left, level = np.arange(len(pairs)), 1
    while len(left) and level <= len(LEVELS):
        found = np.ones(len(left), bool)
        for at in _probes(pairs[left], level, len(held)):
            found &= held[at]
        left = left[found]
        levels[left] = level
        level += 1
    return levels


def _levels_of_range(rows: pd.DataFrame) -> pd.DataFrame:
    """Levels of the pairs of each block, read from the filter of their hash range. The first row
    also tells how likely the filter finds a pair by mistake, and the number and summed counts of
    the range's pairs by level."""
    pairs = [np.cumsum(_from_bytes(p, np.uint32), dtype=np.uint32) for p in rows["pairs"]]
    distinct, places = np.unique(np.concatenate(pairs), return_inverse=True)
    totals = np.bincount(places, np.concatenate([_from_bytes(c, np.uint32) for c in rows["counts"]]))
    levels = np.searchsorted(LEVELS, totals, "right")
    held = _filter_of(distinct, levels)
    found = np.split(_level_of(held, distinct)[places], np.cumsum([len(p) for p in pairs])[:-1])
    rest = [None] * (len(rows) - 1)
    return pd.DataFrame({"block": rows["block"], "range": rows["range"], "levels": [x.tobytes() for x in found],
                         "mistaken": [held.mean() ** PROBES, *rest], "pairs": [np.bincount(levels), *rest],
                         "seen": [np.bincount(levels, totals), *rest]})


def _levels_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.concat([_levels_of_range(of_range) for _, of_range in rows.groupby("range")])


def _count_of_level(levels: DataFrame) -> np.ndarray:
    """Mean count of the pairs of each level; a level without pairs stands for its smallest count."""
    means = np.concatenate([[0.0], LEVELS])
    for row in (levels.select(F.posexplode(F.arrays_zip("pairs", "seen")).alias("level", "of")).groupBy("level")
                .agg(F.try_divide(F.sum("of.seen"), F.sum("of.pairs")).alias("mean")).where("mean > 0").toLocalIterator()):
        means[row.level] = row.mean
    return means


def _scored(bits: int, base: float, count_of_level: np.ndarray, mistaken: float) -> Callable:
    """Scores of the texts of each block. ``mistaken``: expected number of words that the
    filter takes for successors of a word by mistake."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vocabulary = _vocabulary(row)
                places = _places(vocabulary, row["places"], sum(row["lengths"]))
                seen = np.concatenate([np.frombuffer(t["totals"], np.int64) for t in row["totals"]])
                chance = (seen + ADDED) / base
                levels = np.concatenate([np.frombuffer(t["levels"], np.uint8) for t in row["levels"]])
                back = np.unique(_pairs(vocabulary, places, bits), return_inverse=True)[1]
                count = count_of_level[levels][back]
                before = np.concatenate([[seen[np.searchsorted(vocabulary, END)]], seen[places[:-1]]])
                count = np.minimum(count, np.minimum(before, seen[places]))
                divisor = before + SMOOTHING + np.where(before > 0, mistaken, 0.0)
                smoothed = np.log10((count + SMOOTHING * chance[places]) / divisor)
                starts = np.concatenate([[0], np.cumsum(row["lengths"])[:-1]]).astype(np.int64)
                sums = [np.add.reduceat(x, starts) for x in (
                    (seen > 0)[places].astype(np.int64), np.log10(chance)[places], smoothed)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"], batch.schema.field("ids").type.value_type), pa.array(row["held_out"]),
                     pa.array(row["lengths"], pa.int64()), *map(pa.array, sums)],
                    ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])
    return score


def _by_block(answers: DataFrame, column: str) -> DataFrame:
    """What the hash ranges tell each block, in the order of the ranges. It grows with the texts,
    so it is joined without a broadcast."""
    return (answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", column))).alias(column))
            .hint("merge"))


def score_texts(docs: DataFrame, held_out: Column, *, key: str = "doc_id", text: str = "text",
                part_bytes: int = PART_BYTES) -> DataFrame:
    """Learn from the rows that are not ``held_out`` and score every row.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by word
    frequencies alone) and ``score`` (the same by the model).
    """
    spark = docs.sparkSession
    steps = StepTables(spark, "language-model")
    id_type = docs.select(key).schema[0].dataType.simpleString()
    made = steps.write(
        docs.select(F.col(key).alias("id"), held_out.alias("held_out"), F.coalesce(text, F.lit("")).alias("text"))
        .mapInArrow(_tokenised, f"ids array<{id_type}>, held_out array<boolean>, lengths array<long>, "
                                "words long, counts binary, vocabulary binary, places binary")
        .withColumn("block", F.monotonically_increasing_id()))
    entries, tokens, learnt = made.select(
        F.coalesce(F.sum("words"), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0)),
        F.coalesce(F.sum(F.aggregate(F.zip_with("lengths", "held_out", lambda n, h: F.when(h, 0).otherwise(n)),
                                     F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))).first()

    totals = steps.write(
        made.select("block", "words", "vocabulary", "counts")
        .mapInArrow(_words_by_range(_range_bits(entries)), "range int, block long, hashes binary, counts binary")
        .groupBy("range").applyInPandas(_total_words, "block long, range int, known long, totals binary"))
    distinct = totals.agg(F.sum("known")).first()[0] or 0
    base = learnt + ADDED * (distinct + 1)

    bits = _range_bits(tokens)
    range_bytes = max(1, tokens * BITS_PER_ENTRY // 8 >> bits)
    levels = steps.write(
        made.select("block", "held_out", "lengths", "words", "vocabulary", "places")
        .mapInArrow(_pairs_by_range(bits), "range int, block long, pairs binary, counts binary")
        .groupBy(F.floor(F.col("range") / max(1, part_bytes // range_bytes)))
        .applyInPandas(_levels_of_part, "block long, range int, levels binary, mistaken double, "
                                        "pairs array<long>, seen array<double>"))
    mistaken = distinct * (levels.agg(F.sum("mistaken")).first()[0] or 0.0) / (1 << bits)
    whole = (made.drop("counts").join(_by_block(totals, "totals"), "block").join(_by_block(levels, "levels"), "block")
             .mapInArrow(_scored(bits, base, _count_of_level(levels), mistaken),
                         f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return whole.select(F.col("id").alias(key), "held_out", "n_tokens", "n_known",
                        F.lit(learnt).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document by a model of nine tenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return score_texts(docs, in_fold(F.col("doc_id"), 10))
