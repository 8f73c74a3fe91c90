"""Groups the spelling variants of words, over the vocabulary of all texts.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
To find near words without comparing all pairs, every letter is hashed to one of a few
symbols. The reduced words of two near words are equal or near themselves, and over few symbols
all words near a reduced word can be listed. The lists are joined with the reduced vocabulary,
and the words behind a match are compared letter by letter.

A word's form is the near word that is used most, if it is used several times as often; words
of equal use go by code point. Following the forms to the end gives the root, so a
misspelling of a variant ends at the usual spelling.

A null or empty text has no words. Repeated rows count each time. No word, no rows.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringscope.llm.filters import bits_of, known
from ringscope.llm.text import blocks
from ringscope.operators.util import StepTables

# Latin letters with and without accents.
LETTERS = r"A-Za-zÀ-ÿ"
SYMBOLS = np.uint64(12)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORDS_AT_ONCE = 5_000


def word_counts(docs: DataFrame, text: str, min_length: int, min_count: int) -> DataFrame:
    """The words of at least ``min_length`` letters with their occurrences ``n``."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            for a, b in blocks(texts):
                found = Counter()
                for text in pc.ascii_lower(texts.slice(a, b - a)).to_pylist():
                    found.update(word.findall(text or ""))
                yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()),
                                                  "n": pa.array(found.values(), pa.int64())})

    return (docs.select(text).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _by_length(words: list[str]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Places of the words of each length, with their symbols, a row for each word."""
    places = defaultdict(list)
    for i, word in enumerate(words):
        places[len(word)].append(i)
    for size, at in places.items():
        letters = np.array([words[i] for i in at], f"U{size}").view(np.uint32).reshape(-1, size)
        yield at, letters.astype(np.uint64) % SYMBOLS + np.uint64(1)


def _codes(symbols: np.ndarray, powers: np.ndarray) -> np.ndarray:
    """Codes of the first 0, 1, 2 ... symbols of each row. The sum wraps at 64 bits."""
    ends = np.zeros((len(symbols), symbols.shape[1] + 1), np.uint64)
    for i in range(symbols.shape[1]):
        ends[:, i + 1] = ends[:, i] * powers[1] + symbols[:, i]
    return ends


def _powers(size: int) -> np.ndarray:
    return np.append(np.uint64(1), np.full(size, FACTOR)).cumprod(dtype=np.uint64)


@F.arrow_udf(T.LongType())
def reduced(words: pa.Array) -> pa.Array:
    """The code of each word after its letters are hashed to symbols."""
    out = np.zeros(len(words), np.uint64)
    for at, symbols in _by_length(words.to_pylist()):
        out[at] = _codes(symbols, _powers(1))[:, -1]
    return pa.array(out.view(np.int64))


def one_edit_around(word: Column, held: Broadcast) -> Column:
    """The codes of a reduced word and of all that one edit over the symbols makes of it, without
    those that the filter ``held`` of the vocabulary lacks."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def around(words: pa.Array) -> pa.Array:
        out = [None] * len(words)
        for at, symbols in _by_length(words.to_pylist()):
            size = symbols.shape[1]
            powers = _powers(size)
            heads = _codes(symbols, powers)
            weights = powers[size::-1]  # of a symbol that is inserted at each place
            tails = heads[:, -1:] - heads * weights
            edits = [heads[:, :-1] * weights[1:] + tails[:, 1:]]
            for symbol in range(1, int(SYMBOLS) + 1):
                edits.append((heads * FACTOR + np.uint64(symbol)) * weights + tails)
                edits.append((heads[:, :-1] * FACTOR + np.uint64(symbol)) * weights[1:] + tails[:, 1:])
            codes = np.concatenate(edits, axis=1)
            for i, row, occurs in zip(at, codes, known(held.value, codes)):
                out[i] = np.unique(row[occurs].view(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return around(word)


def near_words(steps: StepTables, words: DataFrame) -> DataFrame:
    """Each word (``word``, ``n``) with each near one (``near``, ``near_n``)."""
    vocabulary = steps.write(words.withColumn("code", reduced("word")))
    held = words.sparkSession.sparkContext.broadcast(bits_of(vocabulary, F.col("code")))
    codes = vocabulary.groupBy("code").agg(F.min("word").alias("word")).repartition(words.count() // WORDS_AT_ONCE + 1)
    matches = steps.write(codes.select("code", F.explode(one_edit_around(F.col("word"), held)).alias("other"))
                          .join(vocabulary.select(F.col("code").alias("other")).distinct(), "other"))
    others = vocabulary.toDF("near", "near_n", "other")
    return (vocabulary.join(matches, "code").join(others, "other")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def roots(steps: StepTables, forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that forms lead to. A form is used more often than
    its word, so there are no circles. Each round doubles the steps that are followed."""
    reached = steps.write(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.toDF("root", "further")
        reached = steps.write(reached.join(ahead, "root", "left")
                              .select("word", F.coalesce("further", "root").alias("root"), "further"))
        if reached.where("further IS NOT NULL").isEmpty():
            return reached.drop("further")
        reached = reached.drop("further")


def spelling_variants(docs: DataFrame, *, text: str = "text", min_length: int = 6,
                      min_count: int = 5, times: int = 5) -> DataFrame:
    """One row for each ``word`` of at least ``min_length`` letters and ``min_count`` occurrences:
    its ``form``, which is used at least ``times`` as often (null if there is none), its ``root``,
    its occurrences ``n``, the number of near words ``n_near`` and the form's occurrences ``form_n``."""
    steps = StepTables(docs.sparkSession, "spelling")
    words = steps.write(word_counts(docs, text, min_length, min_count))
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    best = (near_words(steps, words).groupBy("word", "n").agg(F.count("*").alias("n_near"), first.alias("best"))
            .withColumn("form_n", F.when(-F.col("best.less") >= times * F.col("n"), -F.col("best.less")))
            .select("word", "n_near", F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n"))
    best = steps.write(best)
    return (words.join(best, "word", "left").join(roots(steps, best.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
