"""Ranked search of a text collection for the words of many queries.

The texts are indexed once, in blocks: for each term of a block, the documents that hold
it and how often. A search then goes over the blocks. Within a block, a query's terms are
treated in two ways:

* The short lists, those of rare terms, are added up term by term. Their sums are kept by
  document and from there on act like one more list, whose bound is its largest sum.
* Long lists and the sums are taken together document by document. The lists whose bounds
  together can't lift a document into the best ones found so far are only looked into for
  documents that another list brings, and only while such a document can still get there.

A task carries the best documents of each query from block to block, so the bar rises and
more is skipped. All scores are whole numbers, so skipping and the order of the blocks never
change the result.

Terms are runs of ASCII letters, digits and all characters above U+007F; only A to Z are
lower-cased. A null or empty text has no terms. Repeated documents are ranked each on their own.
Rows that repeat a query's id are one query. Documents without an id come last among equals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringscope.llm.text import ALPHANUMERIC, Words, blocks, words
from ringscope.operators.util import StepTables

BLOCK_BYTES = 1 << 23
# Terms of the queries that are searched in one pass over the index.
TERMS_AT_ONCE = 1 << 20
# A list is short if it holds at most this share of a block's documents.
SHORT_SHARE = 1 / 16
NO_ID = np.iinfo(np.int64).max

INDEX = ("docs long, words long, ids binary, lengths binary, terms array<long>, held array<int>, "
         "places binary, times binary")


def _index_block(ids: pa.Array, found: Words) -> dict:
    owner = found.owner()
    order = np.argsort(found.hashes, kind="stable")
    terms, owner = found.hashes[order], owner[order]
    new_term = np.append(True, terms[1:] != terms[:-1])[:len(terms)]
    first = np.flatnonzero(new_term | np.append(True, owner[1:] != owner[:-1])[:len(terms)])
    lists = np.flatnonzero(new_term[first])
    return {"docs": int((found.counts > 0).sum()), "words": len(terms),
            "ids": ids.cast(pa.int64()).fill_null(NO_ID).to_numpy().tobytes(),
            "lengths": found.counts.astype(np.int64).tobytes(),
            "terms": terms[first[lists]].view(np.int64), "held": np.diff(np.append(lists, len(first))).astype(np.int32),
            "places": owner[first].astype(np.int32).tobytes(),
            "times": np.diff(np.append(first, len(terms))).astype(np.int32).tobytes()}


def text_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index: a row for each block of texts. ``terms`` are the block's terms and ``held`` says how many
    documents hold each; ``places`` and ``times`` name these documents and the occurrences."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for a, b in blocks(texts, BLOCK_BYTES):
                row = _index_block(ids.slice(a, b - a), words(texts.slice(a, b - a), ALPHANUMERIC))
                yield pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()})

    return docs.select(key, text).mapInArrow(index, INDEX)


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """``query`` and ``term``, once for each different term of a query."""
    @F.arrow_udf("array<long>")
    def terms(texts: pa.Array) -> pa.Array:
        found = words(texts, ALPHANUMERIC)
        return pa.ListArray.from_arrays(pa.array(found.first, pa.int32()), pa.array(found.hashes.view(np.int64)))

    return queries.select(F.col(key).alias("query"), F.explode(terms(text)).alias("term")).distinct()


def _lookup(docs: np.ndarray, places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values of a list for the given documents, 0 for those that it lacks."""
    at = np.minimum(np.searchsorted(places, docs), len(places) - 1)
    return np.where(places[at] == docs, values[at], 0)


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several lists as one, with the sum of each document's values."""
    places = np.concatenate([places for places, _ in lists])
    order = np.argsort(places, kind="stable")
    places = places[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    return places[first], np.add.reduceat(np.concatenate([values for _, values in lists])[order], first)


def best_in_block(lists: list[tuple[np.ndarray, np.ndarray]], docs: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents with their scores, among them all that score ``bar`` or more. ``lists`` hold places in
    ascending order and the scores that a term adds there."""
    short = [x for x in lists if len(x[0]) <= SHORT_SHARE * docs]
    together = [x for x in lists if len(x[0]) > SHORT_SHARE * docs] + ([_summed(short)] if short else [])
    together.sort(key=lambda x: x[1].max())
    reach = np.cumsum([values.max() for _, values in together])
    leading = int(np.searchsorted(reach, bar))  # lists before this one can't reach the bar by themselves
    if leading == len(together):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places, scores = _summed(together[leading:])
    for k in range(leading - 1, -1, -1):
        able = scores + reach[k] >= bar
        places, scores = places[able], scores[able]
        scores = scores + _lookup(places, *together[k])
    return places, scores


def _search(queries: pa.Table, docs: int, words_in_all: int, best: int) -> Callable:
    """Search of index blocks for ``queries``: query, term and weight, sorted by query."""
    names = queries["query"].combine_chunks().dictionary_encode()
    number, terms, weights = names.indices.fill_null(len(names.dictionary)).to_numpy(), *(queries[c].to_numpy() for c in ("term", "weight"))
    order = np.argsort(number, kind="stable")
    number, terms, weights = number[order], terms[order], weights[order]
    bounds = np.flatnonzero(np.append(True, number[1:] != number[:-1])).tolist() + [len(number)]
    keys = pa.concat_arrays([names.dictionary, pa.nulls(1, names.dictionary.type)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.empty(0, np.int64), np.empty(0, np.int64))] * (len(bounds) - 1)
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch[name][row] for name in batch.schema.names}
                ids, lengths = (np.frombuffer(block[c].as_buffer(), np.int64) for c in ("ids", "lengths"))
                places, times = (np.frombuffer(block[c].as_buffer(), np.int32) for c in ("places", "times"))
                held = np.append(0, block["held"].values.to_numpy().cumsum())
                known = block["terms"].values.to_numpy().view(np.uint64)
                if not len(known):
                    continue
                length = 50 + 50 * lengths * docs // words_in_all
                values = 1_000_000_000 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 20 * length[places])
                at = np.minimum(np.searchsorted(known, terms.view(np.uint64)), len(known) - 1)
                present = known[at] == terms.view(np.uint64)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    lists = [(places[held[at[k]]:held[at[k] + 1]], weights[k] * values[held[at[k]]:held[at[k] + 1]])
                             for k in range(a, b) if present[k]]
                    if not lists:
                        continue
                    scores, of = top[i]
                    bar = scores[-1] if len(scores) == best else 1
                    found, more = best_in_block(lists, len(ids), bar)
                    good = more >= bar
                    if good.any():
                        scores, of = np.append(scores, more[good]), np.append(of, ids[found[good]])
                        first = np.lexsort((of, -scores))[:best]
                        top[i] = scores[first], of[first]
        for i, (scores, of) in enumerate(top):
            if len(scores):
                query = keys.take(pa.array(np.full(len(scores), number[bounds[i]])))
                yield pa.RecordBatch.from_arrays([query, pa.array(of), pa.array(scores)], ["query", "doc", "score"])

    return search


def ranked_search(docs: DataFrame, queries: DataFrame, *, key: str = "doc_id", text: str = "text",
                  query_key: str = "item_id", query_text: str = "text", best: int = 50) -> DataFrame:
    """The ``best`` documents of each query: ``query_key``, ``rank`` from 1, ``key`` and ``score``. Documents
    that score 0 are left out; equal scores go by ascending key. Keys of documents are whole numbers."""
    steps = StepTables(docs.sparkSession, "ranked-search")
    index = steps.write(text_index(docs, key, text))
    total = index.agg(F.coalesce(F.sum("docs"), F.lit(0)).alias("docs"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    asked = steps.write(query_terms(queries, query_key, query_text))
    held = (index.select(F.explode(F.arrays_zip("terms", "held")).alias("x")).select(F.col("x.terms").alias("term"), F.col("x.held").alias("held"))
            .join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("held").alias("held")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.docs + 2) / (2 * F.col("held") + 1)))
    parts = asked.count() // TERMS_AT_ONCE + 1
    weighted = steps.write(asked.join(held, "term").withColumn("weight", weight).where("weight > 0")
                           .select("query", "term", "weight", F.pmod(F.xxhash64("query"), F.lit(parts)).alias("part")))
    kind = weighted.schema["query"].dataType.simpleString()
    blocks_of = index.drop("docs", "words")
    found = docs.sparkSession.createDataFrame([], f"query {kind}, doc long, score long")
    for part in range(parts):
        some = weighted.where(F.col("part") == part).select("query", "term", "weight").toArrow()
        if len(some):
            found = found.unionAll(blocks_of.mapInArrow(_search(some, total.docs, total.words, best), found.schema))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return (found.withColumn("rank", place).where(F.col("rank") <= best)
            .select(F.col("query").alias(query_key), "rank", F.when(F.col("doc") != int(NO_ID), F.col("doc")).alias(key), "score"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search(docs, items)
