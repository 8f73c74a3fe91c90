"""Bit filters of fixed size: a cheap test on the mapping side for keys that a
later join will need. However many keys there are, the filter never grows; a full
one only lets more rows through to the join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 25


def bits_of(rows: DataFrame, value: Column) -> np.ndarray:
    """The filter that holds a column of 64-bit integers."""
    held = np.zeros(FILTER_BITS // 64, np.int64)
    bit = F.pmod(value, F.lit(FILTER_BITS)).cast("int")
    for row in (rows.select(bit.alias("bit"))
                .select(F.shiftright("bit", 6).alias("slot"), F.expr("shiftleft(1L, bit % 64)").alias("bit"))
                .groupBy("slot").agg(F.bit_or("bit").alias("bits")).toLocalIterator()):
        held[row.slot] = row.bits
    return held


def known(held: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each value; never false for one that it holds."""
    bits = values.view(np.int64) % FILTER_BITS
    return (held[bits >> 6] >> (bits & 63)) & 1 == 1


def key_filter(keys: DataFrame, key: str) -> Column:
    """Whether the column ``key`` of other rows may occur in ``keys``; true for all that do."""
    shared = keys.sparkSession.sparkContext.broadcast(bits_of(keys, F.xxhash64(key)))

    @F.arrow_udf("boolean")
    def occurs(hashes: pa.Array) -> pa.Array:
        return pa.array(known(shared.value, hashes.to_numpy()))

    return occurs(F.xxhash64(key))


def with_keys_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` may occur in ``keys``: all that do, and few others."""
    return rows.where(key_filter(keys, key))
