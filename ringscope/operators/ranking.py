"""Global positions and dense ids without a single-partition window.

A ``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the sort key, numbered within
each partition, and shifted by the row counts of the earlier partitions.
Only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringscope.operators.util import materialize


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_global_position(df: DataFrame, order: list[Column],
                         name: str = "position",
                         partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order``; ``order`` must be a total order
    (end it with a unique key) for the positions to be repeatable."""
    spark = df.sparkSession
    n = _partitions(df, partitions)
    numbered = (df.repartitionByRange(n, *order)
                .withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(*order)
    numbered = numbered.withColumn("_local", F.row_number().over(w))
    # Materialise once: the partition ids must be the same for the counts
    # and for the rows they offset.
    numbered = materialize(numbered)
    counts = (numbered.groupBy("_pid").agg(F.max("_local").alias("_n"))
              .orderBy("_pid").collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((row["_pid"], running))
        running += row["_n"]
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("long")).limit(0)
    offset_df = spark.createDataFrame(offsets, "_pid int, _off long")
    out = numbered.join(F.broadcast(offset_df), "_pid")
    return (out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off"))


def dense_index(values: DataFrame, column: str, name: str,
                partitions: int | None = None) -> DataFrame:
    """Map each distinct non-NULL ``column`` value to its 0-based rank."""
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = with_global_position(distinct, [F.col(column).asc()], "_pos", partitions)
    return ranked.select(column, (F.col("_pos") - 1).alias(name))


def top_n_with_position(df: DataFrame, order: list[Column], n: int,
                        name: str = "position") -> DataFrame:
    """First ``n`` rows in ``order`` with positions 1..n.

    The limit runs as a per-task top-n followed by one merge of at most
    ``n`` rows per task, so only ``n`` rows are ever numbered together.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(name, F.row_number().over(w).cast("long"))
