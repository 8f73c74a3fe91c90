"""Small helpers shared by operators: the broadcast bound, step tables."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from ringscope.session import checkpoint_root
from ringscope.sources.tables import delete_folder

# Largest number of rows an operator broadcasts after counting them.
DEFAULT_BROADCAST_ROWS = 200_000

# Rows that one task sorts or aggregates at a time.
ROWS_PER_TASK = 500_000


def is_large(rows: int) -> bool:
    return rows > DEFAULT_BROADCAST_ROWS


def shuffled_if_large(table: DataFrame, rows: int | None = None, hint: str = "merge") -> DataFrame:
    """``table`` for a join that must not send it through the driver if it has more than
    ``DEFAULT_BROADCAST_ROWS`` rows (counted unless ``rows`` is given).

    The planner goes by the size of the files. Compressed ids take a small part of the memory
    that they need in a broadcast.
    """
    rows = table.count() if rows is None else rows
    return table.hint(hint) if is_large(rows) else table


def partitions_for(spark: SparkSession, rows: int) -> int:
    """Number of partitions that keeps each near ``ROWS_PER_TASK`` rows, however many there are."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_TASK))


class StepTables:
    """Writes intermediate results of an iterative job as Parquet tables in
    the shared checkpoint folder and reads them back.

    Reading a written step cuts the lineage (a lost executor re-reads the
    last step instead of recomputing every iteration), computes the step
    once (a reliable RDD checkpoint computes it twice), and gives the
    planner the real size of the step for its join choices. ``close``
    removes the folder this object created, and only that folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/ringscope-steps/{name}-{uuid.uuid4().hex[:12]}"
        self._n = 0

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self._n:05d}"
        self._n += 1
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        delete_folder(self.spark, self.root)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it below the shared checkpoint folder and
    return the written table, cutting its lineage.

    Unlike a reliable ``checkpoint()``, which runs the plan a second time to
    write it, the data is computed a single time; a lost executor re-reads
    the files instead of recomputing earlier steps.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ringscope-steps/frame-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_by(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Like :func:`materialize`, with the rows bucketed by ``key``: joins on ``key`` then
    move only their other side."""
    spark = df.sparkSession
    name = f"ringscope_{uuid.uuid4().hex}"
    path = f"{checkpoint_root(spark)}/ringscope-steps/{name}"
    (df.repartition(partitions, key).write.format("parquet").bucketBy(partitions, key)
     .option("path", path).saveAsTable(name))
    table = spark.table(name)
    # Only the catalog entry goes; the files stay where they are.
    spark.sql(f"DROP TABLE {name}")
    return table
