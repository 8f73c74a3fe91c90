"""Versioned tables: publish whole snapshots, read the newest complete one.

A derived table is replaced by writing a new version folder and then appending
one pointer row to the table's version log. Readers resolve the newest pointer,
so they never see a half-written version, and a query may publish a new
version of a table it is reading (overwriting a Parquet path in place while
reading it fails). Several tables written by one job (the three graph
features) share one pointer and are therefore always read together.

The version log is itself an append-only Parquet folder; a streaming query can
follow it to react to new versions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringscope.sources.tables import path_exists

VERSION_LOG = "_versions"

VERSION_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("tag", T.LongType(), True),
    T.StructField("tables", T.ArrayType(T.StringType()), True),
    T.StructField("location", T.StringType(), False),
    T.StructField("published_at", T.TimestampType(), False),
])


def log_path(root: str) -> str:
    return f"{root.rstrip('/')}/{VERSION_LOG}"


def version_log(spark: SparkSession, root: str) -> DataFrame | None:
    path = log_path(root)
    if not path_exists(spark, path):
        return None
    return spark.read.schema(VERSION_SCHEMA).parquet(path)


def latest_version(spark: SparkSession, root: str):
    """Newest pointer row as a ``Row``, or ``None`` before the first publish."""
    log = version_log(spark, root)
    if log is None:
        return None
    rows = log.orderBy(F.desc("version")).limit(1).collect()
    return rows[0] if rows else None


def has_tag(spark: SparkSession, root: str, tag: int) -> bool:
    """Whether a version with this tag (e.g. a stream batch id) exists."""
    log = version_log(spark, root)
    if log is None:
        return False
    return bool(log.where(F.col("tag") == tag).limit(1).count())


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame],
            tag: int | None = None,
            location: str | None = None) -> int:
    """Write ``tables`` as one new version under ``root`` and return its number.
    One writer at a time may publish to a root.

    ``location`` registers already written data (for instance a given
    feature table) as a version without copying it; the data must then sit at
    ``<location>/<name>.parquet`` for every name.
    """
    current = latest_version(spark, root)
    version = 0 if current is None else current["version"] + 1
    if location is None:
        # A name of its own: a publisher that was stopped may have left a part of this version.
        location = f"{root.rstrip('/')}/v={version:09d}-{uuid.uuid4().hex[:8]}"
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{location}/{name}.parquet")
    pointer = spark.createDataFrame(
        [(version, tag, sorted(tables), location,
          dt.datetime.now(dt.timezone.utc))],
        VERSION_SCHEMA)
    pointer.coalesce(1).write.mode("append").parquet(log_path(root))
    return version


def register(spark: SparkSession, root: str, location: str,
             names: list[str], tag: int | None = None) -> int:
    """Publish existing ``<location>/<name>.parquet`` tables as a version."""
    return publish(spark, root, {n: None for n in names}, tag=tag,
                   location=location)


def read_latest(spark: SparkSession, root: str, name: str,
                schema: T.StructType | None = None) -> DataFrame | None:
    """The newest published version of table ``name``, or ``None``."""
    row = latest_version(spark, root)
    if row is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{row['location']}/{name}.parquet")
