"""Reading and writing the library's tables.

A table lives at ``<root>/<name>.parquet``: a single Parquet file or a folder
of part files, as Spark writes them. Reads always apply the declared schema,
so column pruning and filter pushdown reach the scan and a drifting file
cannot silently change a type.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringscope.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_status(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_status(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs_status(spark, path)
    fs.mkdirs(jpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder in ascending order; none if it does not exist."""
    fs, jpath = _fs_status(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath)) if fs.exists(jpath) else []


def file_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema stored in a table's files (footer metadata only)."""
    return spark.read.parquet(path).schema


def file_schemas(spark: SparkSession, path: str) -> dict[str, T.StructType]:
    """The schema stored in every file of a table (footer metadata only)."""
    files = [unquote(f) for f in spark.read.parquet(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(lambda f: file_schema(spark, f), files)))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in the same run."""
    fs, jpath = _fs_status(spark, path)
    fs.delete(jpath, True)


def move_parts(spark: SparkSession, moves: dict[str, str]) -> None:
    """Rename the part files of each written folder into a table's folder on
    the same file system. If one can't be moved, all go back."""
    done = []
    try:
        for source, target in moves.items():
            fs, folder = _fs_status(spark, source)
            fs.mkdirs(_fs_status(spark, target)[1])
            for status in fs.listStatus(folder):
                name = status.getPath().getName()
                if not name.startswith("part-"):
                    continue
                _, moved = _fs_status(spark, f"{target}/{name}")
                if not fs.rename(status.getPath(), moved):
                    raise OSError(f"cannot move {name} to {target}")
                done.append((fs, moved, status.getPath()))
    except Exception:
        for fs, moved, origin in reversed(done):
            fs.rename(moved, origin)
        raise


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``name`` under ``root`` with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str,
                schema: T.StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only change feed over a table's files.

    New files under the table's folder become new rows; progress lives in the
    consuming query's checkpoint, so a restart neither loses nor repeats a
    file. A table stored as one file is watched through its parent folder
    with a file-name filter.
    """
    schema = schema or schemas.TABLES[name]
    path = table_path(root, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def append_table(df: DataFrame, path: str) -> int:
    """Append rows as they are (no deduplication); return the rows written.

    The count is taken by an observation on the write itself, so the data is
    scanned once.
    """
    from pyspark.sql import Observation

    obs = Observation("append_rows")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(obs.get["rows"])


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``row_count`` (repeats included)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
