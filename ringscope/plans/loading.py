"""Loading raw files into the base tables, and the row counts of a load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.operators.sellers import current_sellers, shared_attribute_pair_count
from ringscope.plans.inputs import SHARED_BANK_PAIRS_SQL
from ringscope.session import work_dir
from ringscope.sources import schemas
from ringscope.sources.tables import (append_table, delete_folder, file_schemas, move_parts,
                                      read_table, table_counts, table_path)


class SchemaMismatch(ValueError):
    """An incoming file's columns or types differ from the declared schema."""


def _check_schema(spark: SparkSession, root: str, name: str) -> None:
    declared = [(f.name, f.dataType) for f in schemas.BASE_TABLES[name].fields]
    for file, schema in file_schemas(spark, table_path(root, name)).items():
        found = [(f.name, f.dataType) for f in schema.fields]
        if declared != found:
            raise SchemaMismatch(f"{file}: expected {declared}, found {found}")


def ingest(spark: SparkSession, incoming_root: str, base_root: str,
           quarantine_root: str) -> DataFrame:
    """Append the four incoming tables to the base tables under
    ``base_root``; rows of sellers and warehouses without a ``node_id`` go to
    ``quarantine_root`` instead. Every file's schema is checked first, then all
    rows are written beside the tables, and only then do the new files move into
    them. A load that fails on the way leaves every table as it was.
    Rows are appended as they are: no deduplication.
    """
    for name in schemas.BASE_TABLES:
        _check_schema(spark, incoming_root, name)
    report, moves = [], {}
    staging = f"_staging-{uuid.uuid4().hex}"

    def stage(rows: DataFrame, root: str, name: str) -> int:
        staged = table_path(f"{root.rstrip('/')}/{staging}", name)
        moves[staged] = table_path(root, name)
        return append_table(rows, staged)

    try:
        for name in schemas.BASE_TABLES:
            rows = read_table(spark, incoming_root, name)
            key = schemas.PRIMARY_KEYS.get(name)
            if key is None:
                written, rejected = stage(rows, base_root, name), 0
            else:
                written = stage(rows.where(F.col(key).isNotNull()), base_root, name)
                rejected = stage(rows.where(F.col(key).isNull()), quarantine_root, name)
            report.append((name, written + rejected, written, rejected))
        move_parts(spark, moves)
    finally:
        for root in (base_root, quarantine_root):
            delete_folder(spark, f"{root.rstrip('/')}/{staging}")
    return spark.createDataFrame(
        report, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint")


def ingest_base_tables(spark: SparkSession, root: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Load the tables under ``root`` into fresh base tables and report."""
    target = out_dir or work_dir(spark, "base_tables")
    return ingest(spark, root, f"{target}/base", f"{target}/quarantine")


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each base table and of the shared-bank pair table."""
    tables = {name: read_table(spark, root, name) for name in schemas.BASE_TABLES}
    pairs = shared_attribute_pair_count(current_sellers(tables["sellers"]))
    return (table_counts({n: df.select() for n, df in tables.items()})
            .unionByName(pairs.withColumn("table_name", F.lit("shared_bank_pairs"))))


TABLE_ROW_COUNTS_SQL = f"""
SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sellers
UNION ALL SELECT 'warehouses', count(*) FROM warehouses
UNION ALL SELECT 'seller_orders', count(*) FROM seller_orders
UNION ALL SELECT 'logistics', count(*) FROM logistics
UNION ALL SELECT 'shared_bank_pairs', count(*) FROM ({SHARED_BANK_PAIRS_SQL})
"""

INGEST_BASE_TABLES_SQL = """
SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(node_id) AS BIGINT) AS rows_written,
       CAST(count(*) - count(node_id) AS BIGINT) AS rows_rejected FROM sellers
UNION ALL SELECT 'warehouses', count(*), count(node_id), count(*) - count(node_id) FROM warehouses
UNION ALL SELECT 'seller_orders', count(*), count(*), 0 FROM seller_orders
UNION ALL SELECT 'logistics', count(*), count(*), 0 FROM logistics
"""
