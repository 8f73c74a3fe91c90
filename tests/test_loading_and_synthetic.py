"""Base-table loading and the synthetic generators."""

import os

import pytest
from pyspark.sql import functions as F
from ringscope.plans import loading
from ringscope.sources import schemas
from ringscope.sources.tables import path_exists, read_table


def _copy(spark, src, dst, names):
    for n in names:
        read_table(spark, src, n).write.parquet(f"{dst}/{n}.parquet")


def test_ingest_appends_and_quarantines(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    inbox = str(tmp_path / "in")
    _copy(spark, src, inbox, ["warehouses", "seller_orders", "logistics"])
    sellers = read_table(spark, src, "sellers")
    # Two made-up rows without a key must be quarantined.
    keyless = sellers.limit(2).withColumn("node_id", F.lit(None).cast("long"))
    sellers.unionByName(keyless).write.parquet(f"{inbox}/sellers.parquet")
    base = str(tmp_path / "out")
    report = {r["table_name"]: r for r in loading.ingest_base_tables(spark, inbox, base)
              .collect()}
    assert report["sellers"]["rows_rejected"] == 2
    for r in report.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_rejected"]
    loading.ingest_base_tables(spark, inbox, base)   # appending twice doubles
    assert read_table(spark, f"{base}/base", "seller_orders").count() == \
        2 * read_table(spark, src, "seller_orders").count()


def test_ingest_schema_mismatch_writes_nothing(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    inbox = str(tmp_path / "in")
    _copy(spark, src, inbox, ["sellers", "warehouses", "seller_orders"])
    (read_table(spark, src, "logistics").withColumn("loss_count", F.col("loss_count")
                                                    .cast("string"))
     .write.parquet(f"{inbox}/logistics.parquet"))
    out = str(tmp_path / "out")
    with pytest.raises(loading.SchemaMismatch):
        loading.ingest_base_tables(spark, inbox, out)
    assert not path_exists(spark, f"{out}/base")


def test_one_drifted_file_fails_the_load(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    inbox, out = str(tmp_path / "in"), str(tmp_path / "out")
    _copy(spark, src, inbox, list(schemas.BASE_TABLES))
    loading.ingest_base_tables(spark, inbox, out)
    before = {n: read_table(spark, f"{out}/base", n).count() for n in schemas.BASE_TABLES}
    # Made-up drift: a second file, whose last column is missing.
    (read_table(spark, src, "logistics").drop("loss_count").coalesce(1)
     .write.mode("append").parquet(f"{inbox}/logistics.parquet"))
    with pytest.raises(loading.SchemaMismatch):
        loading.ingest_base_tables(spark, inbox, out)
    assert before == {n: read_table(spark, f"{out}/base", n).count() for n in schemas.BASE_TABLES}


def test_load_that_fails_on_the_way_changes_no_table(spark, data_root, tmp_path, monkeypatch):
    src, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "out")
    loading.ingest_base_tables(spark, src, out)
    before = {n: read_table(spark, f"{out}/base", n).count() for n in schemas.BASE_TABLES}
    write = loading.append_table

    def fail_at_last(rows, path):
        if path.endswith("logistics.parquet"):
            raise OSError("disk full")
        return write(rows, path)

    monkeypatch.setattr(loading, "append_table", fail_at_last)
    with pytest.raises(OSError):
        loading.ingest_base_tables(spark, src, out)
    assert before == {n: read_table(spark, f"{out}/base", n).count() for n in schemas.BASE_TABLES}
    assert not [f for f in os.listdir(f"{out}/base") if f.startswith("_staging")]
