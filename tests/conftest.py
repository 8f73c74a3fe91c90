import os

import duckdb
import pytest

from ringscope.session import create_session

TABLES = ["sellers", "warehouses", "seller_orders", "logistics", "seller_pagerank",
          "seller_communities", "seller_wcc", "fraud_alert_log"]


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[*]", "ringscope-tests",
                             {"spark.sql.shuffle.partitions": "8",
                              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    if request.param == "odd":
        path = os.path.join(os.path.dirname(data_root), "odd")
        if not os.path.isdir(path):
            path = os.path.join(data_root, "odd")
        if not os.path.isdir(path):
            pytest.skip("no odd-rows tables next to the test data")
        return path
    return os.path.join(data_root, request.param)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con
