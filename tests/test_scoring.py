"""A hand-built seller table covering NULLs, NaN, thresholds and repeats."""

import datetime as dt

from ringscope.operators.risk import risk_master
from ringscope.operators.sellers import current_sellers
from ringscope.sources import schemas

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 2, 1)


def _sellers(spark):
    # Made-up sellers for the test; names and accounts are not real.
    rows = [
        (1, "A", "P1", "C1", "27AA", "B1", 0.2, 10, 0, T0),          # 6 + 3 = 9 LOW
        (2, "B", "P1", "C1", "27AB", "B1", 1.0, 10, 0, T0),          # 30 + 3 = 33 MEDIUM
        (3, "C", "P2", "C2", "27AC", "B2", 0.0, 10, 1, T0),          # 50 + 3 = 53 MEDIUM
        (4, "D", "P2", "C2", "27AD", "B3", 0.3, 10, 1, T0),          # 9 + 50 + 3 = 62 HIGH
        (5, "E", "P2", "C3", "27AE", None, None, 10, 1, T0),         # NULL rate: LOW
        (6, "F", "P1", "C3", "27AF", "B4", float("nan"), 10, 0, T0),  # NaN -> NULL: LOW
        (7, "G", "P1", "C3", "27AG", "B5", 0.9, 10, 0, T0),          # 27 + 3 = 30 LOW (not > 30)
        (8, "H", "P1", "C3", "27AH", "B6", 0.1, 10, 0, T0),          # older version
        (8, "H2", "P1", "C3", "27AH", "B6", 0.9, 10, 1, T1),         # newest: 27 + 3 + 50 = 80
        (8, "H2", "P1", "C3", "27AH", "B6", 0.9, 10, 1, T1),         # repeated row
    ]
    return spark.createDataFrame(rows, schemas.SELLERS)


def test_levels_scores_and_nulls(spark):
    current = current_sellers(_sellers(spark))
    ids = current.select("node_id")
    ranks = ids.selectExpr("node_id", "0.15D AS pagerank")
    comms = ids.selectExpr("node_id", "0L AS community")
    comps = ids.selectExpr("node_id", "node_id AS component")
    got = {r["node_id"]: r for r in risk_master(current, ranks, comms, comps).collect()}
    assert len(got) == 8
    expected = {1: (9.0, "LOW"), 2: (33.0, "MEDIUM"), 3: (53.0, "MEDIUM"),
                4: (62.0, "HIGH"), 5: (None, "LOW"), 6: (None, "LOW"),
                7: (30.0, "LOW"), 8: (80.0, "HIGH")}
    for node, (score, level) in expected.items():
        assert got[node]["risk_score"] == score, node
        assert got[node]["risk_level"] == level, node
    assert got[8]["seller_name"] == "H2"
    assert got[6]["return_rate"] is None


def test_missing_feature_gives_null_score(spark):
    current = current_sellers(_sellers(spark))
    empty = spark.createDataFrame([], "node_id bigint, pagerank double")
    comms = spark.createDataFrame([], "node_id bigint, community bigint")
    comps = spark.createDataFrame([], "node_id bigint, component bigint")
    rows = risk_master(current, empty, comms, comps).collect()
    assert {r["risk_level"] for r in rows} == {"LOW"}
    assert all(r["risk_score"] is None for r in rows)
