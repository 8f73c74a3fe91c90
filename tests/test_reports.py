"""Report operators without reference SQL, against brute-force versions."""

import datetime as dt
import os

from ringscope.operators import network
from ringscope.operators.reports import score_quantiles
from ringscope.plans.inputs import stored_risk


def test_score_quantiles_rank_bound(spark, data_root):
    risk = stored_risk(spark, os.path.join(data_root, "sf0.001"))
    scores = sorted(r[0] for r in risk.select("risk_score").collect() if r[0] is not None)
    n = len(scores)
    for row in score_quantiles(risk).collect():
        target = row["probability"] * n
        lo = sum(1 for s in scores if s < row["score"])
        hi = sum(1 for s in scores if s <= row["score"])
        # Some rank held by this value lies within 1% of N of p * N.
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_score_quantiles_without_scores_is_null(spark):
    empty = spark.createDataFrame([(1, None)], "node_id bigint, risk_score double")
    assert [r["score"] for r in score_quantiles(empty).collect()] == [None, None, None]


def test_approximate_counts_within_bounds(spark, tables_dir):
    from ringscope.plans import network_views as nv
    exact = {r["node_id"]: r["degree"] for r in nv.warehouse_degrees(spark, tables_dir).collect()}
    approx = {r["node_id"]: r["approx_sellers"]
              for r in nv.approx_warehouse_seller_counts(spark, tables_dir).collect()}
    assert approx.keys() == exact.keys()
    for node, d in exact.items():
        assert abs(approx[node] - d) <= max(0.05 * d, 2)
        assert (approx[node] == 0) == (d == 0)
    size = nv.network_size(spark, tables_dir).collect()[0]
    est = nv.approx_network_size(spark, tables_dir).collect()[0]
    assert abs(est["approximate_nodes"] - size["node_count"]) <= 0.02 * size["node_count"]
    assert abs(est["approximate_edges"] - size["edge_count"]) <= 0.02 * size["edge_count"]


def test_sketches_of_small_warehouses_stay_small(spark):
    warehouses = spark.range(2000).withColumnRenamed("id", "node_id")
    orders = spark.range(4000).selectExpr("id src", "id % 2000 dst")
    counts = network.approx_warehouse_degrees(warehouses, orders)
    assert {r.approx_sellers for r in counts.collect()} == {2}
    # An aggregate with registers of a fixed size would need 12 kB for each warehouse.
    assert "hll_sketch_agg" in counts._jdf.queryExecution().optimizedPlan().toString()
