"""Network-view and alert queries: the seller-warehouse network, its samples,
the fraud-ring view and the alert condition over the risk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.operators import alerts, network, reports
from ringscope.operators.sellers import current_sellers, shared_attribute_pairs
from ringscope.plans.graph_jobs import GraphInputs
from ringscope.plans.inputs import stored_risk, table, with_risk


def _nodes(spark: SparkSession, root: str) -> DataFrame:
    return network.network_nodes(stored_risk(spark, root), table(spark, root, "warehouses"),
                                 table(spark, root, "seller_orders"))


def _ids(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Ids of the node tables, and the orders."""
    ids = table(spark, root, "sellers").select("node_id").union(
        table(spark, root, "warehouses").select("node_id"))
    return ids, table(spark, root, "seller_orders")


def warehouse_degrees(spark: SparkSession, root: str) -> DataFrame:
    return network.warehouse_degrees(table(spark, root, "warehouses"),
                                     table(spark, root, "seller_orders"))


def approx_warehouse_seller_counts(spark: SparkSession, root: str,
                                   rsd: float = 0.01) -> DataFrame:
    return network.approx_warehouse_degrees(table(spark, root, "warehouses"),
                                            table(spark, root, "seller_orders"), rsd)


def seller_warehouse_edge_rollup(spark: SparkSession, root: str) -> DataFrame:
    return network.edge_rollup(table(spark, root, "seller_orders"))


def network_nodes(spark: SparkSession, root: str) -> DataFrame:
    return _nodes(spark, root)


def network_size(spark: SparkSession, root: str) -> DataFrame:
    return network.graph_size(*_ids(spark, root))


def approx_network_size(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    return network.approx_graph_size(*_ids(spark, root), rsd)


def order_edge_preview(spark: SparkSession, root: str, limit: int = 300) -> DataFrame:
    return network.order_preview(table(spark, root, "seller_orders"), limit)


def top_risk_subgraph_nodes(spark: SparkSession, root: str, n: int = 80) -> DataFrame:
    top = reports.top_by_risk(stored_risk(spark, root), n)
    return network.top_risk_nodes(top, table(spark, root, "warehouses"))


def top_risk_subgraph_edges(spark: SparkSession, root: str, n: int = 80,
                            edge_limit: int = 300) -> DataFrame:
    preview = network.order_preview(table(spark, root, "seller_orders"), edge_limit)
    return network.top_risk_edges(preview, top_risk_subgraph_nodes(spark, root, n))


def ring_subgraph_nodes(spark: SparkSession, root: str) -> DataFrame:
    return network.ring_nodes(reports.flagged_sellers(stored_risk(spark, root)))


def ring_subgraph_edges(spark: SparkSession, root: str) -> DataFrame:
    flagged = current_sellers(table(spark, root, "sellers")).where(F.col("fraud_flag") == 1)
    return shared_attribute_pairs(flagged).select("src", "dst")


def high_risk_order_edges(spark: SparkSession, root: str) -> DataFrame:
    """Order-graph edges leaving HIGH-risk sellers."""
    high = stored_risk(spark, root).where(F.col("risk_level") == "HIGH").select("node_id")
    return GraphInputs(spark, root).edges.join(high.withColumnRenamed("node_id", "src"), "src", "left_semi") \
        .select("src", "dst", "weight")


def new_high_risk_sellers(spark: SparkSession, root: str) -> DataFrame:
    return alerts.new_high_risk(stored_risk(spark, root), table(spark, root, "fraud_alert_log"))


def has_new_high_risk(spark: SparkSession, root: str) -> DataFrame:
    return alerts.has_new_high_risk(stored_risk(spark, root),
                                    table(spark, root, "fraud_alert_log"))


def recent_alerts(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return alerts.recent_alerts(table(spark, root, "fraud_alert_log"), n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_WH_SQL = "SELECT DISTINCT node_id FROM warehouses WHERE node_id IS NOT NULL"

WAREHOUSE_DEGREES_SQL = f"""
SELECT w.node_id, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree
FROM ({_WH_SQL}) w LEFT JOIN (
  SELECT dst, count(DISTINCT src) AS degree FROM seller_orders
  WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY dst) d ON w.node_id = d.dst"""

SELLER_WAREHOUSE_EDGE_ROLLUP_SQL = """
SELECT src, dst, CAST(sum(CAST(order_value AS DECIMAL(38, 2))) AS DOUBLE) AS total_order_value,
       CAST(count(*) AS BIGINT) AS order_count
FROM seller_orders GROUP BY src, dst"""

NETWORK_NODES_SQL = with_risk("""
SELECT node_id, 'seller' AS node_type, seller_name AS label, city, platform, risk_level,
       risk_score, pagerank_score, louvain_community FROM r
UNION ALL
SELECT node_id, 'warehouse', 'WH-' || CAST(node_id AS VARCHAR), NULL, NULL, NULL, NULL, NULL,
       NULL FROM wh
UNION ALL
SELECT node_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ep
WHERE node_id NOT IN (SELECT node_id FROM r) AND node_id NOT IN (SELECT node_id FROM wh)""",
    ctes=f"""wh AS (SELECT node_id FROM ({_WH_SQL}) WHERE node_id NOT IN (SELECT node_id FROM r)),
ep AS (SELECT src AS node_id FROM seller_orders WHERE src IS NOT NULL
       UNION SELECT dst FROM seller_orders WHERE dst IS NOT NULL)""")

_PAIRS_SQL = """
SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM seller_orders
WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"""

NETWORK_SIZE_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({NETWORK_NODES_SQL})) AS node_count,
       (SELECT CAST(count(*) AS BIGINT) FROM ({_PAIRS_SQL})) AS edge_count"""

ORDER_EDGE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY src, dst, order_value NULLS LAST) AS BIGINT) AS position,
       src, dst, order_value
FROM seller_orders WHERE src IS NOT NULL AND dst IS NOT NULL
ORDER BY src, dst, order_value NULLS LAST LIMIT 300"""

_TOP80_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY risk_score DESC NULLS LAST, node_id) AS pos
               FROM r) WHERE pos <= 80"""

TOP_RISK_SUBGRAPH_NODES_SQL = with_risk(f"""
SELECT node_id, 'seller' AS node_type, seller_name AS name, city, platform, risk_level,
       coalesce(risk_score, 0.0) AS score, coalesce(pagerank_score, 0.0) AS pagerank
FROM ({_TOP80_SQL})
UNION ALL
SELECT node_id, 'warehouse', NULL, NULL, NULL, NULL, NULL, NULL FROM ({_WH_SQL})
WHERE node_id NOT IN (SELECT node_id FROM ({_TOP80_SQL}))""")

TOP_RISK_SUBGRAPH_EDGES_SQL = with_risk(f"""
SELECT DISTINCT p.src, p.dst FROM ({ORDER_EDGE_PREVIEW_SQL}) p
WHERE p.src IN (SELECT node_id FROM nodes) AND p.dst IN (SELECT node_id FROM nodes)""",
    ctes=f"nodes AS (SELECT node_id FROM ({_TOP80_SQL}) UNION SELECT node_id FROM ({_WH_SQL}))")

RING_SUBGRAPH_NODES_SQL = with_risk("""
SELECT node_id, substr(seller_name, 1, 14) AS short_name, louvain_community, platform, city
FROM r WHERE fraud_flag = 1""")

RING_SUBGRAPH_EDGES_SQL = with_risk("""
SELECT a.node_id AS src, b.node_id AS dst
FROM r a JOIN r b ON a.bank_account = b.bank_account AND a.node_id < b.node_id
WHERE a.fraud_flag = 1 AND b.fraud_flag = 1""")

HIGH_RISK_ORDER_EDGES_SQL = with_risk(f"""
SELECT o.src, o.dst, CAST(count(*) AS BIGINT) AS weight
FROM seller_orders o
WHERE o.src IN (SELECT node_id FROM r WHERE risk_level = 'HIGH')
  AND o.dst IN ({_WH_SQL})
GROUP BY o.src, o.dst""")

NEW_HIGH_RISK_SELLERS_SQL = with_risk("""
SELECT node_id, seller_name, risk_score, risk_level, city, platform, wcc_entity,
       louvain_community
FROM r WHERE risk_level = 'HIGH' AND node_id NOT IN (
  SELECT seller_node_id FROM fraud_alert_log WHERE seller_node_id IS NOT NULL)""")

HAS_NEW_HIGH_RISK_SQL = f"SELECT count(*) > 0 AS has_new FROM ({NEW_HIGH_RISK_SELLERS_SQL})"

RECENT_ALERTS_SQL = """
SELECT CAST(row_number() OVER w AS BIGINT) AS position, alert_time, seller_node_id, seller_name,
       risk_score, risk_level, city, platform, wcc_entity, louvain_community, alert_type
FROM fraud_alert_log
WINDOW w AS (ORDER BY alert_time DESC, seller_node_id NULLS LAST, seller_name NULLS LAST,
             risk_score NULLS LAST, risk_level NULLS LAST, city NULLS LAST,
             platform NULLS LAST, wcc_entity NULLS LAST, louvain_community NULLS LAST,
             alert_type NULLS LAST)
QUALIFY row_number() OVER w <= 50"""
