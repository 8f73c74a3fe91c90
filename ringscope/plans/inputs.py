"""Shared inputs of the plans: base tables, current sellers, the risk table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringscope.operators.risk import risk_master
from ringscope.operators.sellers import current_sellers
from ringscope.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def current(spark: SparkSession, root: str) -> DataFrame:
    return current_sellers(read_table(spark, root, "sellers"))


def stored_risk(spark: SparkSession, root: str) -> DataFrame:
    """Risk table from current sellers and the stored feature tables."""
    return risk_master(current(spark, root),
                       read_table(spark, root, "seller_pagerank"),
                       read_table(spark, root, "seller_communities"),
                       read_table(spark, root, "seller_wcc"))


# Reference SQL pieces (DuckDB) for the oracle tests of the plans.
CURRENT_SELLERS_SQL = """
SELECT node_id, seller_name, platform, city, gst_number, bank_account, return_rate,
       reg_days_ago, fraud_flag, loaded_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY node_id
        ORDER BY loaded_at DESC, seller_name DESC NULLS LAST, platform DESC NULLS LAST,
                 city DESC NULLS LAST, gst_number DESC NULLS LAST,
                 bank_account DESC NULLS LAST, return_rate DESC NULLS LAST,
                 reg_days_ago DESC NULLS LAST, fraud_flag DESC NULLS LAST) AS rn
      FROM sellers)
WHERE rn = 1
"""

SELLER_RISK_MASTER_SQL = f"""
WITH cur AS ({CURRENT_SELLERS_SQL}),
feat AS (
  SELECT s.node_id, s.seller_name, s.platform, s.city,
         CASE WHEN isnan(s.return_rate) THEN NULL ELSE s.return_rate END AS return_rate,
         s.fraud_flag, s.bank_account,
         CASE WHEN isnan(p.pagerank) THEN NULL ELSE p.pagerank END AS pagerank_score,
         c.community AS louvain_community, w.component AS wcc_entity
  FROM cur s
  LEFT JOIN seller_pagerank p ON s.node_id = p.node_id
  LEFT JOIN seller_communities c ON s.node_id = c.node_id
  LEFT JOIN seller_wcc w ON s.node_id = w.node_id),
raw AS (
  SELECT *, (return_rate * 30.0e0 + pagerank_score * 20.0e0) + fraud_flag * 50.0e0 AS s
  FROM feat)
SELECT node_id, seller_name, platform, city, return_rate, fraud_flag, bank_account,
       pagerank_score, louvain_community, wcc_entity,
       floor(s * 100.0e0 + 0.5e0 + 1e-9) / 100.0e0 AS risk_score,
       CASE WHEN s IS NULL THEN 'LOW' WHEN s > 60 THEN 'HIGH'
            WHEN s > 30 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM raw
"""

SHARED_BANK_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_SELLERS_SQL})
SELECT a.node_id AS src, b.node_id AS dst, a.bank_account AS shared_bank
FROM cur a JOIN cur b ON a.bank_account = b.bank_account AND a.node_id < b.node_id
"""


def with_risk(select_sql: str, ctes: str = "") -> str:
    """Wrap a query over ``r`` (the risk table) with its definition and any
    further common table expressions ``ctes`` (``name AS (...), ...``)."""
    extra = f",\n{ctes}" if ctes else ""
    return f"WITH r AS ({SELLER_RISK_MASTER_SQL}){extra}\n{select_sql}"
