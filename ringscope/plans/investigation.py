"""Jobs for fraud investigators and for watching how well detection works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringscope.operators import fraud_model, investigation
from ringscope.operators.components import connected_components
from ringscope.operators.sellers import identity_star_edges, lifetime_links
from ringscope.operators.util import materialize
from ringscope.plans.graph_jobs import ORDER_GRAPH_EDGES_SQL, GraphInputs, publish_table, table_root
from ringscope.plans.inputs import CURRENT_SELLERS_SQL, SELLER_RISK_MASTER_SQL, current, stored_risk, table
from ringscope.sources.versioned import publish, read_latest

CLEAN_ORDERS = "clean_orders"
SELLER_HISTORY = "seller_history"


def _clean(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return investigation.split_orders(table(spark, root, "seller_orders"), table(spark, root, "sellers"),
                                      table(spark, root, "warehouses"))


def clean_orders(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge repeated order rows and quarantine orders with unknown ends. Both
    tables are published as one version, which replaces the one before."""
    clean, rejected = _clean(spark, root)
    target = table_root(spark, out_dir, CLEAN_ORDERS)
    publish(spark, target, {CLEAN_ORDERS: clean, "quarantined_orders": rejected})
    return read_latest(spark, target, CLEAN_ORDERS)


def warehouse_risk(spark: SparkSession, root: str) -> DataFrame:
    """The warehouses that fraud runs through."""
    return investigation.warehouse_risk(table(spark, root, "warehouses"), _clean(spark, root)[0],
                                        current(spark, root), table(spark, root, "logistics"))


def ring_case_files(spark: SparkSession, root: str) -> DataFrame:
    """What investigators need on each ring of sellers with a common bank account."""
    sellers = materialize(current(spark, root))
    entities = connected_components(sellers.select("node_id"), identity_star_edges(sellers))
    return investigation.ring_case_files(sellers, entities, _clean(spark, root)[0],
                                         table(spark, root, "fraud_alert_log"))


def alert_audit(spark: SparkSession, root: str) -> DataFrame:
    """What was known about a seller when it was alerted."""
    return investigation.alert_audit(table(spark, root, "fraud_alert_log"), table(spark, root, "sellers"))


def louvain_modularity(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the stored communities on today's order graph."""
    return investigation.stored_modularity(GraphInputs(spark, root).edges,
                                           table(spark, root, "seller_communities"))


def fraud_probability(spark: SparkSession, root: str) -> DataFrame:
    """The fraud probability of every current seller, learned from all others."""
    return fraud_model.fraud_probability(current(spark, root), table(spark, root, "seller_orders"))


def lifetime_entities(spark: SparkSession, root: str) -> DataFrame:
    """Entities by every account and tax id that sellers ever had, next to those that
    today's accounts reveal."""
    sellers = table(spark, root, "sellers")
    today = materialize(current(spark, root))
    return investigation.lifetime_entities(
        today, connected_components(today.select("node_id"), lifetime_links(sellers)),
        connected_components(today.select("node_id"), identity_star_edges(today)))


def observed_return_risk(spark: SparkSession, root: str) -> DataFrame:
    """Sellers rescored with the return rate that their orders show."""
    return investigation.observed_return_risk(stored_risk(spark, root), _clean(spark, root)[0])


def seller_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The periods of every seller's data; written as the history table, replacing the
    previous version."""
    return publish_table(spark, table_root(spark, out_dir, SELLER_HISTORY), SELLER_HISTORY,
                         investigation.seller_history(table(spark, root, "sellers")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CLEAN_ORDERS_SQL = """
SELECT src, dst, order_id, order_value, delivery_delay, return_claimed, route_deviation,
       min(loaded_at) AS first_loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM seller_orders
WHERE src IN (SELECT node_id FROM sellers) AND dst IN (SELECT node_id FROM warehouses)
GROUP BY ALL"""

WAREHOUSE_RISK_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
flagged AS (SELECT node_id FROM ({CURRENT_SELLERS_SQL}) WHERE fraud_flag = 1)
SELECT w.node_id,
       (SELECT count(*) FROM o WHERE dst = w.node_id) AS order_count,
       (SELECT avg(CASE WHEN src IN (SELECT node_id FROM flagged) THEN 1 ELSE 0 END)
        FROM o WHERE dst = w.node_id) AS flagged_share,
       (SELECT avg(CAST(return_claimed = 1 AS INT)) FROM o WHERE dst = w.node_id) AS return_share,
       (SELECT avg(CAST(route_deviation = 1 AS INT)) FROM o WHERE dst = w.node_id) AS deviation_share,
       (SELECT avg(delivery_delay) FROM o WHERE dst = w.node_id) AS mean_delay,
       (SELECT CAST(coalesce(sum(loss_count), 0) AS BIGINT) FROM logistics
        WHERE src = w.node_id OR dst = w.node_id) AS parcels_lost
FROM (SELECT DISTINCT node_id FROM warehouses) w"""

# Every seller has one account, so a ring is the set of holders of one account.
RING_CASE_FILES_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
m AS (SELECT node_id, fraud_flag, min(node_id) OVER (PARTITION BY bank_account) AS component
      FROM ({CURRENT_SELLERS_SQL}) WHERE bank_account IS NOT NULL),
r AS (SELECT component, list(node_id ORDER BY node_id) AS members,
             coalesce(list(node_id ORDER BY node_id) FILTER (fraud_flag IS DISTINCT FROM 1), [])
               AS unflagged_members
      FROM m GROUP BY component HAVING count(*) > 1),
s AS (SELECT component, count(*) AS n,
             sum(CAST(order_value AS DECIMAL(38, 2))) FILTER (NOT isnan(order_value)) AS v,
             avg(CAST(return_claimed = 1 AS INT)) AS returned
      FROM o JOIN m ON o.src = m.node_id GROUP BY component),
w AS (SELECT component, count(*) AS n
      FROM (SELECT component, dst FROM o JOIN m ON o.src = m.node_id
            GROUP BY component, dst HAVING count(DISTINCT src) > 1) GROUP BY component),
a AS (SELECT component, min(alert_time) AS first_alert
      FROM fraud_alert_log l JOIN m ON l.seller_node_id = m.node_id GROUP BY component)
SELECT component, members, unflagged_members, coalesce(s.n, 0) AS order_count,
       CAST(coalesce(s.v, 0) AS DOUBLE) AS total_order_value, s.returned AS return_share,
       coalesce(w.n, 0) AS shared_warehouses, first_alert
FROM r LEFT JOIN s USING (component) LEFT JOIN w USING (component) LEFT JOIN a USING (component)"""

ALERT_AUDIT_SQL = """
WITH v AS (SELECT DISTINCT * FROM sellers),
l AS (SELECT *, row_number() OVER () AS n FROM fraud_alert_log),
then_ AS (SELECT l.n, v.* FROM l JOIN v ON v.node_id = l.seller_node_id AND v.loaded_at <= l.alert_time
          QUALIFY row_number() OVER (PARTITION BY l.n ORDER BY v.loaded_at DESC,
            v.fraud_flag DESC NULLS LAST, v.return_rate DESC NULLS LAST,
            v.bank_account DESC NULLS LAST) = 1)
SELECT l.alert_time, l.seller_node_id, l.risk_score, t.loaded_at AS version_loaded_at,
       t.fraud_flag, t.return_rate, t.bank_account,
       (SELECT count(*) FROM v WHERE v.node_id = l.seller_node_id AND v.loaded_at > l.alert_time)
         AS later_versions
FROM l LEFT JOIN then_ t USING (n)"""

LOUVAIN_MODULARITY_SQL = f"""
WITH e AS ({ORDER_GRAPH_EDGES_SQL}),
c AS (SELECT e.*, community FROM e LEFT JOIN seller_communities s ON e.src = s.node_id),
h AS (SELECT dst, community AS home
      FROM (SELECT dst, community, sum(weight) AS w FROM c WHERE community IS NOT NULL
            GROUP BY dst, community)
      QUALIFY row_number() OVER (PARTITION BY dst ORDER BY w DESC, community) = 1),
p AS (SELECT weight, coalesce('c' || community, 'n' || src) AS a, coalesce('c' || home, 'n' || dst) AS b
      FROM c LEFT JOIN h USING (dst)),
d AS (SELECT k, sum(weight) AS d
      FROM (SELECT a AS k, weight FROM p UNION ALL SELECT b, weight FROM p) GROUP BY k),
t AS (SELECT coalesce(sum(weight), 0) AS m, coalesce(sum(weight) FILTER (a = b), 0) AS i FROM p)
SELECT CAST(m AS BIGINT) AS total_weight, CAST(i AS BIGINT) AS inside_weight,
       CASE WHEN m > 0 THEN i / m - (SELECT sum((d / (2.0e0 * m)) ** 2) FROM d) END AS modularity
FROM t"""

OBSERVED_RETURN_RISK_SQL = f"""
WITH r AS ({SELLER_RISK_MASTER_SQL}),
o AS (SELECT src AS node_id, count(*) AS order_count,
             count(*) FILTER (return_claimed = 1) / count(*) AS observed_return_rate
      FROM ({CLEAN_ORDERS_SQL}) WHERE return_claimed IS NOT NULL GROUP BY src),
s AS (SELECT r.*, coalesce(order_count, 0) AS order_count, observed_return_rate,
             (coalesce(observed_return_rate, return_rate) * 30.0e0 + pagerank_score * 20.0e0) + fraud_flag * 50.0e0 AS s
      FROM r LEFT JOIN o USING (node_id))
SELECT node_id, return_rate, risk_score, risk_level, order_count, observed_return_rate,
       floor(s * 100.0e0 + 0.5e0 + 1e-9) / 100.0e0 AS observed_risk_score,
       CASE WHEN s > 60 THEN 'HIGH' WHEN s > 30 THEN 'MEDIUM' ELSE 'LOW' END AS observed_risk_level
FROM s"""


def _plain_sql(column: str) -> str:
    return f"translate(trim({column}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _one_spelling_sql(column: str) -> str:
    return f"""
  SELECT {_plain_sql(column)} AS same, {column} AS spelling FROM d WHERE {column} IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY {_plain_sql(column)} ORDER BY count(*) DESC, {column}) = 1"""


# A row opens a period where its data differs from that of the row before, compared as text.
SELLER_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sellers),
platforms AS ({_one_spelling_sql("platform")}),
cities AS ({_one_spelling_sql("city")}),
s AS (
  SELECT d.* REPLACE (p.spelling AS platform, c.spelling AS city) FROM d
  LEFT JOIN platforms p ON p.same = {_plain_sql("platform")}
  LEFT JOIN cities c ON c.same = {_plain_sql("city")}),
one AS (
  SELECT *, CAST((seller_name, platform, city, gst_number, bank_account, return_rate, reg_days_ago, fraud_flag)
                 AS VARCHAR) AS data
  FROM s QUALIFY row_number() OVER (
    PARTITION BY node_id, loaded_at
    ORDER BY seller_name DESC NULLS LAST, platform DESC NULLS LAST, city DESC NULLS LAST, gst_number DESC NULLS LAST,
             bank_account DESC NULLS LAST, return_rate DESC NULLS LAST, reg_days_ago DESC NULLS LAST,
             fraud_flag DESC NULLS LAST) = 1),
opened AS (
  SELECT * FROM one
  QUALIFY data IS DISTINCT FROM lag(data) OVER (PARTITION BY node_id ORDER BY loaded_at))
SELECT node_id, seller_name, platform, city, gst_number, bank_account, return_rate, reg_days_ago, fraud_flag,
       loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY node_id ORDER BY loaded_at) AS valid_to
FROM opened"""
