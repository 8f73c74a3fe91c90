"""Graph jobs: identity pairs, order graph, PageRank, communities, entities,
and the end-to-end batch scoring that writes the feature and risk tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.operators.components import connected_components
from ringscope.operators.graph import (IdCollisionError, order_graph_edges as _edges,
                                       undirected)
from ringscope.operators.louvain import louvain
from ringscope.operators.pagerank import page_rank
from ringscope.operators.ranking import dense_index
from ringscope.operators.risk import risk_master
from ringscope.operators.sellers import (current_sellers, identity_star_edges,
                                        seller_graph_nodes, shared_attribute_pairs)
from ringscope.operators.util import materialize, shuffled_if_large
from ringscope.plans.inputs import CURRENT_SELLERS_SQL, SHARED_BANK_PAIRS_SQL, table
from ringscope.session import warehouse_dir
from ringscope.sources.versioned import publish, read_latest

PAIRS_TABLE = "shared_bank_pairs"
FEATURES = "graph_features"
RISK_TABLE = "seller_risk"
GRAPH_INPUTS = "graph_inputs"


def table_root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{(out_dir or warehouse_dir(spark)).rstrip('/')}/{name}"


def publish_table(spark, root: str, name: str, df: DataFrame) -> DataFrame:
    publish(spark, root, {name: df})
    return read_latest(spark, root, name)


class GraphInputs:
    """Current sellers, warehouse ids and the collapsed order edges, each
    computed once and written to the checkpoint folder for reuse."""

    def __init__(self, spark: SparkSession, root: str):
        self.current = materialize(current_sellers(table(spark, root, "sellers")))
        self.seller_ids = self.current.select("node_id")
        self.warehouse_ids = (table(spark, root, "warehouses").select("node_id")
                              .where(F.col("node_id").isNotNull()).distinct())
        self.orders = table(spark, root, "seller_orders")
        clash = (self.seller_ids.join(self.warehouse_ids, "node_id", "left_semi")
                 .limit(1).collect())
        if clash:
            raise IdCollisionError(
                f"node id {clash[0]['node_id']} is both a seller and a warehouse")
        self._edges = None

    @property
    def edges(self) -> DataFrame:
        if self._edges is None:
            self._edges = materialize(_edges(self.seller_ids, self.warehouse_ids,
                                             self.orders))
        return self._edges

    def labelled_nodes(self) -> DataFrame:
        return (self.seller_ids.withColumn("label", F.lit("seller"))
                .unionByName(self.warehouse_ids.withColumn("label", F.lit("warehouse"))))


def _labelled_ranks(inputs: GraphInputs, edges: DataFrame, max_iter: int,
                    stop_at_fixed_point: bool) -> DataFrame:
    nodes = inputs.labelled_nodes()
    ranks = page_rank(nodes, edges, 0.85, max_iter, stop_at_fixed_point)
    return nodes.join(shuffled_if_large(ranks), "node_id").select("node_id", "label", "pagerank")


def shared_bank_pairs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Identity-graph edges between current sellers sharing a bank account;
    written as the pair table, replacing its previous version."""
    pairs = shared_attribute_pairs(current_sellers(table(spark, root, "sellers")))
    return publish_table(spark, table_root(spark, out_dir, PAIRS_TABLE), PAIRS_TABLE, pairs)


def order_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    return GraphInputs(spark, root).edges


def undirected_order_graph_edges(spark: SparkSession, root: str) -> DataFrame:
    return undirected(GraphInputs(spark, root).edges)


def order_graph_pagerank(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_iter: int = 20) -> DataFrame:
    """PageRank on the directed order graph; seller ranks are written as the
    PageRank feature table."""
    inputs = GraphInputs(spark, root)
    ranks = materialize(_labelled_ranks(inputs, inputs.edges, max_iter, True))
    sellers = ranks.where(F.col("label") == "seller").select("node_id", "pagerank")
    publish(spark, table_root(spark, out_dir, "seller_pagerank"), {"seller_pagerank": sellers})
    return ranks


def undirected_pagerank(spark: SparkSession, root: str, max_iter: int = 20) -> DataFrame:
    """PageRank on the undirected order graph (exactly ``max_iter`` steps)."""
    inputs = GraphInputs(spark, root)
    return _labelled_ranks(inputs, undirected(inputs.edges), max_iter, False)


def _communities(inputs: GraphInputs, **louvain_args) -> DataFrame:
    """Louvain over sellers and warehouses, numbered densely from 0 over all
    nodes (before sellers are selected)."""
    nodes = inputs.labelled_nodes()
    assign = louvain(nodes, inputs.edges, **louvain_args)
    index = dense_index(assign, "community", "_idx")
    return (assign.join(shuffled_if_large(index), "community")
            .select("node_id", F.col("_idx").alias("community")))


def louvain_communities(spark: SparkSession, root: str, out_dir: str | None = None,
                        **louvain_args) -> DataFrame:
    """Communities of every seller and warehouse; the seller rows are written
    as the community feature table."""
    inputs = GraphInputs(spark, root)
    comms = materialize(_communities(inputs, **louvain_args))
    labelled = inputs.labelled_nodes().join(shuffled_if_large(comms), "node_id")
    sellers = labelled.where(F.col("label") == "seller").select("node_id", "community")
    publish(spark, table_root(spark, out_dir, "seller_communities"),
            {"seller_communities": sellers})
    return labelled.select("node_id", "label", "community")


def _entities(current: DataFrame) -> DataFrame:
    return connected_components(current.select("node_id"), identity_star_edges(current))


def seller_entities(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Connected components of the shared-account graph, one per current
    seller; written as the component feature table."""
    current = materialize(current_sellers(table(spark, root, "sellers")))
    comps = _entities(current)
    return publish_table(spark, table_root(spark, out_dir, "seller_wcc"), "seller_wcc", comps)


def graph_input_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the narrow node and edge tables of the graph jobs and return the
    seller node table."""
    current = materialize(current_sellers(table(spark, root, "sellers")))
    warehouses = (table(spark, root, "warehouses").select("node_id")
                  .where(F.col("node_id").isNotNull()).distinct())
    orders = table(spark, root, "seller_orders").select(
        "src", "dst", "order_value", "delivery_delay", "return_claimed", "route_deviation")
    pairs = shared_attribute_pairs(current).select("src", "dst")
    base = table_root(spark, out_dir, GRAPH_INPUTS)
    publish(spark, base, {"seller_nodes": seller_graph_nodes(current),
                          "warehouse_nodes": warehouses,
                          "order_edges": orders,
                          "identity_edges": pairs})
    return read_latest(spark, base, "seller_nodes")


def compute_features(spark: SparkSession, inputs: GraphInputs, **louvain_args):
    """PageRank, community and entity per current seller (three frames)."""
    seller_ranks = (_labelled_ranks(inputs, inputs.edges, 20, True)
                    .where(F.col("label") == "seller").select("node_id", "pagerank"))
    comms = (_communities(inputs, **louvain_args)
             .join(shuffled_if_large(inputs.seller_ids), "node_id", "left_semi"))
    comps = _entities(inputs.current)
    return seller_ranks, comms, comps


def batch_seller_risk(spark: SparkSession, root: str, out_dir: str | None = None,
                      **louvain_args) -> DataFrame:
    """End-to-end batch scoring from the base tables.

    Writes the shared-bank pair table, the three feature tables (as one
    version) and the risk table, each replacing its previous version, and
    returns the risk table as written. Fails if an id is both a seller and
    a warehouse.
    """
    inputs = GraphInputs(spark, root)
    pairs = shared_attribute_pairs(inputs.current)
    publish(spark, table_root(spark, out_dir, PAIRS_TABLE), {PAIRS_TABLE: pairs})
    ranks, comms, comps = compute_features(spark, inputs, **louvain_args)
    feat_root = table_root(spark, out_dir, FEATURES)
    publish(spark, feat_root, {"seller_pagerank": ranks, "seller_communities": comms,
                               "seller_wcc": comps})
    risk = risk_master(inputs.current,
                       read_latest(spark, feat_root, "seller_pagerank"),
                       read_latest(spark, feat_root, "seller_communities"),
                       read_latest(spark, feat_root, "seller_wcc"))
    return publish_table(spark, table_root(spark, out_dir, RISK_TABLE), RISK_TABLE, risk)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_WAREHOUSE_IDS_SQL = "SELECT DISTINCT node_id FROM warehouses WHERE node_id IS NOT NULL"

ORDER_GRAPH_EDGES_SQL = f"""
WITH cur AS ({CURRENT_SELLERS_SQL})
SELECT o.src, o.dst, CAST(count(*) AS BIGINT) AS weight
FROM seller_orders o
WHERE o.src IN (SELECT node_id FROM cur) AND o.dst IN ({_WAREHOUSE_IDS_SQL})
GROUP BY o.src, o.dst"""

UNDIRECTED_ORDER_GRAPH_EDGES_SQL = f"""
WITH e AS ({ORDER_GRAPH_EDGES_SQL})
SELECT src, dst, weight FROM e UNION ALL SELECT dst, src, weight FROM e"""

# With every edge running seller -> warehouse, the directed PageRank reaches
# its fixed point after one step: sellers keep 0.15 and each warehouse gets
# 0.15 + 0.85 * 0.15 * sum(weight / out) over its sellers.
ORDER_GRAPH_PAGERANK_SQL = f"""
WITH cur AS ({CURRENT_SELLERS_SQL}),
e AS ({ORDER_GRAPH_EDGES_SQL}),
o AS (SELECT src, sum(weight) AS out_w FROM e GROUP BY src),
c AS (SELECT e.dst AS node_id, sum(e.weight / o.out_w) AS s FROM e JOIN o USING (src)
      GROUP BY e.dst)
SELECT node_id, 'seller' AS label, 0.15e0 AS pagerank FROM cur
UNION ALL
SELECT w.node_id, 'warehouse', 0.15e0 + 0.85e0 * 0.15e0 * coalesce(c.s, 0)
FROM ({_WAREHOUSE_IDS_SQL}) w LEFT JOIN c USING (node_id)"""


def _unrolled_pagerank_sql(steps: int = 20) -> str:
    """PageRank on the undirected order graph, one CTE per step."""
    parts = [f"cur AS ({CURRENT_SELLERS_SQL})",
             f"e AS ({UNDIRECTED_ORDER_GRAPH_EDGES_SQL})",
             "o AS (SELECT src, sum(weight) AS out_w FROM e GROUP BY src)",
             "p AS (SELECT e.src, e.dst, e.weight / o.out_w AS p FROM e JOIN o USING (src))",
             f"n AS (SELECT node_id, 'seller' AS label FROM cur UNION ALL "
             f"SELECT node_id, 'warehouse' FROM ({_WAREHOUSE_IDS_SQL}))",
             "r0 AS (SELECT node_id, 0.15e0 AS r FROM n)"]
    for i in range(1, steps + 1):
        parts.append(
            f"r{i} AS (SELECT n.node_id, 0.15e0 + 0.85e0 * coalesce(c.s, 0) AS r FROM n "
            f"LEFT JOIN (SELECT p.dst AS node_id, sum(r{i - 1}.r * p.p) AS s FROM p "
            f"JOIN r{i - 1} ON p.src = r{i - 1}.node_id GROUP BY p.dst) c USING (node_id))")
    return ("WITH " + ",\n".join(parts)
            + f"\nSELECT n.node_id, n.label, r{steps}.r AS pagerank FROM n "
              f"JOIN r{steps} USING (node_id)")


UNDIRECTED_PAGERANK_SQL = _unrolled_pagerank_sql(20)

# Every seller has one account, so the shared-account graph is a union of
# cliques and each component is the set of holders of one account.
SELLER_ENTITIES_SQL = f"""
WITH cur AS ({CURRENT_SELLERS_SQL})
SELECT node_id,
       CASE WHEN bank_account IS NULL THEN node_id
            ELSE min(node_id) OVER (PARTITION BY bank_account) END AS component
FROM cur"""

GRAPH_INPUT_TABLES_SQL = f"""
WITH cur AS ({CURRENT_SELLERS_SQL})
SELECT node_id, CASE WHEN isnan(return_rate) THEN NULL ELSE return_rate END AS return_rate,
       reg_days_ago, fraud_flag
FROM cur"""

