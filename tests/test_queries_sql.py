"""Each query against its reference SQL, on the small tables and on the
tables with NULLs, repeated rows and repeated keys."""

import pytest

from conftest import duck
from helpers import assert_same
from ringscope.plans import (graph_jobs, inputs, investigation, loading, network_views,
                             risk_reports)

CASES = {
    "seller_risk_master": (risk_reports.seller_risk_master, inputs.SELLER_RISK_MASTER_SQL),
    "shared_bank_pairs": (graph_jobs.shared_bank_pairs, inputs.SHARED_BANK_PAIRS_SQL),
    "table_row_counts": (loading.table_row_counts, loading.TABLE_ROW_COUNTS_SQL),
    "order_graph_edges": (graph_jobs.order_graph_edges, graph_jobs.ORDER_GRAPH_EDGES_SQL),
    "order_graph_pagerank": (graph_jobs.order_graph_pagerank,
                             graph_jobs.ORDER_GRAPH_PAGERANK_SQL),
    "undirected_pagerank": (graph_jobs.undirected_pagerank, graph_jobs.UNDIRECTED_PAGERANK_SQL),
    "seller_entities": (graph_jobs.seller_entities, graph_jobs.SELLER_ENTITIES_SQL),
    "ranked_sellers": (risk_reports.ranked_sellers, risk_reports.RANKED_SELLERS_SQL),
    "top_risk_sellers": (risk_reports.top_risk_sellers, risk_reports.TOP_RISK_SELLERS_SQL),
    "seller_profiles": (risk_reports.seller_profiles, risk_reports.SELLER_PROFILES_SQL),
    "risk_kpis": (risk_reports.risk_kpis, risk_reports.RISK_KPIS_SQL),
    "risk_level_distribution": (risk_reports.risk_level_distribution,
                                risk_reports.RISK_LEVEL_DISTRIBUTION_SQL),
    "community_risk_summary": (risk_reports.community_risk_summary,
                               risk_reports.COMMUNITY_RISK_SUMMARY_SQL),
    "top_communities": (risk_reports.top_communities, risk_reports.TOP_COMMUNITIES_SQL),
    "ring_summary": (risk_reports.ring_summary, risk_reports.RING_SUMMARY_SQL),
    "entity_first_names": (risk_reports.entity_first_names,
                           risk_reports.ENTITY_FIRST_NAMES_SQL),
    "consecutive_community_ids": (risk_reports.consecutive_community_ids,
                                  risk_reports.CONSECUTIVE_COMMUNITY_IDS_SQL),
    "network_nodes": (network_views.network_nodes, network_views.NETWORK_NODES_SQL),
    "network_size": (network_views.network_size, network_views.NETWORK_SIZE_SQL),
    "warehouse_degrees": (network_views.warehouse_degrees, network_views.WAREHOUSE_DEGREES_SQL),
    "seller_warehouse_edge_rollup": (network_views.seller_warehouse_edge_rollup,
                                     network_views.SELLER_WAREHOUSE_EDGE_ROLLUP_SQL),
    "order_edge_preview": (network_views.order_edge_preview,
                           network_views.ORDER_EDGE_PREVIEW_SQL),
    "top_risk_subgraph_nodes": (network_views.top_risk_subgraph_nodes,
                                network_views.TOP_RISK_SUBGRAPH_NODES_SQL),
    "top_risk_subgraph_edges": (network_views.top_risk_subgraph_edges,
                                network_views.TOP_RISK_SUBGRAPH_EDGES_SQL),
    "ring_subgraph_nodes": (network_views.ring_subgraph_nodes,
                            network_views.RING_SUBGRAPH_NODES_SQL),
    "ring_subgraph_edges": (network_views.ring_subgraph_edges,
                            network_views.RING_SUBGRAPH_EDGES_SQL),
    "high_risk_order_edges": (network_views.high_risk_order_edges,
                              network_views.HIGH_RISK_ORDER_EDGES_SQL),
    "new_high_risk_sellers": (network_views.new_high_risk_sellers,
                              network_views.NEW_HIGH_RISK_SELLERS_SQL),
    "has_new_high_risk": (network_views.has_new_high_risk, network_views.HAS_NEW_HIGH_RISK_SQL),
    "recent_alerts": (network_views.recent_alerts, network_views.RECENT_ALERTS_SQL),
    "graph_input_tables": (graph_jobs.graph_input_tables, graph_jobs.GRAPH_INPUT_TABLES_SQL),
    "undirected_order_graph_edges": (graph_jobs.undirected_order_graph_edges,
                                     graph_jobs.UNDIRECTED_ORDER_GRAPH_EDGES_SQL),
    "risk_by_levels": (risk_reports.risk_by_levels, risk_reports.RISK_BY_LEVELS_SQL),
    "filtered_risk_table": (risk_reports.filtered_risk_table, risk_reports.FILTERED_RISK_TABLE_SQL),
    "flagged_sellers": (risk_reports.flagged_sellers, risk_reports.FLAGGED_SELLERS_SQL),
    "centrality_vs_risk": (risk_reports.centrality_vs_risk, risk_reports.CENTRALITY_VS_RISK_SQL),
    "community_members": (risk_reports.community_members, risk_reports.COMMUNITY_MEMBERS_SQL),
    "top_pagerank_sellers": (risk_reports.top_pagerank_sellers, risk_reports.TOP_PAGERANK_SELLERS_SQL),
    "risk_by_city": (risk_reports.risk_by_city, risk_reports.RISK_BY_CITY_SQL),
    "risk_by_platform": (risk_reports.risk_by_platform, risk_reports.RISK_BY_PLATFORM_SQL),
    "ring_count": (risk_reports.ring_count, risk_reports.RING_COUNT_SQL),
    "clean_orders": (investigation.clean_orders, investigation.CLEAN_ORDERS_SQL),
    "warehouse_risk": (investigation.warehouse_risk, investigation.WAREHOUSE_RISK_SQL),
    "ring_case_files": (investigation.ring_case_files, investigation.RING_CASE_FILES_SQL),
    "alert_audit": (investigation.alert_audit, investigation.ALERT_AUDIT_SQL),
    "louvain_modularity": (investigation.louvain_modularity, investigation.LOUVAIN_MODULARITY_SQL),
    "observed_return_risk": (investigation.observed_return_risk, investigation.OBSERVED_RETURN_RISK_SQL),
    "seller_history": (investigation.seller_history, investigation.SELLER_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables_dir, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, tables_dir), duck(tables_dir).execute(sql).df())
