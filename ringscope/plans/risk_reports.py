"""Risk table and the report queries read from it.

All of these score current sellers against the stored graph features (the
last refresh) and then filter, rank or aggregate the risk table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.operators import reports
from ringscope.operators.ranking import dense_index
from ringscope.operators.risk import seller_profiles as _profiles
from ringscope.plans.graph_jobs import RISK_TABLE, publish_table, table_root
from ringscope.plans.inputs import (SELLER_RISK_MASTER_SQL, SHARED_BANK_PAIRS_SQL,
                                    stored_risk, table, with_risk)


def seller_risk_master(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Score every current seller from attributes and stored features, and
    publish the result as the new version of the risk table."""
    return publish_table(spark, table_root(spark, out_dir, RISK_TABLE), RISK_TABLE,
                         stored_risk(spark, root))


def ranked_sellers(spark: SparkSession, root: str) -> DataFrame:
    return reports.ranked_sellers(stored_risk(spark, root))


def top_risk_sellers(spark: SparkSession, root: str, n: int = 80) -> DataFrame:
    return reports.top_by_risk(stored_risk(spark, root), n)


def risk_by_levels(spark: SparkSession, root: str, levels=("HIGH", "MEDIUM")) -> DataFrame:
    return reports.filter_levels(stored_risk(spark, root), levels)


def filtered_risk_table(spark: SparkSession, root: str, platform: str | None = None,
                        level: str | None = None) -> DataFrame:
    return reports.risk_table(stored_risk(spark, root), platform, level)


def flagged_sellers(spark: SparkSession, root: str) -> DataFrame:
    return reports.flagged_sellers(stored_risk(spark, root))


def centrality_vs_risk(spark: SparkSession, root: str,
                       required=("pagerank_score", "risk_score")) -> DataFrame:
    return reports.centrality_vs_risk(stored_risk(spark, root), required)


def seller_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _profiles(table(spark, root, "sellers"), stored_risk(spark, root))


def risk_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis(stored_risk(spark, root))


def risk_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_by(stored_risk(spark, root), "city")


def risk_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return reports.count_by(stored_risk(spark, root), "platform")


def risk_level_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.level_distribution(stored_risk(spark, root))


def community_risk_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.community_summary(stored_risk(spark, root))


def top_communities(spark: SparkSession, root: str, n: int = 15) -> DataFrame:
    return reports.top_communities(stored_risk(spark, root), n)


def community_members(spark: SparkSession, root: str) -> DataFrame:
    return reports.community_members(stored_risk(spark, root))


def entity_first_names(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return reports.first_names(stored_risk(spark, root), "wcc_entity", n)


def ring_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.ring_summary(stored_risk(spark, root))


def ring_count(spark: SparkSession, root: str) -> DataFrame:
    return reports.ring_count(stored_risk(spark, root))


def top_pagerank_sellers(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return reports.top_by_pagerank(stored_risk(spark, root), n)


def consecutive_community_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored community labels renumbered densely from 0 in value order."""
    comm = table(spark, root, "seller_communities")
    index = dense_index(comm, "community", "community_index")
    return (comm.join(index, "community", "left")
            .select("node_id", "community", "community_index"))


def approx_risk_score_quantiles(spark: SparkSession, root: str,
                                probabilities=(0.5, 0.9, 0.99)) -> DataFrame:
    return reports.score_quantiles(stored_risk(spark, root), probabilities)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their own names).

RISK_COLUMNS_SQL = ("node_id, seller_name, platform, city, return_rate, fraud_flag, "
                    "bank_account, pagerank_score, louvain_community, wcc_entity, "
                    "risk_score, risk_level")

RANKED_SELLERS_SQL = with_risk(f"""
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC NULLS LAST, node_id) AS BIGINT)
       AS position, {RISK_COLUMNS_SQL}
FROM r""")

TOP_RISK_SELLERS_SQL = f"SELECT * FROM ({RANKED_SELLERS_SQL}) WHERE position <= 80"

RISK_BY_LEVELS_SQL = with_risk("SELECT * FROM r WHERE risk_level IN ('HIGH', 'MEDIUM')")

FILTERED_RISK_TABLE_SQL = with_risk("""
SELECT node_id, seller_name, platform, city, risk_level, risk_score, pagerank_score,
       louvain_community, wcc_entity, return_rate, fraud_flag
FROM r""")

FLAGGED_SELLERS_SQL = with_risk("SELECT * FROM r WHERE fraud_flag = 1")

CENTRALITY_VS_RISK_SQL = with_risk("""
SELECT node_id, pagerank_score, risk_score, risk_level, seller_name, city, platform,
       louvain_community
FROM r WHERE pagerank_score IS NOT NULL AND risk_score IS NOT NULL""")

SELLER_PROFILES_SQL = with_risk("""
SELECT v.node_id, v.seller_name, v.platform, v.city, v.return_rate, v.fraud_flag,
       r.pagerank_score, r.louvain_community, r.wcc_entity, r.risk_score, r.risk_level
FROM (SELECT DISTINCT node_id, seller_name, platform, city,
             CASE WHEN isnan(return_rate) THEN NULL ELSE return_rate END AS return_rate,
             fraud_flag
      FROM sellers) v
LEFT JOIN r ON v.node_id = r.node_id""")

RISK_KPIS_SQL = with_risk(f"""
SELECT CAST(count(*) AS BIGINT) AS total_sellers,
       CAST(count_if(risk_level = 'HIGH') AS BIGINT) AS high_count,
       CAST(count_if(risk_level = 'MEDIUM') AS BIGINT) AS medium_count,
       CAST(count_if(risk_level = 'LOW') AS BIGINT) AS low_count,
       CAST(coalesce(sum(fraud_flag), 0) AS BIGINT) AS confirmed_fraud,
       (SELECT CAST(count(*) AS BIGINT) FROM ({SHARED_BANK_PAIRS_SQL})) AS suspicious_pairs
FROM r""")

RISK_BY_CITY_SQL = with_risk("""
SELECT city, risk_level, CAST(count(*) AS BIGINT) AS seller_count
FROM r WHERE city IS NOT NULL GROUP BY city, risk_level""")

RISK_BY_PLATFORM_SQL = with_risk("""
SELECT platform, risk_level, CAST(count(*) AS BIGINT) AS seller_count
FROM r WHERE platform IS NOT NULL GROUP BY platform, risk_level""")

RISK_LEVEL_DISTRIBUTION_SQL = with_risk("""
SELECT risk_level, CAST(count(*) AS BIGINT) AS seller_count,
       count(*) / (SELECT count(*) FROM r)::DOUBLE AS share
FROM r GROUP BY risk_level""")

_COMMUNITY_AGG_SQL = """
SELECT louvain_community, CAST(count(*) AS BIGINT) AS seller_count,
       avg(risk_score) AS avg_risk,
       CAST(count_if(risk_level = 'HIGH') AS BIGINT) AS high_count
FROM r WHERE louvain_community IS NOT NULL GROUP BY louvain_community"""

COMMUNITY_RISK_SUMMARY_SQL = with_risk(f"""
SELECT CAST(row_number() OVER (ORDER BY avg_risk DESC NULLS LAST, louvain_community)
            AS BIGINT) AS position, *
FROM ({_COMMUNITY_AGG_SQL})""")

TOP_COMMUNITIES_SQL = with_risk(f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_risk DESC, louvain_community) AS BIGINT)
         AS position, louvain_community, seller_count, avg_risk, high_count
  FROM (SELECT louvain_community, seller_count, coalesce(avg_risk, 0) AS avg_risk,
               high_count FROM ({_COMMUNITY_AGG_SQL})))
WHERE position <= 15""")

COMMUNITY_MEMBERS_SQL = with_risk("""
SELECT louvain_community, list_sort(list(DISTINCT node_id)) AS members,
       CAST(count(DISTINCT node_id) AS BIGINT) AS member_count
FROM r WHERE louvain_community IS NOT NULL GROUP BY louvain_community""")

_FIRST_NAMES_SQL = """
SELECT wcc_entity,
       coalesce(string_agg(seller_name, ' | ' ORDER BY rn), '') AS names
FROM (SELECT wcc_entity, seller_name,
             row_number() OVER (PARTITION BY wcc_entity
                                ORDER BY risk_score DESC NULLS LAST, node_id) AS rn
      FROM r WHERE wcc_entity IS NOT NULL)
WHERE rn <= 3
GROUP BY wcc_entity"""

ENTITY_FIRST_NAMES_SQL = with_risk(_FIRST_NAMES_SQL)

RING_SUMMARY_SQL = with_risk(f"""
SELECT CAST(row_number() OVER (ORDER BY fraud_count DESC, g.wcc_entity) AS BIGINT)
       AS position, g.wcc_entity, accounts, fraud_count, avg_return,
       coalesce(n.names, '') AS names
FROM (SELECT wcc_entity, CAST(count(*) AS BIGINT) AS accounts,
             CAST(coalesce(sum(fraud_flag), 0) AS BIGINT) AS fraud_count,
             avg(return_rate) AS avg_return
      FROM r WHERE wcc_entity IS NOT NULL GROUP BY wcc_entity HAVING count(*) > 1) g
LEFT JOIN ({_FIRST_NAMES_SQL}) n ON g.wcc_entity = n.wcc_entity""")

RING_COUNT_SQL = with_risk("""
SELECT CAST(count(*) AS BIGINT) AS ring_count
FROM (SELECT wcc_entity FROM r WHERE wcc_entity IS NOT NULL
      GROUP BY wcc_entity HAVING count(*) > 1)""")

TOP_PAGERANK_SELLERS_SQL = with_risk("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pagerank_score DESC,
                                 risk_score DESC NULLS LAST, node_id) AS BIGINT) AS position,
         node_id, seller_name, platform, city, pagerank_score, risk_level, risk_score
  FROM r WHERE pagerank_score IS NOT NULL)
WHERE position <= 10""")

CONSECUTIVE_COMMUNITY_IDS_SQL = """
SELECT node_id, community,
       CAST(CASE WHEN community IS NULL THEN NULL
                 ELSE dense_rank() OVER (ORDER BY community) - 1 END AS BIGINT)
       AS community_index
FROM seller_communities"""

