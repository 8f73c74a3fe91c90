"""The seller risk table: attributes plus graph features, scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.functions import scoring
from ringscope.operators.util import shuffled_if_large

RISK_COLUMNS = ["node_id", "seller_name", "platform", "city", "return_rate",
                "fraud_flag", "bank_account", "pagerank_score", "louvain_community",
                "wcc_entity", "risk_score", "risk_level"]


def risk_master(current: DataFrame, ranks: DataFrame, communities: DataFrame,
                entities: DataFrame, weights=scoring.DEFAULT_WEIGHTS,
                high: float = scoring.HIGH_ABOVE, medium: float = scoring.MEDIUM_ABOVE,
                unscored_level: str = "LOW") -> DataFrame:
    """One row per current seller with its three graph features and score.

    ``ranks(node_id, pagerank)``, ``communities(node_id, community)`` and
    ``entities(node_id, component)`` hold at most one row per id; feature
    rows without a current seller are ignored and a seller without a
    feature row gets NULL. All three are left joins on ``node_id``; the
    seller side comes out of the current-state aggregation already
    partitioned by ``node_id``, so only the feature tables are shuffled.
    """
    s = current.select("node_id", "seller_name", "platform", "city",
                       scoring.nan_to_null("return_rate").alias("return_rate"),
                       "fraud_flag", "bank_account")
    p = ranks.select("node_id", scoring.nan_to_null("pagerank").alias("pagerank_score"))
    c = communities.select("node_id", F.col("community").alias("louvain_community"))
    w = entities.select("node_id", F.col("component").alias("wcc_entity"))
    joined = s
    for feature in (p, c, w):
        joined = joined.join(shuffled_if_large(feature), "node_id", "left")
    raw = scoring.raw_risk_score(F.col("return_rate"), F.col("pagerank_score"),
                                 F.col("fraud_flag"), weights)
    return (joined.withColumn("_raw", raw)
            .withColumn("risk_score", scoring.round_half_up(F.col("_raw")))
            .withColumn("risk_level", scoring.risk_level(F.col("_raw"), high, medium,
                                                         unscored_level))
            .select(*RISK_COLUMNS))


def seller_profiles(sellers: DataFrame, risk: DataFrame) -> DataFrame:
    """Every stored version of each seller (distinct after projection) with
    the seller's current features and score."""
    versions = sellers.select("node_id", "seller_name", "platform", "city",
                              scoring.nan_to_null("return_rate").alias("return_rate"),
                              "fraud_flag").distinct()
    feats = risk.select("node_id", "pagerank_score", "louvain_community", "wcc_entity",
                        "risk_score", "risk_level")
    return versions.join(feats, "node_id", "left")
