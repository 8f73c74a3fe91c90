"""Report queries over the risk table: filters, rankings and rollups.

Every function takes the risk table (or the alert log) as a DataFrame and
returns a DataFrame; nothing is collected. Group keys that are NULL are left
out, orderings always end in a unique key, and NULL scores sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringscope.operators.ranking import (top_n_with_position,
                                         with_global_position)
from ringscope.operators.sellers import shared_attribute_pair_count


def score_order() -> list:
    """Score descending with NULL last, then id ascending."""
    return [F.col("risk_score").desc_nulls_last(), F.col("node_id").asc()]


def filter_levels(risk: DataFrame, levels=("HIGH", "MEDIUM")) -> DataFrame:
    """Rows whose level is listed; an empty list keeps every row."""
    levels = list(levels)
    return risk if not levels else risk.where(F.col("risk_level").isin(levels))


def risk_table(risk: DataFrame, platform: str | None = None,
               level: str | None = None) -> DataFrame:
    """Optional exact-match filters on platform and level, report columns."""
    out = risk
    if platform is not None:
        out = out.where(F.col("platform") == F.lit(platform))
    if level is not None:
        out = out.where(F.col("risk_level") == F.lit(level))
    return out.select("node_id", "seller_name", "platform", "city", "risk_level",
                      "risk_score", "pagerank_score", "louvain_community",
                      "wcc_entity", "return_rate", "fraud_flag")


def flagged_sellers(risk: DataFrame) -> DataFrame:
    return risk.where(F.col("fraud_flag") == 1)


def centrality_vs_risk(risk: DataFrame,
                       required=("pagerank_score", "risk_score")) -> DataFrame:
    out = risk.select("node_id", "pagerank_score", "risk_score", "risk_level",
                      "seller_name", "city", "platform", "louvain_community")
    required = list(required)
    return out.dropna(subset=required) if required else out


def ranked_sellers(risk: DataFrame) -> DataFrame:
    """Every row with its 1-based position by score (NULL last), then id."""
    ranked = with_global_position(risk, score_order())
    return ranked.select("position", *risk.columns)


def top_by_risk(risk: DataFrame, n: int = 80) -> DataFrame:
    top = top_n_with_position(risk, score_order(), n)
    return top.select("position", *risk.columns)


def top_by_pagerank(risk: DataFrame, n: int = 10) -> DataFrame:
    order = [F.col("pagerank_score").desc(), F.col("risk_score").desc_nulls_last(),
             F.col("node_id").asc()]
    top = top_n_with_position(risk.where(F.col("pagerank_score").isNotNull()), order, n)
    return top.select("position", "node_id", "seller_name", "platform", "city",
                      "pagerank_score", "risk_level", "risk_score")


def kpis(risk: DataFrame) -> DataFrame:
    """One row of headline counts; zeros (not NULL) on empty input."""
    level = F.col("risk_level")
    head = risk.agg(
        F.count(F.lit(1)).alias("total_sellers"),
        F.count_if(level == "HIGH").alias("high_count"),
        F.count_if(level == "MEDIUM").alias("medium_count"),
        F.count_if(level == "LOW").alias("low_count"),
        F.coalesce(F.sum("fraud_flag"), F.lit(0)).cast("long").alias("confirmed_fraud"))
    n_pairs = shared_attribute_pair_count(risk, name="suspicious_pairs")
    # Both sides are single-row aggregates.
    return head.crossJoin(n_pairs)


def count_by(risk: DataFrame, key: str) -> DataFrame:
    """Sellers per (key, level) with a non-NULL key; absent combos stay absent."""
    return (risk.where(F.col(key).isNotNull())
            .groupBy(key, "risk_level").agg(F.count(F.lit(1)).alias("seller_count")))


def level_distribution(risk: DataFrame) -> DataFrame:
    counts = risk.groupBy("risk_level").agg(F.count(F.lit(1)).alias("seller_count"))
    total = risk.agg(F.count(F.lit(1)).alias("_total"))
    # The total is one row; the join is a broadcast of that row.
    return (counts.crossJoin(total)
            .select("risk_level", "seller_count",
                    (F.col("seller_count") / F.col("_total")).alias("share")))


def _avg_exact(col: str) -> F.Column:
    """Mean of non-NULL values, summed as a decimal so that the result does
    not depend on the order rows reach the aggregate."""
    return F.try_divide(F.sum(F.col(col).cast("decimal(30,6)")).cast("double"),
                        F.count(F.col(col)))


def community_summary(risk: DataFrame) -> DataFrame:
    """Per community: sellers, mean score, HIGH count; position by mean."""
    summary = (risk.where(F.col("louvain_community").isNotNull())
               .groupBy("louvain_community")
               .agg(F.count(F.lit(1)).alias("seller_count"),
                    _avg_exact("risk_score").alias("avg_risk"),
                    F.count_if(F.col("risk_level") == "HIGH").alias("high_count")))
    order = [F.col("avg_risk").desc_nulls_last(), F.col("louvain_community").asc()]
    ranked = with_global_position(summary, order)
    return ranked.select("position", "louvain_community", "seller_count", "avg_risk",
                         "high_count")


def top_communities(risk: DataFrame, n: int = 15) -> DataFrame:
    summary = (risk.where(F.col("louvain_community").isNotNull())
               .groupBy("louvain_community")
               .agg(F.count(F.lit(1)).alias("seller_count"),
                    F.coalesce(_avg_exact("risk_score"), F.lit(0.0)).alias("avg_risk"),
                    F.count_if(F.col("risk_level") == "HIGH").alias("high_count")))
    order = [F.col("avg_risk").desc(), F.col("louvain_community").asc()]
    top = top_n_with_position(summary, order, n)
    return top.select("position", "louvain_community", "seller_count", "avg_risk",
                      "high_count")


def community_members(risk: DataFrame) -> DataFrame:
    """Sorted member ids per community. One output row holds the whole
    community, so a very large community makes one large row."""
    return (risk.where(F.col("louvain_community").isNotNull())
            .groupBy("louvain_community")
            .agg(F.array_sort(F.collect_list("node_id")).alias("members"))
            .select("louvain_community", "members",
                    F.size("members").cast("long").alias("member_count")))


def first_names(risk: DataFrame, key: str = "wcc_entity", n: int = 3,
                sep: str = " | ") -> DataFrame:
    """First ``n`` seller names per group by score (NULL last), then id.

    ``row_number() <= n`` is planned with a partial per-task group limit
    before the shuffle, so even a group holding a large share of all sellers
    sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(*score_order())
    top = (risk.where(F.col(key).isNotNull())
           .select(key, "node_id", "seller_name", "risk_score")
           .withColumn("_rn", F.row_number().over(w))
           .where(F.col("_rn") <= n))
    names = (top.groupBy(key)
             .agg(F.array_sort(F.collect_list(F.struct("_rn", "seller_name"))).alias("_l")))
    return names.select(key, F.array_join(F.transform("_l", lambda x: x["seller_name"]), sep)
                        .alias("names"))


def ring_summary(risk: DataFrame, names: int = 3) -> DataFrame:
    """Entities with more than one account: accounts, flags, mean return
    rate and first names; position by flag count, then entity."""
    groups = (risk.where(F.col("wcc_entity").isNotNull())
              .groupBy("wcc_entity")
              .agg(F.count(F.lit(1)).alias("accounts"),
                   F.coalesce(F.sum("fraud_flag"), F.lit(0)).cast("long").alias("fraud_count"),
                   _avg_exact("return_rate").alias("avg_return"))
              .where(F.col("accounts") > 1))
    labelled = groups.join(first_names(risk, "wcc_entity", names), "wcc_entity", "left")
    order = [F.col("fraud_count").desc(), F.col("wcc_entity").asc()]
    ranked = with_global_position(labelled, order)
    return ranked.select("position", "wcc_entity", "accounts", "fraud_count", "avg_return",
                         F.coalesce("names", F.lit("")).alias("names"))


def ring_count(risk: DataFrame) -> DataFrame:
    multi = (risk.where(F.col("wcc_entity").isNotNull()).groupBy("wcc_entity")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    return multi.agg(F.count(F.lit(1)).alias("ring_count"))


def score_quantiles(risk: DataFrame, probabilities=(0.5, 0.9, 0.99),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles (rank error at most 1/accuracy of N)."""
    probs = [float(p) for p in probabilities]
    q = risk.agg(F.percentile_approx("risk_score", F.array(*[F.lit(p) for p in probs]),
                                     accuracy).alias("_q"))
    return (q.select(F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "probability"),
                     "_q")
            .select("probability", F.col("_q")[F.col("_i")].alias("score")))
