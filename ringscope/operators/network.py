"""The seller-warehouse network views: nodes, edges, degrees and samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.operators.graph import induced_edges
from ringscope.operators.ranking import top_n_with_position

NODE_COLUMNS = ["node_id", "node_type", "label", "city", "platform", "risk_level",
                "risk_score", "pagerank_score", "louvain_community"]


def edge_rollup(orders: DataFrame) -> DataFrame:
    """Total value and order count per (src, dst); NULL is a group value.

    Values carry two decimals, so they are summed as decimals: the total is
    exact and independent of the order in which rows are combined.
    """
    return (orders.groupBy("src", "dst")
            .agg(F.sum(F.col("order_value").cast("decimal(38,2)")).cast("double")
                 .alias("total_order_value"),
                 F.count(F.lit(1)).alias("order_count")))


def network_nodes(risk: DataFrame, warehouses: DataFrame, orders: DataFrame) -> DataFrame:
    """Typed nodes: sellers with risk attributes, warehouses, and untyped
    order endpoints that have neither row."""
    sellers = risk.select("node_id", F.lit("seller").alias("node_type"),
                          F.col("seller_name").alias("label"), "city", "platform",
                          "risk_level", "risk_score", "pagerank_score", "louvain_community")
    wh_ids = warehouses.select("node_id").where(F.col("node_id").isNotNull()).distinct()
    wh = (wh_ids.join(risk.select("node_id"), "node_id", "left_anti")
          .select("node_id", F.lit("warehouse").alias("node_type"),
                  F.concat(F.lit("WH-"), F.col("node_id").cast("string")).alias("label")))
    endpoints = (orders.select(F.explode(F.array("src", "dst")).alias("node_id"))
                 .where(F.col("node_id").isNotNull()).distinct())
    known = sellers.select("node_id").unionByName(wh.select("node_id"))
    unknown = endpoints.join(known, "node_id", "left_anti")
    return (sellers.unionByName(wh, allowMissingColumns=True)
            .unionByName(unknown, allowMissingColumns=True)
            .select(*NODE_COLUMNS))


def distinct_undirected_pairs(orders: DataFrame) -> DataFrame:
    """Distinct unordered {src, dst} pairs with both ends set and different."""
    return (orders.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                         & (F.col("src") != F.col("dst")))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def _network_ids(ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Ids of node tables and order ends; they may repeat."""
    return (ids.select("node_id").union(orders.select(F.explode(F.array("src", "dst"))))
            .where(F.col("node_id").isNotNull()))


def graph_size(ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Number of nodes, with or without a row in the node tables (``ids``), and
    of distinct undirected edges."""
    n = _network_ids(ids, orders).distinct().agg(F.count(F.lit(1)).alias("node_count"))
    e = distinct_undirected_pairs(orders).agg(F.count(F.lit(1)).alias("edge_count"))
    return n.crossJoin(e)


def approx_graph_size(ids: DataFrame, orders: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of both counts of :func:`graph_size`.

    They need no shuffle of ids or pairs, only one sketch per task; an unordered
    pair enters the sketch as one 64-bit hash of its ordered ends, which is
    cheaper than a struct.
    """
    n = _network_ids(ids, orders).agg(
        F.approx_count_distinct("node_id", rsd).cast("long").alias("approximate_nodes"))
    pair = F.when(F.col("src").isNotNull() & F.col("dst").isNotNull()
                  & (F.col("src") != F.col("dst")),
                  F.xxhash64(F.least("src", "dst"), F.greatest("src", "dst")))
    e = orders.agg(F.approx_count_distinct(pair, rsd).cast("long").alias("approximate_edges"))
    return n.crossJoin(e)


def warehouse_degrees(warehouses: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct sellers per warehouse (not orders); 0 without orders."""
    ids = warehouses.select("node_id").where(F.col("node_id").isNotNull()).distinct()
    deg = (orders.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
           .select("dst", "src").distinct()
           .groupBy(F.col("dst").alias("node_id")).agg(F.count(F.lit(1)).alias("degree")))
    return (ids.join(deg, "node_id", "left")
            .select("node_id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def approx_warehouse_degrees(warehouses: DataFrame, orders: DataFrame,
                             rsd: float = 0.01) -> DataFrame:
    """HyperLogLog distinct-seller estimate per warehouse with relative error ``rsd``.

    A sketch holds only as many entries as its warehouse has sellers until it is full, so
    many small warehouses take little memory.
    """
    ids = warehouses.select("node_id").where(F.col("node_id").isNotNull()).distinct()
    # The error of 2^k registers is 1.04 / sqrt(2^k); a sketch can have 2^4 to 2^21.
    k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    deg = (orders.where(F.col("dst").isNotNull())
           .groupBy(F.col("dst").alias("node_id"))
           .agg(F.hll_sketch_estimate(F.hll_sketch_agg("src", k)).alias("approx_sellers")))
    return (ids.join(deg, "node_id", "left")
            .select("node_id",
                    F.coalesce("approx_sellers", F.lit(0)).cast("long").alias("approx_sellers")))


def order_preview(orders: DataFrame, limit: int = 300) -> DataFrame:
    """First ``limit`` order edges by (src, dst, value NULL last)."""
    order = [F.col("src").asc(), F.col("dst").asc(), F.col("order_value").asc_nulls_last()]
    rows = orders.where(F.col("src").isNotNull() & F.col("dst").isNotNull()) \
        .select("src", "dst", "order_value")
    top = top_n_with_position(rows, order, limit)
    return top.select("position", "src", "dst", "order_value")


def top_risk_nodes(top_sellers: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Sampled sellers (score and rank default 0) plus every warehouse."""
    s = top_sellers.select("node_id", F.lit("seller").alias("node_type"),
                           F.col("seller_name").alias("name"), "city", "platform",
                           "risk_level",
                           F.coalesce("risk_score", F.lit(0.0)).alias("score"),
                           F.coalesce("pagerank_score", F.lit(0.0)).alias("pagerank"))
    wh = (warehouses.select("node_id").where(F.col("node_id").isNotNull()).distinct()
          .join(s.select("node_id"), "node_id", "left_anti")
          .select("node_id", F.lit("warehouse").alias("node_type")))
    return s.unionByName(wh, allowMissingColumns=True).select(
        "node_id", "node_type", "name", "city", "platform", "risk_level", "score", "pagerank")


def top_risk_edges(preview: DataFrame, nodes: DataFrame) -> DataFrame:
    """Previewed edges with both ends in the sample; limit applied first."""
    return induced_edges(preview.select("src", "dst"), nodes).select("src", "dst").distinct()


def ring_nodes(flagged: DataFrame, name_chars: int = 14) -> DataFrame:
    """Flagged sellers with names cut to ``name_chars`` characters."""
    return flagged.select("node_id",
                          F.substring("seller_name", 1, name_chars).alias("short_name"),
                          "louvain_community", "platform", "city")
