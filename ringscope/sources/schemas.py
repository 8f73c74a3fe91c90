"""Declared schemas of the base, feature and derived tables.

Sellers and warehouses are the nodes of one graph and share one id space;
orders are edges from a seller to a warehouse. Every id is a 64-bit integer,
flags stay numeric because they are summed and multiplied, and money and
rates are doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, TS = T.LongType(), T.DoubleType(), T.StringType(), T.TimestampType()
DAY, BYTES = T.DateType(), T.BinaryType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SELLERS = _schema(
    ("node_id", L), ("seller_name", S), ("platform", S), ("city", S),
    ("gst_number", S), ("bank_account", S), ("return_rate", D),
    ("reg_days_ago", L), ("fraud_flag", L), ("loaded_at", TS))

WAREHOUSES = _schema(
    ("node_id", L), ("warehouse_name", S), ("city", S), ("pin_code", S))

SELLER_ORDERS = _schema(
    ("src", L), ("dst", L), ("order_id", S), ("order_value", D),
    ("delivery_delay", L), ("return_claimed", L), ("route_deviation", L),
    ("loaded_at", TS))

LOGISTICS = _schema(
    ("src", L), ("dst", L), ("courier", S), ("transit_days", L),
    ("loss_count", L))

SELLER_PAGERANK = _schema(("node_id", L), ("pagerank", D))
SELLER_COMMUNITIES = _schema(("node_id", L), ("community", L))
SELLER_WCC = _schema(("node_id", L), ("component", L))

FRAUD_ALERT_LOG = _schema(
    ("alert_time", TS), ("seller_node_id", L), ("seller_name", S),
    ("risk_score", D), ("risk_level", S), ("city", S), ("platform", S),
    ("wcc_entity", L), ("louvain_community", L), ("alert_type", S))

SHARED_BANK_PAIRS = _schema(("src", L), ("dst", L), ("shared_bank", S))

RISK = _schema(
    ("node_id", L), ("seller_name", S), ("platform", S), ("city", S),
    ("return_rate", D), ("fraud_flag", L), ("bank_account", S),
    ("pagerank_score", D), ("louvain_community", L), ("wcc_entity", L),
    ("risk_score", D), ("risk_level", S))

# Tables behind the figures by day.
SELLER_STATES = _schema(("node_id", L), ("day", DAY), ("risk_level", S), ("fraud_flag", L), ("bank_account", S))
ACCOUNT_HOLDERS = _schema(("bank_account", S), ("day", DAY), ("change", L))
KPI_HISTORY = _schema(
    ("day", DAY), ("total_sellers", L), ("high_count", L), ("medium_count", L), ("low_count", L),
    ("confirmed_fraud", L), ("suspicious_pairs", L))
DAILY_SKETCHES = _schema(("dst", L), ("day", DAY), ("sellers", BYTES))
WAREHOUSE_REACH = _schema(("node_id", L), ("day", DAY), ("approx_sellers", L))

BASE_TABLES = {
    "sellers": SELLERS,
    "warehouses": WAREHOUSES,
    "seller_orders": SELLER_ORDERS,
    "logistics": LOGISTICS,
}

TABLES = {
    **BASE_TABLES,
    "seller_pagerank": SELLER_PAGERANK,
    "seller_communities": SELLER_COMMUNITIES,
    "seller_wcc": SELLER_WCC,
    "fraud_alert_log": FRAUD_ALERT_LOG,
    "shared_bank_pairs": SHARED_BANK_PAIRS,
}

# Primary keys of the base tables; rows without one are quarantined on load.
PRIMARY_KEYS = {"sellers": "node_id", "warehouses": "node_id"}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
