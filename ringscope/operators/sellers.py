"""Seller state and the identity (shared bank account) graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.functions.scoring import nan_to_null
from ringscope.operators.util import DEFAULT_BROADCAST_ROWS, shuffled_if_large

SELLER_COLUMNS = ["node_id", "seller_name", "platform", "city", "gst_number",
                  "bank_account", "return_rate", "reg_days_ago", "fraud_flag",
                  "loaded_at"]


def current_sellers(sellers: DataFrame, key: str = "node_id",
                    version_col: str = "loaded_at") -> DataFrame:
    """Latest row per seller from the insert-only seller feed.

    One row per ``node_id``: the row with the greatest ``loaded_at``; whole
    rows are replaced, never merged column by column. The maximum of a struct
    led by ``loaded_at`` is an ordinary aggregate, so it is combined map-side
    before the shuffle (a seller reloaded many times costs one partial row
    per task) and remaining ties resolve deterministically.
    """
    cols = [c for c in sellers.columns if c != key]
    ordered = [version_col] + [c for c in cols if c != version_col]
    latest = (sellers.groupBy(key)
              .agg(F.max(F.struct(*ordered)).alias("_latest")))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def shared_attribute_pairs(current: DataFrame, key: str = "bank_account",
                           out_col: str = "shared_bank",
                           hot_group_rows: int = 20_000,
                           rows_per_bucket: int = 5_000,
                           max_hot_groups: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every unordered pair of sellers with the same non-NULL ``key`` value.

    Output ``(src, dst, <out_col>)`` with ``src < dst``; a value held by k
    sellers gives k(k-1)/2 rows. Values compare as exact text and NULL never
    matches.

    The pairs of one value are quadratic in its holders, so a value held by
    very many sellers would put all of its pairs into one join task. Such
    hot values are found with a map-side combined count; their holders are
    spread over ``b`` hash buckets and the self-join runs on
    ``(value, left bucket, right bucket)``, which splits the value's pairs
    over ``b*b`` tasks while still producing each pair exactly once. Values
    below the threshold join on the value alone.
    """
    holders = (current.where(F.col(key).isNotNull())
               .select(F.col("node_id"), F.col(key).alias("_k")))
    hot = (holders.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > hot_group_rows)
           .select("_k", F.ceil(F.col("_n") / rows_per_bucket)
                   .cast("int").alias("_b")))
    n_hot = hot.count()
    if n_hot == 0:
        left = holders.select(F.col("_k"), F.col("node_id").alias("src"))
        right = holders.select(F.col("_k"), F.col("node_id").alias("dst"))
        pairs = left.join(right, "_k").where(F.col("src") < F.col("dst"))
        return pairs.select("src", "dst", F.col("_k").alias(out_col))

    hot_side = F.broadcast(hot) if n_hot <= max_hot_groups else hot
    spread = (holders.join(hot_side, "_k", "left")
              .withColumn("_b", F.coalesce(F.col("_b"), F.lit(1)))
              .withColumn("_mine", F.pmod(F.xxhash64("node_id"), F.col("_b"))
                          .cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("_b") - 1))
    left = spread.select("_k", F.col("node_id").alias("src"),
                         F.col("_mine").alias("_lb"), every.alias("_rb"))
    right = spread.select("_k", F.col("node_id").alias("dst"),
                          every.alias("_lb"), F.col("_mine").alias("_rb"))
    pairs = (left.join(right, ["_k", "_lb", "_rb"])
             .where(F.col("src") < F.col("dst")))
    return pairs.select("src", "dst", F.col("_k").alias(out_col))


def shared_attribute_pair_count(current: DataFrame, key: str = "bank_account",
                                name: str = "row_count") -> DataFrame:
    """Number of pairs that :func:`shared_attribute_pairs` returns, from the
    number of holders alone; one row."""
    held = current.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    pairs = F.floor(F.col("_n") * (F.col("_n") - 1) / 2).cast("long")
    return held.agg(F.coalesce(F.sum(pairs), F.lit(0)).alias(name))


def identity_star_edges(current: DataFrame, key: str = "bank_account") -> DataFrame:
    """Linear-size identity edges: each holder of a value linked to the
    value's smallest holder.

    They connect exactly the same sellers as the quadratic pair list, so
    connected components over them equal components over the pairs.
    """
    holders = current.where(F.col(key).isNotNull()).select("node_id", key)
    roots = holders.groupBy(key).agg(F.min("node_id").alias("_root"))
    return (holders.join(shuffled_if_large(roots, current.count()), key)
            .where(F.col("node_id") != F.col("_root"))
            .select(F.col("_root").alias("src"), F.col("node_id").alias("dst")))


def lifetime_links(sellers: DataFrame, keys: tuple[str, ...] = ("bank_account", "gst_number")) -> DataFrame:
    """Edges between sellers that ever had the same account or tax id, over all versions of
    their rows: each seller with the smallest id that had the value. Spaces, tabs, line breaks
    and the case of ASCII letters don't matter; NULL and blank values link nothing."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def spelt(key: str):
        return F.translate(key, upper + " \t\r\n", upper.lower())

    values = F.explode(F.array(*[F.struct(F.lit(k).alias("key"), spelt(k).alias("value")) for k in keys]))
    held = (sellers.where(F.col("node_id").isNotNull()).select("node_id", values.alias("v"))
            .select("node_id", "v.*").where("value != ''").distinct())
    first = held.groupBy("key", "value").agg(F.min("node_id").alias("src"))
    return (held.join(first, ["key", "value"]).where("node_id != src")
            .select("src", F.col("node_id").alias("dst")).distinct())


def seller_graph_nodes(current: DataFrame) -> DataFrame:
    """Narrow seller node table read by the graph jobs."""
    return current.select("node_id", nan_to_null("return_rate").alias("return_rate"),
                          "reg_days_ago", "fraud_flag")
