"""Day-by-day figures that streams keep right as rows arrive, change or come late.

* ``kpi_history_stream`` keeps the headline figures of the risk table for every day. Each
  seller's state holds from its day to that of the next one. A batch takes the old course of
  the sellers it touches out of the daily changes and puts the new one in; all other
  sellers are left alone. Days are in UTC. A seller's level is judged with the ranks in
  force when its row arrives.
* ``warehouse_reach_stream`` keeps a distinct-count sketch of the sellers of every warehouse
  and day, and merges seven of them for each day that new orders bear on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from ringscope.functions.scoring import nan_to_null, raw_risk_score, risk_level
from ringscope.operators.util import materialize
from ringscope.sources import schemas
from ringscope.sources.keyed import KeyedTable, batch_number
from ringscope.sources.tables import read_stream
from ringscope.sources.versioned import has_tag, publish, read_latest
from ringscope.streaming.feeds import _trigger

FIGURES = schemas.KPI_HISTORY.names[1:]
# Sketches of 2^14 registers are off by 0.8% on average, so a twentieth is six times that.
SKETCH_BITS = 14
WINDOW_DAYS = 7


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def _moves(states: DataFrame, sign: int) -> DataFrame:
    """Two rows for each state: it comes on its day and goes when the seller's next one comes."""
    until = F.lead("day").over(Window.partitionBy("node_id").orderBy("day"))
    ends = F.array(F.struct("day", F.lit(sign).alias("change")),
                   F.struct(F.col("until").alias("day"), F.lit(-sign).alias("change")))
    return (states.withColumn("until", until)
            .select(F.inline(ends), "risk_level", "fraud_flag", "bank_account").where("day is not null"))


def _pair_changes(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """By account and day: the ``change`` of its holders with the new rows, and how the number
    of pairs (``pairs``) changes against what the stored ``holders`` gave."""
    stored = holders.join(accounts.select("bank_account").distinct(), "bank_account", "left_semi")
    days = (stored.select("bank_account", "day", F.col("change").alias("was"), F.lit(0).alias("more"))
            .unionByName(accounts.select("bank_account", "day", F.lit(0).alias("was"), F.col("change").alias("more")))
            .groupBy("bank_account", "day").agg(F.sum("was").alias("was"), F.sum(F.col("was") + F.col("more")).alias("change")))
    by_day = Window.partitionBy("bank_account").orderBy("day")

    def pairs(change: str) -> Column:
        held = F.sum(change).over(by_day)
        return (held * (held - 1) / 2).cast("long")

    return (days.withColumn("gap", pairs("change") - pairs("was"))
            .select("bank_account", "day", "change", (F.col("gap") - F.lag("gap", 1, 0).over(by_day)).alias("pairs")))


def _history(changes: DataFrame) -> DataFrame:
    """Running totals of the daily ``changes``, also for days without any."""
    days = (changes.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
            .select(F.explode(F.sequence("first", "last")).alias("day")))
    # One row for each day, however many sellers there are.
    upto = Window.orderBy("day")
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(f).over(upto), F.lit(0)).cast("long").alias(f) for f in FIGURES])


def _states_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/states", "states", ["node_id", "day"], schemas.SELLER_STATES)


def _holders_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/holders", "holders", ["bank_account", "day"], schemas.ACCOUNT_HOLDERS)


def _updated(spark: SparkSession, root: str, new: DataFrame) -> dict[str, DataFrame]:
    """The history with the ``new`` states, the daily changes it adds up, and the changed
    numbers of holders."""
    old = materialize(_states_table(spark, root).read().join(new.select("node_id").distinct(), "node_id", "left_semi"))
    after = old.join(new.select("node_id", "day"), ["node_id", "day"], "left_anti").unionByName(new)
    moves = materialize(_moves(old, -1).unionByName(_moves(after, 1))
                        .groupBy("day", "risk_level", "fraud_flag", "bank_account").agg(F.sum("change").alias("change")))
    accounts = (moves.where("bank_account is not null").groupBy("bank_account", "day")
                .agg(F.sum("change").alias("change")))
    holders = materialize(_pair_changes(_holders_table(spark, root).read(), accounts))

    def of_level(level: str) -> Column:
        return F.when(F.col("risk_level") == level, F.col("change")).otherwise(0)

    parts = [moves.select("day", F.col("change").alias("total_sellers"), of_level("HIGH").alias("high_count"),
                          of_level("MEDIUM").alias("medium_count"), of_level("LOW").alias("low_count"),
                          (F.coalesce("fraud_flag", F.lit(0)) * F.col("change")).alias("confirmed_fraud"),
                          F.lit(0).alias("suspicious_pairs")),
             holders.select("day", *[F.lit(0).alias(f) for f in FIGURES[:-1]], F.col("pairs").alias("suspicious_pairs"))]
    stored = read_latest(spark, root, "daily_changes")
    every = parts[0].unionByName(parts[1])
    every = every if stored is None else every.unionByName(stored)
    changes = materialize(every.groupBy("day").agg(*[F.sum(f).cast("long").alias(f) for f in FIGURES]))
    return {"daily_changes": changes, "changed_holders": holders.select(*schemas.ACCOUNT_HOLDERS.names), "kpi_history": _history(changes)}


def kpi_history_stream(spark: SparkSession, root: str, ranks: DataFrame, out_root: str, checkpoint: str,
                       available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keep the history under ``out_root`` current with the seller feed; see :func:`read_kpi_history`.

    A version of the history is published before the tables it was computed from take the
    batch in, so a batch that is run again neither counts twice nor gets lost."""
    columns = [c for c in schemas.SELLERS.names if c not in ("node_id", "loaded_at")]
    # The last row of each seller and day, ties decided as for current sellers.
    latest = (read_stream(spark, root, "sellers").withColumn("day", utc_day("loaded_at")).groupBy("node_id", "day")
              .agg(F.max(F.struct("loaded_at", *columns)).alias("last")))
    ranks = ranks.select("node_id", nan_to_null("pagerank").alias("pagerank"))
    score = raw_risk_score(nan_to_null("return_rate"), F.col("pagerank"), F.col("fraud_flag"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        number = batch_number(spark, out_root, batch_id)
        new = materialize(batch.select("node_id", "day", "last.*").join(ranks, "node_id", "left")
                          .withColumn("risk_level", risk_level(score)).select(*schemas.SELLER_STATES.names))
        if new.isEmpty():
            return
        if not has_tag(spark, out_root, number):
            publish(spark, out_root, _updated(spark, out_root, new), tag=number)
        _states_table(spark, out_root).append(new, number)
        _holders_table(spark, out_root).append(read_latest(spark, out_root, "changed_holders"), number)

    writer = (latest.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_kpi_history(spark: SparkSession, out_root: str) -> DataFrame:
    """One row for each day from the first loaded row to the last; none before any row."""
    history = read_latest(spark, out_root, "kpi_history")
    return spark.createDataFrame([], schemas.KPI_HISTORY) if history is None else history


def _sketches_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/sketches", "sketches", ["dst", "day"], schemas.DAILY_SKETCHES)


def _reach_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/reach", "reach", ["node_id", "day"], schemas.WAREHOUSE_REACH)


def warehouse_reach_stream(spark: SparkSession, root: str, out_root: str, checkpoint: str,
                           available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Keep the number of sellers by warehouse and seven days under ``out_root`` current with
    the order feed; see :func:`read_warehouse_reach`."""
    daily = (read_stream(spark, root, "seller_orders").groupBy("dst", utc_day("loaded_at").alias("day"))
             .agg(F.hll_sketch_agg("src", SKETCH_BITS).alias("sellers")))
    windows = F.explode(F.sequence("day", F.date_add("day", WINDOW_DAYS - 1))).alias("day")

    def apply(batch: DataFrame, batch_id: int) -> None:
        number = batch_number(spark, out_root, batch_id)
        new = materialize(batch)
        sketches = _sketches_table(spark, out_root)
        sketches.append(new, number)
        touched = new.select("dst", windows).distinct()
        reach = (sketches.read().join(new.select("dst").distinct(), "dst", "left_semi").select("dst", windows, "sellers")
                 .join(touched, ["dst", "day"], "left_semi").groupBy("dst", "day")
                 .agg(F.hll_sketch_estimate(F.hll_union_agg("sellers")).alias("approx_sellers")))
        _reach_table(spark, out_root).append(reach.withColumnRenamed("dst", "node_id"), number)

    writer = (daily.writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def read_warehouse_reach(spark: SparkSession, out_root: str, warehouses: DataFrame) -> DataFrame:
    """Sellers that shipped to each of the ``warehouses`` in the seven days up to each day, as far
    as orders have arrived. Days without any seller have no row."""
    last = _sketches_table(spark, out_root).read().agg(F.max("day").alias("last day"))
    # One row; the join is a broadcast of it.
    return (_reach_table(spark, out_root).read().where("approx_sellers > 0")
            .join(warehouses.select("node_id").distinct(), "node_id", "left_semi")
            .crossJoin(last).where(F.col("day") <= F.col("last day")).drop("last day"))
