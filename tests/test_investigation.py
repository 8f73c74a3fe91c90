"""Investigation operators on small hand-worked tables; all rows are made up for the test."""

import pytest

from pyspark.sql import functions as F
from ringscope.operators.fraud_model import fraud_probability
from ringscope.operators.util import materialize
from ringscope.plans.inputs import current
from ringscope.sources.tables import read_table


def test_own_flag_has_no_part_in_probability(spark, data_root):
    root = f"{data_root}/sf0.001"
    sellers = materialize(current(spark, root))
    orders = read_table(spark, root, "seller_orders")
    changed = sellers.where("fraud_flag = 0").agg(F.min("node_id")).first()[0]
    flipped = sellers.withColumn("fraud_flag", F.when(F.col("node_id") == changed, 1).otherwise(F.col("fraud_flag")))
    before, after = ({r.node_id: r.probability for r in fraud_probability(rows, orders).collect()}
                     for rows in (sellers, flipped))
    assert before.keys() == {r.node_id for r in sellers.select("node_id").collect()}
    assert all(0 < p < 1 for p in before.values())
    assert before[changed] == after[changed]
    assert before != after


def test_probability_without_confirmed_cases(spark, data_root):
    root = f"{data_root}/sf0.001"
    sellers = current(spark, root).withColumn("fraud_flag", F.lit(None).cast("long"))
    found = fraud_probability(sellers, read_table(spark, root, "seller_orders").limit(0)).select("probability").distinct()
    assert [r.probability for r in found.collect()] == [0.5]
