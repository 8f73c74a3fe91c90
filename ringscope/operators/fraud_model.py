"""Fraud probabilities learned from confirmed cases.

Logistic regression over what is known about a seller: its return rate and age, how many
sellers share its account, and how its orders went. Sellers are dealt to folds, and each
fold is judged by a model that was fitted to the others. So no seller's own flag has a
part in its probability, and a wrong flag can't confirm itself.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.functions.scoring import nan_to_null
from ringscope.operators.util import materialize

FOLDS = 5
TRAITS = ["return_rate", "no_return_rate", "age", "no_age", "shares_account", "holders",
          "has_orders", "orders", "returned", "detoured", "delay"]


def seller_traits(current: DataFrame, orders: DataFrame) -> DataFrame:
    """``node_id``, ``fraud_flag`` and the numbers that the model reads, none of them NULL.
    A missing value counts as 0 and is marked by a number of its own."""
    holders = (current.where(F.col("bank_account").isNotNull())
               .groupBy("bank_account").agg(F.count("*").alias("held_by")))
    shipped = orders.groupBy(F.col("src").alias("node_id")).agg(
        F.count("*").alias("n"), F.avg("return_claimed").alias("returned"),
        F.avg("route_deviation").alias("detoured"), F.avg("delivery_delay").alias("delay"))
    rate = nan_to_null("return_rate")
    held_by, n = F.coalesce("held_by", F.lit(1)), F.coalesce("n", F.lit(0))
    traits = {"return_rate": rate, "no_return_rate": rate.isNull(),
              "age": F.log1p(F.greatest("reg_days_ago", F.lit(0))), "no_age": F.col("reg_days_ago").isNull(),
              "shares_account": held_by > 1, "holders": F.log(held_by), "has_orders": n > 0,
              "orders": F.log1p(n), "returned": F.col("returned"), "detoured": F.col("detoured"),
              "delay": F.col("delay")}
    return (current.join(holders, "bank_account", "left").join(shipped, "node_id", "left")
            .select("node_id", "fraud_flag", *[F.coalesce(traits[t].cast("double"), F.lit(0.0)).alias(t) for t in TRAITS]))


def fraud_probability(current: DataFrame, orders: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``(node_id, fraud_flag, probability)`` for every current seller. Sellers with a flag of
    0 or 1 are learned from. Where the other folds hold only one kind, or none, the probability
    is their share of flagged sellers, as if one more of each kind were known."""
    rows = seller_traits(current, orders).withColumns({
        "fold": F.pmod(F.xxhash64("node_id"), F.lit(folds)).cast("int"),
        "label": F.when(F.col("fraud_flag").isin(0, 1), F.col("fraud_flag")).cast("double")})
    rows = materialize(VectorAssembler(inputCols=TRAITS, outputCol="traits").transform(rows)
                       .select("node_id", "fraud_flag", "fold", "label", "traits", *TRAITS))
    known = {r.fold: (r.n, r.flagged or 0) for r in rows.groupBy("fold").agg(
        F.count("label").alias("n"), F.sum("label").alias("flagged")).collect()}
    model = LogisticRegression(featuresCol="traits", regParam=1e-3, maxIter=50)
    judged = []
    for fold in range(folds):
        own = rows.where(F.col("fold") == fold)
        n, flagged = (sum(v[i] for f, v in known.items() if f != fold) for i in (0, 1))
        if 0 < flagged < n:
            fitted = model.fit(rows.where((F.col("fold") != fold) & F.col("label").isNotNull()))
            sums = [F.col(t) * float(w) for t, w in zip(TRAITS, fitted.coefficients)]
            chance = 1 / (1 + F.exp(-sum(sums, F.lit(float(fitted.intercept)))))
        else:
            chance = F.lit((flagged + 1) / (n + 2))
        # Rounded, because sums over partitions may differ in their last digits.
        judged.append(own.select("node_id", "fraud_flag", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.round(chance, 9)))
                                 .alias("probability")))
    out = judged[0]
    for part in judged[1:]:
        out = out.unionByName(part)
    return out
