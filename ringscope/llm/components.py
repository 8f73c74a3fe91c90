"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringscope.operators.util import StepTables


def smallest_reachable(steps: StepTables, links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that its links (``a``, ``b``)
    reach, for every id that has a link.

    Each round hands every id the smallest label among its neighbours, then
    follows labels once (the label of a label), which halves the distance
    that is left. It ends with the first round that changes nothing.
    """
    both = steps.write(links.select("a", "b").unionAll(links.select("b", "a")).toDF("id", "other"))
    labels = steps.write(both.groupBy("id").agg(F.min("other").alias("least"))
                         .select("id", F.least("id", "least").alias("component")))
    while True:
        heard = (both.join(labels.select(F.col("id").alias("other"), "component"), "other")
                 .groupBy("id").agg(F.min("component").alias("heard")))
        new = labels.join(heard, "id").select("id", "component", F.least("component", "heard").alias("next"))
        new = steps.write(new)
        jump = new.select(F.col("id").alias("next"), F.col("next").alias("further"))
        after = steps.write(new.join(jump, "next")
                            .select("id", F.least("next", "further").alias("component"),
                                    (F.least("next", "further") != F.col("component")).alias("changed")))
        labels = after.select("id", "component")
        if after.where("changed").isEmpty():
            return labels
