"""Mix sources to target token counts by entropy balancing.

Each source has a target, a number of tokens. Among all document rates that meet
the targets, the ones that depart least from the given base rates (in relative
entropy, by token) are the base rates times exp(tilt of the source). The tilts
solve a convex dual problem, which Newton steps solve for all sources at once:
every step sums the tokens and slopes of each source in Spark.

Rates become whole copies. The whole part of a rate is taken anyway. Of the
documents with a fractional part, a source takes one more copy in the order of
(hash of the key / fractional part) until its target is reached, and then the one
document that fills the rest best. The order depends on keys alone, so a rerun
gives the same mix. No document is taken more than ``cap`` times.

A null text has no tokens. Documents without a source form a source of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringscope.llm.text import SPACED_WORD
from ringscope.operators.util import StepTables

CAP = 3
MAX_STEPS = 100
SLICES = 1024


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def weighted_targets(steps: StepTables, sources: DataFrame, cap: int = CAP) -> DataFrame:
    """Adds ``target``: all tokens shared out by ``weight``. Where a share is
    above ``cap`` times the source's ``tokens`` it stops there, and the excess
    goes to the others by weight."""
    limit = F.col("tokens") * cap
    at = sources.withColumn("full", F.lit(False))
    while True:
        total = at.agg(F.sum("tokens").alias("tokens"), F.sum(F.when(F.col("full"), limit)).alias("full"),
                       F.sum(F.when(~F.col("full"), F.col("weight"))).alias("weight")).first()
        unit = ((total.tokens or 0) - (total.full or 0)) / (total.weight or 1)
        at = steps.write(at.withColumn("was", F.col("full"))
                         .withColumn("full", F.col("full") | (F.col("weight") * unit > limit)))
        if at.where("full and not was").isEmpty():
            return at.select(*sources.columns, F.when(F.col("full"), limit.cast("double"))
                             .otherwise(F.col("weight") * unit).alias("target"))
        at = at.drop("was")


def _tilts(steps: StepTables, sized: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """``source`` and ``tilt``. Documents with equal source and base rate have
    equal rates, so the steps run on their summed tokens."""
    cells = steps.write(sized.groupBy("source", "base").agg(F.sum("size").alias("tokens")).where("tokens > 0"))
    state = targets.select("source", "target", F.lit(0.0).alias("tilt"), F.lit(-50.0).alias("low"),
                           F.lit(50.0).alias("high"))
    rate = F.col("base") * F.exp("tilt")
    same = F.col("s.source").eqNullSafe(F.col("c.source"))
    for _ in range(MAX_STEPS):
        sums = (state.alias("s").join(cells.alias("c"), same, "left")
                .groupBy("s.source", "target", "tilt", "low", "high")
                .agg(F.coalesce(F.sum(F.col("tokens") * F.least(rate, F.lit(float(cap)))), F.lit(0.0)).alias("got"),
                     F.coalesce(F.sum(F.when(rate < cap, F.col("tokens") * rate)), F.lit(0.0)).alias("slope"),
                     F.coalesce(F.sum("tokens"), F.lit(0)).alias("most")))
        gap = F.col("target") - F.col("got")
        done = (F.abs(gap) <= 1e-9 * F.col("target")) | (F.col("most") == 0)
        newton = F.col("tilt") + F.try_divide(gap, F.col("slope"))
        # Past the cap the dual is flat; a step that leaves the known bounds is halved instead.
        state = steps.write(
            sums.withColumn("low", F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("high")).otherwise(F.col("tilt")))
            .withColumn("next", F.when(done, F.col("tilt"))
                        .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", F.col("next").alias("tilt"), "low", "high", done.alias("done")))
        if state.where("not done").isEmpty():
            return state.select("source", "target", "tilt")
    raise RuntimeError(f"no document rates meet the targets after {MAX_STEPS} Newton steps")


def with_copies(docs: DataFrame, targets: DataFrame, *, key: str = "doc_id", source: str = "source",
                size: str = "size", base: Column | None = None, cap: int = CAP,
                into: str = "copies") -> DataFrame:
    """Adds the column ``into``: how many times the mix takes each document.

    ``targets``: ``source`` and ``target`` in the units of ``size``, at most
    ``cap`` times what the source has. ``base``: the rate a document would
    have without targets, such as a quality weight; 1 by default.
    """
    steps = StepTables(docs.sparkSession, "mixing")
    base = F.lit(1.0) if base is None else base
    draw = F.shiftrightunsigned(F.xxhash64(F.col(key)), 11) / float(1 << 53)
    sized = steps.write(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                                    F.col(size).alias("size"), base.alias("base"), draw.alias("draw")))
    tilts = _tilts(steps, sized, targets, cap).withColumnRenamed("source", "of")

    def rate(base: Column, draw: Column, tilt: Column) -> tuple[Column, Column]:
        """Whole part of a rate, and the place in the order of further copies."""
        rate = F.least(base * F.exp(tilt), F.lit(float(cap)))
        whole = F.floor(rate + 1e-7)
        return whole, F.when(rate - whole > 1e-7, draw / (rate - whole))

    same = F.col("source").eqNullSafe(F.col("of"))
    whole, place = rate(F.col("base"), F.col("draw"), F.col("tilt"))
    # A place is at most 1 for the expected number of copies, and rarely needs to be above.
    placed = (sized.where("size > 0").join(tilts, same)
              .select("source", "target", "id", "size", whole.alias("whole"), place.alias("place"))
              .withColumn("slice", F.least(F.floor(F.col("place") * SLICES), F.lit(2 * SLICES))))

    # The slice of the order in which a source reaches its target, then the place in that slice.
    slices = placed.groupBy("source", "target", "slice").agg(
        F.sum("size").alias("size"), F.sum(F.col("whole") * F.col("size")).alias("taken"),
        F.max("place").alias("place"))
    by_source = Window.partitionBy("source")
    upto = F.sum(F.when(F.col("slice").isNotNull(), F.col("size"))).over(by_source.orderBy("slice"))
    fits = F.col("upto") <= F.col("room")
    reached = steps.write(
        slices.withColumn("room", F.col("target") - F.sum("taken").over(by_source)).withColumn("upto", upto)
        .where("slice is not null").groupBy(F.col("source").alias("of"), "room")
        .agg(F.max(F.when(fits, F.col("place"))).alias("end"), F.max(F.when(fits, F.col("upto"))).alias("filled"),
             F.min(F.when(~fits, F.col("slice"))).alias("next"))
        .fillna({"end": -1.0, "filled": 0}))
    inside = (placed.join(reached, same).where("slice = next")
              .withColumn("upto", F.col("filled") + F.sum("size").over(by_source.orderBy("place", "id")))
              .where(fits).groupBy("source").agg(F.max("place").alias("last"), F.max("upto").alias("more")))
    ends = steps.write(reached.join(inside, same, "left").select(
        "of", F.coalesce("last", "end").alias("end"), (F.col("room") - F.coalesce("more", "filled")).alias("room")))
    miss = F.abs(F.col("size") - F.col("room"))
    filler = (placed.join(ends, same).where((F.col("place") > F.col("end")) & (miss < F.col("room")))
              .groupBy("source").agg(F.min(F.struct(miss.alias("miss"), "id")).alias("best")))
    plan = steps.write(
        tilts.join(ends.withColumnRenamed("of", "source"), same, "left").drop("source").join(filler, same, "left")
        .select(F.struct("of", "tilt", "end", F.col("best.id").alias("filler")).alias("mixing plan")))

    chosen = F.col("mixing plan")
    whole, place = rate(base, draw, chosen.tilt)
    more = F.coalesce((place <= chosen.end) | (F.col(key) == chosen.filler), F.lit(False))
    return (docs.join(plan, F.col(source).eqNullSafe(chosen.of), "left")
            .select(*[f"`{c}`" for c in docs.columns],
                    (F.coalesce(whole, F.lit(0)) + more.cast("long")).alias(into)))


def ranked_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """``source``, ``tokens`` and ``weight``: 1, 2, 3 and again for the
    sources by name, those without a name last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("tokens"))
    # One row for each source, however many documents there are.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % cycle + 1)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that the mix takes of every document."""
    steps = StepTables(spark, "mixed-documents")
    docs = steps.write(spark.read.parquet(f"{tables_dir}/documents.parquet")
                       .select("doc_id", "source", n_words(F.col("text")).alias("size")))
    targets = weighted_targets(steps, steps.write(ranked_weights(docs)))
    per_source = targets.select(F.col("source").alias("of"), F.col("tokens").alias("source_size"), "target")
    return (with_copies(docs, targets).join(per_source, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_corpus(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the
    number of the ``copy``. Documents that have such a column keep it, and the
    number goes into ``copy_2``, or the next name that is free."""
    taken = {c.lower() for c in docs.columns}
    name = next(n for n in ("copy", *(f"copy_{i}" for i in range(2, len(taken) + 3))) if n not in taken)
    sized = docs.withColumn("size of text", n_words(F.col("text")))
    steps = StepTables(docs.sparkSession, "mix-corpus")
    sizes = steps.write(sized.select("source", F.col("size of text").alias("size")))
    targets = weighted_targets(steps, steps.write(ranked_weights(sizes)))
    return (with_copies(sized, targets, size="size of text", into="copies in mix").where("`copies in mix` > 0")
            .withColumn(name, F.explode(F.sequence(F.lit(1), F.col("copies in mix"))))
            .drop("size of text", "copies in mix"))
