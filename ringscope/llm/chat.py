"""Conversations as training windows within a token budget.

Running sums of turn tokens cut every conversation into spans of whole turns. A
window is one span, behind the system turn that opens the conversation and the last
turns before the span, as far as the history budget allows. Only assistant turns
of the span itself are targets: what a window repeats carries no loss, so every
assistant turn is a target exactly once.

The text of a turn stands between control marks, ``<|turn|>role<|text|>text<|end|>``.
Where a role or text has ``<|`` itself, a backslash is put between the two
characters, one more than may be there already; ``unescape`` takes it out again.

A null role or text is empty. Turns with the same number are ordered by role and
text, and those without a number come last. A turn longer than the budget is a window of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SPAN_TOKENS = 1024
HISTORY_TOKENS = 512
# Tokens of the marks and the role around a text.
TURN_OVERHEAD = 4


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def n_tokens(text: Column) -> Column:
    """Words and symbols of a text, an estimate that needs no tokenizer."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")) + TURN_OVERHEAD


def training_windows(turns: DataFrame, *, span: int = SPAN_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    """One row for each window of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): ``conv_id``, ``window`` (its order), ``text``, ``tokens``,
    ``n_repeated`` (turns that stand in an earlier window too) and ``loss``,
    the target spans as ``start`` and ``length`` in characters of ``text``."""
    if history > span:
        raise ValueError("the history budget may not exceed that of a span")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    end = F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    placed = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
              .withColumn("tokens", n_tokens(F.col("text")).cast("long"))
              .withColumns({"end": end, "number": F.row_number().over(in_order)})
              .withColumn("start", F.col("end") - F.col("tokens"))
              .withColumn("opens", (F.col("number") == 1) & (F.col("role") == "system"))
              # Turns within one stretch of the budget form a span. One that crosses
              # into the next stretch is a span between the two.
              .withColumn("window", 2 * F.floor(F.col("start") / span)
                          + (F.floor((F.col("end") - 1) / span) > F.floor(F.col("start") / span)).cast("int")))
    starts = placed.groupBy("conv_id", "window").agg(F.min("start").alias("from"), F.min("number").alias("first"))
    own = placed.select("conv_id", "window", "number", "role", "text", "tokens", F.lit(False).alias("repeated"))
    # A turn can be history of the spans that begin within the history budget after it.
    near = F.sequence(2 * F.floor(F.col("end") / span), 2 * F.floor((F.col("start") + history) / span) + 1)
    again = (placed.where(~F.col("opens") & (F.floor((F.col("start") + history) / span)
                                             >= F.floor(F.col("end") / span)))
             .select("conv_id", F.explode(near).alias("window"), "number", "role", "text", "tokens", "start", "end")
             .join(starts, ["conv_id", "window"])
             .where((F.col("end") <= F.col("from")) & (F.col("start") >= F.col("from") - history)))
    opening = (placed.where("opens").drop("window", "start", "end")
               .join(starts.where("first > 1"), "conv_id"))
    repeated = [r.select("conv_id", "window", "number", "role", "text", "tokens", F.lit(True).alias("repeated"))
                for r in (again, opening)]
    head = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"))
    marked = (own.unionAll(repeated[0]).unionAll(repeated[1])
              .select("conv_id", "window", "tokens", F.struct(
                  "number", "repeated", head.alias("head"), escape(F.col("text")).alias("text"),
                  (~F.col("repeated") & (F.col("role") == "assistant")).alias("target")).alias("t")))
    windows = marked.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("t")).alias("turns"), F.sum("tokens").alias("tokens"))
    after = F.length(F.lit("<|end|>"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def add(state: Column, t: Column) -> Column:
        text_at = state.at + F.length(t["head"])
        target = F.array(F.struct(text_at.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct((text_at + F.length(t["text"]) + after).alias("at"),
                        F.when(t["target"], F.concat(state.loss, target)).otherwise(state.loss).alias("loss"))

    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit("<|end|>"))), "").alias("text"),
        "tokens", F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.aggregate("turns", begin, add, lambda s: s.loss).alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Digest of every conversation as its windows tell it: ``n_turns``, the
    hash of all roles and texts, the length and hash of all target text, and
    the characters of all windows."""
    turns = F.slice(F.split("text", r"<\|end\|>"), F.col("n_repeated") + 1,
                    F.size(F.split("text", r"<\|end\|>")) - 1 - F.col("n_repeated"))
    told = F.transform(turns, lambda t: F.concat(
        unescape(F.regexp_extract(t, r"(?s)^<\|turn\|>(.*?)<\|text\|>", 1)), F.lit("\n"),
        unescape(F.regexp_extract(t, r"(?s)<\|text\|>(.*)$", 1)), F.lit("\n")))
    targets = F.transform("loss", lambda x: unescape(F.substring(F.col("text"), x.start + 1, x.length)))
    parts = windows.select("conv_id", F.length("text").alias("chars"), F.struct(
        "window", F.size(turns).alias("n"), F.array_join(told, "").alias("told"),
        F.array_join(targets, "").alias("targets")).alias("w"))
    whole = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("chars").alias("chars"))
    loss = F.array_join("w.targets", "")
    return whole.select(
        "conv_id", F.aggregate("w.n", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_turns"),
        F.sha2(F.array_join("w.told", ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back."""
    return read_back(training_windows(turns))
