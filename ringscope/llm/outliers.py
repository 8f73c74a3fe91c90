"""Quality rules: documents whose text statistics are outliers for their language
and source.

Every document gets a vector of transformed statistics. For every language and
source, the minimum covariance determinant (Rousseeuw and Van Driessen, 1999)
estimates centre and covariance from the three quarters of the documents that lie
closest together, so that junk cannot stretch the estimate that should expose it.
Documents far from the centre by Mahalanobis distance are rejected.

A document whose language and source have fewer than ``MIN_GROUP`` documents is judged
by the estimate of its whole language, and one of a rare language by that of all
documents. A null text has no words; its statistics are 0. A null language or source
is a group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.operators.util import StepTables

WINDOW = 5
# Ten documents for each statistic.
MIN_GROUP = 40
CORE = 0.75
# Fall of the log determinant below which a group's estimate counts as settled.
SETTLED = 0.02
# Squared distance beyond which a document is an outlier. Text statistics have
# heavier tails than the normal distribution, whose 0.999999 quantile is 33.
CUTOFF = 40.0
# Median of the squared distance of normal vectors with four components.
NORMAL_MEDIAN = 3.357

# Each statistic with the least standard deviation it is given, since most of
# them are 0 for most documents. The constants added below the fraction bars keep
# short texts, whose shares vary by chance, near the centre.
STATISTICS = {
    "word_length": (lambda: (F.col("word_chars") + 250) / (F.col("n_words") + 50), 0.1),
    "symbols": (lambda: F.col("n_symbols") / (F.col("word_chars") + 250), 0.01),
    "repeated_lines": (lambda: F.col("n_dup_lines") / (F.col("n_lines") + 10), 0.04),
    "repeated_words": (lambda: F.col("n_repeat_words") / (F.col("n_words") + 50), 0.04),
}
_NAMES = list(STATISTICS)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often a
    nested function reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words_in_repeated_windows(words: Column) -> Column:
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))).otherwise(
            F.array().cast("array<long>"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeated(marks: Column) -> Column:
        """Starts of the windows that equal a neighbour in hash order."""
        return F.array_sort(F.transform(F.filter(
            marks, lambda m, i: F.coalesce(m.h == F.get(marks, i - 1).h, F.lit(False))
            | F.coalesce(m.h == F.get(marks, i + 1).h, F.lit(False))), lambda m: m.at))

    return _once(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        _once(F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))),
              lambda marks: _once(repeated(marks), covered))))


def text_statistics(text: Column) -> Column:
    """Struct of counts over a whole text; words are parted by ASCII white space."""
    text = F.coalesce(text, F.lit(""))
    space = " \t\n\v\f\r"
    solid = F.translate(text, space, "")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, space, "") != "")
    by_words = _once(words, lambda w: F.struct(F.size(w).alias("n"), _words_in_repeated_windows(w).alias("repeated")))
    by_lines = _once(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    return F.struct(by_words.alias("words"), by_lines.alias("lines"), F.length(solid).alias("word_chars"),
                    (F.length(solid) - F.length(F.translate(solid, "#*$%&|<>", ""))).alias("n_symbols"))


def _distance() -> Column:
    """Squared Mahalanobis distance: forward substitution with the triangular
    factor ``l_i_j`` of the covariance."""
    solved: list[Column] = []
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def _estimates(groups: DataFrame) -> DataFrame:
    """Centre, Cholesky factor and log determinant from the means ``m_i`` and
    the mean products ``p_i_j`` of a group."""
    for i, j in _PAIRS:
        value = F.col(f"p_{i}_{j}") - F.col(f"m_{i}") * F.col(f"m_{j}")
        if i == j:
            value = F.greatest(value, F.lit(0.0)) + STATISTICS[_NAMES[i]][1] ** 2
        for k in range(j):
            value = value - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(value) if i == j else value / F.col(f"l_{j}_{j}"))
    spread = sum((F.log(f"l_{i}_{i}") for i in range(1, len(_NAMES))), F.log("l_0_0"))
    return groups.select("group", *[f"m_{i}" for i in range(len(_NAMES))],
                         *[f"l_{i}_{j}" for i, j in _PAIRS], spread.alias("spread"))


def _moments(rows: DataFrame) -> DataFrame:
    return rows.groupBy("group").agg(
        *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(_NAMES)],
        *[F.avg(F.col(_NAMES[i]) * F.col(_NAMES[j])).alias(f"p_{i}_{j}") for i, j in _PAIRS])


def with_distance(steps: StepTables, rows: DataFrame) -> DataFrame:
    """Adds ``distance``, squared and scaled so that its median is that of
    normal data, to rows with a ``group`` and the ``STATISTICS``."""
    medians = rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5, 1000).alias(n) for n in _NAMES])
    state = steps.write(_estimates(medians.select(
        "group", *[F.col(n).alias(f"m_{i}") for i, n in enumerate(_NAMES)],
        *[(F.col(_NAMES[i]) * F.col(_NAMES[j])).alias(f"p_{i}_{j}") for i, j in _PAIRS])))
    least = state.select("group", F.lit(math.inf).alias("least"))
    # Ends by itself: the least determinant falls with every further step, and the floors of
    # the deviations bound it from below.
    while True:
        # Keep the closest share of each group and estimate from it alone.
        near = rows.join(state, "group").withColumn("distance", _distance())
        limits = steps.write(near.groupBy("group").agg(F.percentile_approx("distance", CORE, 1000).alias("limit")))
        core = near.join(limits, "group").where("distance <= limit").select("group", *_NAMES)
        state = steps.write(_estimates(_moments(core)))
        reached = steps.write(state.join(least, "group").select(
            "group", F.least("least", "spread").alias("least"), (F.col("spread") < F.col("least") - SETTLED).alias("fell")))
        if reached.where("fell").isEmpty():
            break
        least = reached.drop("fell")
    near = rows.join(state, "group").withColumn("distance", _distance())
    scale = steps.write(near.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("median")))
    # Where half of a group is alike the floor of the deviations decides, not the median.
    return (near.join(scale, "group").withColumn(
        "distance", F.col("distance") / F.greatest(F.col("median") / NORMAL_MEDIAN, F.lit(1.0)))
        .select(*rows.columns, "distance"))


def _grouped(steps: StepTables, counted: DataFrame) -> DataFrame:
    """The rows with the ``group`` that judges them. A group that stands in for
    small ones also gets its other rows, not ``judged``, to estimate from."""
    # A group's name says which values are null; the empty name is for all documents.
    pair, lang = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang"))
    pairs = counted.groupBy(pair.alias("pair"), lang.alias("of")).agg(F.count("*").alias("n"))
    langs = pairs.groupBy("of").agg(F.sum("n").alias("in_lang"), F.min("n").alias("least"))
    sizes = steps.write(pairs.join(langs, "of"))
    small, rare = F.col("n") < MIN_GROUP, F.col("in_lang") < MIN_GROUP
    own = F.when(~small, F.col("pair")).when(~rare, F.col("of")).otherwise("")
    needed = [F.when(~rare & (F.col("least") < MIN_GROUP), F.col("of"))]
    if not sizes.where(rare).isEmpty():
        needed.append(F.lit(""))
    groups = sizes.select("pair", own.alias("own"), F.explode(F.array_distinct(F.array_compact(
        F.array(own, *needed)))).alias("group"))
    return (counted.withColumn("pair", pair).join(groups, "pair")
            .withColumn("judged", F.col("group") == F.col("own")).drop("pair", "own", "lang", "source"))


def quality_rules(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source", cutoff: float = CUTOFF) -> DataFrame:
    """Text statistics of every row, whether they fail fixed rules (fewer than
    ten words, or over a fifth of them in repeated windows), and ``kept``:
    false for those and for outliers."""
    steps = StepTables(docs.sparkSession, "quality-rules")
    counted = steps.write(
        docs.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(source).alias("source"),
                    text_statistics(F.col(text)).alias("s"))
        .select("id", "lang", "source", F.col("s.words.n").cast("long").alias("n_words"),
                F.col("s.word_chars").cast("long").alias("word_chars"),
                F.col("s.n_symbols").cast("long").alias("n_symbols"),
                F.col("s.lines.n").cast("long").alias("n_lines"),
                (F.col("s.lines.n") - F.col("s.lines.distinct")).cast("long").alias("n_dup_lines"),
                F.col("s.words.repeated").cast("long").alias("n_repeat_words")))
    rows = steps.write(_grouped(steps, counted).withColumns({n: make() for n, (make, _) in STATISTICS.items()}))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (with_distance(steps, rows).where("judged")
            .select(F.col("id").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & (F.col("distance") <= cutoff)).alias("kept"), "distance"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality rules over all documents."""
    return quality_rules(spark.read.parquet(f"{tables_dir}/documents.parquet"))
