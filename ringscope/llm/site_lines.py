"""Boilerplate lines, found by how common they are on their own site.

For every site, the pages that contain a line are divided by all pages of the
site. Lines above a ratio are navigation, footers and the like, and are cut from
every page of that site. The same line may stay on other sites.

Pages with equal text count once, so a page that was stored many times doesn't
turn its own lines into boilerplate. Lines are compared without outer white
space. Empty lines stay. Pages without a site or text stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.operators.util import StepTables

RATIO = 0.1
# Every line of a single page is on all pages of its site; from two on the ratio decides.
MIN_PAGES = 2


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, *, site: str, text: str, ratio: float = RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and ``boilerplate``, the keys of its boilerplate lines.

    A site has at most (lines of an average page) / ``ratio`` of them, however
    many pages it has.
    """
    contents = (pages.where(F.col(site).isNotNull() & F.col(text).isNotNull())
                .select(F.col(site).alias("site"), F.xxhash64(text).alias("content"),
                        F.array_distinct(F.transform(
                            F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _line_key)).alias("lines"))
                .dropDuplicates(["site", "content"]))
    # The explicit null row counts the page itself.
    counted = (contents.select("site", F.explode(F.concat("lines", F.array(F.lit(None).cast("long")))).alias("line"))
               .groupBy("site", "line").agg(F.count("*").alias("n")))
    common = counted.where(F.col("line").isNotNull() & (F.col("n") >= min_pages))
    totals = counted.where("line is null").select("site", F.col("n").alias("pages"))
    return (common.join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, *, site: str = "source", text: str = "text",
                     ratio: float = RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """The rows of ``pages`` with boilerplate lines cut from ``text``."""
    found = StepTables(pages.sparkSession, "site-lines").write(
        boilerplate_lines(pages, site=site, text=text, ratio=ratio, min_pages=min_pages))
    found = found.toDF("site of lines", "boilerplate of site")
    kept = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains("boilerplate of site", _line_key(x)))
    return (pages.join(found, F.col(site) == F.col("site of lines"), "left")
            .withColumn(text, F.when(F.col("boilerplate of site").isNull(), F.col(text))
                        .otherwise(F.array_join(kept, "\n")))
            .select(*[f"`{c}`" for c in pages.columns]))


def visible_lines(html: Column) -> Column:
    """Text of an HTML page, one line for each block element."""
    text = F.regexp_replace(html, r"(?s)<(?:((?i:script|style))\b.*?</(?i:\1)\s*>|!--.*?-->)", "")
    text = F.regexp_replace(text, r"\s*+</?(?i:p|div|br|li|ul|ol|nav|h[1-6]|article|header|footer|section"
                                  r"|table|tr|title|body)\b[^>]*+>\s*+", "\n")
    text = F.regexp_replace(text, r"</?[A-Za-z!][^>]*+>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.btrim(F.regexp_replace(text, r"\n{2,}+", "\n"), F.lit(" \t\n\v\f\r"))


def _n_lines(text: Column) -> Column:
    return F.when(F.coalesce(text, F.lit("")) == "", 0).otherwise(F.size(F.split(text, "\n")))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every web page without the boilerplate lines of its host."""
    pages = StepTables(spark, "page-text").write(
        spark.read.parquet(f"{tables_dir}/pages.parquet")
        .select("page_id", F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1)).alias("host"),
                visible_lines(F.col("html")).alias("text"))
        .withColumn("n_lines", _n_lines(F.col("text"))))
    return (drop_boilerplate(pages, site="host")
            .withColumn("n_dropped", F.col("n_lines") - _n_lines(F.col("text"))))
