"""Prepare a training corpus from raw documents.

Every stage works on what the one before it kept. It is written as Parquet and
read again in between, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringscope.llm.decontamination import drop_contaminated
from ringscope.llm.mixing import mix_corpus
from ringscope.llm.near_duplicates import drop_near_duplicates
from ringscope.llm.quality import reject_low_quality
from ringscope.llm.site_lines import drop_boilerplate
from ringscope.operators.util import StepTables


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier, trained on ``labels``, rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return reject_low_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that are common within their source."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a passage with a benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their targets."""
    return mix_corpus(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", cut_boilerplate),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    steps = StepTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = steps.write(stage(spark, docs, sf_dir))
    return docs
