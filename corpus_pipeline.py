"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, and all but the last return
the columns of ``documents``. Each result is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import jobs, mixing, packing, quality, repeats, simhash
from tierline.llm.common import written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier passes."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = jobs.quality_model(docs, labels)
    scored = quality.score_quality(docs, model, score="_score")
    return scored.where(F.col("_score") >= jobs.LEAST_QUALITY).drop("_score")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, by a row number given for this stage."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows, doc_id="_row")
    first = groups.where(F.col("_row") == F.col("component_id")).select("_row")
    return rows.join(first, "_row", "left_semi").drop("_row")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that several places share; documents left without a word go."""
    kept = repeats.remove_repeats(docs).where((F.col("n_words") > F.col("n_removed")) | (F.col("n_removed") == 0))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return kept.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars"))).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of scarce languages until each language has its share of the tokens."""
    model = mixing.fit_rates(docs, docs, jobs.LANGUAGE_WEIGHTS, domain="lang")
    rated = mixing.with_rates(docs, model)
    return rated.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its sequence and place there."""
    return packing.pack(packing.token_pieces(docs, jobs.vocabulary()))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
