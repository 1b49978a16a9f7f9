"""From raw documents to packed training sequences.

Each stage takes (session, documents, folder of input tables) and works on all
that the one before it kept. :func:`run` writes every stage's result into the
session's shared folder before the next one reads it, so a lost executor costs
a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.packing import pack_documents, tokenizer_path
from retail_mart.llm.quality import apply_quality_rules
from retail_mart.llm.simhash import group_near_copies
from retail_mart.llm.suffixes import remove_repeats
from retail_mart.llm.tasks import read_documents
from retail_mart.llm.toxicity import score_toxicity, train
from retail_mart.session import materialize


ROW = "pipeline_row"  # column with the number of a row


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own in each row, in the order of
    their ids; null ids come last.

    Ids that are unique serve as they are. Where some repeat or are null, the
    documents are written once with new numbers. Stages pass the column on, so
    only the first one has to look.
    """
    if ROW in docs.columns:
        return docs
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(ROW, F.col("doc_id").cast("long"))
    # Many rows may share an id: their place in the input lets the sort spread them.
    placed = docs.withColumn(ROW, F.monotonically_increasing_id()).orderBy(F.col("doc_id").asc_nulls_last(), ROW)
    return materialize(placed.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def by_row(docs: DataFrame) -> DataFrame:
    """Number and text of each row, as input of an operator."""
    return docs.select(F.col(ROW).alias("doc_id"), "text")


def keep(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose row number is a ``doc_id`` of ``found``."""
    return docs.join(found.select(F.col("doc_id").alias(ROW)), ROW, "left_semi").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    docs = numbered(docs)
    return keep(docs, score_toxicity(by_row(docs), train(docs, labels)).where("score < 0.5"))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    docs = numbered(docs)
    return keep(docs, apply_quality_rules(by_row(docs)).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document, by id, of each near-duplicate group."""
    docs = numbered(docs)
    return keep(docs, group_near_copies(by_row(docs)).where("doc_id = component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    docs = numbered(docs)
    left = remove_repeats(by_row(docs), keep_text=True).select(F.col("doc_id").alias(ROW), F.col("text").alias("left"))
    cut = docs.drop("text").join(left, ROW).withColumnRenamed("left", "text")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences from what is left, with their token ids."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
