"""From crawled documents to packed training sequences, one stage after another.

Each stage is a function of ``(spark, docs, folder)``. Its result is stored as Parquet and
read again as the next stage's documents. All stages but the last keep the columns of
``documents`` and decide only which rows, or which of their lines, go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.tables import table
from strata.llm.decontamination import with_leaks
from strata.llm.fingerprints import near_duplicates
from strata.llm.languages import identify_languages, learn_languages
from strata.llm.line_filter import drop_site_boilerplate
from strata.llm.packing import pack_documents, word_tokenizer
from strata.llm.staging import staged


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a letter and texts unlike every labelled language."""
    judged = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), learn_languages(docs))
    return judged.where("NOT rejected").select("doc.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts the lines that a source repeats from page to page, and counts characters anew."""
    cleaned = drop_site_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and documents without an id."""
    groups = near_duplicates(docs)
    later = staged(groups.where("doc_id != component_id").select("doc_id"), "pipeline-near-duplicates")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return with_leaks(docs, table(spark, folder, "benchmark")).where(F.size("leaks") == 0).drop("leaks")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of 2048 tokens."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_boilerplate),
    ("near_dedup", one_of_each_group),
    ("decontamination", without_benchmark_items),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
