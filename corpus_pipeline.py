"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a table, which is written as
Parquet and read again for the next stage.  All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import benchmark_hits
from shoplens.llm.near_duplicates import near_duplicates
from shoplens.llm.packing import pack
from shoplens.llm.repetition import repetition_measures
from shoplens.llm.secrets import find_secrets, masked
from shoplens.session import materialize


def drop_repetitive(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are long enough and do not repeat themselves."""
    good = repetition_measures(docs.withColumn("document", F.struct(*docs.columns)).select("document", "text"))
    return good.where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each id; rows without an id stay."""
    copies = near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id"))
    named = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.join(benchmark_hits(docs, items).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep every document, with each secret replaced by a mark."""
    found, _ = find_secrets(docs)
    text = masked(F.col("text"), F.col("spans"))
    clean = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
        clean = clean.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece."""
    return pack(docs)


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
