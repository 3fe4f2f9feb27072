"""Jobs over a corpus: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.decontamination import benchmark_hits
from shoplens.llm.near_duplicates import Similarity, near_duplicates
from shoplens.llm.packing import pack
from shoplens.llm.perplexity import classify_quality
from shoplens.llm.repetition import repetition_measures
from shoplens.llm.secrets import RULES, find_secrets, label
from shoplens.llm.token_counts import context_limits, length_histogram
from shoplens.llm.url_rules import judge_urls
from shoplens.llm.warc import read_archives, write_archives
from shoplens.session import checkpoint_root, reliable_checkpoint, unique_name


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, mixed by source."""
    return pack(read(spark, data_dir, "documents"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by near-equal sets of four-word shingles; the smallest id of a group stays."""
    found = near_duplicates(read(spark, data_dir, "documents"), rule=Similarity(words=4))
    return found.withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: numbers by kind and where they are."""
    found, _ = find_secrets(read(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in RULES]
    return found.select("doc_id", *counts, F.sha2(label(F.col("spans")), 256).alias("base_sha256"),
                        label(F.col("spans")).alias("spans"), "blob")


def text_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it is good enough to keep."""
    return repetition_measures(read(spark, data_dir, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return benchmark_hits(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back: payload digests, and which pages repeat another's."""
    folder = f"{checkpoint_root(spark)}/{unique_name('archives')}"
    return read_archives(write_archives(read(spark, data_dir, "pages"), folder))


def token_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that each context limit keeps, by language."""
    return context_limits(reliable_checkpoint(length_histogram(read(spark, data_dir, "documents"))))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the site policy, and pages without a rule by their aliases."""
    return judge_urls(read(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good and not toxic."""
    trusted = read(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return classify_quality(read(spark, data_dir, "documents"), trusted)
