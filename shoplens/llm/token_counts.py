"""Exact token counts of a corpus for every context limit, from one histogram of lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tokens import encode, vocabulary_folder


def length_histogram(docs: DataFrame, text_col: str = "text", by: str = "lang", folder: str | None = None) -> DataFrame:
    """Number of documents (``n_docs``) of each encoded length (``tokens``) and value of ``by``.

    A null text has 0 tokens; rows with a null ``by`` are a group of their own.  Counts are
    combined before the shuffle, so a group may hold any share of the rows.
    """
    folder = vocabulary_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(encode(folder, t.as_py())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], ["by", "tokens"])

    lengths = docs.select(F.col(by).cast("string").alias("by"), F.col(text_col).alias("text")).mapInArrow(
        run, "by string, tokens long")
    return lengths.groupBy("by", "tokens").agg(F.count(F.lit(1)).alias("n_docs")).withColumnRenamed("by", by)


def context_limits(histogram: DataFrame, by: str = "lang", step: int = 1024) -> DataFrame:
    """What each context limit keeps; one row for each length in the histogram, taken as the limit.

    * ``n_longer`` and ``tokens_longer``: documents over the limit, and all their tokens;
    * ``kept_tokens``: tokens left when every document is cut at the limit;
    * ``total_tokens`` of the group, and ``share_within``: the share of documents that fit,
      so the limit is the quantile of that share.

    Between two lengths, ``kept_tokens`` grows by ``n_longer`` per token.  Sums over longer
    documents are taken within steps of ``step`` tokens and over whole steps, so no
    task holds the full histogram.
    """
    cell = histogram.withColumn("step", F.floor(F.col("tokens") / step)).withColumn(
        "n_tokens", F.col("tokens") * F.col("n_docs"))
    later = Window.partitionBy(by).orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(by)
    steps = cell.groupBy(by, "step").agg(F.sum("n_docs").alias("d"), F.sum("n_tokens").alias("t")).select(
        F.col(by).alias("_by"), F.col("step").alias("_step"),
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(every).alias("all_docs"), F.sum("t").over(every).alias("total_tokens"))
    longer = Window.partitionBy(by, "step").orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = (cell.withColumn("near_docs", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
              .withColumn("near_tokens", F.coalesce(F.sum("n_tokens").over(longer), F.lit(0)))
              .join(steps, F.col(by).eqNullSafe(F.col("_by")) & (F.col("step") == F.col("_step"))))
    n_longer, tokens_longer = F.col("near_docs") + F.col("later_docs"), F.col("near_tokens") + F.col("later_tokens")
    return summed.select(
        by, F.col("tokens").alias("context_limit"), "n_docs", n_longer.alias("n_longer"),
        tokens_longer.alias("tokens_longer"),
        (F.col("total_tokens") - tokens_longer + n_longer * F.col("tokens")).alias("kept_tokens"), "total_tokens",
        (1 - n_longer / F.col("all_docs")).alias("share_within"))
