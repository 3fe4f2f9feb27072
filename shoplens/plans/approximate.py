"""One-pass estimates for when exact answers cost too much.

They use Spark's mergeable sketches (``percentile_approx``'s quantile summary
and HyperLogLog++ in ``approx_count_distinct``), which combine map-side and
never hold a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary size: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.005


def approx_payment_threshold(complete: DataFrame, q: float = 0.99,
                             accuracy: int = ACCURACY) -> DataFrame:
    """Estimated ``q`` quantile of amount, with the exact number of rows it covers."""
    return complete.agg(
        F.percentile_approx("amount", q, accuracy).cast("double").alias("threshold"),
        F.count(F.lit(1)).alias("rows_in"))


def approx_rfm_quartiles(rfm: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Estimated quartile edges of recency and monetary over customers."""
    probs = [0.25, 0.5, 0.75]
    edges = rfm.agg(
        F.percentile_approx(F.col("recency").cast("double"), probs, accuracy).alias("recency"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("monetary"))
    p = F.array(*[F.lit(x) for x in probs])
    rows = edges.select(F.explode(F.array(
        F.struct(F.lit("recency").alias("measure"), F.arrays_zip(p.alias("p"), F.col("recency").alias("edge")).alias("z")),
        F.struct(F.lit("monetary").alias("measure"), F.arrays_zip(p.alias("p"), F.col("monetary").alias("edge")).alias("z")),
    )).alias("m"))
    return (rows.select("m.measure", F.explode("m.z").alias("pe"))
            .select("measure", F.col("pe.p").alias("p"), F.col("pe.edge").alias("edge")))


def approx_monthly_customers(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and exact rows per calendar month."""
    month = F.trunc(F.col("purchased_at").cast("date"), "month")
    return clean.groupBy(month.alias("month")).agg(
        F.approx_count_distinct("email", rsd).alias("customers"),
        F.count(F.lit(1)).alias("rows"))


def heavy_skus(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """SKUs on at least ``share`` of all order lines (null SKUs excluded), in one pass.

    The catalog's SKU domain is small, so per-SKU counts combined map-side are
    as cheap as a frequency sketch and exact; the total comes from the same
    grouped result.
    """
    counts = (lines.where(F.col("sku").isNotNull())
              .groupBy("sku").agg(F.count(F.lit(1)).alias("lines")))
    total = counts.agg(F.sum("lines").alias("_n"))
    return (counts.crossJoin(total)
            .where(F.col("lines") >= F.lit(share) * F.col("_n"))
            .select("sku", "lines"))
