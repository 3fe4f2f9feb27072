"""Launch measures over calendar periods, for several groupings at once, quiet periods included."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.plans.kpis import PERIOD_STEPS, SUM

# Levels of the business, each with the column that names its groups (None: one group).
LEVELS = {"shop": None, "type": "product_type", "product": "product_id"}
GROUP = ["level", "name", "currency", "grain"]
MEASURES = {"net_revenue": SUM, "gross_margin": SUM, "quantity_sold": "long"}


def at_levels(levels: Mapping[str, str | None]) -> Column:
    """One (level, name) for each level; explode it to group rows by all of them in one pass."""
    return F.array(*[F.struct(F.lit(level).alias("level"), (F.col(c) if c else F.lit(None)).cast("string").alias("name"))
                     for level, c in levels.items()])


def _per_grain(column: Column, grains: Sequence[str]) -> Column:
    return F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, column).cast("date").alias("period")) for g in grains])


def performance_over_time(sales: DataFrame, levels: Mapping[str, str | None] = LEVELS,
                          grains: Sequence[str] = tuple(PERIOD_STEPS)) -> DataFrame:
    """Revenue, margin and units of every group in every period, beside the period just before.

    A group has a row for each period from its first with lines to the last in which any
    group has lines; periods without lines count 0.  Days are summed first, so the levels and
    grains multiply days and not lines.
    """
    names = [c for c in levels.values() if c]
    daily = sales.groupBy(*names, "currency", F.to_date("created_at").alias("day")).agg(
        F.sum("net").alias("net"), F.sum("cost").alias("cost"), F.sum("total_quantity").alias("quantity"))
    rows = (daily.withColumn("at", F.explode(at_levels(levels))).withColumn("p", F.explode(_per_grain(F.col("day"), grains)))
            .select("at.*", "currency", "p.*", "net", "cost", "quantity"))
    zero = F.lit(0).cast(SUM)
    sums = rows.groupBy(*GROUP, "period").agg(
        F.coalesce(F.sum("net"), zero).cast(SUM).alias("net_revenue"),
        (F.coalesce(F.sum("net"), zero) - F.coalesce(F.sum("cost"), zero)).cast(SUM).alias("gross_margin"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity_sold"))

    last = sales.agg(F.max(F.to_date("created_at"))).first()[0]
    step = F.coalesce(*[F.when(F.col("grain") == g, F.expr(f"sequence(first, date_trunc('{g}', date'{last}')::date, {PERIOD_STEPS[g]})"))
                        for g in grains]) if last else F.array().cast("array<date>")
    quiet = sums.groupBy(*GROUP).agg(F.min("period").alias("first")).select(*GROUP, F.explode(step).alias("period"))
    quiet = quiet.select("*", *[F.lit(0).cast(kind).alias(m) for m, kind in MEASURES.items()])
    whole = sums.unionByName(quiet).groupBy(*GROUP, "period").agg(
        *[F.sum(m).cast(kind).alias(m) for m, kind in MEASURES.items()])

    before = Window.partitionBy(*GROUP).orderBy("period")
    whole = whole.withColumn("prev_net_revenue", F.coalesce(F.lag("net_revenue").over(before), zero))
    change = (F.col("net_revenue") - F.col("prev_net_revenue")).cast("double") / F.col("prev_net_revenue").cast("double")
    return whole.select(*GROUP, "period", *MEASURES, "prev_net_revenue",
                        F.when(F.col("prev_net_revenue") != 0, change).alias("net_change_pct"))
