"""Reports over payment rows and customer profiles beyond the profile itself.

Data-quality views of the export (spellings that merge, lines delivered
twice), retention cohorts, journey transitions and segment migration.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import normalize_email, wall_time
from shoplens.plans import customers as cust
from shoplens.session import materialize

LONGEST = 2**31 - 1   # no path is too long


def monetary_bins(customers: DataFrame) -> DataFrame:
    """The monetary bin edges behind m_score, with customers per score.

    One row per distinct edge (a single row with the minimum when k = 0);
    ``customers`` counts customers whose m_score equals the row's bin.
    """
    spark = customers.sparkSession
    k, edges = cust.monetary_edges(customers)
    per_score = customers.groupBy(cust.monetary_score(k, edges).alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"))
    rows = [(i, float(e), k) for i, e in enumerate(edges)]
    frame = spark.createDataFrame(rows, "bin int, edge double, k int")
    return (frame.join(F.broadcast(per_score), "bin", "left")
            .select("bin", "edge", "k", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def email_variants(tx: DataFrame) -> DataFrame:
    """Normalised addresses that more than one raw spelling merges into."""
    rows = tx.where(F.col("email").isNotNull()).select(
        F.col("email").alias("raw"), normalize_email("email").alias("email"))
    return (rows.groupBy("email").agg(
        F.count_distinct("raw").alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("raw")).alias("spellings"))
        .where(F.col("variants") >= 2))


def payment_duplicates(tx: DataFrame) -> DataFrame:
    """Export lines whose row_id occurs more than once, and whether the copies agree.

    Copies are compared by a SHA-256 digest of all their columns, so the shuffle carries no whole lines.
    """
    values = [F.col(c).cast("string") for c in tx.columns]
    # The length before each value keeps ("ab", "c") apart from ("a", "bc").
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    whole = F.unhex(F.sha2(F.concat(*sized), 256))
    return (tx.groupBy("row_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct(whole) == 1).alias("identical"),
        F.min("amount").alias("amount"))
        .where(F.col("copies") > 1))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Monthly cohorts by first purchase and how many come back in each later month."""
    month = F.trunc(F.col("purchased_at").cast("date"), "month")
    active = clean.select("email", month.alias("month")).distinct()
    first = active.groupBy("email").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = F.months_between("month", "cohort").cast("int")
    counts = (active.join(first, "email")
              .groupBy("cohort", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(sizes, "cohort")
            .withColumn("retention", F.col("active") / F.col("cohort_size"))
            .select("cohort", "months_since", "active", "cohort_size", "retention"))


def journey_transitions(clean: DataFrame) -> DataFrame:
    """Counts of product type -> next product type over customers' ordered rows.

    Steps within a day come from the rows of that customer and day; the last row of a day is
    handed to the customer's next day.  A customer with very many rows is thus spread over
    as many groups as there are days.
    """
    rows = clean.select("email", F.to_date("purchased_at").alias("day"), "purchased_at", "row_id",
                        F.coalesce("product_type", F.lit("")).alias("to_type"))
    within = Window.partitionBy("email", "day").orderBy("purchased_at", "row_id")
    placed = rows.withColumns({"from_type": F.lag("to_type").over(within), "later": F.lead("to_type").over(within)})
    days = placed.groupBy("email", "day").agg(
        F.max(F.when(F.col("from_type").isNull(), F.col("to_type"))).alias("to_type"),
        F.max(F.when(F.col("later").isNull(), F.col("to_type"))).alias("last"))
    handed = days.withColumn("from_type", F.lag("last").over(Window.partitionBy("email").orderBy("day")))
    columns = ["email", "from_type", "to_type"]
    steps = placed.select(*columns).union(handed.select(*columns)).where("from_type is not null")
    return (steps.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_type", "to_type").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("customers")))


def needed_steps(journey: list[str], longest: int) -> list[str]:
    """``journey`` without steps that no path of up to ``longest`` steps needs.

    Followed as early as possible, a path reaches a step after some least number of steps; followed backwards
    from the end, it does too.  A step is needed only if both numbers fit into one path.  The way back counts
    only the steps that are kept.
    """
    if len(journey) <= longest:
        return journey

    def least(since: dict[str, int], step: str) -> dict[str, int]:
        """For each type, the least number from its last step on, once ``step`` is passed."""
        here = since.get(step, 0) + 1
        return {s: min(n, here) for s, n in since.items()} | {step: here}

    since, ahead = {}, []
    for step in journey:
        since = least(since, step)
        ahead.append(since[step])
    since, kept = {}, []
    for step, x in zip(reversed(journey), reversed(ahead)):
        if x + since.get(step, 0) < longest + 1:
            since = least(since, step)
            kept.append(step)
    return kept[::-1]


def _cut_journeys(journeys: DataFrame, longest: int) -> DataFrame:
    """``journeys`` with only the needed steps in the last column."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = batch.column(batch.num_columns - 1)
            if (pc.max(pc.list_value_length(steps)).as_py() or 0) > longest:
                cut = pa.array([needed_steps(s, longest) for s in steps.to_pylist()], steps.type)
                batch = pa.RecordBatch.from_arrays([*batch.columns[:-1], cut], schema=batch.schema)
            yield batch

    return journeys.mapInArrow(run, journeys.schema)


def purchase_paths(clean: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Paths of two or more product types that at least ``min_share`` of all customers follow.

    A customer follows a path if its types occur in this order among their purchases,
    whatever lies between them.  Paths are grown type by type with PrefixSpan, and only from
    paths that are common enough themselves.  No such path is longer than the journeys of that many customers,
    so a very long journey is first cut to the steps that paths of this length need, day by day and then as a whole.
    """
    bought = materialize(clean.groupBy("email", "product_type").agg(F.count(F.lit(1)).alias("n")), "bought")
    total = bought.agg(F.count_distinct("email")).first()[0]
    least = math.ceil(round(min_share * total, 6))                # customers
    schema = "path array<string>, customers long, share double"
    if not total:
        return clean.sparkSession.createDataFrame([], schema)
    common = F.broadcast(bought.where("product_type is not null").groupBy("product_type").agg(
        F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least))
    lengths = bought.join(common, "product_type").groupBy("email").agg(F.sum("n").alias("steps")).groupBy("steps").agg(
        F.count(F.lit(1)).alias("customers"))
    reached = F.sum("customers").over(Window.orderBy(F.desc("steps")))
    longest = lengths.withColumn("reached", reached).where(F.col("reached") >= least).agg(F.max("steps")).first()[0] or 0

    step = F.when(F.col("buyers").isNotNull(), F.struct("purchased_at", "row_id", "product_type"))
    days = clean.join(common, "product_type", "left").groupBy("email", F.to_date("purchased_at").alias("day")).agg(
        F.array_sort(F.collect_list(step))["product_type"].alias("steps"))
    whole = _cut_journeys(days, longest).groupBy("email").agg(
        F.flatten(F.array_sort(F.collect_list(F.struct("day", "steps")))["steps"]).alias("steps"))
    journeys = materialize(_cut_journeys(whole.select("steps"), longest).select(
        F.transform("steps", lambda s: F.array(s)).alias("sequence")), "journeys")
    # Half a customer below the limit, so that rounding can't lose a path that just reaches it.
    search = PrefixSpan(minSupport=max(0.0, (least - 0.5) / total), maxPatternLength=LONGEST, sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(journeys).where((F.size("sequence") > 1) & (F.col("freq") >= least))
    return found.select(F.flatten("sequence").alias("path"), F.col("freq").alias("customers"),
                        (F.col("freq") / F.lit(total)).alias("share"))


def segment_migration(tx: DataFrame, cutoff: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Segment at an earlier cut-off against segment on all rows, per customer pair."""
    normalised = cust.normalize_payments(tx)
    before = normalised.where(F.col("purchased_at") < wall_time(cutoff))
    earlier = cust.rfm_scores(cust.trim_outliers(
        cust.drop_incomplete(before), cust.payment_quantile(cust.drop_incomplete(before))[0]))
    later = cust.rfm_scores(cust.clean_payments(tx))
    pairs = (earlier.select("email", F.col("rfm_segment").alias("segment_before"))
             .join(later.select("email", F.col("rfm_segment").alias("segment_after")),
                   "email", "full_outer"))
    return pairs.groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers"))
