"""From payment lines to one profile per customer.

The plan is: scan -> normalise and parse -> drop incomplete rows -> exact 0.99
quantile of amount (a scalar) -> trim -> ONE ``groupBy("email")`` computing
every per-customer measure at once -> scalar snapshot date -> exact quartile
edges and a distributed global rank -> scores, segment, churn and value.

Skew: one shared marketplace address may hold a large share of all lines.
Every per-customer aggregate here is combined map-side (sums, counts, minima
of structs), the distinct order count is planned on (email, order_id) first,
and the ordered product journey is built in two levels (per customer and day,
then per customer) so no single task sorts a whole hot history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import (
    wall_time,
    churn_flag,
    clv,
    expected_lifespan,
    flag_product_group,
    normalize_email,
    parse_dayfirst,
    rfm_code,
    rfm_segment,
)
from shoplens.operators.ordering import exact_quantiles, exact_quantiles_by, rows_at, with_global_position
from shoplens.session import materialize

OUTLIER_QUANTILE = 0.99
CHURN_DAYS = 90
JOURNEY_SEPARATOR = " > "

PAYMENT_COLUMNS = ("row_id", "email", "purchased_at", "amount", "order_id", "product_name",
                   "product_type", "product_group", "last_name", "first_name", "country",
                   "payment_status")

ATTRIBUTE_COLUMNS = ("last_name", "first_name", "country", "payment_status")

PROFILE_COLUMNS = (
    "email", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_score",
    "rfm_segment", "churn_flag", "aov", "frequency_count", "expected_lifespan_years", "clv",
    "first_purchase_date", "first_product", "last_purchase_date", "product_sequence",
    "bought_akademie", "last_name", "first_name", "country", "payment_status",
)


# ---------------------------------------------------------------- cleaning

def normalize_payments(tx: DataFrame) -> DataFrame:
    """Normalise the e-mail and parse the day-first date; other columns unchanged."""
    return tx.withColumns({
        "email": normalize_email("email"),
        "purchased_at": parse_dayfirst("purchased_at"),
    })


def drop_incomplete(tx: DataFrame) -> DataFrame:
    """Keep rows with an e-mail, a readable date and an amount."""
    return tx.where(F.col("email").isNotNull() & F.col("purchased_at").isNotNull()
                    & F.col("amount").isNotNull())


def complete_payments(tx: DataFrame) -> DataFrame:
    """Normalised rows that the profile can use, before the outlier cut."""
    return drop_incomplete(normalize_payments(tx)).select(*PAYMENT_COLUMNS)


def reject_reason(parsed: Column | None = None) -> Column:
    """First reason a raw payment row cannot be used, or null."""
    parsed = parse_dayfirst("purchased_at") if parsed is None else parsed
    return (F.when(F.col("email").isNull(), "missing_email")
            .when(F.col("purchased_at").isNull(), "missing_date")
            .when(parsed.isNull(), "unreadable_date")
            .when(F.col("amount").isNull(), "missing_amount"))


REJECT_COLUMNS = ("row_id", "email", "purchased_at", "amount", "order_id", "reason")


def payment_rejects(tx: DataFrame) -> DataFrame:
    """Raw rows dropped before the outlier cut, each with its first reason."""
    return (tx.withColumn("reason", reject_reason())
            .where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))


def split_payments(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Complete normalised rows and rejected raw rows, from one parsed pass.

    Every row is parsed once and written once (complete rows parsed, rejected ones
    raw); both results are scans of that table.
    """
    both = tx.select(*PAYMENT_COLUMNS, normalize_email("email").alias("_email"), parse_dayfirst("purchased_at").alias("_at"))
    both = both.withColumn("reason", reject_reason(F.col("_at")))
    raw = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("email", "purchased_at")}
    both = materialize(both.withColumns(raw), "parsed-payments")
    rejects = both.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    complete = (both.where(F.col("reason").isNull())
                .withColumn("email", F.col("_email")).withColumn("purchased_at", F.col("_at"))
                .select(*PAYMENT_COLUMNS))
    return complete, rejects


def payment_quantile(complete: DataFrame, q: float = OUTLIER_QUANTILE) -> tuple[float | None, int]:
    """Exact interpolated ``q`` quantile of amount over rows, and the row count."""
    (threshold,), n = exact_quantiles(complete, "amount", [q])
    return threshold, n


def trim_outliers(complete: DataFrame, threshold: float | None) -> DataFrame:
    """Keep rows with amount at or below the threshold; there is no lower bound."""
    if threshold is None:
        return complete.limit(0)
    return complete.where(F.col("amount").cast("double") <= F.lit(threshold))


def clean_payments(tx: DataFrame, q: float = OUTLIER_QUANTILE) -> DataFrame:
    """Normalised, complete payment rows at or below the ``q`` quantile of amount.

    The parsed rows are written once, since the quantile and every later
    per-customer step scan them again.
    """
    complete, _ = split_payments(tx)
    threshold, _ = payment_quantile(complete, q)
    return trim_outliers(complete, threshold)


def outlier_threshold_report(tx: DataFrame, q: float = OUTLIER_QUANTILE) -> DataFrame:
    """One row: the exact threshold, the rows it was computed on, and rows above it."""
    complete = complete_payments(tx)
    threshold, n = payment_quantile(complete, q)
    spark = tx.sparkSession
    above = (complete.where(F.col("amount").cast("double") > F.lit(threshold))
             .agg(F.count(F.lit(1)).alias("rows_above")))
    base = spark.range(1).select(F.lit(threshold).cast("double").alias("threshold"),
                                 F.lit(n).cast("long").alias("rows_in"))
    return base.crossJoin(above)


# ------------------------------------------------------------ per customer

def _place(value: Column) -> Column:
    """``value`` (``v``) with its row's place in time: date, then row_id, or the order id of a row without one."""
    order = F.when(F.col("row_id").isNull(), F.col("order_id"))
    return F.struct(F.col("purchased_at").alias("t"), F.col("row_id").alias("r"), order.alias("o"), value.alias("v"))


def _earliest(column: str) -> Column:
    """Value of ``column`` on the earliest row (see ``_place``, then by value) where it is not null."""
    return F.min(F.when(F.col(column).isNotNull(), _place(F.col(column))))["v"]


def _measures() -> list[Column]:
    """What the scores and the value of a customer are made from."""
    return [F.count_distinct("order_id").alias("frequency"), F.max("purchased_at").alias("last_purchase_date"),
            F.sum("amount").alias("monetary"), F.count(F.lit(1)).alias("rows")]


def customer_aggregates(clean: DataFrame) -> DataFrame:
    """Every per-customer measure of the profile.

    Distinct orders are counted apart from the rest: in one aggregation, each order would
    carry names and products through a shuffle of its own.
    """
    frequency, *measures = _measures()
    orders = clean.groupBy("email").agg(frequency)
    return clean.groupBy("email").agg(
        F.min("purchased_at").alias("first_purchase_date"),
        *measures,
        _earliest("product_name").alias("first_product"),
        F.max(flag_product_group("product_group")).cast("int").alias("bought_akademie"),
        *[_earliest(c).alias(c) for c in ATTRIBUTE_COLUMNS],
    ).join(orders, "email")


def product_sequences(clean: DataFrame, sep: str = JOURNEY_SEPARATOR) -> DataFrame:
    """Product types of each customer's rows in (date, row_id) order, joined by ``sep``.

    Built per (customer, day) first and then per customer from the day pieces,
    so a customer with a huge history is sorted in many small tasks and the
    last step only orders day pieces.  Null types keep an empty slot.
    """
    item = _place(F.coalesce(F.col("product_type"), F.lit("")))
    pieces = (clean.groupBy("email", F.to_date("purchased_at").alias("day"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"]),
                                sep).alias("piece"),
                   F.count(F.lit(1)).alias("n")))
    piece = F.struct(F.col("day"), F.col("piece"))
    return pieces.groupBy("email").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(piece)), lambda x: x["piece"]),
                     sep).alias("product_sequence"),
        F.sum("n").alias("sequence_length"),
    )


def snapshot_date(customers: DataFrame) -> dt.datetime | None:
    """Latest purchase over all rows plus one day (a table-wide scalar)."""
    latest = customers.agg(F.max("last_purchase_date")).first()[0]
    return None if latest is None else latest + dt.timedelta(days=1)


def with_recency(customers: DataFrame, snapshot: dt.datetime | None) -> DataFrame:
    """Whole elapsed 24-hour periods from the last purchase to the snapshot."""
    snap = wall_time(snapshot)
    return customers.withColumns({
        "snapshot": snap,
        "recency": F.timestamp_diff("DAY", F.col("last_purchase_date"), snap).cast("int"),
    })


def customer_table(clean: DataFrame) -> DataFrame:
    """Per-customer aggregates with recency, written once because it is read often."""
    customers = materialize(customer_aggregates(clean), "customers")
    return with_recency(customers, snapshot_date(customers))


def measured_customers(clean: DataFrame) -> DataFrame:
    """``customer_table`` without names, first purchases and the like, for jobs that only score and value."""
    customers = materialize(clean.groupBy("email").agg(*_measures()), "customers")
    return with_recency(customers, snapshot_date(customers))


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Raw recency, frequency and monetary value per customer."""
    return measured_customers(clean).select("email", "snapshot", "recency", "frequency", "monetary")


# ------------------------------------------------------------------ scores

def quantile_edges(customers: DataFrame, column: str, probs: Sequence[float]) -> list[float | None]:
    values, _ = exact_quantiles(customers, column, probs)
    return values


def _count_below(edges: Sequence[float], value: Column) -> Column:
    """How many of the (constant) edges lie strictly below ``value``."""
    total = F.lit(0)
    for e in edges:
        total = total + (F.lit(float(e)) < value).cast("int")
    return total


RECENCY_PROBS = (0.25, 0.5, 0.75)
MONETARY_GRID = {1: (0.0, 1.0), 2: (0.0, 0.5, 1.0), 3: (0.0, 1 / 3, 2 / 3, 1.0),
                 4: (0.0, 0.25, 0.5, 0.75, 1.0)}
MONETARY_PROBS = tuple(sorted({p for ps in MONETARY_GRID.values() for p in ps}))


def score_edges(customers: DataFrame) -> tuple[list[float], int, list[float], int]:
    """Recency quartile edges, monetary k and edges, and the customer count, in one pass."""
    found, counts = exact_quantiles_by(customers, {"recency": ("recency", RECENCY_PROBS),
                                                   "monetary": ("monetary", MONETARY_PROBS)})
    k, edges = _monetary_bins(dict(zip(MONETARY_PROBS, found["monetary"])))
    return [e for e in found["recency"] if e is not None], k, edges, counts["recency"]


def _monetary_bins(values: dict) -> tuple[int, list[float]]:
    grid = MONETARY_GRID
    if values[0.0] is None:
        return 0, []
    k = len({values[p] for p in grid[4]}) - 1
    if k == 0:
        return 0, [values[0.0]]
    return k, sorted({values[p] for p in grid[k]})


def monetary_edges(customers: DataFrame) -> tuple[int, list[float]]:
    """Bin count k of repeated quartiles, and the distinct edges at j/k.

    k is the number of distinct values among the quantiles at 0, .25, .5,
    .75 and 1, minus one; the edges are the distinct quantiles at j/k.
    Every probability that can be needed is computed in one pass.
    """
    return _monetary_bins(dict(zip(MONETARY_PROBS, quantile_edges(customers, "monetary", MONETARY_PROBS))))


def monetary_score(k: int, edges: Sequence[float]) -> Column:
    """How many edges lie below the monetary value, 1 at least; 1 for everybody when k is 0."""
    if k == 0:
        return F.lit(1)
    return F.greatest(F.lit(1), _count_below(edges, F.col("monetary").cast("double"))).cast("int")


def rank_by_frequency(customers: DataFrame) -> DataFrame:
    """Distinct global rank 1..n by frequency, ties by e-mail (code points)."""
    ranked = with_global_position(customers, ["frequency", "email"], name="_pos")
    return ranked.withColumn("rank", F.col("_pos") + 1).drop("_pos")


def frequency_cuts(customers: DataFrame, n: int) -> list[tuple[int, str]]:
    """The last customer (frequency, email) of frequency scores 1, 2 and 3 in rank order."""
    places = [(n - 1) * s // 4 for s in (1, 2, 3)]
    found = rows_at(customers, "frequency", "email", places)
    return [found[place] for place in places]


def score_customers(customers: DataFrame) -> DataFrame:
    """Add r, f, m scores, the RFM code and the segment to a customer table.

    The frequency score follows the rank, but only its three cuts are looked up (on
    two columns); every customer is then compared with them where it lies.
    """
    rec, k, m_edges, n = score_edges(customers)
    f_score = F.lit(1)
    for frequency, email in (frequency_cuts(customers, n) if n else []):
        beyond = (F.col("frequency") > frequency) | ((F.col("frequency") == frequency) & (F.col("email") > email))
        f_score = f_score + beyond.cast("int")
    recency = F.col("recency").cast("double")
    r_score = (F.lit(4) - _count_below(rec, recency)).cast("int")
    scored = customers.withColumns({
        "r_score": r_score,
        "f_score": f_score.cast("int"),
        "m_score": monetary_score(k, m_edges),
    })
    return scored.withColumns({
        "rfm_score": rfm_code("r_score", "f_score", "m_score"),
        "rfm_segment": rfm_segment("recency", "frequency", "r_score", "f_score", "m_score"),
    })


def rfm_scores(clean: DataFrame) -> DataFrame:
    """Scores and segment per customer over clean payment rows."""
    return score_customers(measured_customers(clean)).select(
        "email", "recency", "frequency", "monetary", "r_score", "f_score", "m_score",
        "rfm_score", "rfm_segment")


def with_value(customers: DataFrame) -> DataFrame:
    """AOV per payment row, churn flag, lifespan and simple lifetime value."""
    out = customers.withColumns({
        "aov": F.col("monetary").cast("double") / F.col("rows"),
        "frequency_count": F.col("frequency"),
        "churn_flag": churn_flag("recency", CHURN_DAYS),
    })
    out = out.withColumn("expected_lifespan_years", expected_lifespan("churn_flag"))
    return out.withColumn("clv", clv("aov", "frequency_count", "expected_lifespan_years"))


def customer_value(clean: DataFrame) -> DataFrame:
    return with_value(measured_customers(clean)).select(
        "email", "aov", "frequency_count", "churn_flag", "expected_lifespan_years", "clv")


def customer_journey(clean: DataFrame) -> DataFrame:
    """First/last purchase, first product, ordered type journey and academy flag."""
    agg = customer_aggregates(clean).select(
        "email", "first_purchase_date", "first_product", "last_purchase_date", "bought_akademie")
    return agg.join(product_sequences(clean), "email").select(
        "email", "first_purchase_date", "first_product", "last_purchase_date",
        "product_sequence", "sequence_length", "bought_akademie")


def customer_attributes(clean: DataFrame) -> DataFrame:
    """Earliest non-null surname, given name, country and status, each on its own."""
    return clean.groupBy("email").agg(*[_earliest(c).alias(c) for c in ATTRIBUTE_COLUMNS])


def valued_customers(clean: DataFrame) -> DataFrame:
    """Everything of the profile but the journey, which summaries do not read."""
    return with_value(score_customers(customer_table(clean)))


def customer_profile(clean: DataFrame) -> DataFrame:
    """The 23-column profile: RFM, scores, segment, churn, value, journey, attributes."""
    return valued_customers(clean).join(product_sequences(clean), "email").select(*PROFILE_COLUMNS)


# ----------------------------------------------------------- summaries

def segment_summary(profile: DataFrame) -> DataFrame:
    """Customers, revenue, mean CLV, churn rate and share for each segment."""
    total = profile.agg(F.count(F.lit(1)).alias("_all"))
    return (profile.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,4)").alias("monetary"),
        F.avg("clv").alias("avg_clv"),
        F.avg(F.col("churn_flag").cast("double")).alias("churn_rate"))
        .crossJoin(total)
        .withColumn("share", F.col("customers") / F.col("_all"))
        .drop("_all"))


def country_summary(profile: DataFrame) -> DataFrame:
    """Customers, revenue, mean CLV and churn rate per country as stored."""
    return profile.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(38,4)").alias("monetary"),
        F.avg("clv").alias("avg_clv"),
        F.avg(F.col("churn_flag").cast("double")).alias("churn_rate"))


def first_product_value(profile: DataFrame) -> DataFrame:
    """Value, churn and loyalty of customers by the first product they bought."""
    return profile.groupBy("first_product").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("clv").alias("avg_clv"),
        F.avg(F.col("churn_flag").cast("double")).alias("churn_rate"),
        F.avg(F.col("bought_akademie").cast("double")).alias("akademie_rate"),
        F.avg(F.col("frequency").cast("double")).alias("avg_frequency"))
