"""Global order without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task.
``with_global_position`` keeps a total order distributed instead:

1. range-partition the rows on the order key and sort inside each partition;
2. checkpoint that layout reliably, because range bounds are sampled and a
   second evaluation could otherwise split the rows differently;
3. count rows per partition (one small row per partition) and turn the counts
   into offsets;
4. a row's global position is its partition's offset plus its place inside
   the partition.

Only per-partition summaries, bounded by the number of partitions, ever reach
the driver or a broadcast.

Where only a few places of the order are wanted (quantiles, score cuts), nothing is
sorted.  Values are counted in coarse ranges, the range that holds a wanted place is
counted again in finer ones, and so on until a range holds a single value.  Each step is
one grouped count, combined before it is shuffled.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import reliable_checkpoint

_PID = "_pid"
_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_layout(df: DataFrame, order: Sequence[Column | str],
                 num_partitions: int | None = None) -> DataFrame:
    """Range-partitioned, partition-sorted and checkpointed copy of ``df``."""
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return reliable_checkpoint(ranged)


def with_global_position(df: DataFrame, order: Sequence[Column | str],
                         name: str = "position",
                         num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position over the total order ``order``.

    ``order`` should be unique per row for the positions to be reproducible
    from the data alone; rows that tie on it must be interchangeable.
    """
    laid = range_layout(df, order, num_partitions)
    tagged = (laid
              .withColumn(_PID, F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    local = F.col("_mid") - F.shiftleft(F.col(_PID).cast("long"), _ROW_BITS)
    tagged = tagged.withColumn("_local", local).drop("_mid")
    # One row per partition, so the broadcast is bounded by the partition count.
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop(_PID, "_local", "_offset"))


RANGES = 4096  # ranges that one step counts for each value sought
LETTERS = 2    # characters by which one step tells texts apart


def _holding(parts: Iterable[tuple[int, tuple]], places: Sequence[int]) -> dict[tuple, list[tuple[int, int]]]:
    """The part that holds each place: ``parts`` are (size, part) in order.

    Gives (place, place within the part) for every part that holds any.
    """
    found: dict[tuple, list[tuple[int, int]]] = {}
    left, before = sorted(places), 0
    for size, part in parts:
        while left and left[0] < before + size:
            found.setdefault(part, []).append((left[0], left[0] - before))
            left.pop(0)
        before += size
    if left:
        raise ValueError(f"places {left} lie beyond the {before} values")
    return found


def values_at(df: DataFrame, measures: dict[str, Column | str], wanted: dict[str, Sequence[int]],
              bounds: dict[str, tuple[float, float]], weight: Column) -> dict[tuple[str, int], float]:
    """The values at the wanted 0-based places of each measure's ascending non-null values.

    ``bounds`` gives the least and greatest value of each measure, ``weight`` how often a row's
    values count.
    """
    names = list(measures)
    values = [(F.col(c) if isinstance(c, str) else c).cast("double") for c in measures.values()]
    found: dict[tuple[str, int], float] = {}
    # (measure, least, greatest) of each open range, with (final place, place within the range)
    open_ranges = {(i, *bounds[n]): [(p, p) for p in sorted(set(wanted[n]))] for i, n in enumerate(names) if wanted[n]}
    while open_ranges:
        cells = []
        for g, (i, low, high) in enumerate(open_ranges):
            if low == high:
                found.update({(names[i], final): low for final, _ in open_ranges[(i, low, high)]})
                continue
            inside = (values[i] >= low) & (values[i] <= high)
            step = F.floor((values[i] / 2 - low / 2) / (high / 2 - low / 2) * RANGES)
            cells.append(F.when(inside, F.struct(F.lit(g).alias("g"), step.alias("step"), values[i].alias("v"))))
        if not cells:
            break
        counts = (df.select(F.explode(F.array(*cells)).alias("c"), weight.alias("w")).where("c is not null")
                  .groupBy("c.g", "c.step").agg(F.sum("w").alias("n"), F.min("c.v").alias("low"), F.max("c.v").alias("high")).collect())
        narrower = {}
        for g, ((i, low, high), places) in enumerate(open_ranges.items()):
            if low == high:
                continue
            parts = sorted((r["step"], r["n"], r["low"], r["high"]) for r in counts if r["g"] == g)
            final = {place: f for f, place in places}
            for part, held in _holding([(n, (i, lo, hi)) for _, n, lo, hi in parts], list(final)).items():
                narrower[part] = [(final[place], within) for place, within in held]
        open_ranges = narrower
    return found


def exact_quantiles(df: DataFrame, value: Column | str, probs: Sequence[float], weight: str | None = None
                    ) -> tuple[list[float | None], int]:
    """Exact, linearly interpolated quantiles of one column; see ``exact_quantiles_by``."""
    found, counts = exact_quantiles_by(df, {"v": (value, tuple(probs))}, weight)
    return found["v"], counts["v"]


def exact_quantiles_by(df: DataFrame, measures: dict[str, tuple[Column | str, Sequence[float]]], weight: str | None = None
                       ) -> tuple[dict[str, list[float | None]], dict[str, int]]:
    """Exact, linearly interpolated quantiles of several columns, and their numbers of non-null values.

    For each measure and ``p`` the result is ``v[lo] + (v[hi] - v[lo]) * frac``
    where ``v`` is the ascending list of the measure's non-null values with
    repeats, ``pos = (n - 1) * p``, ``lo = floor(pos)``, ``hi = ceil(pos)``.  A measure
    without values has null quantiles.  ``weight`` names a column of whole numbers that says
    how often each row counts (default: once).  ``df`` is scanned once for each narrowing step, so it
    should be a stored table.
    """
    columns = {name: F.col(c) if isinstance(c, str) else c for name, (c, _) in measures.items()}
    times = F.lit(1) if weight is None else F.col(weight)
    aggs = [a for c in columns.values() for a in (F.coalesce(F.sum(F.when(c.isNotNull(), times)), F.lit(0)),
                                                  F.min(c.cast("double")), F.max(c.cast("double")))]
    row = df.agg(*aggs).first()
    totals, bounds = {}, {}
    for i, name in enumerate(columns):
        totals[name], *ends = row[3 * i:3 * i + 3]
        bounds[name] = tuple(ends)
    places = {name: [(totals[name] - 1) * float(p) for p in measures[name][1]] if totals[name] else [] for name in columns}
    at = values_at(df, columns, {name: [k for x in ps for k in (math.floor(x), math.ceil(x))]
                                 for name, ps in places.items()}, bounds, times)
    out: dict[str, list[float | None]] = {}
    for name, (_, probs) in measures.items():
        pairs = [(at[name, math.floor(x)], at[name, math.ceil(x)], x - math.floor(x)) for x in places[name]]
        out[name] = [lo if lo == hi else lo + (hi - lo) * frac for lo, hi, frac in pairs] or [None] * len(probs)
    return out, totals


def rows_at(df: DataFrame, number: str, text: str, places: Sequence[int]) -> dict[int, tuple[int, str]]:
    """(number, text) at the wanted 0-based places in the order of ``number``, then ``text`` (code points).

    Rows are counted by number first.  Texts that share a number are then told apart by the
    first characters in which they differ, a few at a time.  Neither column may be null.
    """
    sizes = df.groupBy(number).agg(F.count(F.lit(1)).alias("n"), F.min(text).alias("low"), F.max(text).alias("high"))
    parts = [(r["n"], (r[number], r["low"], r["high"])) for r in sizes.orderBy(number).collect()]
    groups, found = _holding(parts, sorted(set(places))), {}
    while groups:
        branches, pending = None, []
        for (value, low, high), held in groups.items():
            if low == high:
                found.update({final: (value, low) for final, _ in held})
                continue
            shared = len(os.path.commonprefix([low, high]))
            member = (F.col(number) == value) & (F.col(text) >= low) & (F.col(text) <= high)
            cell = F.struct(F.lit(len(pending)).alias("g"), F.substring(text, shared + 1, LETTERS).alias("next"))
            branches = F.when(member, cell) if branches is None else branches.when(member, cell)
            pending.append((value, held))
        groups = {}
        if pending:
            counts = (df.select(branches.alias("c"), text).where("c is not null").groupBy("c.g", "c.next").agg(
                F.count(F.lit(1)).alias("n"), F.min(text).alias("low"), F.max(text).alias("high")).collect())
            for g, (value, held) in enumerate(pending):
                final = {place: f for f, place in held}
                parts = [(r["n"], (value, r["low"], r["high"])) for r in sorted(
                    (r for r in counts if r["g"] == g), key=lambda r: r["low"])]
                for part, inner in _holding(parts, list(final)).items():
                    groups[part] = [(final[place], within) for place, within in inner]
    return found
