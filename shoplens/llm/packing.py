"""Packing documents into training sequences with a controlled mixture of sources."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tokens import encode, vocabulary_folder
from shoplens.session import reliable_checkpoint

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, queue int")


@dataclass(frozen=True)
class Mixture:
    """How sequences are filled.

    A window is ``window`` sequences of ``sequence`` tokens.  Each window takes its
    share from every source queue: ``targets`` (source to weight), or the sources' own
    shares of all tokens where it is None.  Sources named in ``targets`` and the ``queues``
    largest others have a queue each.  All the rest share one more, in which each source
    takes turns of up to a sequence, spread evenly over the queue.
    """

    sequence: int = 2048
    window: int = 64
    queues: int = 63
    end_token: int = 1
    targets: dict[str, float] | None = None


@dataclass(frozen=True)
class Run:
    """Consecutive windows that take the same tokens from each queue."""

    first: int                 # number of the first window
    windows: int
    start: tuple[int, ...]     # tokens taken from each queue before the run
    quota: tuple[int, ...]     # tokens taken from each queue in each window


def deficit_rounds(totals: list[int], weights: list[float], size: int) -> list[Run]:
    """Deal queues into windows of ``size`` tokens until all are empty.

    Each window owes a queue its share of the window plus what it was owed before (the
    deficit); whole tokens are paid out, and the rest is carried on.  An empty queue
    leaves its share to the others.  Windows with equal payouts are one run, so there
    are a few runs for each queue, whatever the number of windows.
    """
    left = np.array(totals, dtype=np.int64)
    owed = np.zeros(len(left))
    runs, window = [], 0
    while left.sum():
        share = np.where(left > 0, np.maximum(weights, 1e-12), 0)
        ideal = size * share / share.sum()
        due = np.clip(ideal + owed, 0, left)
        quota = np.floor(due).astype(np.int64)
        while (missing := min(size, int(left.sum())) - int(quota.sum())) > 0:
            room = left - quota
            order = np.argsort(-np.where(room > 0, ideal + owed - quota, -np.inf), kind="stable")
            order = order[room[order] > 0]
            more = np.minimum(room[order], max(1, missing // len(order)))
            more = np.where(np.cumsum(more) <= missing, more, 0)
            quota[order] += more
        while (over := int(quota.sum()) - size) > 0:
            largest = int(np.argmax(quota))
            quota[largest] -= min(over, int(quota[largest]))
        windows = max(1, int((left[quota > 0] // quota[quota > 0]).min()))
        if np.abs(owed).max() >= 1:
            windows = 1                                  # a debt is paid once
        runs.append(Run(window, windows, tuple((np.array(totals) - left).tolist()), tuple(quota.tolist())))
        left -= windows * quota
        owed = np.where(left > 0, np.clip(owed + windows * (ideal - quota), -size, size), 0)
        owed -= np.where(left > 0, owed.sum() / max(1, (left > 0).sum()), 0)      # what an empty queue left unpaid
        window += windows
    return runs


def _pieces(runs: list[Run], queue: int, at: int, length: int, mix: Mixture) -> Iterator[tuple[int, int, int]]:
    """Cut tokens [at, at + length) of a queue; gives (token of the document, length, place in the output)."""
    end, done = at + length, at
    for run in runs:
        quota, start = run.quota[queue], run.start[queue]
        if not quota or done >= start + run.windows * quota:
            continue
        before = sum(run.quota[:queue])
        while done < min(end, start + run.windows * quota):
            window, within = divmod(done - start, quota)
            place = (run.first + window) * mix.window * mix.sequence + before + within
            size = min(end - done, quota - within, mix.sequence - place % mix.sequence)
            yield done - at, size, place
            done += size
        if done >= end:
            return


def tokenized(docs: DataFrame, id_col: str, text_col: str, source: Column, folder: str, mix: Mixture) -> DataFrame:
    """Columns ``doc_id``, ``source`` and ``ids`` (little-endian, 4 bytes each), one row per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                ids = [np.append(encode(folder, text.as_py()), mix.end_token).astype("<u4").tobytes()
                       for text in part.column(2)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(ids, pa.binary())],
                                                 ["doc_id", "source", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), source.alias("source"),
                       F.col(text_col).alias("text")).mapInArrow(run, "doc_id long, source string, ids binary")


def _turns(docs: DataFrame, total: int, mix: Mixture) -> DataFrame:
    """Places of documents in the queue that sources share: ``row`` and ``spots`` (``start``, ``at``, ``length``).

    ``docs`` has ``row``, ``source`` and ``n`` (tokens), ``total`` in all.  A turn comes when its
    source has paid the same share of its tokens as the queue, so at any point each source is
    less than one turn from its quota.  A source's hash shifts its turns, or all
    sources with a single document would meet in one place.
    """
    source, so_far = Window.partitionBy("source"), (Window.unboundedPreceding, Window.currentRow)
    paid = docs.select("*", F.sum("n").over(source).alias("all"),
                       (F.sum("n").over(source.orderBy("row").rowsBetween(*so_far)) - F.col("n")).alias("before"))
    turns = paid.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(mix.sequence).cast("long"))
                                       ).alias("start")).withColumn("length", F.least(F.col("n") - F.col("start"), F.lit(mix.sequence)))
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    due = (F.col("before") + F.col("start") + shift * F.col("length")) / F.col("all")
    slices = min(4096, total // mix.sequence + 1)        # parts of the queue that are put in order on their own
    turns = turns.select("row", "start", "length", due.alias("due"), F.floor(due * slices).alias("slice"))
    sizes = turns.groupBy("slice").agg(F.sum("length").alias("size"))
    ahead = sizes.select("slice", (F.sum("size").over(Window.orderBy("slice")) - F.col("size")).alias("ahead"))
    order = Window.partitionBy("slice").orderBy("due", "row", "start").rowsBetween(*so_far)
    at = F.col("ahead") + F.sum("length").over(order) - F.col("length")
    return turns.join(ahead, "slice").select("row", F.struct("start", at.alias("at"), "length").alias("spot")).groupBy(
        "row").agg(F.collect_list("spot").alias("spots"))


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str | None = "source",
         mix: Mixture = Mixture(), folder: str | None = None) -> DataFrame:
    """Pack all documents into sequences; one row per piece of a document.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens`` (with the
    end token), ``sequence_id``, ``offset`` (place in the sequence) and ``queue``.  Only the
    very last sequence is not full.  A null text is an empty document: its end token
    alone.  A null source is a source of its own; every row is packed, repeated rows
    and rows without an id too.

    Each partition is tokenized once and checkpointed.  A table of tokens by partition
    and queue (one number for each queue of a partition) says where a partition starts in
    every queue, and the rounds say which window takes which tokens.  Partitions then
    cut their documents on their own: deficits carry over windows and partitions, yet
    no token is sorted, and only those of sources without a queue of their own are shuffled.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit("")) if source_col else F.lit("")
    ids = reliable_checkpoint(tokenized(docs, id_col, text_col, source, vocabulary_folder(folder), mix))
    size = F.octet_length("ids") / 4
    targets = mix.targets or {}
    largest = ids.groupBy("source").agg(F.sum(size).alias("n")).orderBy(
        F.col("source").isin(list(targets)).desc(), F.desc("n"), "source").limit(mix.queues + len(targets))
    number = {row["source"]: i for i, row in enumerate(largest.collect())}
    rest = len(number)
    queue = F.coalesce(F.create_map(*[F.lit(x) for item in number.items() for x in item])[F.col("source")],
                       F.lit(rest)) if number else F.lit(rest)
    placed = ids.select("doc_id", queue.cast("int").alias("queue"), "ids", F.spark_partition_id().alias("part"),
                        "source", F.monotonically_increasing_id().alias("row"))
    sizes = placed.groupBy("part", "queue").agg(F.sum(size).cast("long").alias("n")).collect()

    totals, starts = [0] * (rest + 1), {}
    for row in sorted(sizes):
        starts[row["part"], row["queue"]] = totals[row["queue"]]
        totals[row["queue"]] += row["n"]
    weights = ([float(mix.targets.get(s, 0)) for s in number] + [0.0]) if mix.targets else totals
    runs = deficit_rounds(totals, weights, mix.window * mix.sequence)
    columns = ["doc_id", "queue", "ids", "part", "spots"]
    dealt = placed.withColumn("spots", F.lit(None).cast("array<struct<start:bigint,at:bigint,length:bigint>>")).select(columns)
    if totals[rest]:
        others = placed.where(F.col("queue") == rest)
        turns = _turns(others.select("row", "source", size.cast("long").alias("n")), totals[rest], mix)
        dealt = dealt.where(F.col("queue") != rest).union(others.join(turns, "row").select(columns))
    shared = docs.sparkSession.sparkContext.broadcast((starts, runs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begun, plan = shared.value
        at: dict[int, int] = {}
        for batch in batches:
            rows = []
            for doc, queue, data, part, spots in zip(*batch.columns, strict=True):
                data, queue, spots = data.as_buffer(), queue.as_py(), spots.as_py()
                total = data.size // 4
                if spots is None:
                    position = at.get(queue, begun[part.as_py(), queue])
                    spots, at[queue] = [{"start": 0, "at": position, "length": total}], position + total
                for spot in spots:
                    for start, length, place in _pieces(plan, queue, spot["at"], spot["length"], mix):
                        start += spot["start"]
                        rows.append((doc.as_py(), start, length, zlib.crc32(data[4 * start:4 * (start + length)]), total,
                                     *divmod(place, mix.sequence), queue))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)],
                                             schema=schema)

    schema = pa.schema([(c.split()[0], pa.int32() if c.endswith("int") else pa.int64()) for c in PIECES.split(", ")])
    return dealt.mapInArrow(run, PIECES)
