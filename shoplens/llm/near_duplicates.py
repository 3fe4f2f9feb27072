"""Near-duplicate documents: banded MinHash signatures and sequential verification."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import U64, blocks, mix, seeds, shingle_hashes
from shoplens.session import reliable_checkpoint


@dataclass(frozen=True)
class Similarity:
    """What counts as a near copy, and how hard to look for it.

    Two documents are linked when ``100 * shared shingles >= percent * shingles
    of either``.  A pair at exactly 80 % meets in no band of the default
    signature with a chance of 5 in a million, and is given up by the
    sequential comparison with a chance of about ``miss`` per batch.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    batch: int = 40
    miss: float = 1e-7
    tile_shingles: int = 2_000_000

    @property
    def size(self) -> int:
        return self.bands * self.band_rows

    def fewest_matches(self) -> dict[int, int]:
        """Matches needed after each batch of signature values for a pair to stay.

        With a uniform prior, the similarity after ``m`` matches in ``n`` values is
        Beta(m + 1, n - m + 1).  It reaches the threshold with the probability that
        n + 1 throws at that threshold hit at most m times; below ``miss`` the pair goes.
        """
        share, needed = self.percent / 100, {}
        for n in range(self.batch, self.size + 1, self.batch):
            total, m = 0.0, -1
            while total < self.miss:
                m += 1
                total += math.comb(n + 1, m) * share ** m * (1 - share) ** (n + 1 - m)
            needed[n] = m
        return needed


def _signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    low = np.full(len(factors), np.iinfo(np.uint64).max, dtype=U64)
    for at in range(0, len(shingles), 512):
        np.minimum(low, (shingles[at:at + 512, None] * factors).min(axis=0), out=low)
    return low


def _factors(rule: Similarity) -> np.ndarray:
    return seeds(rule.size, 5) | U64(1)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        words = block.word_hashes(lower=True)
        for i in range(len(block)):
            yield np.unique(shingle_hashes(words[block.first[i]:block.first[i + 1]], width))


def signatures(docs: DataFrame, id_col: str, text_col: str, rule: Similarity) -> DataFrame:
    """Columns ``id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``bands``.

    A document without words has no shingles, a null key and no bands.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, salts = _factors(rule), seeds(rule.band_rows, 31) | U64(1)
        numbers = seeds(rule.bands, 37)
        for batch in batches:
            sizes, keys, bands = [], [], []
            for shingles in _shingle_sets(batch.column(1), rule.words):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None)
                    bands.append([])
                    continue
                keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                rows = mix(_signature(shingles, factors)).reshape(rule.bands, rule.band_rows)
                bands.append(mix((rows * salts).sum(axis=1, dtype=U64) ^ numbers).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, n_shingles long, set_key binary, bands array<long>")


def _links(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], rule: Similarity,
           across: bool) -> list[tuple[int, int]]:
    """Links that join everything linked among some documents; with ``across`` only between sides."""
    sizes = np.array([len(s) for s in sets])
    factors, needed = _factors(rule), rule.fewest_matches()
    marks = np.stack([_signature(s, factors) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    group, found = np.arange(len(sets)), []
    for x in range(len(sets) - 1):
        near = x + 1 + np.flatnonzero(group[x + 1:] != group[x])
        if across:
            near = near[side[near] != side[x]]
        small, large = np.minimum(sizes[near], sizes[x]), np.maximum(sizes[near], sizes[x])
        near = near[100 * small >= rule.percent * large]
        same = np.zeros(len(near), dtype=np.int64)
        for n, least in needed.items():
            same += (marks[near, n - rule.batch:n] == marks[x, n - rule.batch:n]).sum(axis=1)
            near, same = near[same >= least], same[same >= least]
        if not len(near):
            continue
        own = np.zeros(len(values), dtype=bool)
        own[places[first[x]:first[x + 1]]] = True
        if len(near) > 50:
            upto = np.concatenate([[0], np.cumsum(own[places])])
            shared = upto[first[near + 1]] - upto[first[near]]
        else:
            shared = np.array([own[places[first[y]:first[y + 1]]].sum() for y in near])
        for y in near[100 * shared >= rule.percent * (sizes[x] + sizes[near] - shared)]:
            if group[y] != group[x]:
                found.append((int(ids[x]), int(ids[y])))
                group[group == group[y]] = group[x]
    return found


def _verified(members: DataFrame, rule: Similarity) -> DataFrame:
    """Exact links within each (family, low, high) group of documents."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = list(_shingle_sets(table["text"].chunk(0), rule.words)) if len(table) > 1 else []
        across = len(table) > 0 and table["low"][0].as_py() != table["high"][0].as_py()
        pairs = _links(table["id"].to_numpy(), table["tile"].to_numpy(), sets, rule, across) if sets else []
        return pa.table({"a": pa.array([p[0] for p in pairs], pa.int64()),
                         "b": pa.array([p[1] for p in pairs], pa.int64())})

    return members.groupBy("family", "low", "high").applyInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rule: Similarity = Similarity()) -> DataFrame:
    """Group near copies; columns ``id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links lead to, and the document with
    that id is the one ``kept``.  Every id gets one row; rows that repeat an id
    count as one document (its size is the largest).  A null or wordless text has
    no shingles and is linked with nothing, so it is kept.  Rows without an id
    cannot be named in a result and are left out.

    1. Documents with equal shingle sets are tied to the smallest id among them,
       and only that one goes on, so exact copies cost one row each.
    2. Each band of a signature puts documents into buckets.  A bucket ties its
       members to its smallest id; connected buckets form a family.  All pairs
       that share a bucket are in one family, yet no pairs are listed.
    3. The texts of a family meet in one task, which compares signatures batch by
       batch, drops pairs that are unlikely to reach the threshold, and confirms
       the others on their full sets.  A family larger than ``tile_shingles`` is cut
       into tiles, and every two tiles meet in a task of their own.
    4. Components of all links give the result.
    """
    known = docs.where(F.col(id_col).isNotNull())
    marks = reliable_checkpoint(signatures(known, id_col, text_col, rule))
    first = marks.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first_id"))
    tied = marks.join(first, "set_key")
    copies = tied.where("id <> first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))

    banded = tied.where("id = first_id").select("id", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head <> last")
    families = connected_components(banded.join(heads, "band").select("id", "head"), "id", "head")

    sized = families.join(marks.groupBy("id").agg(F.max("n_shingles").alias("n")), "id")
    tiles = (sized.groupBy("component").agg(F.sum("n").alias("n"))
             .select("component", F.ceil(F.col("n") / rule.tile_shingles).cast("int").alias("tiles")))
    placed = (families.join(tiles, "component")
              .withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
              .select("id", F.col("component").alias("family"), "tile",
                      F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high")))
    texts = known.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    links = _verified(texts.join(placed, "id"), rule)

    grouped = connected_components(links.union(copies), "a", "b")
    return (marks.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")).join(grouped, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id") == F.col("component_id")))
