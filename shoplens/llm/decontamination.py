"""Benchmark items inside training documents, found by size-partitioned MinHash."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import U64, blocks, seeds, shingle_hashes


@dataclass(frozen=True)
class Containment:
    """An item is found where a document holds ``percent`` of its shingles of ``words`` words.

    An item at that limit fills at least a fifth of the smallest window around it, so
    it shares none of 64 minima with the window with a chance near one in a million.
    ``block_items`` bounds how many items are held in memory and sent to tasks at once.
    """

    words: int = 5
    percent: int = 80
    hashes: int = 64
    block_items: int = 20_000


@dataclass
class _Items:
    """Items whose shingles have the same width, by size class."""

    width: int
    names: list = field(default_factory=list)
    sets: list[np.ndarray] = field(default_factory=list)

    def index(self, rule: Containment) -> None:
        sizes = np.array([len(s) for s in self.sets])
        self.classes = np.ceil(np.log2(sizes)).astype(int)          # sizes in (2**(c-1), 2**c]
        self.factors = seeds(rule.hashes, 41) | U64(1)
        minima = np.stack([(s[:, None] * self.factors).min(axis=0) for s in self.sets])
        self.lookup = {}
        for c in np.unique(self.classes):
            members = np.flatnonzero(self.classes == c)
            seen = np.zeros(1 << 20, dtype=bool)                    # a cheap first look
            seen[(minima[members] >> U64(44)).ravel()] = True
            self.lookup[int(c)] = (members, minima[members], seen)


def _candidates(hashes: np.ndarray, first: np.ndarray, items: _Items) -> set[tuple[int, int]]:
    """Pairs (text, item) whose minima meet in some window of the item's size class.

    Each text is cut into pieces as long as the largest item of the class.  An item
    then lies in two neighbouring pieces at most, which make up a window.
    """
    counts, found = np.diff(first), set()
    finest = 1 << min(items.lookup)
    pieces = -(-counts // finest)
    text = np.repeat(np.arange(len(counts)), pieces)
    within = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = first[:-1][text] + within * finest
    windows = {}
    for c in items.lookup:
        heads = np.flatnonzero(within % ((1 << c) // finest) == 0)
        windows[c] = (heads, text[heads], np.append(text[heads][1:] == text[heads][:-1], False))
    for k, factor in enumerate(items.factors):
        fine = np.minimum.reduceat(hashes * factor, cuts)
        for c, (members, minima, seen) in items.lookup.items():
            heads, owner, more = windows[c]
            low = np.minimum.reduceat(fine, heads)
            both = np.where(more, np.minimum(low, np.append(low[1:], low[-1:])), low)
            maybe = np.flatnonzero(seen[both >> U64(44)])
            if len(maybe):
                at, item = np.nonzero(both[maybe][:, None] == minima[None, :, k])
                found.update(zip(owner[maybe[at]].tolist(), members[item].tolist(), strict=True))
    return found


def _search(docs: DataFrame, groups: list[_Items], rule: Containment, item_type: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block in blocks(batch.column(1)):
                words = block.word_hashes(lower=True)
                for items in groups:
                    sets = [shingle_hashes(words[a:b], items.width) if b - a >= items.width else words[:0]
                            for a, b in zip(block.first[:-1], block.first[1:], strict=True)]
                    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
                    if not first[-1]:
                        continue
                    for text, item in sorted(_candidates(np.concatenate(sets), first, items)):
                        size = len(items.sets[item])
                        shared = int(np.isin(items.sets[item], sets[text]).sum())
                        if 100 * shared >= rule.percent * size:
                            rows.append((batch.column(0)[block.rows.start + text].as_py(),
                                         items.names[item], size, shared))
            if rows:
                yield pa.RecordBatch.from_pandas(_frame(rows), preserve_index=False)

    return docs.mapInArrow(run, f"doc_id long, item_id {item_type}, n_shingles long, shared long")


def _frame(rows: list[tuple]):
    import pandas as pd

    return pd.DataFrame(rows, columns=["doc_id", "item_id", "n_shingles", "shared"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text",
                   rule: Containment = Containment()) -> DataFrame:
    """One row for each document and benchmark item it holds.

    Columns: ``doc_id``, ``item_id``, ``n_shingles`` of the item and how many of them the
    document has (``shared``).  A-Z count as a-z.  An item of fewer words than a shingle
    counts as one shingle, its whole text.  Items and documents without words or without
    an id give no rows; a repeated document row repeats its rows.

    Documents are scanned where they lie, in one pass per ``block_items`` items, and no
    text is shuffled.  MinHash proposes pairs; only exact containment in the whole
    document accepts them.
    """
    known = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"),
                                                         F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where(
        "item_id is not null and text is not null").distinct()
    item_type = items.schema["item_id"].dataType.simpleString()
    parts = max(1, -(-items.count() // rule.block_items))
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        groups: dict[int, _Items] = {}
        for row, block in ((r, next(blocks(pa.array([r["text"]], pa.string())))) for r in rows):
            words = block.word_hashes(lower=True)
            if len(words):
                group = groups.setdefault(min(rule.words, len(words)), _Items(min(rule.words, len(words))))
                group.names.append(row["item_id"])
                group.sets.append(np.unique(shingle_hashes(words, rule.words)))
        for group in groups.values():
            group.index(rule)
        found.append(_search(known, list(groups.values()), rule, item_type))
    return reduce(DataFrame.union, found)
