"""Quality rules on text that repeats itself, found with suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.words import Block, blocks

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class RepetitionRules:
    """Limits for a text; it is rejected when it breaks one of them.

    A repeat is a run of at least ``repeat_words`` words found twice or more in the
    text.  Repeats may cover ``covered_percent`` of the words, and the longest one
    may hold ``longest_percent`` of them.
    """

    min_words: int = 20
    repeat_words: int = 8
    covered_percent: int = 30
    longest_percent: int = 20


def longest_repeats(words: np.ndarray, first: np.ndarray, least: int) -> np.ndarray:
    """For each word, the longest run starting there that its text holds elsewhere too.

    ``words`` holds word hashes of several texts on end; text i is
    ``words[first[i]:first[i + 1]]``.  Runs shorter than ``least`` count as 0.

    All suffixes of all texts are sorted by doubling: ranks by the first h words
    give ranks by the first 2h words.  A suffix whose rank is unique is in place
    and drops out, so ordinary text is done after a few rounds.  The ranks of each
    round then give the common prefix of neighbours in the suffix array.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    stop = first[1:][text]
    order = np.lexsort((words, text))
    new = np.ones(n, dtype=bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (text[order][1:] != text[order][:-1])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, width = [rank], 1
    while True:
        shared = np.bincount(rank, minlength=n)[rank] > 1
        open_ = np.flatnonzero(shared)
        if not len(open_):
            break
        after = np.where(open_ + width < stop[open_], rank[np.minimum(open_ + width, n - 1)], -1)
        by = np.lexsort((after, rank[open_]))
        at, old, after = open_[by], rank[open_][by], after[by]
        place = np.arange(len(at))
        head = np.ones(len(at), dtype=bool)
        head[1:] = old[1:] != old[:-1]
        new = head.copy()
        new[1:] |= after[1:] != after[:-1]
        rank = rank.copy()
        rank[at] = old + np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(
            np.where(head, place, 0))
        levels.append(rank)
        width *= 2

    suffixes = np.empty(n, dtype=np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(n - 1, dtype=np.int64)
    for level in reversed(range(len(levels))):
        ranks = np.append(levels[level], [-1, -2])      # the end of the last text equals nothing
        same = ranks[np.minimum(left, n)] == ranks[np.where(right >= n, n + 1, right)]
        common[same] += 1 << level
        left[same] += 1 << level
        right[same] += 1 << level
    longest = np.zeros(n, dtype=np.int64)
    longest[suffixes[:-1]] = common
    longest[suffixes[1:]] = np.maximum(longest[suffixes[1:]], common)
    longest[longest < least] = 0
    return longest


def _repeated_lines(block: Block) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    breaks = np.flatnonzero(block.data == 0x0A)
    starts = np.union1d(block.offsets[:-1], breaks + 1)
    starts = starts[starts < len(block.data)]
    if not len(starts):
        return np.zeros(len(block), dtype=np.int64)
    text = np.searchsorted(block.offsets, starts, side="right") - 1
    stops = np.append(starts[1:], len(block.data))
    ends = stops - (block.data[stops - 1] == 0x0A)
    filled = np.searchsorted(block.starts, ends) > np.searchsorted(block.starts, starts)
    text, hashes = text[filled], block.hashes(starts[filled], ends[filled])
    order = np.lexsort((hashes, text))
    again = (text[order][1:] == text[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    return np.bincount(text[order][1:][again], minlength=len(block))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0], np.cumsum(values)])
    return upto[first[1:]] - upto[first[:-1]]


def _measures(block: Block, rules: RepetitionRules) -> dict[str, np.ndarray]:
    longest = longest_repeats(block.word_hashes(), block.first, rules.repeat_words)
    found = np.flatnonzero(longest)
    edges = np.bincount(found, minlength=len(longest) + 1) - np.bincount(
        found + longest[found], minlength=len(longest) + 1)
    most = np.zeros(len(block), dtype=np.int64)
    np.maximum.at(most, np.searchsorted(block.first, found, side="right") - 1, longest[found])
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    return {
        "n_words": block.counts,
        "word_chars": _sums(characters[block.ends] - characters[block.starts], block.first),
        "n_symbols": _sums(_SYMBOLS[block.data], block.offsets),
        "n_dup_lines": _repeated_lines(block),
        "n_repeat_words": _sums(np.cumsum(edges)[:-1] > 0, block.first),
        "longest_repeat": most,
    }


def repetition_measures(docs: DataFrame, text_col: str = "text",
                        rules: RepetitionRules = RepetitionRules()) -> DataFrame:
    """Add measures of each text and the verdict ``kept`` to the columns of ``docs``, without the text.

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``);
    * ``n_dup_lines``: lines with a word that equal an earlier line of the text;
    * ``n_repeat_words``: words inside repeats, and ``longest_repeat``, in words;
    * ``base_failed``: too few words, or repeats cover too much;
    * ``kept``: neither that nor too long a repeat.

    A null text counts as empty: all measures are 0 and it is not kept.  Every row gives
    one row, repeated rows too.  Columns of ``docs`` named like a measure are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]
    others = [c for c in docs.columns if c != text_col and c not in {*names, "base_failed", "kept"}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_measures(block, rules) for block in blocks(batch.column(len(others)))]
            columns = [pa.array(np.concatenate([p[n] for p in parts] or [[]]).astype(np.int64)) for n in names]
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + columns, others + names)

    schema = docs.select(*others).schema
    for name in names:
        schema = schema.add(name, "long")
    measured = docs.select(*others, F.col(text_col)).mapInArrow(run, schema)
    n = F.col("n_words")
    return (measured
            .withColumn("base_failed", (n < rules.min_words)
                        | (100 * F.col("n_repeat_words") > rules.covered_percent * n))
            .withColumn("kept", ~F.col("base_failed")
                        & (100 * F.col("longest_repeat") <= rules.longest_percent * n)))
