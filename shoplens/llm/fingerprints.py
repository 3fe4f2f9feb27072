"""Fingerprints of documents by consistent weighted sampling.

A document is a bag of words, each weighing as much as it occurs.  Every slot of a
fingerprint draws one (word, level) from the bag, such that two documents draw the same
one with a chance equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.

For a word of weight S and a slot, r and c follow a Gamma(2, 1) distribution and b is
uniform; all three depend on the word and the slot only.  The level is
t = floor(ln S / r + b), and the slot keeps the word with the least
a = c exp(-r (t - b + 1)).

With v and w uniform, r = -ln(v w) and b = ln w / ln(v w) have these distributions, and
then a = c v (v w)**t.  The level is 0 where v S < 1, so most draws cost one logarithm.
Since a depends on the word and the level alone, it also names what was drawn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 32
SPACE = r"[\x20\x09-\x0D]+"
_STEPS = 1 << 31                 # uniform numbers have this many steps


def _uniform_pair(word: Column, salt: int) -> tuple[Column, Column]:
    """Two numbers between 0 and 1, both excluded, that depend on the word and the salt."""
    bits = F.xxhash64(word, F.lit(salt))
    return tuple((half.bitwiseAND(_STEPS - 1) + F.lit(0.5)) / F.lit(float(_STEPS))
                 for half in (bits, F.shiftrightunsigned(bits, 32)))


def _draw(word: Column, weight: Column, slot: int) -> Column:
    """The rank a at which a word of this weight enters a slot, null without a weight; the least one is drawn."""
    v, w = _uniform_pair(word, 2 * slot)
    x, y = _uniform_pair(word, 2 * slot + 1)
    base = -F.ln(x * y) * v
    level = F.floor((F.ln(w) - F.ln(weight)) / F.ln(v * w))
    return F.when(v * weight < 1, base).otherwise(base * F.pow(v * w, level))


def fingerprints(texts: DataFrame, keys: Sequence[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """The ``keys`` and a ``fingerprint``: eight hexadecimal digits for each of ``samples`` slots.

    Rows with equal keys count as parts of one document; nulls are keys like others.  A
    document without words (null, empty or blank) has an empty fingerprint.  Other columns
    are ignored.

    Words are counted before they are shuffled.  Where ``texts`` is already partitioned by
    one of the keys (after a join on it, say), they are not shuffled at all.
    """
    named = {k: f"_key{i}" for i, k in enumerate(keys)}
    words = texts.select(*[F.col(k).alias(n) for k, n in named.items()],
                         F.explode(F.split(F.coalesce(text_col, F.lit("")), SPACE)).alias("piece"))
    counts = words.groupBy(*named.values(), F.when(F.col("piece") != "", F.xxhash64("piece")).alias("word")).agg(
        F.count(F.lit(1)).cast("double").alias("n")).withColumn("n", F.when(F.col("word").isNotNull(), F.col("n")))
    drawn = counts.groupBy(*named.values()).agg(
        *[F.min(_draw(F.col("word"), F.col("n"), j)).alias(f"s{j}") for j in range(samples)])
    slots = [F.lpad(F.lower(F.hex(F.xxhash64(f"s{j}").bitwiseAND(0xFFFFFFFF))), 8, "0") for j in range(samples)]
    return drawn.select(*[F.col(n).alias(k) for k, n in named.items()],
                        F.when(F.col("s0").isNull(), "").otherwise(F.concat(*slots)).alias("fingerprint"))


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """Share of slots in which two fingerprints agree: an estimate of the similarity, from 0 to 1.

    Two empty fingerprints are alike, an empty one is unlike any other.
    """
    same = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)),
                    lambda j: F.substring(one, 8 * j + 1, F.lit(8)) == F.substring(other, 8 * j + 1, F.lit(8)))
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(F.size(same) / F.lit(float(samples)))
