"""A quality classifier: perplexity under a Kneser-Ney model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.words import U64, Block, blocks
from shoplens.operators.ordering import exact_quantiles
from shoplens.session import discard, materialize, reliable_checkpoint, short_lived_shuffles

_END = U64(1)          # stands for the end of a text, in place of a word
_SHIFT = U64(32)
_SLOTS = 1 << 26       # bits that rule out most documents and word pairs before a join: 8 MB
_ROUNDS = 2            # parts of the texts that are scored one after another


@dataclass(frozen=True)
class LanguageModel:
    """Bounds of the model.

    All trusted documents teach it, with every word pair they have, and all set the thresholds.  Tasks hold the weights of the
    ``common`` most frequent words and pairs (12 bytes each); all others are joined by key.  A document is kept up
    to the ``quantile`` of the trusted perplexities of its language, times ``margin``.  Under ``min_words``
    words, a text says too little to be judged, and it is kept.
    """

    common: int = 1 << 18
    quantile: float = 0.99
    margin: float = 1.25
    min_words: int = 20


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, word pairs, and the text that each word and each pair is in; an end mark follows every text."""
    words = np.insert(block.word_hashes() >> _SHIFT, block.first[1:], _END)
    text = np.repeat(np.arange(len(block)), block.counts + 1)
    inside = text[1:] == text[:-1]
    return words, ((words[:-1] << _SHIFT) | words[1:])[inside], text, text[:-1][inside]


def _slots(rows: DataFrame, slot: Column) -> np.ndarray:
    """Which of ``_SLOTS`` slots ``rows`` fill, one bit each."""
    bits = np.zeros(_SLOTS // 8, dtype=np.uint8)
    for at, part in rows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15)).agg(
            F.bitmap_construct_agg(F.col("slot") % 32768)).collect():
        bits[4096 * at:4096 * (at + 1)] = np.frombuffer(part, dtype=np.uint8)
    return bits


def _filled(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` with a ``doc_id`` in ``ids``.

    A bitmap of fixed size over hashed ids passes all of them and a few others.  Those others are found from the
    ids alone, so that no text is shuffled while they are few enough to broadcast.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS))
    shared = docs.sparkSession.sparkContext.broadcast(_slots(ids, slot))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likely = _filled(shared.value, batch.column(0).to_numpy(zero_copy_only=False))
            yield batch.filter(pa.array(likely)).select(batch.schema.names[1:])

    named = docs.where("doc_id is not null")
    passed = named.select(slot.alias("slot"), "doc_id").mapInArrow(run, "doc_id long")
    others = materialize(passed.join(ids, "doc_id", "left_anti").distinct(), "other-documents")
    return named.select(slot.alias("slot"), "doc_id", "text").mapInArrow(run, "doc_id long, text string").join(
        others, "doc_id", "left_anti")


def _pair_counts(docs: DataFrame) -> DataFrame:
    """How often (``c``) each word follows another in all of ``docs``; ``pair`` holds both words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                keys, counts = np.unique(_grams(block)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["pair", "n"])

    return docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("c"))


def _discounts(counts: DataFrame, count: str) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many counts are 1 to 4."""
    rows = counts.where(F.col(count) <= 4).groupBy(count).agg(F.count(F.lit(1))).collect()
    n = [max(1, dict(map(tuple, rows)).get(i, 1)) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.05), i + 0.95) for i in range(3)]


def _less(count: str, discounts: list[float]) -> Column:
    one, two, more = discounts
    return F.when(F.col(count) == 1, one).when(F.col(count) == 2, two).otherwise(more)


def train(docs: DataFrame) -> tuple[DataFrame, float]:
    """Learn from ``docs``: weights of words and pairs, and the log-probability of an unknown word.

    The weights have the columns ``key``, ``weight`` and ``seen``, how often ``docs`` have the word or pair.

    With interpolation, a text's log-probability is a plain sum over its words and
    pairs.  A word adds its own log-probability and, as a context, the share it leaves
    to shorter histories; a known pair adds what it gains over that.  What the model does not know
    adds nothing to the unknown word's log-probability, so scoring is a look-up and a sum.
    """
    first, second = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    pairs = materialize(_pair_counts(docs), "word-pairs")
    words = materialize(pairs.groupBy(second.alias("w")).agg(F.count(F.lit(1)).alias("before")), "words")
    totals = words.agg(F.sum("before"), F.count(F.lit(1))).first()
    total, vocabulary = totals[0] or 1, totals[1]
    low, high = _discounts(words, "before"), _discounts(pairs, "c")
    freed = words.agg(F.sum(F.least(_less("before", low), "before"))).first()[0] or 1.0
    unknown = freed / total / (vocabulary + 1)
    rated = words.withColumn("p1", (F.col("before") - _less("before", low)) / total + unknown)
    contexts = materialize(pairs.groupBy(first.alias("v")).agg(
        F.sum("c").alias("all"), F.sum(_less("c", high)).alias("freed")), "contexts")
    # One join at a time, so that the files of only one lie on the disks.
    shares = materialize(pairs.join(contexts, first == F.col("v")).select(
        "pair", "c", ((F.col("c") - _less("c", high)) / F.col("freed")).alias("share")), "word-pair-shares")
    discard(pairs)
    single = rated.join(contexts, F.col("w") == F.col("v"), "full").select(
        F.coalesce("w", "v").alias("key"),
        (F.coalesce(F.log("p1") - float(np.log(unknown)), F.lit(0.0))
         + F.coalesce(F.log(F.col("freed") / F.col("all")), F.lit(0.0))).cast("float").alias("weight"),
        F.greatest("all", "before").alias("seen"))
    double = shares.join(rated, second == F.col("w")).select(
        F.col("pair").alias("key"), F.log1p(F.col("share") / F.col("p1")).cast("float").alias("weight"), F.col("c").alias("seen"))
    weights = materialize(single.union(double), "language-model")
    for table in (words, contexts, shares):
        discard(table)
    return weights, float(np.log(unknown))


def _by_text(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text and key that occur together, once, and how often they do."""
    order = np.lexsort((keys, text))
    text, keys = text[order], keys[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])
    return text[new], keys[new], np.diff(np.append(np.flatnonzero(new), len(keys)))


def perplexities(docs: DataFrame, weights: DataFrame, unknown: float, common: int) -> DataFrame:
    """Columns ``doc_id``, ``lang``, ``n_words`` and ``perplexity``, one row for each row of ``docs``.

    Tasks add up the ``common`` most frequent words and pairs of a text where it lies, so none of
    the keys left for the join is frequent in the text that taught the model.  What the model does not know adds
    nothing, and a bitmap of fixed size keeps most of it out of the join.  The join gives the mean weight of
    a text's other words and pairs.  Equal texts share that mean, so copies of a row need no keys of their own.
    The texts are scored in ``_ROUNDS`` parts, since the keys of a part fill the disks until it is done.
    """
    top = weights.orderBy(F.desc("seen"), "key").limit(common).select("key", "weight").toArrow().sort_by("key")
    slot = F.col("key").bitwiseXOR(F.shiftrightunsigned("key", 29)).bitwiseAND(F.lit(_SLOTS - 1))
    shared = docs.sparkSession.sparkContext.broadcast(
        (top["key"].to_numpy(), top["weight"].to_numpy(), _slots(weights, slot)))

    def look_up(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        keys, gains, bits = shared.value
        words, pairs, of_word, of_pair = _grams(block)
        grams, text = np.concatenate([words, pairs]), np.concatenate([of_word, of_pair])
        likely = _filled(bits, ((grams ^ (grams >> U64(29))) & U64(_SLOTS - 1)).view(np.int64))
        grams, text = grams[likely].view(np.int64), text[likely]
        if not len(keys):
            return grams, text, np.zeros(len(grams), dtype=bool), np.zeros(len(grams))
        at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
        return grams, text, keys[at] == grams, gains[at]

    def add_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(3)):
                _, text, known, gains = look_up(block)
                score = np.bincount(text[known], weights=gains[known], minlength=len(block))
                others = np.bincount(text[~known], minlength=len(block))
                rows = batch.slice(block.rows.start, len(block))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:3], pa.array(block.counts), pa.array(score.astype(float)), pa.array(others)],
                    ["doc_id", "lang", "content", "n_words", "score", "others"])

    def list_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(3)):
                grams, text, known, _ = look_up(block)
                text, keys, counts = _by_text(text[~known], grams[~known])
                content = batch.column(2).slice(block.rows.start, len(block)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(content[text]), pa.array(block.counts[text]), pa.array(counts)],
                    ["key", "content", "n_words", "n"])

    texts = docs.select("doc_id", "lang", F.xxhash64("text").alias("content"), "text")
    learned = weights.select("key", "weight")

    def score(texts: DataFrame) -> DataFrame:
        rows = texts.mapInArrow(add_common, "doc_id long, lang string, content long, n_words long, score double, others long")
        asked = texts.mapInArrow(list_others, "key long, content long, n_words long, n long")
        means = asked.join(learned, "key", "left").groupBy("content", "n_words").agg(
            (F.sum(F.coalesce("weight", F.lit(0.0)) * F.col("n")) / F.sum("n")).alias("mean"))
        total = F.col("score") + F.col("others") * F.coalesce("mean", F.lit(0.0))
        return rows.join(means, ["content", "n_words"], "left").select(
            "doc_id", "lang", "n_words", F.exp(-total / (F.col("n_words") + 1) - unknown).alias("perplexity"))

    part = F.pmod("content", F.lit(_ROUNDS))
    return reduce(DataFrame.union, [reliable_checkpoint(score(texts.where(part == i))) for i in range(_ROUNDS)])


def classify_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", model: LanguageModel = LanguageModel()) -> DataFrame:
    """Perplexity of every document and whether it reads like trusted text.

    Columns: ``doc_id``, ``lang``, ``n_words``, ``perplexity``, ``threshold`` and ``kept``.  ``trusted`` has a
    column ``doc_id``.  Every row gives one row, those that repeat an id or
    have none too; a null text counts as empty.  A language without trusted text takes the
    threshold of all languages, and with no trusted text at all every document is kept.

    Documents are dealt into two halves by their id.  The trusted ones of each half teach a model that scores the
    other half, so no document is favoured by having taught its own model.
    """
    known = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).alias("text"))
    ids = trusted.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    half = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(2)), F.lit(0))
    parts = []
    with short_lived_shuffles(docs.sparkSession):
        for own in (0, 1):
            weights, unknown = train(_chosen(known.where(half != own), ids.where(half != own)))
            parts.append(perplexities(known.where(half == own), weights, unknown, model.common))
            discard(weights)
    scored = parts[0].union(parts[1])

    samples = materialize(scored.join(ids, "doc_id", "left_semi").select("lang", "perplexity"), "trusted-perplexities")
    # The values beside the quantile's place, weighted by their nearness to it.
    sizes = samples.groupBy("lang").agg(((F.count(F.lit(1)) - 1) * model.quantile).alias("place"))
    order = Window.partitionBy("lang").orderBy("perplexity")
    ranked = samples.withColumn("at", F.row_number().over(order) - 1).join(
        F.broadcast(sizes.withColumnRenamed("lang", "_lang")), F.col("lang").eqNullSafe(F.col("_lang")))
    near = F.greatest(F.lit(0.0), 1 - F.abs(F.col("at") - F.col("place")))
    limits = ranked.groupBy("_lang").agg((F.sum(near * F.col("perplexity")) * model.margin).alias("own"))
    (overall,), _ = exact_quantiles(samples, "perplexity", [model.quantile])
    overall = None if overall is None else overall * model.margin
    found = scored.join(F.broadcast(limits), F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
        "threshold", F.coalesce("own", F.lit(overall).cast("double")))
    return found.select("doc_id", "lang", "n_words", "perplexity", "threshold",
                        ((F.col("n_words") < model.min_words)
                         | F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("kept"))
