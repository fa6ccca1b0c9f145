"""A bigram language model in a log-frequency Bloom filter.

The filter holds the counts of all word pairs seen at least twice, and of the words
they start with, in steps of a factor of two: an entry is added once for each step
that its count reaches. Probing step after step until the first miss gives the count
back. A pair in the filter has its share of the word before it; after any other pair
the second word counts by itself.

The filter grows with the corpus. It is cut by the hash of the first word into parts
of at most ``PART_BYTES``, and one part after another is broadcast and probed for the
tokens that belong to it. Exact counts of words seen once in ``MOST_EXACT`` tokens are
broadcast too, those of all others are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import bloom
from .store import stored
from .words import Words, combine, text_blocks

PART_BYTES = 64 << 20
LEAST_COUNT = 2
MOST_EXACT = 1 << 20

_END, _START = np.array([0x5BD1E9955BD1E995, 0x2545F4914F6CDD1D], np.uint64)
_PREFIX = np.uint64(0xFFFF << 48)  # the bits of a key that name its part
_LEVEL_KEYS = combine(np.arange(64, dtype=np.uint64), np.full(64, 77, np.uint64))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of every token: the words of each text and then one end."""
    words = Words(texts)
    ends = np.cumsum(words.counts()) + np.arange(len(texts))
    hashes = np.full(len(words.text) + len(texts), _END, np.uint64)
    hashes[np.arange(len(words.text)) + words.text] = words.hashes()
    return np.repeat(np.arange(len(texts)), np.diff(ends, prepend=-1)), hashes


def pairs(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What stands before each token (a start mark for the first), and a key of both that begins like its hash."""
    before = np.roll(hashes, 1)
    before[np.diff(text, prepend=-1) != 0] = _START
    return before, (before & _PREFIX) | (combine(before, hashes) >> np.uint64(16))


def _counted(docs: DataFrame, of_pairs: bool) -> DataFrame:
    """``key``, ``n``: how often each word, or pair, occurs; start marks count as words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 8 << 20):
            text, hashes = tokens(block.column(0))
            keys = pairs(text, hashes)[1] if of_pairs else np.concatenate((hashes, np.full(block.num_rows, _START)))
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    return docs.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _steps(counts: DataFrame) -> DataFrame:
    """One key for every power of two, from 2 on, that a count reaches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            steps = np.frexp(n.astype(float))[1] - 1
            level = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
            yield pa.RecordBatch.from_arrays([pa.array(combine(np.repeat(keys.view(np.uint64), steps), _LEVEL_KEYS[level]).view(np.int64))], ["key"])

    return counts.mapInArrow(run, "key bigint")


def held_counts(counts: bloom.BlockedBloom, keys: np.ndarray) -> np.ndarray:
    """Counts of the keys up to the filter's steps; 0 below the first one."""
    distinct, at = np.unique(keys, return_inverse=True)
    reached, left = np.zeros(len(distinct)), np.arange(len(distinct))
    for level, level_key in enumerate(_LEVEL_KEYS):
        left = left[counts.contains(combine(distinct[left], np.broadcast_to(level_key, len(left))))]
        if not len(left):
            break
        reached[left] = level + 1
    # About the mean of the counts in a step, as twice the count is a quarter as common.
    return np.where(reached > 0, 2**reached * 2 * math.log(2) - 0.5, 0.0)[at]


@dataclass
class LanguageModel:
    """``words`` and ``counts``: frequent words, sorted by hash; ``rare``, ``held``: ``key``, ``n`` of all others and of the filter.

    ``share`` is the probability that a pair is one of those in the filter.
    """

    n_tokens: int
    n_words: int
    share: float
    words: np.ndarray
    counts: np.ndarray
    rare: DataFrame
    held: DataFrame
    steps: int

    def part(self, number: int, parts: int) -> bloom.BlockedBloom:
        """The filter of the entries whose keys lie in one of ``parts`` equal ranges."""
        own = self.held.filter(F.shiftright(F.shiftrightunsigned("key", 48) * parts, 16) == number) if parts > 1 else self.held
        return bloom.build(_steps(own), -(-self.steps // parts), PART_BYTES)


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """A model of all rows of ``docs`` (``doc_id``, ``text``).

    A pair's probability of being in the filter is how often one would be there without
    its own occurrence. The same least count holds for any corpus.
    """
    words = stored(_counted(docs, of_pairs=False))
    is_start = F.col("key") == int(_START.view(np.int64))
    total = words.filter(~is_start).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    frequent = F.col("n") >= max(1, -(-total.tokens // MOST_EXACT))
    pairs_ = _counted(docs, of_pairs=True).filter(F.col("n") >= LEAST_COUNT).withColumn("pair", F.lit(True))
    # Contexts are looked up in the filter only if they are too rare for the exact table.
    contexts = words.filter((F.col("n") >= LEAST_COUNT) & ~frequent).withColumn("pair", F.lit(False))
    held = stored(contexts.unionByName(pairs_))
    sums = held.agg(F.sum(F.floor(F.log2("n"))).alias("steps"), F.sum(F.when(F.col("pair") & (F.col("n") > LEAST_COUNT), F.col("n"))).alias("again")).first()
    table = words.filter(frequent).toArrow()
    keys, n = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(keys)
    share = (sums.again or 0) / (total.tokens + 1)
    return LanguageModel(total.tokens, total.words, share, keys[order], n[order], words.filter(~frequent), held.select("key", "n"), sums.steps or 0)


def _look_up(words: np.ndarray, counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Exact counts of frequent words, 0 for others."""
    if not len(words):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, counts[at], 0)


def score_texts(docs: DataFrame, model: LanguageModel, keep: dict[str, Column] | None = None) -> DataFrame:
    """Log10 probabilities of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, the columns ``keep``, ``n_tokens`` (words and one end),
    ``n_known`` (of them seen in training), ``base_score`` (add-one smoothed exact
    word counts) and ``score`` (the model). A null text counts as empty. Repeated
    rows each keep theirs.
    """
    spark = docs.sparkSession
    exact = spark.sparkContext.broadcast((model.words, model.counts))
    parts = max(1, -(-model.steps * 32 // bloom.KEYS_PER_BLOCK // PART_BYTES))
    unit, share = math.log10(model.n_tokens + model.n_words + 1), model.share
    docs = docs.select(F.struct("doc_id", *[column.alias(name) for name, column in (keep or {}).items()]).alias("row"), "text")
    # With several parts, each row is met once for each of them.
    docs = docs.withColumn("at", F.monotonically_increasing_id())
    docs = stored(docs) if parts > 1 else docs
    fields = f"row {docs.schema['row'].dataType.simpleString()}, at bigint, n_tokens bigint, n_known bigint, base_score double, score double, "
    fields += "rare array<struct<key: bigint, alone: boolean>>"
    scored = None
    for number in range(parts):
        filter_ = spark.sparkContext.broadcast(model.part(number, parts))

        def run(batches: Iterator[pa.RecordBatch], number=number, filter_=filter_) -> Iterator[pa.RecordBatch]:
            words, counts = exact.value
            for block in text_blocks(batches, "text", 4 << 20):
                text, hashes = tokens(block.column("text"))
                before, both = pairs(text, hashes)
                if parts > 1:
                    own = (before >> np.uint64(48)) * np.uint64(parts) >> np.uint64(16) == number
                    text, hashes, before, both = text[own], hashes[own], before[own], both[own]
                alone, pair, context = _look_up(words, counts, hashes), held_counts(filter_.value, both), _look_up(words, counts, before)
                unsure = (pair > 0) & (context == 0)
                context = context.astype(float)
                context[unsure] = held_counts(filter_.value, before[unsure])
                base = np.log10(alone + 1) - unit
                with np.errstate(divide="ignore"):
                    after = np.log10(share * pair / np.maximum(np.maximum(context, pair), 1))
                logs = np.where(pair > 0, after, base + math.log10(1 - share))
                sizes, known, base, score = (np.bincount(text, w, minlength=block.num_rows) for w in (None, alone > 0, base, logs))
                rare = alone == 0
                ends = np.concatenate(([0], np.cumsum(np.bincount(text[rare], minlength=block.num_rows)))).astype(np.int32)
                others = pa.StructArray.from_arrays([pa.array(hashes[rare].view(np.int64)), pa.array(pair[rare] == 0)], ["key", "alone"])
                sums = [pa.array(sizes), pa.array(known.astype(np.int64)), pa.array(base, pa.float64()), pa.array(score, pa.float64())]
                columns = [block.column("row"), block.column("at"), *sums, pa.ListArray.from_arrays(pa.array(ends), others)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "at", "n_tokens", "n_known", "base_score", "score", "rare"])

        own = stored(docs.mapInArrow(run, fields))
        filter_.unpersist()
        scored = own if scored is None else scored.unionByName(own)

    uses = scored.select("at", F.explode("rare").alias("rare")).groupBy("at", "rare.key").agg(F.count("*").alias("uses"), F.count_if("rare.alone").alias("alone"))
    log = F.log10(F.col("n") + 1)
    more = uses.join(model.rare, "key").groupBy("at").agg(
        F.sum("uses").alias("n_known"), F.sum(F.col("uses") * log).alias("base_score"), F.sum(F.col("alone") * log).alias("score")
    )
    names = ["n_tokens", "n_known", "base_score", "score"]
    if parts > 1:
        scored = scored.groupBy("at").agg(F.first("row").alias("row"), *[F.sum(name).alias(name) for name in names])
    more = more.withColumnsRenamed({name: f"{name}_" for name in names})
    added = [(F.col(name) + F.coalesce(f"{name}_", F.lit(0))).alias(name) for name in names[1:]]
    return scored.join(more, "at", "left").select("row.*", "n_tokens", *added)
