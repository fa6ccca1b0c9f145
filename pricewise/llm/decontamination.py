"""Benchmark decontamination: rare word n-grams as seeds, then Smith-Waterman alignment.

An n-gram that more than ``COMMON`` items share says little about any of them, and
is a seed only for items without enough rarer ones. All others are seeds, since edits
leave no choice of which ones survive. Where a document holds a seed, the passage
around it is aligned with the item word by word, which also finds copies with words
changed, added or left out. Passages that hold too few of the item's words to reach
the least score are told apart before that.

Documents are read once for each part of the test items and never shuffled. A part
has at most ``PART_BYTES``, so the number of items is not limited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, ngrams, text_blocks

PART_BYTES = 16 << 20
SEED_WORDS = 3
COMMON = 64
LEAST_SEEDS = 0.25  # of an item's n-grams, the rarest ones
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, 1


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best Smith-Waterman score of two word sequences, as a share of the score of a full copy of ``item``."""
    slope = GAP * np.arange(len(passage) + 1)
    above = np.zeros(len(passage) + 1, np.int64)
    best = 0
    for word in item:
        row = np.maximum(above - GAP, 0)
        np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH), out=row[1:])
        above = np.maximum.accumulate(row + slope) - slope
        best = max(best, int(above.max()))
    return best / (MATCH * len(item))


@dataclass
class Seeds:
    """Sorted seed n-grams, each with an item that holds it and its place there; and the items' words."""

    grams: np.ndarray
    items: np.ndarray
    places: np.ndarray
    ids: np.ndarray
    words: list[np.ndarray]

    def __post_init__(self) -> None:
        self.present = np.zeros(1 << 20, bool)
        self.present[self.grams & np.uint64(0xFFFFF)] = True

    def hits(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each position in ``grams`` that holds a seed, paired with every entry of that seed."""
        maybe = np.flatnonzero(self.present[grams & np.uint64(0xFFFFF)])
        low = np.searchsorted(self.grams, grams[maybe], "left")
        n = np.searchsorted(self.grams, grams[maybe], "right") - low
        at = np.repeat(maybe, n)
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(n)))[:-1], n) + np.arange(n.sum()) if len(n) else low
        return at, entry


def _items(rows: pa.Table, n: int) -> Seeds:
    texts = rows.column("text").combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks or [pa.array([], pa.string())])
    words = Words(texts)
    hashes = words.hashes()
    starts, grams = ngrams(words.text, hashes, n)
    firsts = np.concatenate(([0], np.cumsum(words.counts())))
    # An n-gram is as common as the number of items that hold it.
    _, gram = np.unique(grams, return_inverse=True)
    item = words.text[starts]
    once = np.unique(np.stack((gram, item)), axis=1)[0] if len(gram) else gram
    held_by = np.bincount(once, minlength=1)[gram] if len(gram) else gram
    by_rarity = np.lexsort((held_by, item))
    rank = np.empty(len(item), np.int64)
    rank[by_rarity] = np.arange(len(item)) - np.searchsorted(item[by_rarity], item[by_rarity])
    seeds = (held_by <= COMMON) | (rank < LEAST_SEEDS * np.bincount(item, minlength=1)[item])
    starts, grams = starts[seeds], grams[seeds]
    order = np.argsort(grams, kind="stable")
    items = words.text[starts[order]]
    own = [hashes[a:b] for a, b in zip(firsts[:-1], firsts[1:])]
    return Seeds(grams[order], items, starts[order] - firsts[items], rows.column("item_id").to_numpy(), own)


def _matches(texts: pa.Array, seeds: Seeds, n: int, min_score: float) -> Iterator[tuple[int, int, int, float]]:
    """(text, item, seeds found, score) of every text and item that align well enough."""
    words = Words(texts)
    hashes = words.hashes()
    starts, grams = ngrams(words.text, hashes, n)
    at, entry = seeds.hits(grams)
    if not len(at):
        return
    at = starts[at]
    text, item = words.text[at], seeds.items[entry]
    begins = at - seeds.places[entry]
    order = np.lexsort((begins, item, text))
    text, item, begins = text[order], item[order], begins[order]
    ends_of = np.cumsum(words.counts())
    cuts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
    for a, b in zip(cuts, [*cuts[1:], len(text)]):
        t, i = int(text[a]), int(item[a])
        own = seeds.words[i]
        margin = len(own) // 2
        first, last = ends_of[t - 1] if t else 0, ends_of[t]
        best, start, stop = 0.0, None, None
        for begin in [*begins[a:b], None]:  # overlapping passages are aligned as one
            if begin is not None and start is not None and begin - margin <= stop:
                stop = begin + len(own) + margin
                continue
            if start is not None:
                passage = hashes[max(first, start) : min(last, stop)]
                if np.isin(own, passage).mean() >= min_score:  # no alignment scores more than this share
                    best = max(best, alignment(own, passage))
            if begin is not None:
                start, stop = begin - margin, begin + len(own) + margin
        if best >= min_score:
            yield t, i, int(b - a), best


def _parts(benchmark: DataFrame, n: int) -> Iterator[Seeds]:
    """The seeds of all test items, in parts of bounded size."""
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES)
    for part in range(parts):
        seeds = _items(items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow(), n)
        if len(seeds.grams):
            yield seeds


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, n: int = SEED_WORDS, min_score: float = MIN_SCORE) -> DataFrame:
    """Pairs of a document and a test item that it copies, whole or edited.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Returns ``doc_id``, ``item_id``, ``seeds`` (n-grams shared) and ``score``:
    the alignment's score as a share of a full copy's, at least ``min_score``.
    Items of fewer than ``n`` words are too short to tell a copy and match
    nothing, as do null texts; repeated rows each give their pairs.
    """
    schema = "doc_id bigint, item_id bigint, seeds bigint, score double"
    found = docs.sparkSession.createDataFrame([], schema)
    for seeds in _parts(benchmark, n):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, "text"):
                rows = list(_matches(block.column("text"), shared.value, n, min_score))
                t, i, hits, score = zip(*rows) if rows else ((), (), (), ())
                items = pa.array(shared.value.ids[list(i)] if i else [], pa.int64(), from_pandas=True)
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(t, pa.int64())), items, pa.array(hits, pa.int64()), pa.array(score, pa.float64())],
                    ["doc_id", "item_id", "seeds", "score"],
                )

        found = found.unionByName(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = SEED_WORDS, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the rows that copy a test item; all columns kept."""
    clean = docs
    for seeds in _parts(benchmark, n):
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for block in text_blocks(batches, "text"):
                keep = np.ones(block.num_rows, bool)
                keep[[t for t, *_ in _matches(block.column("text"), shared.value, n, min_score)]] = False
                yield block.filter(pa.array(keep))

        clean = clean.mapInArrow(run, docs.schema)
    return clean
