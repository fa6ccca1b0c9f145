"""Words and shingles of Arrow text columns, computed a bounded block at a time.

A word is a run of characters other than the ASCII white space 0x20 and
0x09-0x0D, after lower-casing A-Z. Each block's words are dictionary-encoded, so
costly work is done once per distinct word and spread to the text by its code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 2 << 20

_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches holding at most ``max_bytes`` of ``column`` each, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Words:
    """The words of a column of texts.

    ``text``: index of the text each word stands in, in reading order;
    ``code``: index of each word in ``distinct``. A null text has no words.
    A-Z are lower-cased unless ``lower`` is false.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        texts = pc.fill_null(texts, "")
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
        encoded = parts.flatten().dictionary_encode()
        code = encoded.indices.to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
        self.distinct = encoded.dictionary
        blank = pc.index(self.distinct, "").as_py()
        if blank >= 0:  # white space at either end of a text leaves an empty word
            code, text = code[code != blank], text[code != blank]
        self.code, self.text, self.texts = code, text, len(texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in any process."""
        return hash_strings(self.distinct)[self.code]

    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.bincount(self.text, minlength=self.texts)


def hash_strings(values: pa.Array) -> np.ndarray:
    """64-bit hashes of strings, the same in any process."""
    if not len(values):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of ordered pairs of hashes."""
    mixed = (first ^ (first >> np.uint64(29))) * _MIX_A + second
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX_B


def ngrams(text: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a run of ``n`` words of one text starts, and the hash of each run."""
    if len(hashes) < n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    last = len(hashes) - n + 1
    joined = hashes[:last]
    for k in range(1, n):
        joined = combine(joined, hashes[k : last + k])
    starts = np.flatnonzero(text[:last] == text[n - 1 :])
    return starts, joined[starts]


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of ``n``-word shingles of every text: (text, hash), sorted, without repeats.

    A text of fewer than ``n`` words has its whole sequence as its one shingle.
    """
    hashes = words.hashes()
    starts, grams = ngrams(words.text, hashes, n)
    texts = words.text[starts]
    counts = words.counts()
    short = (counts > 0) & (counts < n)
    if short.any():
        firsts = np.concatenate(([0], np.cumsum(counts)))[:-1][short]
        size = counts[short]
        whole = np.full(len(firsts), np.uint64(n))
        for k in range(n - 1):
            inside = size > k
            whole[inside] = combine(whole[inside], hashes[firsts[inside] + k])
        texts = np.concatenate((texts, np.flatnonzero(short)))
        grams = np.concatenate((grams, whole))
    order = np.lexsort((grams, texts))
    texts, grams = texts[order], grams[order]
    fresh = np.ones(len(grams), bool)
    fresh[1:] = (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])
    return texts[fresh], grams[fresh]
