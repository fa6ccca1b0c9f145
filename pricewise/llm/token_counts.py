"""Token counts of texts under a unigram language model, without writing out tokens.

The distinct words of a block of texts go through a trie in sorted order. The
best segmentation of a prefix (its forward score and number of tokens) is
computed once and shared by all words that begin with it. The counts at the
words' ends are then summed per text, so a frequent word costs one lookup.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, text_blocks

SPACE = "▁"
MOST_KEPT = 500_000


class Unigram:
    """Scores of pieces; a character outside the vocabulary becomes one token per byte."""

    def __init__(self, pieces: dict[str, float]):
        self.byte = min(pieces.values(), default=0.0) - 1.0
        # Every ending of a piece is listed too, so that a search can stop at the first miss.
        self.endings: dict[str, float | None] = {piece[k:]: None for piece in pieces for k in range(1, len(piece))}
        self.endings |= pieces

    def counts(self, words: Iterable[str]) -> list[int]:
        """The number of tokens of each word; fast if the words are sorted."""
        endings, byte = self.endings, self.byte
        scores, counts, last, out = [0.0], [0], "", []
        for word in words:
            word = SPACE + word
            shared = len(os.path.commonprefix((last, word)))
            del scores[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                best, count = scores[end - 1] + size * byte, counts[end - 1] + size
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    own = endings[piece]
                    if own is not None and scores[start] + own > best:
                        best, count = scores[start] + own, counts[start] + 1
                scores.append(best)
                counts.append(count)
            out.append(counts[-1])
            last = word
        return out


def fit_vocabulary(docs: DataFrame, path: str) -> Unigram:
    """The pieces of a SentencePiece model file, as probable as they are common in the tokens of all rows of ``docs``.

    The model itself tokenizes the distinct words of each block of texts, which gives
    every piece its count; pieces that never occur count half. So a model of merges, which
    has no probabilities, gets those that fit its own segmentation of this corpus.
    """
    from sentencepiece import SentencePieceProcessor

    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_proto=shared.value)
        total = np.zeros(model.get_piece_size(), np.int64)
        for block in text_blocks(batches, "text"):
            words = Words(block.column(0), lower=False)
            uses = np.bincount(words.code, minlength=len(words.distinct))
            pieces = model.encode(words.distinct.to_pylist(), num_threads=1)
            sizes = np.array([len(own) for own in pieces], np.int64)
            np.add.at(total, np.fromiter(chain.from_iterable(pieces), np.int64, sizes.sum()), np.repeat(uses, sizes))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["piece", "n"])

    model = SentencePieceProcessor(model_proto=shared.value)
    counts = np.full(model.get_piece_size(), 0.5)
    for row in docs.select("text").mapInArrow(run, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row.piece] = row.n
    logs = np.log(counts / counts.sum())
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return Unigram({model.id_to_piece(k): float(logs[k]) for k in range(len(logs)) if not any(test(k) for test in special)})


def count_tokens(docs: DataFrame, vocabulary: Unigram) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    Words are split at ASCII white space, which is not counted beyond one mark per
    word. A null text and one without words have no tokens; repeated rows each
    keep theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for block in text_blocks(batches, "text"):
            words = Words(block.column("text"), lower=False)
            distinct = words.distinct.to_pylist()
            fresh = sorted(word for word in distinct if word not in known)
            if len(known) + len(fresh) > MOST_KEPT:
                known, fresh = {}, sorted(distinct)
            known.update(zip(fresh, shared.value.counts(fresh)))
            each = np.array([known[word] for word in distinct], np.int64)
            total = np.zeros(block.num_rows, np.int64)
            np.add.at(total, words.text, each[words.code])
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.array(total)], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, n_words bigint, n_tokens bigint")
