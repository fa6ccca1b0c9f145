"""Toxicity scores from weak supervision.

Many simple voters look at a text: words and word beginnings that labelled toxic
texts use, or use repeatedly, far more than others, a lexicon of insults, and
patterns of shouting.
A generative label model estimates how often each voter fires on toxic and on
other texts, and how far voters repeat each other, and gives every training text
a probability. A linear classifier over the votes is trained on those
probabilities and scores any text.

Models are fitted on at most ``MAX_LABELLED`` labelled texts, those with the
smallest hash of their id; every text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, text_blocks

MAX_LABELLED = 20_000
MAX_TERMS = 300
PREFIXES = range(3, 7)
USES = (1, 2, 3)
EDGES = "\"'.,;:!?()[]{}<>*#%&$|-_"

# General insults, one voter each.
LEXICON = (
    "asshole bastard bitch cretin dumbass idiot imbecile jerk moron scumbag "
    "connard imbécile salaud arschloch dummkopf idiota imbécil"
).split()

# Shouting, runs of exclamation marks, swear words with masked letters.
PATTERNS = (r"\b[A-Z]{4,} [A-Z]{4,}\b", r"!{3,}", r"\b[A-Za-z][*#@]{2,}[A-Za-z]")


def _terms(distinct: pa.Array) -> Iterator[pa.Array]:
    """Beginnings of each word, then the whole word; a space marks the word's end."""
    ended = pc.binary_join_element_wise(pc.utf8_trim(pc.utf8_lower(distinct), characters=EDGES), "", " ")
    for size in PREFIXES:
        yield pc.utf8_slice_codeunits(ended, 0, size)
    yield ended


def votes(texts: pa.Array, terms: list[tuple[str, int]]) -> np.ndarray:
    """One row per text and one column per voter: whether it fires.

    A term's voter fires if the text uses the term at least so many times; one
    voter per pattern follows.
    """
    words = Words(texts)
    known = sorted({term for term, _ in terms})
    uses = np.zeros(len(texts) * len(known), np.int64)
    for column in _terms(words.distinct):
        found = pc.fill_null(pc.index_in(column, pa.array(known, pa.string())), -1).to_numpy(zero_copy_only=False)[words.code]
        at = np.flatnonzero(found >= 0)
        uses += np.bincount(words.text[at] * len(known) + found[at], minlength=len(uses))
    fired = np.zeros((len(texts), len(terms) + len(PATTERNS)), bool)
    if terms:
        place = {term: k for k, term in enumerate(known)}
        fired[:, : len(terms)] = uses.reshape(len(texts), -1)[:, [place[term] for term, _ in terms]] >= [least for _, least in terms]
    for k, pattern in enumerate(PATTERNS):
        fired[:, len(terms) + k] = pc.match_substring_regex(pc.fill_null(texts, ""), pattern).to_numpy(zero_copy_only=False)
    return fired


@dataclass
class ToxicityModel:
    """Voters' terms and the weights of the linear classifier over all votes."""

    terms: list[tuple[str, int]]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(votes(texts, self.terms) @ self.weights + self.bias, -30, 30)))


def _telling_terms(sample: DataFrame, toxic: int, other: int) -> list[tuple[str, int]]:
    """The terms and numbers of uses that set toxic texts apart most, counted over the labelled sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            words = Words(block.column("text"))
            if not len(words.distinct):
                continue
            label = block.column("toxic").to_numpy(zero_copy_only=False)
            for column in _terms(words.distinct):
                encoded = column.dictionary_encode()
                size = len(encoded.dictionary)
                codes = encoded.indices.to_numpy(zero_copy_only=False)[words.code]
                pairs, uses = np.unique(words.text.astype(np.int64) * size + codes, return_counts=True)
                bad = label[pairs // size] == 1
                for least in USES:
                    n = [np.bincount(pairs[mask & (uses >= least)] % size, minlength=size) for mask in (bad, ~bad)]
                    seen = np.flatnonzero(n[0] + n[1])
                    yield pa.RecordBatch.from_arrays(
                        [encoded.dictionary.take(pa.array(seen)), pa.array(np.full(len(seen), least, np.int32)), pa.array(n[0][seen]), pa.array(n[1][seen])],
                        ["term", "uses", "toxic", "other"],
                    )

    counts = sample.mapInArrow(run, "term string, uses int, toxic bigint, other bigint").groupBy("term", "uses").agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"))
    share = (F.col("t") + 0.5) / (toxic + 1)
    odds = F.log(share / ((F.col("o") + 0.5) / (other + 1)))
    best = counts.filter("t >= 3 and length(term) >= 3").select("term", "uses", odds.alias("odds"), (odds * share).alias("gain")).filter("odds > 3")
    chosen = best.orderBy(F.desc("gain"), "term", "uses").limit(MAX_TERMS).collect()
    return sorted({(r.term, r.uses) for r in chosen} | {(f"{word} ", 1) for word in LEXICON})


def label_model(fired: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability that each text is toxic, from its votes and its possibly wrong label."""
    trust = np.log(0.98 / 0.02)
    known = np.where(labels == 1, trust, -trust)
    posterior = 1 / (1 + np.exp(-known))
    x = fired.astype(np.float32)
    for _ in range(rounds):
        weight = np.stack((1 - posterior, posterior)).astype(np.float32)
        total = weight.sum(axis=1, keepdims=True)
        rate = (weight @ x + 0.1) / (total + 1)
        repeats = np.ones(x.shape[1])
        for w, n, r in zip(weight, total, rate):
            joint = (x * w[:, None]).T @ x / max(float(n[0]), 1e-9) - np.outer(r, r)
            spread = np.sqrt(r * (1 - r))
            repeats += np.clip(joint / np.outer(spread, spread), 0, 1).sum(axis=1) / 2
        yes, no = np.log(rate[1] / rate[0]) / repeats, np.log((1 - rate[1]) / (1 - rate[0])) / repeats
        logit = np.log((total[1] + 1) / (total[0] + 1)) + x @ (yes - no) + no.sum() + known
        posterior = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return posterior


def linear_classifier(fired: np.ndarray, target: np.ndarray, penalty: float = 0.3, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by Newton's method."""
    x = np.column_stack((fired, np.ones(len(fired)))).astype(np.float64)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels that are null or other numbers are left out; a text labelled both ways
    counts as toxic. Without labels of both kinds every text scores 0.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("text is not null")
    sample = chosen.join(F.broadcast(known), "doc_id").select("text", "toxic")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel([], np.zeros(len(PATTERNS)), -30.0)
    terms = _telling_terms(sample, sizes[1], sizes[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            packed = np.packbits(votes(block.column("text"), terms), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in packed], pa.binary()), block.column("toxic")], ["votes", "toxic"])

    table = sample.mapInArrow(run, "votes binary, toxic int").toArrow()
    packed = np.frombuffer(b"".join(table.column("votes").to_pylist()), np.uint8).reshape(table.num_rows, -1)
    fired = np.unpackbits(packed, axis=1, count=len(terms) + len(PATTERNS)).astype(bool)
    posterior = label_model(fired, table.column("toxic").to_numpy())
    return ToxicityModel(terms, *linear_classifier(fired, posterior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, output: str = "score") -> DataFrame:
    """``docs`` with a column from 0 to 1: how likely the text is toxic. Null and empty texts get a score too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [*docs.columns, output]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 4 << 20):
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(shared.value.score(block.column("text")))], names)

    return docs.mapInArrow(run, docs.withColumn(output, F.lit(0.0).cast("double")).schema)
