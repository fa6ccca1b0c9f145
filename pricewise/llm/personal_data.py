"""Personal data in texts: plain patterns, made consistent by a skip-chain conditional random field.

Patterns find emails, IP addresses, payment cards and phone numbers. The same
number may stand elsewhere in the document in a spelling that no pattern accepts.
So every number and match becomes a node with a label. Chain edges join nodes that
follow each other; skip edges join every number to a sure match with the same or
similar digits, however many repeats stand between them. Loopy message passing then carries
the labels of sure nodes to their repeats.

Node and edge potentials are counted on at most ``MAX_DOCS`` documents that the
patterns have labelled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_blocks

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
MAX_DOCS = 10_000
SURE = 0.9
ROUNDS = 12
TAIL = 9  # final digits that make two numbers similar
LONGEST = 24  # digits of a number

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[ ()./_-]{0,2}[0-9])++")
_DIGITS = re.compile("[0-9]++")
_HINT = re.compile("[0-9@]")

Span = tuple[int, int, int]  # start, kind, end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    odd = [int(c) for c in digits[::-1]]
    return (sum(odd[::2]) + sum(2 * x - 9 * (x > 4) for x in odd[1::2])) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind; matches of different kinds may overlap."""
    found = []
    after = 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            local = text[after : m.start()]
            start = after + len(local.rstrip(_LOCAL))
            if start < m.start():
                found.append((start, 0, m.end()))
                after = m.end()
            else:
                after = m.start() + 1
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


@dataclass
class Nodes:
    """Sure matches and other numbers of several texts, in reading order, and the edges between them."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray  # NONE: not matched by any pattern
    shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _shape(text: str, n_digits: int) -> int:
    """Number of digits up to 20, and whether other characters stand between them."""
    return min(n_digits, 20) * 2 + (len(text) > n_digits)


SHAPES = 42


def _numbers(text: str, start: int, end: int, known: set[str]) -> list[tuple[int, int]]:
    """The numbers in a run of digits and separators: its parts that repeat one of ``known``, or the whole run.

    A part goes from one group of digits to another. Parts with all digits of a known
    number come first, then those with its last ones in as few groups as possible.
    """
    groups = [m.span() for m in _DIGITS.finditer(text, start, end)]
    found, used = [], set()
    for only_last in (False, True):
        for last in range(len(groups)):
            digits, first = "", None
            for k in range(last, -1, -1):
                digits = text[slice(*groups[k])] + digits
                if k in used or len(digits) > LONGEST or (only_last and first is not None):
                    break
                if (digits[-TAIL:] if only_last and len(digits) > TAIL else digits) in known:
                    first = k
            if first is not None and groups[last][1] - groups[first][0] >= TAIL:
                found.append((groups[first][0], groups[last][1]))
                used.update(range(first, last + 1))
    return found or [(start, end)]


def graph(texts: list[str | None], spans: list[list[Span]]) -> Nodes:
    rows, chain, skip = [], [], []
    for k, (text, found) in enumerate(zip(texts, spans)):
        if not text or not found:  # nothing sure to repeat
            continue
        nodes = [(start, end, kind) for start, kind, end in found]
        known = {key for start, kind, end in found if kind for digits in [_digits(text[start:end])] for key in (digits, digits[-TAIL:])}
        at = 0
        for m in _NUMBER.finditer(text):
            while at < len(found) and found[at][2] <= m.start():
                at += 1
            free = all(found[i][0] >= m.end() or found[i][2] <= m.start() for i in range(at, min(at + 4, len(found))))
            if free and m.end() - m.start() >= TAIL:
                nodes += [(start, end, NONE) for start, end in _numbers(text, *m.span(), known)]
        nodes.sort()
        first, keys_of = len(rows), []
        sure: dict[str, int] = {}  # the first match of each key, later the one before the current node
        for node, (start, end, label) in enumerate(nodes, first):
            digits = _digits(text[start:end])
            rows.append((k, start, end, label, _shape(text[start:end], len(digits))))
            if node > first:
                chain.append((node - 1, node))
            # Addresses are the same only as a whole; longer numbers also without what stands before them.
            keys_of.append({text[start:end].lower()} if label == 0 else {digits, digits[-TAIL:]} if len(digits) >= TAIL else {digits})
            if label != NONE:
                sure = dict.fromkeys(keys_of[-1], node) | sure
        last: dict[str, int] = {}
        for node, (keys, (_, _, label)) in enumerate(zip(keys_of, nodes), first):
            if label != NONE:
                skip += {(sure[key], node) for key in keys if sure[key] < node}
                sure |= dict.fromkeys(keys, node)
            else:
                skip += {(sure[key], node) for key in keys if key in sure} or {(last[key], node) for key in keys if key in last}
                last |= dict.fromkeys(keys, node)
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return Nodes(*columns, np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2))


@dataclass
class PersonalDataModel:
    """Log-potentials of nodes by shape and label, and of both kinds of edges by their labels."""

    shapes: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, nodes: Nodes) -> np.ndarray:
        """Label probabilities of every node after loopy belief propagation."""
        own = self.shapes[nodes.shape].copy()
        sure = nodes.label != NONE
        own[sure] = -np.inf  # no number of repeats outweighs a match
        own[sure, nodes.label[sure]] = 0.0
        edges = np.concatenate((nodes.chain, nodes.skip))
        pair = np.concatenate((np.broadcast_to(self.chain, (len(nodes.chain), 5, 5)), np.broadcast_to(self.skip, (len(nodes.skip), 5, 5))))
        source, target = np.concatenate((edges, edges[:, ::-1])).T
        pair = np.concatenate((pair, pair.transpose(0, 2, 1)))
        back = np.roll(np.arange(len(source)), len(edges))
        sent = np.zeros((len(source), 5))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            fresh = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + pair, axis=1)
            fresh -= np.logaddexp.reduce(fresh, axis=1, keepdims=True)
            change = np.abs(fresh - sent).max(initial=0)
            sent = (sent + fresh) / 2
            if change < 1e-3:
                break
        belief = own
        np.add.at(belief, target, sent)
        return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))

    def more_spans(self, texts: list[str | None], spans: list[list[Span]]) -> list[list[Span]]:
        """The spans, and those numbers that are surely the same data in another spelling."""
        nodes = graph(texts, spans)
        free = np.flatnonzero(nodes.label == NONE)
        if not len(free):
            return spans
        likely = self.marginals(nodes)[free, :NONE]
        out = list(spans)
        for node, kind in zip(free[likely.max(axis=1) >= SURE], likely.argmax(axis=1)[likely.max(axis=1) >= SURE]):
            k = nodes.text[node]
            out[k] = sorted([*out[k], (int(nodes.start[node]), int(kind), int(nodes.end[node]))])
        return out


def _read(texts: pa.Array) -> tuple[list[str | None], list[list[Span]]]:
    values = texts.to_pylist()
    return values, [plain_spans(text) if text and _HINT.search(text) else [] for text in values]


def fit_personal_data(docs: DataFrame, max_docs: int = MAX_DOCS) -> PersonalDataModel:
    """Potentials counted on the ``max_docs`` documents with the smallest hash of their id.

    A number without a match counts as no personal data there, so the shape of a
    number alone never makes it personal. Skip edges are counted between matches.
    """
    chosen = docs.filter("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SHAPES * 5 + 50, np.int64)
        for block in text_blocks(batches, "text"):
            nodes = graph(*_read(block.column(0)))
            label = nodes.label
            total[: SHAPES * 5] += np.bincount(nodes.shape * 5 + label, minlength=SHAPES * 5)
            sure = nodes.skip[(label[nodes.skip] != NONE).all(axis=1)]
            for at, edges in ((0, nodes.chain), (25, sure)):
                total[SHAPES * 5 + at : SHAPES * 5 + at + 25] += np.bincount(label[edges[:, 0]] * 5 + label[edges[:, 1]], minlength=25)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["at", "n"])

    counts = np.zeros(SHAPES * 5 + 50)
    sample = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
    for row in sample.mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row.at] = row.n
    shapes = counts[: SHAPES * 5].reshape(SHAPES, 5)
    chain, skip = counts[SHAPES * 5 :].reshape(2, 5, 5)
    chain = chain + chain.T + 1
    skip = skip + skip.T + np.eye(5) * 1000 + 0.1
    # Every number has a small chance of each label, so that its repeats can decide; its shape alone can't.
    rates = (shapes + 1) / (shapes + 1).sum(axis=1, keepdims=True)
    rates[:, NONE] = rates.max(axis=1)
    return PersonalDataModel(np.log(np.maximum(rates, 0.02)), np.log(chain / np.sqrt(np.outer(chain.sum(1), chain.sum(1)))).clip(-1, 1), np.log(skip / skip.sum(axis=1, keepdims=True)))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``doc_id``, ``base``, ``spans`` and a count of pattern matches per kind, for every row of ``docs``.

    ``base`` lists what the patterns match, ``spans`` also what the model adds:
    ``kind:start:end`` by start, in code points with the end exclusive. A null or
    empty text has none; repeated rows each keep theirs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts, base = _read(block.column("text"))
            counts = [pa.array([sum(kind == k for _, kind, _ in spans) for spans in base], pa.int64()) for k in range(NONE)]
            lists = [pa.array(map(_listed, found), pa.string()) for found in (base, shared.value.more_spans(texts, base))]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *counts, *lists], names)

    schema = "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base string, spans string"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def _masked(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind, such as ``[EMAIL]``; other columns and rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text"):
            texts, base = _read(block.column("text"))
            masked = map(_masked, texts, shared.value.more_spans(texts, base))
            yield block.set_column(place, block.schema.field(place), pa.array(masked, block.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
