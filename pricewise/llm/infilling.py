"""Fill-in-the-middle training texts: each text is cut into prefix, middle and suffix, and the middle is moved to the end.

Cuts fall between units, which are lines or characters. The UTF-8 bytes of many
texts are read eight at a time as 64-bit words: a few arithmetic steps mark the
bytes that end a unit, a population count per word and a running sum number
them, and the n-th one is found by searching the sums and then inside one word.
So the cost does not depend on how many units a text has. Spark puts the parts
together and takes them apart again.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import text_blocks, unused_name

UNITS = ("line", "character")
PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")

_LOW, _HIGH, _ONES = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080), np.uint64(0x0101010101010101)


def _newlines(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    differs = words ^ (_ONES * np.uint64(10))
    return ~(((differs & _LOW) + _LOW) | differs | _LOW)


def _first_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that starts a character: all but 0b10xxxxxx."""
    return ~(words & ~(words << np.uint64(1))) & _HIGH


def _last_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that ends a character, as the next one starts another."""
    starts = _first_bytes(words)
    return (starts >> np.uint64(8)) | (np.append(starts[1:], _HIGH) << np.uint64(56))


class MarkedBytes:
    """Marked bytes of a buffer, numbered by word. ``marks`` holds the high bit of each."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many marked bytes stand before each position."""
        below = (np.uint64(1) << ((at & 7) * 8).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 3] + np.bitwise_count(self.marks[at >> 3] & below)

    def select(self, number: np.ndarray) -> np.ndarray:
        """The position after the marked byte of each number, counted from 1."""
        word = np.searchsorted(self.before, number) - 1
        left, place = self.marks[word], number - self.before[word]
        for passed in range(1, 8):
            left = np.where(place > passed, left & (left - np.uint64(1)), left)
        lowest = left & (~left + np.uint64(1))
        return word * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3) + 1


def cut_points(texts: pa.Array, draws: np.ndarray, unit: str = "line") -> np.ndarray:
    """For each text its number of units n and the characters before its first and its second cut.

    A cut follows ``draw % (n + 1)`` units, for each of the two ``draws`` of a text;
    the smaller comes first. Null texts are empty.
    """
    texts = pc.fill_null(texts, "")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    # One word more than the bytes need, so that the position after the last one has a word too.
    buffer = np.zeros((ends[-1] - ends[0]) // 8 * 8 + 16, np.uint8)
    if ends[-1] > ends[0]:
        buffer[: ends[-1] - ends[0]] = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    words, ends = buffer.view("<u8"), ends - ends[0]
    start, stop = ends[:-1], ends[1:]

    units = MarkedBytes(_newlines(words) if unit == "line" else _last_bytes(words))
    first, whole = units.rank(start), units.rank(stop) - units.rank(start)
    # The last unit of a text may have no mark of its own.
    total = whole + ((stop > start) & (units.rank(stop) == units.rank(np.maximum(stop - 1, 0))))
    passed = np.sort(draws % (total + 1)[:, None], axis=1)
    characters = MarkedBytes(_first_bytes(words))
    counts = [total]
    for cut in passed.T:
        at = np.where(cut == 0, start, stop)
        inside = (cut > 0) & (cut <= whole)
        at[inside] = units.select((first + cut)[inside])
        counts.append(characters.rank(at) - characters.rank(start))
    return np.stack(counts, axis=1)


def _check_sentinels(sentinels: tuple[str, str, str]) -> None:
    """Raise unless each sentinel can be found again whatever text stands beside it."""
    for (i, a), (j, b) in product(enumerate(sentinels), repeat=2):
        if not a or (i != j and a in b) or any(b.startswith(a[-n:]) for n in range(1, len(a))):
            raise ValueError(f"sentinels {a!r} and {b!r} overlap")


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "line",
    percent: int = 100,
    suffix_first_percent: int = 50,
    seed: int = 7,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """``docs`` with a struct ``infilled`` for every row: ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``n`` is the number of units. ``form`` is 'psm' (prefix, suffix, middle), 'spm'
    (suffix, prefix, middle) or 'plain', each part after its sentinel. A text stays
    plain, without lengths, if it is null or empty, if it holds a sentinel, or if it is not
    among the ``percent`` of texts to be cut. All draws come from ``seed`` and the row's
    ``key``, so rows with one key are cut alike, and a null key counts as an empty one.
    If ``docs`` has a column ``infilled``, the new one is ``infilled_``.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    _check_sentinels(sentinels)

    @F.arrow_udf("n bigint, first bigint, second bigint")
    def cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts, one, two], ["text", "one", "two"])
        found = [np.empty((0, 3), np.int64)]
        for block in text_blocks([batch], "text"):
            found.append(cut_points(block.column(0), np.stack([block.column(k).to_numpy() for k in (1, 2)], axis=1), unit))
        return pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(found).T], ["n", "first", "second"])

    into = unused_name(docs, "infilled")
    whole = F.coalesce(F.col(text), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    drawn = F.transform(F.array(*[F.lit(k) for k in (1, 9, 17, 25)]), lambda at: F.conv(F.substring(digest, at, F.lit(8)), 16, 10).cast("bigint"))
    row = F.struct(*[docs[name] for name in docs.columns]).alias("row")
    cut = docs.select(row, whole.alias("text"), drawn.alias("draws")).withColumn("cut", cuts("text", F.col("draws")[0], F.col("draws")[1]))

    held = [F.contains("text", F.lit(s)) for s in sentinels]
    plain = (F.col("text") == "") | held[0] | held[1] | held[2] | (F.col("draws")[2] % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.char_length("text"))
    p, s, m = map(F.lit, sentinels)
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(p, prefix, s, suffix, m, middle)).otherwise(F.concat(s, suffix, p, prefix, m, middle))
    lengths = [F.when(F.col("form") != "plain", c).alias(name) for name, c in (("prefix_chars", F.col("cut.first")), ("middle_chars", F.col("cut.second") - F.col("cut.first")))]
    return cut.withColumn("form", form).select("row.*", F.struct(F.col("cut.n").alias("n"), "form", *lengths, output.alias("output")).alias(into))


def restored(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` of."""
    prefix, suffix, middle = sentinels

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    psm = F.concat(between(prefix, suffix), F.substring_index(output, middle, -1), between(suffix, middle))
    spm = F.concat(between(prefix, middle), F.substring_index(output, middle, -1), between(suffix, prefix))
    return F.when(form == "plain", output).when(form == "psm", psm).otherwise(spm)
