"""Near-duplicate groups by MinHash, banding, verification and connected components.

Every text becomes its set of word shingles. Texts with equal sets are one node,
so copies cost nothing further. Universal hash minima of each set are cut into
bands; nodes that share a band are candidates. There are enough bands for a pair
at the threshold to share none with a chance below one in a million.

Each node is first compared with one other, the smallest that it shares a band
with. That connects most copies of one text. Groups that share a band but still hold
several components are compared block by block inside the tasks, which return
only the links that join components, so a large group of copies never becomes
all of its pairs. Links are confirmed on the full sets.

Texts that share boilerplate crowd into the same bands without being alike. Those of
crowded buckets are first dealt again by keys of more minima each, which tell them apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import bloom
from .components import connected_components, join_spread
from .store import stored
from .words import Words, combine, shingle_sets, text_blocks, unused_name

WORD = r"[^\x20\x09-\x0D]"
ROWS = 6
MISS = 1e-6
DEVIATIONS = 5
PAIRS_PER_TASK = 1000
BLOCK = 512
VOLUME = 2_000_000
CROWDED = 8  # blocks from which on a bucket is split by wide keys
WIDE_KEYS = 256


def bands_for(percent: int, rows: int = ROWS, miss: float = MISS) -> int:
    """Bands of ``rows`` minima that a pair of ``percent`` similarity misses with a chance of at most ``miss``."""
    return 1 if percent >= 100 else math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** rows)))


def set_hashes(texts: np.ndarray, shingles: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the sets of all texts, where each non-empty set starts, and one hash per non-empty set."""
    sizes = np.bincount(texts, minlength=n_texts)
    starts = np.concatenate(([0], np.cumsum(sizes)))[:-1][sizes > 0]
    if not len(starts):
        return sizes, starts, np.empty(0, np.uint64)
    mixed = combine(shingles, shingles >> np.uint64(7))
    return sizes, starts, combine(np.add.reduceat(mixed, starts), sizes[sizes > 0].astype(np.uint64))


def _with_gaps(values: np.ndarray, present: np.ndarray) -> pa.Array:
    full = np.zeros(len(present), np.int64)
    full[present] = values.view(np.int64)
    return pa.array(full, mask=~present)


def row_key() -> Column:
    """A hash of a row's id and text, by which later passes find the row again without reading its words."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def sign(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``row``, ``node``, ``n_shingles``, ``bands``, ``minima`` of each row; ``node`` is null for a text without words."""
    n_bands = bands_for(percent)
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 1 << 63, n_bands * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, n_bands * ROWS, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text", 1 << 20):
            texts, shingles = shingle_sets(Words(block.column("text")), words)
            sizes, starts, nodes = set_hashes(texts, shingles, block.num_rows)
            present = sizes > 0
            minima = np.empty((len(factors), len(starts)), np.uint64)
            if len(starts):
                hashed = np.empty_like(shingles)
                for k, (factor, shift) in enumerate(zip(factors, shifts)):
                    np.multiply(shingles, factor, out=hashed)
                    np.add(hashed, shift, out=hashed)
                    np.minimum.reduceat(hashed, starts, out=minima[k])
            bands = np.empty((len(starts), n_bands), np.uint64)
            for band in range(n_bands):
                key = np.full(len(starts), np.uint64(band))
                for row in range(ROWS):
                    key = combine(key, minima[band * ROWS + row])
                bands[:, band] = key
            offsets = np.concatenate(([0], np.cumsum(present))).astype(np.int32)
            low = (minima >> np.uint64(40)).astype(np.uint8).T
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("row"),
                    _with_gaps(nodes, present),
                    pa.array(sizes, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets * n_bands), pa.array(bands.reshape(-1).view(np.int64))),
                    pa.BinaryArray.from_buffers(
                        pa.binary(), block.num_rows, [None, pa.py_buffer(offsets * len(factors)), pa.py_buffer(np.ascontiguousarray(low))]
                    ),
                ],
                ["doc_id", "row", "node", "n_shingles", "bands", "minima"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), row_key().alias("row"), "text").mapInArrow(
        run, "doc_id bigint, row bigint, node bigint, n_shingles bigint, bands array<bigint>, minima binary"
    )


def _sets_of(docs: DataFrame, words: int, rows: DataFrame) -> DataFrame:
    """``node``, ``shingles`` of the texts whose keys are in ``rows``, and of a few others that a filter lets through."""
    wanted = docs.sparkSession.sparkContext.broadcast(bloom.build(rows, rows.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (batch.filter(pa.array(wanted.value.contains(batch.column("row").to_numpy()))) for batch in batches)
        for block in text_blocks(chosen, "text"):
            texts, shingles = shingle_sets(Words(block.column("text")), words)
            sizes, _, nodes = set_hashes(texts, shingles, block.num_rows)
            offsets = np.concatenate(([0], np.cumsum(sizes[sizes > 0]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes.view(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), pa.array(shingles.view(np.int64)))],
                ["node", "shingles"],
            )

    return docs.select(row_key().alias("row"), "text").mapInArrow(run, "node bigint, shingles array<bigint>").dropDuplicates(["node"])


def _least_equal(percent: int) -> float:
    """Equal minima to expect of a pair of ``percent`` similarity, less ``DEVIATIONS`` standard deviations."""
    share, size = percent / 100, bands_for(percent) * ROWS
    return size * share - DEVIATIONS * math.sqrt(size * share * (1 - share))


def _alike(pairs: DataFrame, minima: DataFrame, percent: int) -> DataFrame:
    """The pairs whose minima agree often enough for their similarity to reach ``percent``."""
    least = _least_equal(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("left", "right")
                )
                yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(axis=1) >= least))

    left = pairs.join(minima.select(F.col("node").alias("a"), F.col("minima").alias("left")), "a")
    both = join_spread(left, minima.select(F.col("node").alias("b"), F.col("minima").alias("right")), "b", "a")
    return both.select("a", "b", "left", "right").mapInArrow(run, "a bigint, b bigint")


def _confirm(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have ``percent`` similarity or more; ``nodes`` names a ``row`` of each ``node``."""
    pairs = stored(pairs)
    sizes = pairs.groupBy("b").agg(F.ceil(F.count("*") / PAIRS_PER_TASK).cast("int").alias("copies"))
    paired = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = _sets_of(docs, words, stored(nodes.join(paired, "node", "left_semi").select("row")))
    hubs = (
        sets.join(sizes, sets.node == sizes.b)
        .select("b", F.col("shingles").alias("right"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"))
    )
    left = (
        join_spread(pairs, sizes, "b", "a")
        .withColumn("copy", F.pmod(F.xxhash64("a"), "copies").cast("int"))
        .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
    )
    shared = F.size(F.array_intersect("left", "right"))
    return (
        left.join(hubs, ["b", "copy"])
        .select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("both"))
        .filter(F.col("shared") * 100 >= percent * (F.col("both") - F.col("shared")))
        .select("a", "b")
    )


def wide_rows(percent: int, keys: int = WIDE_KEYS, miss: float = MISS) -> int:
    """The most minima a key can have for a pair of ``percent`` similarity to share one of ``keys`` keys but for a chance of ``miss``."""
    total, share = bands_for(percent) * ROWS, percent / 100
    if percent >= 100:
        return total
    equal = np.arange(total + 1)
    ways = np.array([math.lgamma(total + 1) - math.lgamma(m + 1) - math.lgamma(total - m + 1) for m in equal])
    chance = np.exp(ways + equal * math.log(share) + (total - equal) * math.log1p(-share))
    held, rows = np.ones(total + 1), 0  # chance that all minima of a key are among the equal ones
    while rows < total:
        held = held * np.maximum(equal - rows, 0) / (total - rows)
        if chance @ (1 - held) ** keys > miss:
            break
        rows += 1
    return rows


def _wide_keys(nodes: DataFrame, percent: int, rows: int) -> DataFrame:
    """``nodes`` (``node``, ``component``, ``n_shingles``, ``minima``) once for each wide key, as ``bucket``, that others share."""
    total = bands_for(percent) * ROWS
    rng = np.random.default_rng(21)
    per_deal = total // rows
    deals = [rng.permutation(total)[: per_deal * rows].reshape(per_deal, rows) for _ in range(-(-WIDE_KEYS // per_deal))]
    chosen = np.concatenate(deals)[:WIDE_KEYS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minima = np.frombuffer(b"".join(batch.column("minima").to_pylist()), np.uint8).reshape(-1, total).T.astype(np.uint64)
            keys = np.repeat(np.arange(len(chosen), dtype=np.uint64)[:, None], batch.num_rows, axis=1)
            for column in chosen.T:
                keys = combine(keys, minima[column])
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(chosen))
            buckets = pa.ListArray.from_arrays(offsets, pa.array(keys.T.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("node", "component", "n_shingles")), buckets], ["node", "component", "n_shingles", "buckets"])

    keyed = nodes.select("node", "component", "n_shingles", "minima").mapInArrow(
        run, "node bigint, component bigint, n_shingles bigint, buckets array<bigint>"
    )
    return _apart(stored(keyed.select(F.explode("buckets").alias("bucket"), "node", "component", "n_shingles")))


def _apart(members: DataFrame) -> DataFrame:
    """The rows of buckets that hold several components."""
    ends = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return join_spread(members, ends.filter("low < high").select("bucket"), "bucket", "node")


def _blocks() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / VOLUME)).cast("int").alias("blocks")


def _split_crowded(members: DataFrame, minima: DataFrame, percent: int) -> DataFrame:
    """``members`` with the nodes of crowded buckets in buckets of wide keys instead.

    A pair that reaches ``percent`` and is in a crowded bucket shares a wide key as surely
    as it shares a band. At a ``percent`` so low that wide keys could have no more minima
    than a band, buckets stay as they are.
    """
    rows = wide_rows(percent)
    crowded = stored(members.groupBy("bucket").agg(_blocks()).filter(F.col("blocks") > CROWDED))
    if rows <= ROWS or crowded.isEmpty():
        return members
    marked = stored(join_spread(members, crowded, "bucket", "node", "left"))
    nodes = marked.filter("blocks is not null").select("node", "component", "n_shingles").distinct()
    wide = _wide_keys(nodes.join(minima.select("node", "minima"), "node"), percent, rows)
    return stored(marked.filter("blocks is null").drop("blocks").unionByName(wide))


def _compare_blocks(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of one bucket but different components, enough of them to join all that belong together.

    ``sets`` has the ``minima`` and ``shingles`` of each node; they join the rows last, so they are moved once.
    The nodes of a bucket are dealt into blocks of about ``BLOCK`` nodes and
    ``VOLUME`` shingles, and a task compares two blocks, so it never holds a whole
    large bucket. A pair is compared in every bucket that it shares, on its full
    sets if its minima agree often enough, and not at all once other links of the
    task have joined its components.
    """
    least = _least_equal(percent)

    def compare(table: pa.Table) -> pa.Table:
        nodes, parts, own = (table.column(c).to_numpy().copy() for c in ("node", "component", "own"))
        minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint8).reshape(len(nodes), -1)
        shingles = table.column("shingles").combine_chunks()
        flat, ends = shingles.flatten().to_numpy(), np.cumsum(shingles.value_lengths().to_numpy())
        sets = np.split(flat, ends[:-1])
        one_block = table.column("low")[0] == table.column("high")[0]
        links = []
        for i in range(len(nodes) - 1):
            others = np.flatnonzero((parts[i + 1 :] != parts[i]) & (one_block | (own[i + 1 :] != own[i]))) + i + 1
            for j in others[(minima[others] == minima[i]).sum(axis=1) >= least]:
                if parts[j] != parts[i]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        links.append((nodes[i], nodes[j]))
                        parts[parts == parts[j]] = parts[i]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs.max(axis=1), "b": pairs.min(axis=1)})

    sizes = members.groupBy("bucket").agg(_blocks())
    dealt = join_spread(members, sizes, "bucket", "node").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.join(sets, "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    ends = [F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    dealt = dealt.select("bucket", *ends, "own", "node", "component", "minima", "shingles")
    return dealt.groupBy("bucket", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def _links(docs: DataFrame, signed: DataFrame, words: int, percent: int) -> DataFrame:
    """``node``, ``component`` of every node that has a link."""
    one = [F.min("row").alias("row"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("minima").alias("minima")]
    nodes = stored(signed.filter("node is not null").groupBy("node").agg(*one))
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    members = stored(join_spread(members, shared, "bucket", "node"))
    minima = stored(nodes.select("node", "row", "n_shingles", "minima").join(members, "node", "left_semi"))

    stars = members.filter("node <> hub").groupBy("node").agg(F.min("hub").alias("b")).withColumnRenamed("node", "a")
    links = stored(_confirm(_alike(stars, minima, percent), minima, docs, words, percent))
    found = connected_components(links)
    rows = join_spread(members, found, "node", "bucket", "left", size=2 * links.count())
    rows = rows.select("bucket", "node", F.coalesce("component", "node").alias("component"))
    left = stored(_apart(rows).join(minima.select("node", "n_shingles"), "node"))
    left = _split_crowded(left, minima, percent)
    sets = _sets_of(docs, words, stored(minima.join(left, "node", "left_semi").select("row")))
    sets = sets.join(minima.select("node", "minima"), "node")
    return connected_components(links.unionByName(_compare_blocks(left, sets, percent)))


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``row``, ``n_shingles``, ``component`` (null for texts without words) of every row."""
    signed = stored(sign(docs, words, percent))
    found = _links(docs, signed, words, percent)
    rows = join_spread(signed.select("doc_id", "row", "n_shingles", "node"), found, "node", "row", "left")
    return rows.withColumn("component", F.coalesce("component", "node")).drop("node")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked if their sets of ``words``-word shingles share at least
    ``percent`` hundredths of their union; a text of fewer words has its whole
    sequence as its one shingle, and a text without words links with nothing.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    can be reached over links) and ``kept`` (whether it is the row's own id).
    Repeated rows each get their row; an id that is null stays null and is its
    group's ``component_id`` only if no member has an id.
    """
    rows = stored(_grouped(docs, words, percent))
    least = rows.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = join_spread(rows, least, "component", "doc_id", "left")
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return named.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept.

    The row with the smallest ``doc_id`` stays, null ids last; of equal ones, any.
    Rows without words all stay.
    """
    rows = _grouped(docs, words, percent).filter("component is not null")
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("least")
    row = unused_name(docs, "row")
    winners = rows.groupBy("component").agg(least).select(F.col("least.row").alias(row))
    has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
    chosen = docs.filter(has_words).withColumn(row, row_key()).join(winners, row, "left_semi")
    return chosen.dropDuplicates([row]).drop(row).unionByName(docs.filter(~has_words))
