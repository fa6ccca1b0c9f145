"""Blocked Bloom filters built by Spark from a column of 64-bit keys.

A key sets one bit in each of the eight 32-bit words of one block, so a probe
reads a single cache line. Tasks build disjoint runs of blocks; the driver only
joins those runs, whose total size is fixed before the keys are read. More keys
than the filter was sized for raise the rate of false hits and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 64 << 20
KEYS_PER_BLOCK = 16

_SALTS = np.array(
    [0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32
)


def _bits(keys: np.ndarray) -> np.ndarray:
    """The bit that each key sets in the eight words of its block."""
    low = keys.astype(np.uint32)[:, None]
    return np.uint32(1) << ((low * _SALTS) >> np.uint32(27))


class BlockedBloom:
    """A filter of ``len(blocks)`` blocks; ``contains`` never misses a key that was added."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    def contains(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        bits = _bits(keys)
        return ((self.blocks[block_of(keys, len(self.blocks))] & bits) == bits).all(axis=1)


def block_of(keys: np.ndarray, n_blocks: int) -> np.ndarray:
    """The block of each key, from its high half; larger keys have no smaller block."""
    return (((keys >> np.uint64(32)) * np.uint64(n_blocks)) >> np.uint64(32)).astype(np.int64)


def build(keys: DataFrame, expected: int, max_bytes: int = MAX_BYTES) -> BlockedBloom:
    """A filter of the non-null values of ``keys``, a frame of one ``bigint`` column.

    It is sized for ``expected`` distinct keys, up to ``max_bytes``.
    """
    n_blocks = max(1, min(-(-expected // KEYS_PER_BLOCK), max_bytes // 32))
    runs = max(1, min(64, n_blocks // 1024))
    name = keys.columns[0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.unique(batch.column(0).drop_null().to_numpy(zero_copy_only=False).view(np.uint64))
            run = block_of(found, n_blocks) * runs // n_blocks
            yield pa.RecordBatch.from_arrays([pa.array(run, pa.int32()), pa.array(found.view(np.int64))], ["run", "key"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            run, key = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            key = key.view(np.uint64)
            for r in np.unique(run).tolist():
                first, end = -(-r * n_blocks // runs), -(-(r + 1) * n_blocks // runs)
                blocks = made.setdefault(r, np.zeros((end - first, 8), np.uint32))
                own = key[run == r]
                np.bitwise_or.at(blocks, block_of(own, n_blocks) - first, _bits(own))
        for r, blocks in made.items():
            yield pa.RecordBatch.from_arrays([pa.array([r], pa.int32()), pa.array([blocks.tobytes()], pa.binary())], ["run", "blocks"])

    filled = (
        keys.select(F.col(name).cast("bigint").alias("key"))
        .mapInArrow(deal, "run int, key bigint")
        .repartition(runs, "run")
        .mapInArrow(fill, "run int, blocks binary")
    )
    blocks = np.zeros((n_blocks, 8), np.uint32)
    for row in filled.toLocalIterator():
        first = -(-row.run * n_blocks // runs)
        part = np.frombuffer(row.blocks, np.uint32).reshape(-1, 8)
        blocks[first : first + len(part)] = part
    return BlockedBloom(blocks)
