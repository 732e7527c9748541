"""A set filter that tasks can hold, whatever the number of members."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The filter takes 8 to 16 bits a member, between 128 KiB and 32 MiB in all.
#: With over 2**28 members it lets most of what it is asked for pass.
LEAST_BITS, MOST_BITS = 20, 28
#: Bits in one bitmap of Spark's bitmap functions.
_BLOCK_BITS = 15


def build_filter(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap that holds the low bits of every 64-bit hash in ``column``.

    The executors set the bits; the driver receives at most 8192 blocks of 4 KiB.
    """
    n_bits = min(max((8 * hashes.count()).bit_length(), LEAST_BITS), MOST_BITS)
    low = F.col(column).bitwiseAND(F.lit((1 << n_bits) - 1))
    blocks = filter_blocks(hashes.where(F.col(column).isNotNull()).select(low.alias("low"))).collect()
    bitmap = np.zeros((1 << n_bits - _BLOCK_BITS, 1 << _BLOCK_BITS - 3), np.uint8)
    for block, bits in blocks:
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def filter_blocks(low: DataFrame) -> DataFrame:
    """``block`` and its ``bits``, one row for every 32,768 numbers in ``low``."""
    place = F.col("low").bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1))
    return (
        low.select(F.shiftright("low", _BLOCK_BITS).cast("int").alias("block"), place.alias("place"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("place").alias("bits"))
    )


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False only for hashes that aren't in the set."""
    low = hashes.astype(np.uint64) & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
