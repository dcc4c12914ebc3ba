"""A filter of fixed size for numbers, to leave out rows before a join."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The filter has 2^24 bits: 2 MB, whatever it is made from.
BITS = 24


def filter_bits(numbers: DataFrame) -> np.ndarray:
    """Bits set by the top bits of the 64-bit hashes in the only column of ``numbers``.

    The driver receives one word of 64 bits per row, at most 2^18 rows.
    """
    slot = F.shiftrightunsigned(F.col(numbers.columns[0]), 64 - BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot").cast("int").bitwiseAND(63))
    filled = numbers.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    rows = filled.toArrow()
    words = np.zeros(1 << BITS - 6, np.int64)
    words[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return words


def unpacked(words: np.ndarray) -> np.ndarray:
    """One boolean per bit."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)


def may_hold(words: np.ndarray, number: Column) -> Column:
    """False only for 64-bit hashes that are not among those the filter was made from."""
    shared = SparkSession.active().sparkContext.broadcast(words)  # 2 MB

    @F.arrow_udf("boolean")
    def held(numbers: pa.Array) -> pa.Array:
        slots = numbers.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64) >> np.uint64(64 - BITS)
        return pa.array((shared.value[slots >> np.uint64(6)] >> (slots & np.uint64(63)).astype(np.int64) & 1).astype(bool))

    return held(number)
