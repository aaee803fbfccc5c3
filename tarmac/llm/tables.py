"""Bounded membership filters, which spare a shuffle the rows that cannot match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the bits in a filter: 512 KB at any input size.
FILTER_BITS = 22


def membership_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for each key, combined by Spark; keys are evenly spread 64-bit hashes.

    At most 2**17 rows of 32 bits reach the driver, however many keys there
    are. A key that was put in is always found. With very many keys the filter
    lets everything pass, and the exact join behind it does the work.
    """
    slot = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    rows = (
        keys.select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 5).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits"))
        .collect()
    )
    words = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    for row in rows:
        words[row["word"]] = row["bits"]
    return words


def in_filter(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may have been put in; never misses one that was."""
    slots = (keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (words[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1 == 1
