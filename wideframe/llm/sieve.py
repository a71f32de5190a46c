"""Bit tables that tell which keys may be in a set, small enough to be sent to every task.

A sieve saves shuffling rows that have no partner.  It lets all keys of its set
through and few others, so results never depend on it.  Its size follows the
number of keys up to a bound; beyond that it lets more and more rows pass, and
the joins behind it do the work.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a piece, which one aggregate puts together, and of the largest table (64 MB).
PIECE_BITS, MOST_BITS = 2**15, 2**29


def sieve(keys: DataFrame, key: str) -> Broadcast:
    """Broadcast table of bits for the 64-bit numbers in column ``key``; 16 bits a key up to :data:`MOST_BITS`."""
    n = max(PIECE_BITS, min(MOST_BITS, 1 << (16 * keys.count()).bit_length()))
    bit = F.col(key).bitwiseAND(F.lit(n - 1))
    pieces = (keys.groupBy(F.floor(bit / PIECE_BITS).alias("piece"))
              .agg(F.bitmap_construct_agg(bit % PIECE_BITS).alias("bits")))
    table = np.zeros((n // PIECE_BITS, PIECE_BITS // 8), dtype=np.uint8)
    for piece, bits in pieces.collect():  # their number is bounded by MOST_BITS
        table[piece] = np.frombuffer(bits, dtype=np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table.ravel())


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the keys may be in the set behind ``table``."""
    at = keys.astype(np.uint64) & np.uint64(8 * len(table) - 1)
    return table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
