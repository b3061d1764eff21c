"""A fixed-size filter for membership in a large set of 64-bit hashes.

Two bits per key are set in a bitmap of 2^26 bits, so what is sent to the tasks is 8 MB however
many keys there are. It lets every member through and, unless there are very many keys, few
others; an exact join on the rows that pass has to follow.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

SLOT_BITS = 20


def build_sieve(keys: DataFrame, key: str) -> Broadcast:
    """Bitmap of the hashes in ``key``, made by grouped OR: at most 2^20 rows reach the driver."""
    turned = F.shiftleft(key, 32).bitwiseOR(F.shiftrightunsigned(key, 32))
    slots = (keys.select(F.explode(F.array(F.col(key), turned)).alias("probe"))
             .groupBy(F.shiftrightunsigned("probe", 64 - SLOT_BITS).alias("slot"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(probe & 63 as int))")).alias("bits"))).toArrow()
    bitmap = np.zeros(1 << SLOT_BITS, np.int64)
    bitmap[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint64))


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every member of the set behind ``bitmap``, and for few other hashes."""
    found = np.ones(len(keys), bool)
    for probe in (keys, keys << np.uint64(32) | keys >> np.uint64(32)):
        found &= (bitmap[probe >> np.uint64(64 - SLOT_BITS)] >> (probe & np.uint64(63)) & np.uint64(1)).astype(bool)
    return found
