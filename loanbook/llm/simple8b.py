"""Simple-8b coding of integer sequences in 64-bit words, with escapes.

The top 4 bits of a word select how many values share its other 60 bits. A block of up to
``BLOCK`` values is coded by itself. Values too wide for the block's usual width are escaped:
they are coded as 0 and kept in a list beside the words, so one rare value does not widen
its neighbours' slots. Decoding is vectorised over all words of a block.
"""

import numpy as np

#: (values, bits) per selector, densest first.
SLOTS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20),
         (2, 30), (1, 60))
BLOCK = 1 << 16
_COUNTS = np.array([n for n, _ in SLOTS])


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, places of escaped values and those values, for at most ``BLOCK`` values below 2^60."""
    values = values.astype(np.uint64)
    width = min((12, 15, 20, 60), key=lambda bits: _cost(values, bits))
    places = np.flatnonzero(values >> np.uint64(width)).astype(np.uint32)
    escaped = values[places]
    values[places] = 0

    n = len(values)
    needed = np.frexp(values.astype(np.float64))[1].astype(np.int8)  # bits, at least
    selector, at = np.full(n, len(SLOTS) - 1, np.int8), np.arange(n, dtype=np.int32)
    for s in range(len(SLOTS) - 2, -1, -1):
        count, bits = SLOTS[s]
        next_wide = np.minimum.accumulate((at + (needed <= bits) * np.int32(2 * BLOCK))[::-1])[::-1]
        fits = next_wide - at >= count
        if not fits.any():
            break  # nor do more values fit with fewer bits
        np.putmask(selector, fits, s)
    # values after the last are read as 0; the block's length cuts them off again
    steps, at, firsts = _COUNTS[selector].tolist(), 0, []
    while at < n:
        firsts.append(at)
        at += steps[at]
    firsts = np.array(firsts, np.int64)
    padded, chosen = np.append(values, np.zeros(60, np.uint64)), selector[firsts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in np.unique(chosen):
        count, bits = SLOTS[s]
        own = chosen == s
        slots = padded[firsts[own][:, None] + np.arange(count)]
        words[own] |= np.bitwise_or.reduce(slots << (np.arange(count) * bits).astype(np.uint64), axis=1)
    return words, places, escaped


def _cost(values, bits):
    """Rough size in bytes if values wider than ``bits`` are escaped."""
    return 8 * len(values) / (60 // bits) + 12 * np.count_nonzero(values >> np.uint64(bits))


def decode(words: np.ndarray, places: np.ndarray, escaped: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values of one block."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = _COUNTS[chosen]
    firsts = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), np.uint64)
    for s in np.unique(chosen):
        count, bits = SLOTS[s]
        own = chosen == s
        shifts = (np.arange(count) * bits).astype(np.uint64)
        values[firsts[own][:, None] + np.arange(count)] = (words[own][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    values = values[:n]
    values[places] = escaped
    return values
