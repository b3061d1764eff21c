"""Words of many texts at once, as NumPy arrays over Arrow string buffers.

A word is a run of bytes outside a set of ASCII separators. Hashing works on the UTF-8 bytes
of a whole batch, so no Python object is made per word.
"""

import ctypes
import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
#: White space, control characters and ASCII punctuation: what is left are letters and digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())

CHUNK_BYTES = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class Words(NamedTuple):
    """Words of a batch in order; text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset of each; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches, column: str = "text", max_bytes: int = 4 << 20):
    """Cut record batches into pieces of about ``max_bytes`` of text, at least one row each, so
    that the arrays made from a piece stay small. After the last one, free memory is given back."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        cuts = np.unique(np.searchsorted(offsets, np.arange(max_bytes, offsets[-1], max_bytes)))
        bounds = [0, *(int(c) for c in cuts if 0 < c < batch.num_rows), batch.num_rows]
        for first, last in zip(bounds, bounds[1:]):
            yield batch.slice(first, last - first)
    release_memory()


def release_memory() -> None:
    """Return unused memory to the system: Python workers live on between tasks, and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def hash_words(texts: pa.Array, separators: bytes = PUNCTUATION, lower_ascii: bool = False) -> Words:
    """Find and hash every word of every text; equal words have equal hashes anywhere. With ``lower_ascii``,
    A to Z count as a to z. (Arrow's ``ascii_lower`` mixes up the texts of some slices.)"""
    data, text_offsets = text_bytes(texts)
    if lower_ascii:
        data = _LOWER[data]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    breaks = np.unique(text_offsets)
    parts, low = [], 0
    while low < len(data):
        high = min(low + CHUNK_BYTES, len(data))
        while high < len(data) and inside[data[high]]:  # never cut inside a word
            stops = np.flatnonzero(~inside[data[high:high + 4096]])
            high = high + int(stops[0]) if len(stops) else min(high + 4096, len(data))
        parts.append(_chunk_words(data[low:high], inside, breaks[(breaks > low) & (breaks < high)] - low, low))
        low = high
    hashes, starts, ends = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, t)
                            for i, t in enumerate((np.uint64, np.int64, np.int64)))
    return Words(hashes, starts, ends, np.searchsorted(starts, text_offsets), data)


def _chunk_words(data, inside, breaks, shift):
    word = inside[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    first[breaks] = word[breaks]  # texts lie side by side without a separator
    last[breaks - 1] = word[breaks - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    powers, inverses = _powers(1 << (len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts + shift, ends + shift


@functools.lru_cache(4)
def _powers(n):
    """Powers of the hash's base modulo 2^64, and their inverses: a word's hash is the sum over
    its bytes, moved back to the start of the text."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(n - 1, x))) for x in (_BASE, inverse))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of many runs one after another: ``starts[i]``, ``starts[i] + 1``, ..."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
