"""Finding training documents that contain passages of a benchmark, even if words were changed.

Windows of words are hashed through spaced masks: a mask reads some places of the window and
ignores the others, so a changed word at an ignored place leaves the hash equal. Where a
document and a benchmark item share a hash, the words around it are compared one by one.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from loanbook.llm.sieve import build_sieve, passes
from loanbook.llm.storage import content_key, stored, without
from loanbook.llm.text_arrays import hash_words, mix, ragged, slices

#: Places that each mask reads; every mask spans up to ``SPAN`` words. Whichever two of these are
#: changed, one mask reads neither. A window of 13 words at 80 % has no more than two changes.
MASKS = ((0, 1, 2, 4, 5, 6), (0, 1, 3, 5, 8, 9), (0, 2, 4, 7, 9, 10), (0, 3, 6, 7, 8, 10), (1, 2, 3, 5, 7, 8),
         (1, 5, 6, 7, 9, 10), (2, 3, 4, 6, 8, 9))
SPAN = 11
_FACTORS = mix(np.arange(1, SPAN, dtype=np.uint64)) | np.uint64(1)


def _seeds(words, lengths, whole=False):
    """First words and hashes of all windows, by mask, and of all runs of the shorter ``lengths``;
    with ``whole``, only of runs that are a whole text."""
    sizes = np.diff(words.offsets)
    windows = ragged(words.offsets[:-1], np.maximum(sizes - SPAN + 1, 0))
    for number, mask in enumerate(MASKS):
        yield windows, _hashes(words.hashes, windows, mask, number)
    for length in lengths:
        runs = ragged(words.offsets[:-1], sizes == length if whole else np.maximum(sizes - length + 1, 0))
        for number, mask in enumerate(short_masks(length)):
            yield runs, _hashes(words.hashes, runs, mask, 100 * length + number)


def short_masks(length: int) -> list[np.ndarray]:
    """Masks for whole items of fewer than ``SPAN`` words: whichever fifth of the words is changed, one
    mask reads none of it. Items of fewer than five words allow no change."""
    changes = length // 5
    return [np.concatenate(kept) for kept in
            combinations(np.array_split(np.arange(length), 2 * changes + 1), changes + 1)]


def _hashes(hashes, starts, places, kind):
    total = np.full(len(starts), kind, np.uint64)
    for factor, place in zip(_FACTORS, places):
        total += hashes[starts + place] * factor
    return mix(total)


def _by_place(seeds):
    """Places and hashes of several kinds as two arrays in order of place."""
    at, keys = (np.concatenate(parts) for parts in zip(*seeds))
    order = np.argsort(at, kind="stable")
    return at[order], keys[order]


def find_overlaps(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", window: int = 13,
                  similarity: float = 0.8, min_words: int = 1) -> DataFrame:
    """Documents that share a passage with the benchmark: ``doc_id``, ``items`` (sorted item ids)
    and ``overlap`` (share of equal words in the best window).

    A passage is shared if, in some stretch of ``window`` words (all of a shorter item), at least
    ``similarity`` of the words are equal in place; letter case and punctuation do not count.
    Items of fewer than five words must so occur word for word, and those of fewer than ``min_words``
    are left out; null and empty texts match nothing. A document with a null id can't be named and is left out.

    The documents' windows pass a fixed-size filter of the benchmark's hashes before they are
    joined with them, so only text around hits is shuffled, whatever the benchmark's size.
    """
    def items(batches):
        for batch in slices(batches):
            words = hash_words(pc.utf8_lower(pc.fill_null(batch.column(1), "")))
            at, seeds = _by_place(_seeds(words, range(1, SPAN), whole=True))
            item = np.searchsorted(words.offsets, at, "right") - 1
            cuts = np.searchsorted(item, np.arange(batch.num_rows + 1))
            places = at - words.offsets[item]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), _lists(words.offsets, words.hashes), _lists(cuts, seeds), _lists(cuts, places)],
                ["item_id", "item_words", "seeds", "places"])

    def regions(batches):
        for batch in slices(batches):
            words = hash_words(pc.utf8_lower(pc.fill_null(batch.column(1), "")))
            hits = ((starts, keys, passes(sieve.value, keys)) for starts, keys in _seeds(words, lengths))
            at, seeds = _by_place([(starts[hit], keys[hit]) for starts, keys, hit in hits])
            if not len(at):
                continue
            doc = np.searchsorted(words.offsets, at, "right") - 1
            new = np.flatnonzero(np.append(True, (np.diff(at) > window) | (np.diff(doc) > 0)))
            first = np.maximum(at[new] - window, words.offsets[doc[new]])
            last = np.append(at[new[1:] - 1], at[-1]) + SPAN + window
            last = np.minimum(last, words.offsets[doc[new] + 1])
            cuts = np.append(new, len(at))
            sizes = last - first
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc[new])), pa.array(first - words.offsets[doc[new]]),
                _lists(np.append(0, np.cumsum(sizes)), words.hashes[ragged(first, sizes)]),
                _lists(cuts, seeds), _lists(cuts, at - words.offsets[doc])],
                ["doc_id", "first", "words", "seeds", "places"])

    lists = "seeds array<long>, places array<long>"
    kind = docs.schema[doc_id].dataType.simpleString()
    items = stored(benchmark.where(F.col(item_id).isNotNull())
                   .select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
                   .mapInArrow(items, f"item_id long, item_words array<long>, {lists}")
                   .where(F.size("item_words") >= min_words), "benchmark-items")
    pairs = F.explode(F.arrays_zip("seeds", "places")).alias("hit")
    item_seeds = items.select("item_id", pairs).select("item_id", F.col("hit.seeds").alias("seed"),
                                                       F.col("hit.places").alias("item_place"))
    sieve = build_sieve(item_seeds, "seed")
    size = F.size("item_words")
    lengths = [n for n, in items.where((size > 0) & (size < SPAN)).select(size).distinct().collect()]  # ten at most
    found = stored(docs.where(F.col(doc_id).isNotNull())
                   .select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                   .mapInArrow(regions, f"doc_id {kind}, first long, words array<long>, {lists}")
                   .withColumn("region", F.monotonically_increasing_id()), "hit-regions")

    hits = (found.select("region", pairs).select("region", F.col("hit.seeds").alias("seed"),
                                                 F.col("hit.places").alias("place"))
            .join(item_seeds, "seed")
            .select("region", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())

    @F.pandas_udf("double")
    def overlap(words: pd.Series, first: pd.Series, item_words: pd.Series, shift: pd.Series) -> pd.Series:
        return pd.Series([best_window(*row, window) for row in zip(words, first, item_words, shift)], dtype=float)

    return (hits.join(found.select("region", "doc_id", "first", "words"), "region")
            .join(items.select("item_id", "item_words"), "item_id")
            .select("doc_id", "item_id", overlap("words", "first", "item_words", "shift").alias("overlap"))
            .where(F.col("overlap") >= similarity)
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"),
                                   F.max("overlap").alias("overlap")))


def best_window(words, first, item_words, shift, window):
    """Greatest share of equal words in a window, with item word 0 at document word ``shift``."""
    low, high = max(first, shift), min(first + len(words), shift + len(item_words))
    size = min(window, len(item_words))
    if high - low < size:
        return 0.0
    equal = np.cumsum(np.append(0, words[low - first:high - first] == item_words[low - shift:high - shift]))
    return float((equal[size:] - equal[:-size]).max() / size)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", min_words: int = 5,
                        **options) -> DataFrame:
    """``docs`` without the rows whose text :func:`find_overlaps` finds, whatever their ids. Items of fewer than
    ``min_words`` words say too little to give up a document for: a lone "Yes" occurs nearly everywhere."""
    key = content_key(text)
    rows = docs.select(key.alias("key"), F.col(text).alias("text"))
    return without(docs, key, find_overlaps(rows, benchmark, "key", min_words=min_words, **options).select("doc_id"))


def _lists(cuts, values):
    return pa.LargeListArray.from_arrays(pa.array(cuts, pa.int64()), pa.array(values.astype(np.int64))).cast(
        pa.list_(pa.int64()))
