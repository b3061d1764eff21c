"""Ranked keyword search: the best documents for every query of a given set.

Documents are scanned in blocks. Within a block, one bitmap per term of a query says which
documents hold it; laid over each other, the bitmaps give every document the mask of the terms it
matches. Documents with the same mask can score at most the same, so masks are evaluated from the
highest possible score down, until no mask left can reach the results found so far.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from loanbook.llm.storage import stored
from loanbook.llm.text_arrays import hash_words, slices

#: Queries are answered in blocks of about this many terms, so that what tasks are sent is bounded.
BLOCK_TERMS = 1 << 14
#: Share of a document's length in its score, in percent.
LENGTH_PERCENT = 75

_INDEX = "ids array<long>, lengths array<long>, terms array<int>, places array<int>, times array<int>, totals array<long>"


class Query(NamedTuple):
    """A query's distinct terms, as places in the vocabulary, and how often it names each."""

    terms: np.ndarray
    repeats: np.ndarray


def search(docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text", top: int = 10) -> DataFrame:
    """The ``top`` documents of every query: its id, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters outside ASCII; only A to Z match regardless of
    case. A term found ``tf`` times in a document scores more the rarer it is and the shorter the
    document (BM25 in whole numbers, see ``term_weight`` and ``term_score``); a query's repeated terms count
    repeatedly. Only scores above 0 are listed, equal ones by ascending document id.

    All documents are searched, whole. A null text has no term, and a query without terms has no
    results. Repeated rows of ``queries`` are one query; different texts under one id are ranked
    separately. Documents that share an id are separate results. Other columns do not matter.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct().orderBy("id", "text")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    schema = f"{query_id} {asked.schema['id'].dataType.simpleString()}, rank int, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for ids, vocabulary, block in _query_blocks(asked):
        names = spark.createDataFrame(list(enumerate(ids)), f"query int, {schema.split(',')[0]}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        hits = (stored(_search_block(texts, vocabulary, block, top), "search-hits")
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
        found = found.unionByName(hits.join(F.broadcast(names), "query").select(query_id, "rank", "doc_id", "score"))
    return found


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_factor(length, documents: int, words: int):
    """100 for a document of average length, less for a shorter one."""
    return 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * documents // words


def term_score(times, factor):
    """Part of a term's weight that a document earns by holding it ``times`` times."""
    return 1_000_000_000 * times // (1000 * times + 8 * factor)


def _terms(texts):
    return hash_words(texts, lower_ascii=True)


def _query_blocks(asked):
    """Read the queries piece by piece: their ids, the sorted hashes of their terms, and the queries."""
    ids, hashes = [], []
    for row in asked.toLocalIterator():
        terms = _terms(pa.array([row.text], pa.string())).hashes
        if not len(terms):
            continue
        ids.append(row.id)
        hashes.append(terms)
        if sum(map(len, hashes)) >= BLOCK_TERMS:
            yield ids, *_block(hashes)
            ids, hashes = [], []
    if ids:
        yield ids, *_block(hashes)


def _block(hashes):
    vocabulary = np.unique(np.concatenate(hashes))
    return vocabulary, [Query(*np.unique(np.searchsorted(vocabulary, own), return_counts=True)) for own in hashes]


def _search_block(texts, vocabulary, queries, top):
    """``query``, ``doc_id`` and ``score`` of the best documents of each task."""
    context = texts.sparkSession.sparkContext
    index = stored(texts.mapInArrow(_indexer(context.broadcast(vocabulary)), _INDEX), "term-index")
    totals = np.zeros(len(vocabulary) + 2, np.int64)  # a row per term of the block reaches the driver
    for row in index.select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("total")).collect():
        totals[row.pos] = row.total
    documents, words = int(totals[0]), int(totals[1])
    weights = np.array([term_weight(documents, int(holding)) for holding in totals[2:]], np.int64)
    shared = context.broadcast((documents, words, weights, queries, top))
    return index.drop("totals").where(F.size("ids") > 0).mapInArrow(_ranker(shared), "query int, doc_id long, score long")


def _indexer(vocabulary):
    """A row per block of documents: their ids and lengths, and for every term of the vocabulary, in
    order, the places of the documents that hold it and how often. A task's last row has the totals:
    documents with a term, their terms, and the documents that hold each term of the vocabulary."""
    def run(batches):
        known = vocabulary.value
        totals = np.zeros(len(known) + 2, np.int64)
        for batch in slices(batches):
            words = _terms(batch.column(1))
            lengths = np.diff(words.offsets)
            place = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
            hit = np.flatnonzero(known[place] == words.hashes) if len(known) else np.empty(0, np.int64)
            owner = np.repeat(np.arange(len(lengths)), lengths)[hit]
            held, times = np.unique(place[hit] * len(lengths) + owner, return_counts=True)
            terms, places = np.divmod(held, len(lengths))
            totals[0] += np.count_nonzero(lengths)
            totals[1] += lengths.sum()
            totals[2:] += np.bincount(terms, minlength=len(known))
            yield _row(batch.column(0).cast(pa.int64()), lengths, terms, places, times, [])
        yield _row([], [], [], [], [], totals)
    return run


def _row(*lists):
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64()]
    columns = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, kind)) for x, kind in zip(lists, kinds)]
    return pa.RecordBatch.from_arrays(columns, ["ids", "lengths", "terms", "places", "times", "totals"])


def _ranker(shared):
    def run(batches):
        documents, words, weights, queries, top = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths, terms, places, times = (batch.column(i)[row].values for i in range(5))
                lengths, terms, places, times = (x.to_numpy(zero_copy_only=False).astype(np.int64)
                                                 for x in (lengths, terms, places, times))
                worth = weights[terms] * term_score(times, length_factor(lengths, documents, words)[places])
                block = Block(ids, len(ids), terms * len(ids) + places, worth, np.searchsorted(terms, np.arange(len(weights) + 1)))
                best = [better(block, query, found, top) for query, found in zip(queries, best)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(s) for s, _ in best]), pa.int32()),
             pa.array([i for _, own in best for i in own], pa.int64()),
             pa.array(np.concatenate([s for s, _ in best]) if best else [], pa.int64())], ["query", "doc_id", "score"])
    return run


class Block(NamedTuple):
    """Documents with the terms they hold: ``keys`` are term * documents + place, ascending; term ``t`` has
    those from ``starts[t]`` to ``starts[t + 1]``."""

    ids: pa.Array
    documents: int
    keys: np.ndarray
    worth: np.ndarray
    starts: np.ndarray


def better(block: Block, query: Query, found: tuple, top: int) -> tuple:
    """Scores and ids of a query's ``top`` documents among those ``found`` before and those of the block."""
    held = np.flatnonzero(block.starts[query.terms + 1] > block.starts[query.terms])
    terms, repeats = query.terms[held], query.repeats[held]
    if not len(terms):
        return found
    spans = [slice(block.starts[t], block.starts[t + 1]) for t in terms]
    bitmaps = np.zeros((len(terms), block.documents), bool)
    for bitmap, term, span in zip(bitmaps, terms, spans):
        bitmap[block.keys[span] - term * block.documents] = True
    masks, mask_of = distinct_masks(np.packbits(bitmaps, axis=0))
    most = repeats * np.array([block.worth[span].max() for span in spans])
    highest = most @ np.unpackbits(masks, axis=0, count=len(terms)).astype(np.int64)

    by_mask = np.argsort(mask_of, kind="stable")
    ends = np.cumsum(np.bincount(mask_of, minlength=len(highest)))
    order, done, step = np.argsort(-highest, kind="stable"), 0, 8
    scores, ids = found
    while done < len(order):
        least = scores[-1] if len(scores) == top else 1
        now = order[done:done + step]
        now = now[highest[now] >= least]
        if not len(now):
            break
        rows = np.concatenate([by_mask[ends[m - 1] if m else 0:ends[m]] for m in now])
        wanted = terms[:, None] * block.documents + rows
        at = np.minimum(np.searchsorted(block.keys, wanted), len(block.keys) - 1)
        exact = repeats @ np.where(block.keys[at] == wanted, block.worth[at], 0)
        rows, exact = rows[exact >= least], exact[exact >= least]
        scores, ids = _top(np.append(scores, exact), [*ids, *block.ids.take(pa.array(rows)).to_pylist()], top)
        done, step = done + step, step * 4
    return scores, ids


def distinct_masks(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different columns of a matrix of bytes, and which of them each column is."""
    if len(packed) > 8:
        masks, which = np.unique(packed, axis=1, return_inverse=True)
        return masks, which.ravel()
    words = np.zeros((packed.shape[1], 8), np.uint8)
    words[:, :len(packed)] = packed.T
    masks, which = np.unique(words.view(np.uint64).ravel(), return_inverse=True)
    return masks.view(np.uint8).reshape(-1, 8).T[:len(packed)], which


def _top(scores, ids, top):
    """The highest scores, equal ones by ascending id, null ids first as Spark sorts them."""
    order = sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i] is not None, ids[i] or 0))[:top]
    return scores[order], [ids[i] for i in order]
