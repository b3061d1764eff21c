"""Ranked search against a plain loop over all documents and queries."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loanbook.llm import lexical_search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def brute_force(docs, queries, top=10):
    counts = {i: Counter(terms(text)) for i, text in docs}
    sizes = {i: c.total() for i, c in counts.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    results = []
    for item, text in queries:
        scores = Counter()
        for term in terms(text):
            holding = [i for i in counts if counts[i][term]]
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * len(holding) + 1)))
            for i in holding:
                m = 25 + 75 * sizes[i] * n // total
                scores[i] += weight * (10**9 * counts[i][term] // (1000 * counts[i][term] + 8 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:top]
        results += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(results)


@pytest.mark.parametrize("block_terms", [1 << 14, 5])
def test_results_equal_a_plain_loop(spark, documents, words, monkeypatch, block_terms):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    pick = random.Random(3)
    docs = [(i, words(pick.choice([1, 5, 40, 300]), i, 60)) for i in range(300)]
    docs += [(500, docs[7][1]), (501, docs[7][1]), (502, None), (503, ""), (504, "?! \n"), (505, "W1 É é ẞ 日本 w1-w1"),
             (506, words(20_000, 506, 50_000))]
    queries = [(i, words(pick.choice([1, 3, 12]), 900 + i, 70)) for i in range(12)]
    queries += [(20, words(90, 20, 80)), (21, None), (22, "..."), (23, "é É 日本 W1 w1"), (24, "nowhere"), (25, docs[7][1])]
    table = spark.createDataFrame([(*q, 1) for q in queries + queries[:2]], "item_id long, text string, rank int")
    found = lexical_search.search(documents(docs), table)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries)


def test_large_partitions_are_searched_whole(documents, spark, words):
    """A partition's texts are read in pieces of some megabytes; all of them count."""
    docs = [(i, f"W{i} {words(1000, i, 50)} " * 300) for i in range(12)]
    queries = [(i, f"w{i} w{i + 12} W{i + 24}") for i in range(12)]
    found = lexical_search.search(documents(docs).coalesce(1), spark.createDataFrame(queries, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries)


def test_empty_tables_give_no_results(spark, documents):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(documents([]), queries).isEmpty()
    assert lexical_search.search(documents([(1, None)]), queries).isEmpty()
    assert lexical_search.search(documents([(1, "a")]), queries.limit(0)).isEmpty()


def test_masks_tell_documents_apart_by_their_terms():
    for count in (3, 64, 90):
        bits = np.random.default_rng(count).integers(0, 2, (count, 40)).astype(bool)
        bits[:, 20:] = bits[:, :20]
        masks, which = lexical_search.distinct_masks(np.packbits(bits, axis=0))
        assert masks.shape[1] <= 20
        assert (np.unpackbits(masks, axis=0, count=count)[:, which] == bits).all()
