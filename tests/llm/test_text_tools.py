"""Word arrays, integer coding, tokenizing and the membership filter, against plain Python."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from loanbook.llm import simple8b, text_arrays
from loanbook.llm.components import link_components
from loanbook.llm.sieve import build_sieve, passes
from loanbook.llm.tokenizing import PieceEncoder

# made up for the test
ODD_TEXTS = ["", None, " ", "a  b\n\n c ", "no-break  space", "don't  stop!\t", "\n", "De De", "é ü\x1c b", "a",
             "trail   ", "word" * 2000, "日本語 テキスト", "<|endoftext|> is text"]


def test_words_are_found_and_hashed_alike_everywhere():
    texts = pa.array(ODD_TEXTS + ["a  b", "b a"])
    words = text_arrays.hash_words(texts, text_arrays.WHITESPACE)
    for i, text in enumerate(texts.to_pylist()):
        own = slice(words.offsets[i], words.offsets[i + 1])
        found = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts[own], words.ends[own])]
        # str.split with these separators only
        expected = [w for w in "".join(" " if c in " \t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
        assert found == expected
    assert words.hashes[-1] == words.hashes[-4] and words.hashes[-2] == words.hashes[-3]
    assert words.hashes[-1] != words.hashes[-2]


def test_words_across_chunks(monkeypatch):
    texts = pa.array([" ".join(random.Random(i).choices(["ab", "c", "defgh"], k=50)) for i in range(9)])
    whole = text_arrays.hash_words(texts)
    monkeypatch.setattr(text_arrays, "CHUNK_BYTES", 7)
    cut = text_arrays.hash_words(texts)
    assert all((a == b).all() for a, b in zip(whole, cut))


@pytest.mark.parametrize("values", [
    [], [5], [0] * 1000, [1, 2 ** 59, 0], list(range(70)), [3] * 61 + [50_000] + [1] * 7,
    np.random.default_rng(0).integers(0, 50_257, 5000).tolist(), np.random.default_rng(1).zipf(1.4, 5000).tolist()])
def test_simple8b_round_trip(values):
    values = np.minimum(np.array(values, np.uint64), np.uint64(2 ** 60 - 1))
    words, places, escaped = simple8b.encode(values)
    assert (simple8b.decode(words, places, escaped, len(values)) == values).all()


def test_rare_wide_values_are_escaped():
    values = np.full(6000, 900, np.uint64)
    values[77] = 49_000
    words, places, escaped = simple8b.encode(values)
    assert places.tolist() == [77] and escaped.tolist() == [49_000]
    assert len(words) == 1000  # six values of ten bits in each


def test_piecewise_ids_equal_those_of_the_whole_text():
    encoder = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _ in range(2):  # second time from the table
        ids, counts = encoder.encode(pa.array(ODD_TEXTS))
        whole = encoder.tokenizer.encode_batch([t or "" for t in ODD_TEXTS], add_special_tokens=False)
        assert counts.tolist() == [len(e.ids) for e in whole]
        assert ids.tolist() == [i for e in whole for i in e.ids]


def test_sieve_lets_members_through_and_few_others(spark):
    keys = spark.range(5000).selectExpr("xxhash64(id) as key")
    bitmap = build_sieve(keys, "key").value
    members = np.array([r.key for r in keys.collect()]).view(np.uint64)
    others = np.random.default_rng(0).integers(0, 1 << 63, 100_000, dtype=np.uint64)
    assert passes(bitmap, members).all() and passes(bitmap, others).sum() < 10


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 3), (7, 3), (200, 200)]
    found = {r.node: r.component for r in link_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200}
